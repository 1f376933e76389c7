"""Reference DuckDB SQL that defines each query's expected result. Tests compare the Spark jobs against it.

Each definition is a `sql/<name>.sql` file in the query's package and reads the raw tables as views.
`{{other}}` expands to the definition `other` as a subquery. `{{other table}}` does the same, but reads `table`
instead of `click_messages`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Estimates, predictions and generated data cannot have one."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load a SQL definition and recursively expand its placeholders."""

    def expand_placeholder(match: re.Match) -> str:
        return f"(\n{load_definition(match[1]).replace('click_messages', match[2] or 'click_messages')})"

    return re.sub(
        r"\{\{(\w+)(?: (\w+))?\}\}",
        expand_placeholder,
        _SQL_FILES[name].read_text("utf-8"),
    )
