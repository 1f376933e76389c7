"""Small test corpora. All texts and languages are synthetic."""

from collections.abc import Iterable, Mapping
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.sources.raw_tables import table_path
from shoplake.sql_definitions import load_definition

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# The stopwords and syllables of each synthetic language.
LANGUAGES = {
    "aa": ("the of and to in".split(), "th er on an re he in ed nd ha".split()),
    "bb": ("der die und das ist".split(), "sch ein ung keit ü ge be tz pf ach".split()),
    "cc": ("и не на что как".split(), "ко ра но ли ст ва по мо жи щу".split()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "12345 ?!",
    "\0\x1c\x85\xa0 ﻿ x　y",
    "İ É é ́ ß ΟΔΟΣ 漢字 \N{SHOPPING TROLLEY}\N{SHOPPING TROLLEY}",
    "it's  we'll\n\n'RE <|endoftext|>   end  ",
    "same line\nsame line\r\nsame line\n \n \n",
]


def generate_prose(seed: int, n_words: int = 200, lang: str = "aa") -> str:
    rng, (stopwords, syllables) = Random(f"{lang}{seed}"), LANGUAGES[lang]

    def generate_word() -> str:
        return (
            rng.choice(stopwords)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )

    return " ".join(
        generate_word() + ("." if rng.random() < 0.08 else "") for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with words randomly replaced, inserted or deleted."""
    rng, words = Random(seed), text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"edit{rng.random()}"] * rng.randint(0, 2)
    return " ".join(words)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    langs: Mapping[int, str | None] = {},
) -> DataFrame:
    """Build a DataFrame of documents with IDs starting at 0. The language is `aa` unless overridden in `langs`."""
    rows = [
        (doc_id, text, langs.get(doc_id, "aa"), "src", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys((*names, "odd.`name"), F.lit("clash")))


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` ordered by `doc_id`, as scalars for a single column and as tuples otherwise."""
    rows = df.select("doc_id", *columns).collect()
    return [
        row[1] if len(columns) == 1 else tuple(row[1:])
        for row in sorted(rows, key=lambda row: row[0])
    ]


def run_sql_definition(data_dir: str, table_name: str, query_name: str) -> list[tuple]:
    """Run a query's SQL definition against one table in DuckDB and return the rows."""
    conn = duckdb.connect()
    conn.execute(
        f"CREATE VIEW {table_name} AS FROM read_parquet('{table_path(data_dir, table_name)}')"
    )
    return conn.execute(load_definition(query_name)).fetchall()
