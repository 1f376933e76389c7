"""Build targets and message stores from command-line arguments."""

import os
import re
import tomllib
from collections.abc import Mapping
from pathlib import Path

from shoplake.sinks.targets import Target
from shoplake.sources.messages import (
    JsonLinesFolder,
    KafkaTopic,
    MessageStore,
    MessageTable,
)


def load_targets(path: str) -> list[Target]:
    """Load targets from a TOML file with one table per target, containing its Spark `format` and options.

    `${NAME}` placeholders are expanded from environment variables, which keeps credentials out of the file.
    """
    targets = []
    for name, settings in tomllib.loads(Path(path).read_text("utf-8")).items():
        if not isinstance(settings, dict) or "format" not in settings:
            raise ValueError(f"Target {name} in {path} has no format")
        options = {key: _resolve_option_value(value) for key, value in settings.items()}
        targets.append(Target(name, options.pop("format"), options))
    if not targets:
        raise ValueError(f"{path} names no target")
    return targets


def _resolve_option_value(value: object) -> str:
    def resolve_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise ValueError(f"The environment variable {match[1]} is not set")
        return os.environ[match[1]]

    return (
        re.sub(r"\$\{(\w+)\}", resolve_env_var, value)
        if isinstance(value, str)
        else str(value).lower()
    )


def create_message_store(
    location: str, options: Mapping[str, str] | None = None
) -> MessageStore:
    """`kafka://servers/topic` is a topic, a path ending in `.parquet` a message table, any other JSON lines."""
    options = dict(options or {})
    if location.startswith("kafka://"):
        servers, _, topic = location.removeprefix("kafka://").partition("/")
        if not servers or not topic:
            raise ValueError(f"{location} is not of the form kafka://servers/topic")
        return KafkaTopic(servers, topic, options)
    store_cls = (
        MessageTable if location.rstrip("/").endswith(".parquet") else JsonLinesFolder
    )
    return store_cls(location, options)
