"""Command-line interface. Dates and paths are passed as arguments; credentials come from the environment."""

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from shoplake import commands
from shoplake.catalog import QUERIES
from shoplake.plans.click_upkeep import TARGET_FILE_BYTES
from shoplake.session import (
    ROCKSDB_STATE_SETTINGS,
    build_session,
    object_store_settings,
)
from shoplake.streaming.archive import RECORD_LIMIT, TIME_LIMIT
from shoplake.streaming.click_table import JOB_VERSIONS
from shoplake.streaming.counts import LATENESS, REFRESH_INTERVAL
from shoplake.streaming.side_feeds import COUNT_FEEDS, VISITOR_FEEDS

log = logging.getLogger(__name__)

FAILED, INTERRUPTED = 1, 130


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoplake").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master, _build_session_settings(args)), args)
    except KeyboardInterrupt:
        log.info("Stopped")
        return INTERRUPTED
    except Exception:
        log.exception("The command %s failed", args.run.__name__)
        return FAILED
    return 0


def _build_session_settings(args: Namespace) -> dict[str, str]:
    return {
        **(object_store_settings(args.s3_endpoint) if args.s3_endpoint else {}),
        **(ROCKSDB_STATE_SETTINGS if args.rocksdb else {}),
        **dict(args.conf),
    }


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return key, value


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _get_help_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("%", " percent")


_KEY_VALUE_KWARGS = {
    "type": _pair,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_DURATION_KWARGS = {"type": _seconds, "metavar": "SECONDS"}

# Options are defined once so that they behave consistently across subcommands.
_OPTIONS = {
    "folder": {"help": "where the files are written"},
    "file": {"help": "a CSV file, or a folder of its pieces"},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the queries listed below",
    },
    "counts": {"choices": COUNT_FEEDS, "help": "the table to keep"},
    "subject": {"choices": VISITOR_FEEDS, "help": "the table to keep"},
    "--data": {"required": True, "help": "the folder of the raw tables"},
    "--output": {
        "help": "a new folder for the whole result as Parquet; without it the first rows are printed"
    },
    "--users": {
        "type": int,
        "default": 100,
        "help": "the number of users (default: %(default)s)",
    },
    "--products": {
        "type": int,
        "default": 200,
        "help": "the number of products (default: %(default)s)",
    },
    "--orders": {
        "type": int,
        "default": 1000,
        "help": "the number of orders (default: %(default)s)",
    },
    "--count": {"type": int, "required": True, "help": "the number of clicks"},
    "--per-second": {
        "type": int,
        "default": 1,
        "help": "clicks per second (default: %(default)s)",
    },
    "--start": {
        "type": _utc_time,
        "required": True,
        "help": "the time of the first click",
    },
    "--end": {
        "type": _utc_time,
        "required": True,
        "help": "the time of the last click",
    },
    "--seed": {"type": int, "default": 0, "help": "the same seed gives the same rows"},
    "--drop": {
        "required": True,
        "help": "the folder into which the CSV files are exported",
    },
    "--lake": {"required": True, "help": "the root of the raw lake"},
    "--day": {
        "type": date.fromisoformat,
        "help": "the upload day as YYYY-MM-DD (default: today in UTC)",
    },
    "--since": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "the first day to use (default: all)",
    },
    "--clicks": {
        "required": True,
        "help": "kafka://servers/topic, a *.parquet table or a folder of JSON lines",
    },
    "--click-option": {
        **_KEY_VALUE_KWARGS,
        "help": "an option of Spark's source, such as maxOffsetsPerTrigger",
    },
    "--targets": {
        "required": True,
        "help": "a TOML file with each target's format and options",
    },
    "--tables": {
        "required": True,
        "help": "the folder in which each table is kept under its name",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the target file size (default: %(default)s)",
    },
    "--quarantine": {"required": True, "help": "the folder for refused rows"},
    "--progress": {
        "required": True,
        "help": "the durable folder in which streams save their progress",
    },
    "--every": {"help": "the time between refreshes (default: %(default)s)"},
    "--catch-up": {
        "action": "store_true",
        "help": "work off the waiting clicks and stop",
    },
    "--retry-after": {
        **_DURATION_KWARGS,
        "help": "start a failed feed again after this time (default: never)",
    },
    "--record-limit": {
        "type": int,
        "default": RECORD_LIMIT,
        "help": "records per archive file (default: %(default)s)",
    },
    "--lateness": {
        "default": LATENESS,
        "help": "how long a minute stays open (default: %(default)s)",
    },
    "--drop-redeliveries": {
        "action": "store_true",
        "help": "count copies of a click once",
    },
    "--max-clock-lead": {
        **_DURATION_KWARGS,
        "help": "set aside clicks that are stamped further ahead of their arrival",
    },
    "--by-header": {
        "action": "store_true",
        "help": "bind CSV columns by name, and refuse a day that lacks one",
    },
    "--job-version": {
        "type": int,
        "choices": JOB_VERSIONS,
        "default": max(JOB_VERSIONS),
        "help": "default: the last",
    },
    "--differences": {
        "help": "a folder in which every differing key is kept with both targets' values"
    },
    "--requests": {
        "required": True,
        "help": "a Parquet table with the user_id of each account to erase",
    },
    "--incremental": {
        "action": "store_true",
        "help": "send the targets only the orders that changed",
    },
    "--reset": {
        "action": "store_true",
        "help": "first empty both facts and start the stream over",
    },
    "--health": {
        "help": "a folder in which each refresh's rate, backlog, state size and write time are recorded"
    },
}

_STREAM_OPTIONS = "--clicks --click-option --progress --every --catch-up --retry-after"
_ORDER_LOAD_OPTIONS = "--lake --day --targets --quarantine --incremental --by-header"
_RULE_OPTIONS = "--lateness --drop-redeliveries --max-clock-lead"
_COMMANDS = {
    commands.seed: "folder --users --products --orders --seed",
    commands.backlog: "--clicks --click-option --count --start --end --users --seed",
    commands.produce: "--clicks --click-option --progress --per-second --users --seed",
    commands.replay: "--lake --since --clicks --click-option",
    commands.ingest: f"--drop --lake --day {_STREAM_OPTIONS} --record-limit",
    commands.schema: "file",
    commands.convert: "--lake --tables --since",
    commands.load: f"{_ORDER_LOAD_OPTIONS} {_STREAM_OPTIONS} {_RULE_OPTIONS} --reset --health",
    commands.count: f"counts --tables {_STREAM_OPTIONS} {_RULE_OPTIONS}",
    commands.follow: f"subject --tables {_STREAM_OPTIONS}",
    commands.triage: f"--tables {_STREAM_OPTIONS}",
    commands.flatten: f"--tables {_STREAM_OPTIONS} --job-version",
    commands.backfill: "--data --tables --quarantine --since",
    commands.compact: "--data --tables --file-bytes",
    commands.rebuild: "--lake --targets --quarantine",
    commands.repair: "--lake --targets --since",
    commands.compare: "--targets --differences",
    commands.erase: "--tables --requests",
    commands.query: "name --data --output",
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="shoplake", description="Batch and streaming data jobs for a web shop."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument("--conf", **_KEY_VALUE_KWARGS, help="a Spark setting")
    parser.add_argument(
        "--s3-endpoint",
        help="the address of the S3-compatible store behind s3a:// paths",
    )
    parser.add_argument(
        "--rocksdb",
        action="store_true",
        help="keep streaming state on disk instead of the heap",
    )

    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__,
            help=_get_help_summary(handler),
            description=_get_help_summary(handler),
            formatter_class=RawDescriptionHelpFormatter,
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, day=datetime.now(UTC).date())

    subparsers.choices["ingest"].set_defaults(every=TIME_LIMIT)
    subparsers.choices["load"].set_defaults(every=REFRESH_INTERVAL)
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {_get_help_summary(query)}" for name, query in QUERIES.items()
    )
    return parser
