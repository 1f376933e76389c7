"""End-to-end tests for the CLI commands."""

import json
import threading
import time

import pytest

from shoplake.cli import FAILED, build_parser, main
from shoplake.config import load_targets, create_message_store
from shoplake.schemas import FACT_ORDERS, FACT_PAGE_VIEWS
from shoplake.sinks.database import Database
from shoplake.sources.messages import JsonLinesFolder, KafkaTopic, MessageTable
from shoplake.streaming.archive import read_accepted
from shoplake.streaming.side_feeds import COUNT_FEEDS, VISITOR_FEEDS

DAY = "--day 2025-03-03"
INGEST_COMMAND = f"ingest --drop @/drop --lake @/lake --clicks @/topic --progress @/progress --catch-up {DAY}"
LOAD_COMMAND = "load --lake @/lake --targets @/targets.toml --quarantine @/refused --clicks @/topic --progress @/progress"


@pytest.fixture
def run(spark, tmp_path):
    """Configure a JDBC and a Parquet target, and return a CLI runner that expands `@` to `tmp_path`."""
    (tmp_path / "targets.toml").write_text(f"""
        operational = {{ format = "jdbc", url = "{Database.embedded(spark).url}" }}
        warehouse = {{ format = "parquet", path = "{tmp_path}/warehouse" }}
        """)
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def totals(spark, tmp_path):
    """Return a function that reads the order count and total page views from each target."""

    def read_totals(target) -> tuple[int, int]:
        total_views = (
            target.keyed_table(spark, FACT_PAGE_VIEWS)
            .read()
            .groupBy()
            .sum("view_count")
            .first()[0]
        )
        return target.table(spark, FACT_ORDERS).read().count(), total_views

    return lambda: [
        read_totals(target) for target in load_targets(f"{tmp_path}/targets.toml")
    ]


def backlog_command(count: int, hour: int) -> str:
    return f"backlog --clicks @/topic --count {count} --start 2025-03-03T{hour}:00 --end 2025-03-03T{hour}:30"


def test_end_to_end_from_seed_to_warehouse_repair(spark, tmp_path, run, totals):
    for command in (
        "seed @/drop --orders 300",
        backlog_command(200, hour=12),
        INGEST_COMMAND,
        f"{LOAD_COMMAND} {DAY} --catch-up --reset",
    ):
        assert run(command) == 0
    assert totals() == [(300, 200)] * 2

    late_and_new_backlogs = backlog_command(30, hour=10), backlog_command(5, hour=13)
    for command in (
        *late_and_new_backlogs,
        INGEST_COMMAND,
        f"{LOAD_COMMAND} {DAY} --catch-up --health @/health",
    ):
        assert run(command) == 0
    assert totals() == [(300, 205)] * 2
    assert (
        spark.read.parquet(f"{tmp_path}/health").filter("late_rows = 30").count() == 2
    )

    assert run("repair --lake @/lake --targets @/targets.toml --since 2025-03-03") == 0
    assert totals() == [(300, 235)] * 2
    assert run("compare --targets @/targets.toml") == 0

    load_targets(f"{tmp_path}/targets.toml")[1].table(spark, FACT_PAGE_VIEWS).replace(
        FACT_PAGE_VIEWS.empty(spark)
    )
    assert run("compare --targets @/targets.toml") == FAILED
    assert (
        run("rebuild --lake @/lake --targets @/targets.toml --quarantine @/refused")
        == 0
    )
    assert totals() == [(300, 235)] * 2

    assert run("replay --lake @/lake --clicks @/topic") == 0
    assert run(f"{LOAD_COMMAND} {DAY} --catch-up --reset") == 0
    assert totals() == [(300, 470)] * 2


def test_incremental_load_applies_export_changes(run, totals):
    for command in (
        "seed @/drop --orders 300",
        backlog_command(10, hour=12),
        INGEST_COMMAND,
        f"{LOAD_COMMAND} {DAY} --catch-up --incremental",
    ):
        assert run(command) == 0
    for command in (
        "seed @/drop --orders 250 --users 90",
        INGEST_COMMAND,
        f"{LOAD_COMMAND} {DAY} --catch-up --incremental",
    ):
        assert run(command) == 0
    assert totals() == [(250, 10)] * 2
    assert run("compare --targets @/targets.toml") == 0


def test_side_feeds_populate_tables_from_shared_source(spark, tmp_path, run):
    common_args = "--tables @/tables --progress @/progress --catch-up --clicks @/topic"
    assert run(backlog_command(40, hour=12).replace("@/topic", "@/topic.parquet")) == 0
    for command in ("count action_counts", "follow user_sessions", "triage"):
        assert run(f"{command} {common_args}.parquet") == 0
    for feed in (COUNT_FEEDS["action_counts"], VISITOR_FEEDS["user_sessions"]):
        [table] = feed.tables(spark, f"{tmp_path}/tables")
        assert table.read().groupBy().sum("event_count").first()[0] == 40
    assert read_accepted(spark, f"{tmp_path}/tables/messages").count() == 40
    assert run(f"follow cart_outcomes {common_args}") == FAILED


def test_backfills_and_compacts_raw_tables(tmp_path, shops, run):
    assert (
        run(
            f"backfill --data {shops['odd']} --tables @/tables --quarantine @/refused --since 2025-03-05"
        )
        == 0
    )
    partitions = {
        folder.name
        for folder in (tmp_path / "tables/fact_orders_history").glob("snapshot_date=*")
    }
    assert partitions == {"snapshot_date=2025-03-05", "snapshot_date=2025-03-08"}
    assert run(f"compact --data {shops['odd']} --tables @/tables") == 0
    assert (
        len(
            list(
                (tmp_path / "tables/compacted_clicks/event_date=2025-03-04").glob(
                    "*.parquet"
                )
            )
        )
        == 1
    )


def test_stream_does_not_start_after_failed_batch_load(tmp_path, run, caplog):
    assert run(backlog_command(5, hour=12)) == 0
    assert run(f"{LOAD_COMMAND} {DAY} --catch-up") == FAILED
    assert "PATH_NOT_FOUND" in caplog.text
    assert not (tmp_path / "progress").exists()


def test_produce_publishes_clicks_until_stopped(spark, tmp_path, run):
    def read_published_lines() -> list[str]:
        return [
            line
            for file in (tmp_path / "topic").glob("part-*")
            for line in file.read_text().splitlines()
        ]

    def stop_after_first_clicks():
        deadline = time.monotonic() + 120
        while not read_published_lines() and time.monotonic() < deadline:
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()

    threading.Thread(target=stop_after_first_clicks).start()
    assert (
        run("produce --clicks @/topic --progress @/progress --per-second 20 --users 1")
        == 0
    )
    assert {json.loads(line)["userid"] for line in read_published_lines()} == {"user1"}


def test_query_prints_or_writes_results_without_overwriting(
    spark, tmp_path, shops, run, capsys
):
    command = f"query snapshot_delivery_report --data {shops['odd']}"
    assert run(command) == 0
    assert "missing" in capsys.readouterr().out
    assert [run(f"{command} --output @/report") for _ in range(2)] == [0, FAILED]
    assert spark.read.parquet(f"{tmp_path}/report").count() == 18


def test_prints_inferred_file_schema(tmp_path, run, capsys):
    (tmp_path / "Returns.csv").write_text("order id,units\no1,2\n")
    assert run("schema @/Returns.csv") == 0
    assert "units: integer" in capsys.readouterr().out


def test_trigger_interval_defaults_to_one_minute():
    ingest_args, load_args = (
        build_parser().parse_args(command.split())
        for command in (INGEST_COMMAND, LOAD_COMMAND)
    )
    assert (ingest_args.every, ingest_args.record_limit) == ("60 seconds", 50)
    assert (load_args.every, load_args.lateness, load_args.catch_up) == (
        "1 minute",
        "1 minute",
        False,
    )


def test_target_options_expand_environment_variables(tmp_path, monkeypatch):
    path = tmp_path / "targets.toml"
    path.write_text(
        '[warehouse]\nformat = "example"\npassword = "${SHOP_SECRET}"\ntruncate = true\nbatchsize = 5'
    )
    with pytest.raises(ValueError, match="SHOP_SECRET"):
        load_targets(str(path))
    # Dummy password for this test.
    monkeypatch.setenv("SHOP_SECRET", "made-up")
    [target] = load_targets(str(path))
    assert target.options == {
        "password": "made-up",
        "truncate": "true",
        "batchsize": "5",
    }


def test_message_store_type_is_inferred_from_location():
    assert create_message_store("kafka://a:9092,b:9092/clicks") == KafkaTopic(
        "a:9092,b:9092", "clicks"
    )
    assert create_message_store("/data/clicks.parquet") == MessageTable(
        "/data/clicks.parquet"
    )
    assert create_message_store("/data/clicks") == JsonLinesFolder("/data/clicks")
    with pytest.raises(ValueError, match="servers/topic"):
        create_message_store("kafka://a:9092")
