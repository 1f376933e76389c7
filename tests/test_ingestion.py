"""Tests for file ingestion, message archiving and their sources. Malformed payloads are synthetic."""

from datetime import date

import pytest

from shoplake.plans import ingestion, typed_tables
from shoplake.schemas import MESSAGE_COLUMNS, USERS_CSV
from shoplake.session import overridden
from shoplake.sources import lake
from shoplake.sources.csv_files import (
    export_csv,
    read_export,
    read_csv_with_inferred_schema,
)
from shoplake.sources.messages import JsonLinesFolder, KafkaTopic, MessageTable
from shoplake.streaming import archive
from shoplake.streaming.feeds import supervise
from tests.support import assert_rows, utc_time, add_stream_file, make_df, collect_rows

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def test_landing_copies_top_level_csv_files_and_rerun_overwrites_one_day(
    spark, tmp_path
):
    drop_dir = tmp_path / "drop"
    lake_root = str(tmp_path / "lake")
    (drop_dir / "old").mkdir(parents=True)
    for name in ("Users.csv", "Users.CSV", "Users.csv.bak", "old/Users.csv"):
        (drop_dir / name).write_bytes('h\r\n\r\n "é,\r\n'.encode())
    assert (
        ingestion.land_drop_folders(
            spark, {MONDAY: str(drop_dir), TUESDAY: str(drop_dir)}, lake_root
        )
        == 2
    )
    (drop_dir / "Users.csv").write_text("newer")
    assert ingestion.land_drop_folders(spark, {TUESDAY: str(drop_dir)}, lake_root) == 1

    monday_rows = [("2025/03/03", "Users.csv", line) for line in ("h", "", ' "é,')]
    assert_rows(
        lake.read_landed_lines(spark, lake_root),
        [*monday_rows, ("2025/03/04", "Users.csv", "newer")],
    )
    assert (drop_dir / "Users.csv").exists()


def test_landing_preserves_file_names_with_special_characters(spark, tmp_path):
    drop_dir = tmp_path / "drop [1]"
    lake_root = tmp_path / "lake"
    names = ["_Returns.csv", ".x.csv", "a%3Ab.csv", "_%41, {b}.csv"]
    drop_dir.mkdir()
    for name in names:
        (drop_dir / name).write_text(f"{name}\n")
    assert ingestion.land_drop_folders(
        spark, {MONDAY: str(drop_dir)}, str(lake_root)
    ) == len(names)
    assert_rows(
        lake.read_landed_lines(spark, str(lake_root)),
        [("2025/03/03", name, name) for name in names],
    )
    assert {path.name for path in (lake_root / "2025/03/03").iterdir()} == set(names)


def test_multi_partition_landing_preserves_header_and_all_records(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/_big.csv").write_text(
        "\nname,number\n" + "".join(f"x{i},{i}\n" for i in range(20_000))
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        ingestion.land_drop_folders(
            spark, {MONDAY: f"{tmp_path}/drop"}, f"{tmp_path}/lake"
        )
    assert len(list(tmp_path.glob("lake/2025/03/03/_big.csv/part-*"))) > 10
    assert lake.read_landed_lines(spark, f"{tmp_path}/lake").count() == 20_002

    for _ in range(2):
        [table] = typed_tables.store_typed_tables(
            spark, f"{tmp_path}/lake", f"{tmp_path}/typed"
        )
    assert spark.read.parquet(table.path).dtypes == [
        ("name", "string"),
        ("number", "int"),
    ]
    assert_rows(spark.read.parquet(table.path), [(f"x{i}", i) for i in range(20_000)])


def test_import_archive_writes_one_file_per_day_not_per_task(spark, tmp_path):
    messages_df = make_df(
        spark,
        MESSAGE_COLUMNS,
        [(i, utc_time("10:00", i % 3), b"{}") for i in range(300)],
    )
    lake.import_archive(messages_df.repartition(8), str(tmp_path))
    assert len(list(tmp_path.rglob("part-*"))) == 3


def test_landing_skips_missing_file_or_folder(spark, tmp_path):
    assert not ingestion.land_file(
        spark, str(tmp_path / "gone.csv"), str(tmp_path / "landed.csv")
    )
    assert (
        ingestion.land_drop_folders(
            spark, {MONDAY: str(tmp_path / "gone")}, str(tmp_path / "lake")
        )
        == 0
    )


def test_archive_rolls_files_and_stores_every_message_across_restarts(
    spark, tmp_path, schedule
):
    input_dir = tmp_path / "inbox"
    lake_root = tmp_path / "lake"
    malformed = [
        (1, utc_time("10:00"), None),
        (2, utc_time("10:00"), b""),
        (3, utc_time("10:00:00.000001"), b'{"a":\n\xff'),
    ]
    for messages in (
        [(0, utc_time("23:59"), b'{"new":\r\n1}')] * 120 + malformed,
        [(4, utc_time("00:00", day=1), b"7")],
        [],
    ):
        add_stream_file(input_dir, MESSAGE_COLUMNS, messages)
        supervise(
            archive.start_archive(
                MessageTable(str(input_dir)).stream(spark), str(lake_root), schedule
            )
        )

    assert_rows(
        lake.read_archive(spark, str(lake_root)),
        [("2025/03/03", '{"new":  1}')] * 120 + [("2025/03/04", "7")],
    )
    assert_rows(
        lake.read_archive(spark, str(lake_root), since=TUESDAY), [("2025/03/04", "7")]
    )
    assert_rows(lake.read_quarantined_messages(spark, str(lake_root)), malformed)
    monday_dir = (
        lake_root
        / "clickstream/status=archived/schema_version=1/year=2025/month=03/day=03"
    )
    assert sorted(
        len(file.read_text().splitlines()) for file in monday_dir.glob("part-*")
    ) == [20, 50, 50]


def test_each_message_is_accepted_or_dead_lettered_exactly_once(
    spark, tmp_path, schedule
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "sorted")
    for message in (
        (1, utc_time("10:00"), b'{"url": "", "timestamp": 1740996000}'),
        (2, utc_time("10:00"), b"\xff"),
    ):
        add_stream_file(input_dir, MESSAGE_COLUMNS, [message])
        supervise(
            archive.start_message_routing(
                MessageTable(str(input_dir)).stream(spark), output_dir, schedule
            )
        )
    assert_rows(
        archive.read_accepted(spark, output_dir),
        [(1, utc_time("10:00"), None, None, "", utc_time("10:00"), None)],
    )
    assert_rows(
        archive.read_dead_letters(spark, output_dir),
        [(2, utc_time("10:00"), b"\xff", "not_json_object")],
    )


@pytest.mark.parametrize("store", [MessageTable, JsonLinesFolder])
def test_publish_appends_messages(spark, tmp_path, store):
    destination = store(str(tmp_path / "topic {a,b}"))
    for payload in ("{}", '"é"'):
        destination.publish(make_df(spark, {"payload": "string"}, [(payload,)] * 2))
    messages = collect_rows(destination.read(spark))
    assert sorted(payload.decode() for _, _, payload in messages) == [
        '"é"',
        '"é"',
        "{}",
        "{}",
    ]
    assert len({message_id for message_id, _, _ in messages}) == (
        4 if store is MessageTable else 1
    )


def test_kafka_records_convert_to_messages_with_distinct_ids(spark):
    columns = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    records_df = make_df(
        spark,
        columns,
        [(0, 5, utc_time("10:00"), b"a"), (1, 5, utc_time("10:00"), None)],
    )
    assert_rows(
        KafkaTopic.as_messages(records_df),
        [(5, utc_time("10:00"), b"a"), (2**48 + 5, utc_time("10:00"), None)],
    )
    options = KafkaTopic(
        "broker:9092", "clicks", {"maxOffsetsPerTrigger": "10"}
    ).reader_options(spark)
    expected = {
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    assert options.items() >= expected.items()


def test_csv_export_round_trips_special_values(spark, tmp_path):
    values = [
        'a,"b"',
        '"',
        '""',
        "\\",
        '\\"',
        " x ",
        "\t",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "null",
        "﻿é",
        "\0",
        None,
    ]
    rows = [(value, value, value) for value in values] + [tuple(USERS_CSV.fields)]
    path = tmp_path / "Users.csv"
    export_csv(
        make_df(spark, dict.fromkeys("abc", "string"), [*rows, ("", "", "x")]),
        str(path),
        USERS_CSV,
    )
    assert_rows(read_export(spark, str(path), USERS_CSV), [*rows, (None, None, "x")])
    assert {file.read_text().partition("\n")[0] for file in path.glob("part-*")} == {
        "user id,signup_date,country"
    }


def test_schema_is_inferred_for_csv_without_layout(spark, tmp_path):
    (tmp_path / "Returns.csv").write_text(
        'order id,units,refund,at\n"o,""1""",1,2.5,2025-03-03 10:00:00\no2,,3,\n'
    )
    returns_df = read_csv_with_inferred_schema(spark, str(tmp_path / "Returns.csv"))
    assert returns_df.dtypes == [
        ("order id", "string"),
        ("units", "int"),
        ("refund", "double"),
        ("at", "timestamp"),
    ]
    assert_rows(
        returns_df, [('o,"1"', 1, 2.5, utc_time("10:00")), ("o2", None, 3.0, None)]
    )
