"""Test the file, journal, database and connector sinks. Database tests use Derby embedded in the Spark process."""

from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shoplake.schemas import FACT_PAGE_VIEWS, FACT_PAGE_VIEWS_BY_DAY, TableSpec
from shoplake.session import overridden
from shoplake.sinks.base import Refresh
from shoplake.sinks.database import CREDENTIAL_VARIABLES, Database, DatabaseTable
from shoplake.sinks.files import FileTable
from shoplake.sinks.journal import JournalTable
from shoplake.sinks.targets import Target
from tests.support import assert_rows, make_df, page_view_row

# When referenced by class name, Spark's JDBC source is treated as a generic warehouse connector.
CONNECTOR = "org.apache.spark.sql.execution.datasources.jdbc.JdbcRelationProvider"


def make_page_views(spark, *rows):
    """Build a page-view DataFrame whose column order differs from the table schema."""
    return make_df(spark, FACT_PAGE_VIEWS.columns, rows).select(
        "url", "view_count", "window_end", "window_start"
    )


@pytest.fixture(params=["files", "journal", "staging", "database", "connector"])
def target(request, spark, tmp_path) -> Target:
    if request.param == "files":
        return Target("files", "parquet", {"path": str(tmp_path / "odd [name]")})
    if request.param in ("journal", "staging"):
        return Target(
            request.param,
            "parquet",
            {"path": str(tmp_path / "odd [name]"), request.param: "true"},
        )
    url = Database.embedded(spark).url
    if request.param == "database":
        return Target("database", "jdbc", {"url": url})
    return Target("connector", CONNECTOR, {"url": url, "sql_url": url})


def test_upsert_overwrites_counts_and_treats_similar_urls_as_distinct_keys(
    spark, target
):
    table = target.keyed_table(spark, FACT_PAGE_VIEWS)
    table.create()
    assert_rows(table.read(), [])
    similar_rows = [
        page_view_row("10:00", url, 1)
        for url in ("/a ", "/A", "/é", "/é", "", " ", "\N{SHOPPING TROLLEY}" * 255)
    ]
    table.upsert(
        make_page_views(spark, page_view_row("10:00", "/a", 1), *similar_rows),
        Refresh.single(spark, 5),
    )
    changed_rows = [page_view_row("10:00", "/a", 3), page_view_row("12:00", "/a", 1)]
    refresh = Refresh.single(spark)
    for _ in range(2):
        table.upsert(make_page_views(spark, *changed_rows), refresh)
    table.upsert(make_page_views(spark), Refresh.single(spark))
    assert_rows(table.read(), similar_rows + changed_rows)


def test_replace_overwrites_all_existing_rows(spark, target):
    table = target.table(spark, FACT_PAGE_VIEWS)
    for rows in (
        [page_view_row("10:00", "/a", 1)],
        [page_view_row("12:00", "/b", 2)],
        [],
    ):
        table.replace(make_page_views(spark, *rows))
        assert_rows(table.read(), rows)


def inject_task_failure(df):
    """Return a DataFrame that fails any task processing a row with the URL `/broken`."""
    failing_url = F.when(
        F.col("url") == "/broken", F.raise_error("made-up failure")
    ).otherwise(F.col("url"))
    return df.repartition(3).withColumn("url", failing_url)


@pytest.mark.parametrize(
    "spec",
    [FACT_PAGE_VIEWS, replace(FACT_PAGE_VIEWS, partitioning=None)],
    ids=["hours", "whole"],
)
def test_failed_replace_preserves_existing_rows(spark, target, spec):
    table = target.keyed_table(spark, spec)
    existing_rows = [page_view_row("10:00", "/a", 1), page_view_row("11:00", "/b", 1)]
    table.replace(make_page_views(spark, existing_rows[0]))
    table.upsert(make_page_views(spark, existing_rows[1]), Refresh.single(spark))
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        table.replace(
            inject_task_failure(
                make_page_views(
                    spark,
                    page_view_row("10:00", "/new", 1),
                    page_view_row("11:00", "/broken", 1),
                )
            )
        )
    assert_rows(table.read(), existing_rows)


@pytest.mark.parametrize("target", ["connector"], indirect=True)
def test_warehouse_upsert_stores_one_row_per_key_and_drops_staging_table(spark, target):
    table = target.keyed_table(spark, FACT_PAGE_VIEWS)
    url = target.options["url"]
    for count in (1, 2, 2):
        table.upsert(
            make_page_views(spark, page_view_row("10:00", "/a", count)),
            Refresh.single(spark, count),
        )
    assert_rows(
        spark.read.jdbc(url, "fact_page_views"), [page_view_row("10:00", "/a", 2)]
    )
    table_names = spark.read.jdbc(
        url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    )
    assert_rows(table_names, [("FACT_PAGE_VIEWS",)])


def test_connector_without_sql_url_supports_only_full_loads(spark):
    target = Target("bare", CONNECTOR, {"url": Database.embedded(spark).url})
    table = target.table(spark, FACT_PAGE_VIEWS)
    table.replace(make_page_views(spark, page_view_row("10:00", "/a", 1)))
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        table.replace(
            inject_task_failure(
                make_page_views(spark, page_view_row("11:00", "/broken", 1))
            )
        )
    assert_rows(table.read(), [page_view_row("10:00", "/a", 1)])
    with pytest.raises(ValueError, match="sql_url"):
        target.keyed_table(spark, FACT_PAGE_VIEWS)


def test_database_string_columns_require_text_limit(spark):
    with pytest.raises(ValueError, match="text limit"):
        DatabaseTable(
            spark, TableSpec("notes", {"note": "string"}), Database.embedded(spark)
        ).create()


def test_upsert_writes_partitions_once_and_recovers_interrupted_swap(spark, tmp_path):
    table = FileTable(spark, FACT_PAGE_VIEWS, f"{tmp_path}/views")
    refresh = Refresh(spark, 0, f"{tmp_path}/work")
    table.replace(make_page_views(spark, page_view_row("10:00", "/a", 1)))
    # Simulate a crash between deleting the old partition and moving the staged one into place.
    staging_dir = tmp_path / "views/.spark-staging-1"
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    (tmp_path / "views/hour=2025-03-03-10").rename(staging_dir / "hour=2025-03-03-10")
    table.upsert(make_page_views(spark, page_view_row("10:00", "/b", 1)), refresh)
    assert_rows(
        table.read(), [page_view_row("10:00", "/a", 1), page_view_row("10:00", "/b", 1)]
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_reset_restores_declared_schema(spark, target):
    outdated_spec = TableSpec(FACT_PAGE_VIEWS.name, {"url": "string"}, text_limit=10)
    target.table(spark, outdated_spec).replace(
        make_page_views(spark, page_view_row("10:00", "/a", 1))
    )
    table = target.table(spark, FACT_PAGE_VIEWS)
    table.reset()
    assert_rows(table.read(), [])
    table.replace(make_page_views(spark, page_view_row("10:00", "/b", 2)))
    assert_rows(table.read(), [page_view_row("10:00", "/b", 2)])


@pytest.mark.parametrize("target", ["files", "database"], indirect=True)
def test_log_append_is_idempotent_per_refresh(spark, target):
    log_table = target.table(spark, FACT_PAGE_VIEWS.as_log())
    for refresh_no in (0, 1, 1):
        log_table.append(
            make_page_views(spark, page_view_row("10:00", "/a", refresh_no + 1)),
            Refresh.single(spark, refresh_no),
        )
    assert_rows(log_table.read().select("refresh_no", "view_count"), [(0, 1), (1, 2)])


def test_database_replace_enforces_primary_key_and_is_atomic(spark):
    table = DatabaseTable(spark, FACT_PAGE_VIEWS, Database.embedded(spark))
    table.replace(make_page_views(spark, page_view_row("10:00", "/a", 1)))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.replace(
            make_page_views(
                spark, page_view_row("10:00", "/b", 1), page_view_row("10:00", "/b", 2)
            )
        )
    assert_rows(table.read(), [page_view_row("10:00", "/a", 1)])
    table_names = spark.read.jdbc(
        table.database.url,
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t",
    )
    assert_rows(table_names, [("FACT_PAGE_VIEWS",)])


def test_upsert_deduplicates_rows_staged_by_retried_task(spark):
    table = DatabaseTable(spark, FACT_PAGE_VIEWS, Database.embedded(spark))
    table.upsert(
        make_page_views(spark, *[page_view_row("10:00", "/a", 1)] * 2),
        Refresh.single(spark),
    )
    assert_rows(table.read(), [page_view_row("10:00", "/a", 1)])


def test_case_sensitive_session_resolves_uppercased_database_columns(spark):
    table = DatabaseTable(spark, FACT_PAGE_VIEWS, Database.embedded(spark))
    with overridden(spark, {"spark.sql.caseSensitive": "true"}):
        table.replace(
            make_page_views(
                spark, page_view_row("10:00", "/a", 1), page_view_row("11:00", "/a", 2)
            )
        )
        assert_rows(
            table.read(),
            [page_view_row("10:00", "/a", 1), page_view_row("11:00", "/a", 2)],
        )


def test_uses_configured_jdbc_driver(spark):
    database = replace(
        Database.embedded(spark),
        options={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
    )
    table = DatabaseTable(spark, FACT_PAGE_VIEWS, database)
    table.replace(make_page_views(spark, page_view_row("10:00", "/a", 1)))
    assert table.read().count() == 1


def test_credentials_are_read_from_environment_and_hidden_from_repr(monkeypatch):
    # These are dummy credentials for testing.
    monkeypatch.setenv(CREDENTIAL_VARIABLES["user"], "made-up-user")
    database = Database("jdbc:example:shop", {"password": "made-up-password"})
    assert (
        database.properties().items()
        >= {"user": "made-up-user", "password": "made-up-password"}.items()
    )
    assert "made-up" not in repr(database) + repr(
        Target("shop", "jdbc", database.options)
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = FileTable(spark, FACT_PAGE_VIEWS, str(tmp_path / "views"))
    table.replace(
        make_page_views(
            spark, page_view_row("10:00", "/a", 1), page_view_row("11:00", "/a", 1)
        )
    )
    original_files = set(Path(table.path).rglob("*.parquet"))
    table.upsert(
        make_page_views(spark, page_view_row("11:30", "/a", 2)), Refresh.single(spark)
    )
    assert {file.parent.name for file in original_files if file.exists()} == {
        "hour=2025-03-03-10"
    }


def test_upsert_rejects_mismatched_partition_layout(spark, tmp_path):
    FileTable(spark, FACT_PAGE_VIEWS_BY_DAY, str(tmp_path / "views")).replace(
        make_page_views(spark, page_view_row("10:00", "/a", 1))
    )
    hourly_table = FileTable(spark, FACT_PAGE_VIEWS, str(tmp_path / "views"))
    with pytest.raises(ValueError, match="divided by day"):
        hourly_table.upsert(
            make_page_views(spark, page_view_row("10:00", "/a", 2)),
            Refresh.single(spark),
        )


@pytest.mark.parametrize(
    "spec",
    [FACT_PAGE_VIEWS, replace(FACT_PAGE_VIEWS, partitioning=None)],
    ids=["hours", "whole"],
)
def test_retried_rewrite_recovers_interrupted_swap_idempotently(spark, tmp_path, spec):
    table = FileTable(spark, spec, str(tmp_path / "views"))
    refresh = Refresh.single(spark)

    def increment_view_count():
        table.rewrite(
            None,
            lambda df: df.withColumn("view_count", F.col("view_count") + 1),
            refresh,
        )

    table.replace(make_page_views(spark, page_view_row("10:00", "/a", 1)))
    increment_view_count()
    # Simulate a crash mid-swap, which leaves neither the old nor the new files in place.
    table.replace(make_page_views(spark))
    increment_view_count()
    increment_view_count()
    assert_rows(table.read(), [page_view_row("10:00", "/a", 2)])


def with_change_type(change_type: str, df):
    return df.withColumn("change_type", F.lit(change_type))


def test_journal_does_not_rewrite_base_files_until_compaction(spark, tmp_path):
    table = JournalTable(spark, FACT_PAGE_VIEWS, str(tmp_path), compact_every=3)
    table.replace(
        make_page_views(
            spark,
            page_view_row("10:00", "/a", 1),
            page_view_row("11:00", "/a", 1),
            page_view_row("12:00", "/a", 1),
        )
    )
    original_files = set(tmp_path.rglob("*.parquet"))
    table.upsert(
        make_page_views(spark, page_view_row("10:00", "/a", 2)), Refresh.single(spark)
    )
    table.merge(
        with_change_type(
            "delete", make_page_views(spark, page_view_row("11:00", "/a", 1))
        ),
        Refresh.single(spark),
    )
    assert set((tmp_path / "rows").rglob("*.parquet")) == original_files
    assert_rows(
        table.read(), [page_view_row("10:00", "/a", 2), page_view_row("12:00", "/a", 1)]
    )
    assert_rows(
        table.read(["2025-03-03-11", "2025-03-03-12"]),
        [page_view_row("12:00", "/a", 1)],
    )

    table.upsert(
        make_page_views(spark, page_view_row("10:00", "/a", 3)), Refresh.single(spark)
    )
    assert not list((tmp_path / "journal").rglob("*.parquet"))
    assert {file.parent.name for file in original_files if file.exists()} == {
        "hour=2025-03-03-12"
    }
    base_df = spark.read.parquet(str(tmp_path / "rows")).drop("hour")
    assert_rows(
        base_df, [page_view_row("10:00", "/a", 3), page_view_row("12:00", "/a", 1)]
    )


def test_retried_refresh_completes_interrupted_compaction(spark, tmp_path):
    table = JournalTable(spark, FACT_PAGE_VIEWS, str(tmp_path), compact_every=2)
    refresh = Refresh.single(spark)
    table.replace(make_page_views(spark, page_view_row("10:00", "/a", 1)))
    table.upsert(
        make_page_views(spark, page_view_row("10:00", "/b", 1)), Refresh.single(spark)
    )
    table.upsert(make_page_views(spark, page_view_row("10:00", "/c", 1)), refresh)
    # Simulate a crash mid-swap, which leaves neither the old nor the new files in place.
    FileTable(spark, FACT_PAGE_VIEWS, str(tmp_path / "rows")).replace(
        make_page_views(spark)
    )
    table.upsert(make_page_views(spark, page_view_row("10:00", "/c", 1)), refresh)
    assert_rows(
        table.read(), [page_view_row("10:00", url, 1) for url in ("/a", "/b", "/c")]
    )
