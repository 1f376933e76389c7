"""An audit trail of merges into `fact_page_views`, for sinks that do not enforce key uniqueness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.conform import fits
from shoplake.schemas import FACT_PAGE_VIEWS, TableSpec
from shoplake.sinks.base import KeyedTable, LogTable, Refresh
from shoplake.streaming.feeds import Writer

_COUNT_COLUMNS = ("inserted_rows", "replaced_rows", "table_rows", "view_total")
MERGE_AUDIT = TableSpec("merge_audit", dict.fromkeys(_COUNT_COLUMNS, "bigint")).as_log()


def audited_merge_into(table: KeyedTable, audit_log: LogTable) -> Writer:
    """Return a writer that upserts valid counts and logs one `MERGE_AUDIT` row per micro-batch.

    The audit row counts new and existing keys before the batch's first attempt, and the table's total rows and views
    after the merge. If a merge drops or duplicates rows, `table_rows` diverges from the running sum of
    `inserted_rows`. The totals need a full table scan, which suits scheduled runs better than a one-minute trigger.
    """
    join_keys = list(FACT_PAGE_VIEWS.key)

    def write_batch(batch_df: DataFrame, refresh: Refresh) -> None:
        valid_df = batch_df.filter(fits(FACT_PAGE_VIEWS))

        def count_inserts_and_updates() -> DataFrame:
            joined_df = valid_df.join(
                table.read().select(*join_keys, F.lit(True).alias("is_stored")),
                join_keys,
                "left",
            )
            return joined_df.agg(
                F.count_if(F.isnull("is_stored")), F.count("is_stored")
            ).toDF(*_COUNT_COLUMNS[:2])

        pre_merge_counts = refresh.once("before-merge", count_inserts_and_updates)
        table.upsert(valid_df, refresh)
        row_count, view_total = (
            table.read().agg(F.count("*"), F.sum("view_count")).first()
        )
        audit_log.append(
            pre_merge_counts.withColumns(
                {"table_rows": F.lit(row_count), "view_total": F.lit(view_total or 0)}
            ),
            refresh,
        )

    return write_batch
