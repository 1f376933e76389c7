"""End-to-end warehouse pipeline: load the order fact table, then run the page-view stream."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.order_loads import load_day
from shoplake.schemas import FACT_ORDERS, FACT_PAGE_VIEWS
from shoplake.session import run_concurrently
from shoplake.sinks.base import Table
from shoplake.sinks.targets import Target
from shoplake.sources.messages import MessageStore
from shoplake.streaming.counts import SINGLE_PASS, CountingRules
from shoplake.streaming.feeds import Feed, Schedule, supervise
from shoplake.streaming.page_view_load import reset_page_view_load, start_page_view_load

_MEASURE_COLUMNS = {FACT_ORDERS.name: "quantity", FACT_PAGE_VIEWS.name: "view_count"}


@dataclass(frozen=True)
class Warehouse:
    """Manages both fact tables across all targets, along with the quarantine and checkpoint directories."""

    spark: SparkSession
    targets: Sequence[Target]
    quarantine: str
    schedule: Schedule

    def reset(self) -> None:
        """Empty both fact tables, restore their declared schemas and reset the stream to the start of its source."""
        reset_page_view_load(self.spark, self.targets, self.quarantine, self.schedule)
        run_concurrently(
            self.spark,
            *[target.table(self.spark, FACT_ORDERS).reset for target in self.targets]
        )

    def run(
        self,
        lake_dir: str,
        day: date,
        click_store: MessageStore,
        rules: CountingRules = SINGLE_PASS,
        incremental: bool = False,
        monitor: Callable[[Feed], None] | None = None,
        by_header: bool = False,
    ) -> None:
        """Load the orders landed on `day`. Only if that succeeds, run the stream for its scheduled duration."""
        load_day(
            self.spark,
            lake_dir,
            day,
            self.targets,
            self.quarantine,
            incremental,
            by_header,
        )
        for target in self.targets:
            target.keyed_table(self.spark, FACT_PAGE_VIEWS).create()
        feeds = start_page_view_load(
            self.spark, click_store, self.targets, self.quarantine, self.schedule, rules
        )
        supervise(*feeds, watch=monitor)

    def summary(self) -> DataFrame:
        """Return the stored row count and unit total (items ordered or pages viewed) per target and table."""
        totals = [
            _compute_totals(target, table)
            for target in self.targets
            for table in _get_fact_tables(self.spark, target)
        ]
        return reduce(DataFrame.union, totals)


def _get_fact_tables(spark: SparkSession, target: Target) -> tuple[Table, Table]:
    return target.table(spark, FACT_ORDERS), target.keyed_table(spark, FACT_PAGE_VIEWS)


def _compute_totals(target: Target, table: Table) -> DataFrame:
    return table.read().agg(
        F.lit(target.name).alias("target"),
        F.lit(table.spec.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(_MEASURE_COLUMNS[table.spec.name]), F.lit(0)).alias(
            "unit_total"
        ),
    )
