"""Streaming load of `fact_page_views` into any number of independent targets."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoplake.schemas import FACT_PAGE_VIEWS
from shoplake.session import run_concurrently
from shoplake.sinks.files import FileTable
from shoplake.sinks.targets import Target
from shoplake.sources.messages import MessageStore
from shoplake.streaming import counts
from shoplake.streaming.feeds import Feed, Schedule


def get_page_view_quarantine(
    spark: SparkSession, quarantine_dir: str, target: Target
) -> FileTable:
    """Return the target's quarantine table, which holds the counts whose URL is null or too long."""
    return FileTable(
        spark,
        counts.PAGE_VIEW_QUARANTINE,
        f"{quarantine_dir}/{FACT_PAGE_VIEWS.name}/{target.name}",
    )


def start_page_view_load(
    spark: SparkSession,
    source: MessageStore,
    targets: Sequence[Target],
    quarantine_dir: str,
    schedule: Schedule,
    rules: counts.CountingRules = counts.SINGLE_PASS,
) -> list[Feed]:
    """Start one feed per target, named after the target. Each feed resumes from its own checkpoint."""
    feeds = []
    for target in targets:
        table = target.keyed_table(spark, FACT_PAGE_VIEWS)
        write_batch = counts.upsert_valid_into(
            table, get_page_view_quarantine(spark, quarantine_dir, target)
        )
        feeds.append(
            counts.start_page_views(
                target.name, source.stream(spark), write_batch, schedule, rules
            )
        )
    return feeds


def reset_page_view_load(
    spark: SparkSession,
    targets: Sequence[Target],
    quarantine_dir: str,
    schedule: Schedule,
) -> None:
    """Reset the checkpoints, then truncate the fact and quarantine tables.

    Checkpoints are reset first because reprocessing is safe, whereas skipping input would lose data.
    """
    for target in targets:
        schedule.reset(spark, target.name)
    tables = [target.keyed_table(spark, FACT_PAGE_VIEWS) for target in targets]
    tables += [
        get_page_view_quarantine(spark, quarantine_dir, target) for target in targets
    ]
    run_concurrently(spark, *[table.reset for table in tables])
