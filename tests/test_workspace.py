"""Test the lifecycle of intermediate results materialized on shared storage."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.session import CONCURRENT_WRITER_SETTINGS, overridden, clone_session
from shoplake.workspace import materialize, make_rolling_materializer, temporary_store
from tests.support import assert_rows


def test_rolling_materializer_retains_only_latest_table(spark):
    materializer = make_rolling_materializer(spark)
    state_df = spark.range(3)
    files = []
    for _ in range(3):
        state_df = materializer(state_df.selectExpr("id + 1 AS id"), "state")
        files.append(state_df.inputFiles()[0])
    assert [storage.exists(spark, file) for file in files] == [False, False, True]
    assert_rows(state_df, [(3,), (4,), (5,)])


def test_failed_materialization_preserves_previous_state(spark):
    materializer = make_rolling_materializer(spark)
    state_df = materializer(spark.range(2), "state")
    with pytest.raises(PySparkException, match="step failed"):
        materializer(
            state_df.select(F.raise_error("step failed").cast("bigint").alias("id")),
            "state",
        )
    assert_rows(
        materializer(state_df.selectExpr("id + 1 AS id"), "state"), [(1,), (2,)]
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_store(spark) as materializer:
        file = materializer(spark.range(2), "numbers").inputFiles()[0]
        assert storage.exists(spark, file)
    assert not storage.exists(spark, file)


def test_partitioned_write_avoids_sort_and_preserves_shared_session_config(spark):
    cloned_session = clone_session(spark)
    original_conf = spark.conf.getAll
    assert cloned_session.conf.getAll == original_conf
    numbers_df = cloned_session.range(1000, numPartitions=1).withColumn(
        "odd", F.col("id") % 2 == 1
    )
    with overridden(cloned_session, CONCURRENT_WRITER_SETTINGS):
        materialized_df = materialize(numbers_df, "numbers", split_by="odd")
        assert spark.conf.getAll == original_conf

    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    [stage_id] = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    metrics = jvm_context.statusStore().lastStageAttempt(stage_id)
    assert (metrics.outputRecords(), metrics.peakExecutionMemory()) == (1000, 0)
    assert_rows(
        materialized_df.filter("odd"), [(number, True) for number in range(1, 1000, 2)]
    )
