"""Tests for context-scoped Spark settings when multiple threads share a session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hearthgrid.scratch import (
    shuffles_discarded,
    run_concurrently,
    small_batches,
    stage,
)

ROW_COUNT = 1000


def largest_batch(spark: SparkSession) -> int:
    """Return the row count of the largest Arrow batch sent to Python after shuffling 1 KiB rows."""

    def get_batch_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"size": [len(batch)]})

    df = spark.range(ROW_COUNT).selectExpr("rpad(id, 1024, 'x') AS text").repartition(1)
    return stage(
        df.mapInArrow(get_batch_sizes, "size bigint"), largest=F.max("size")
    ).metrics["largest"]


def test_batch_limit_propagates_to_concurrent_steps_but_not_unrelated_threads(spark):
    with small_batches(spark, "64k"), ThreadPoolExecutor(1) as other_thread:
        assert largest_batch(spark) <= 65
        assert run_concurrently(spark, partial(largest_batch, spark))[0] <= 65
        assert other_thread.submit(largest_batch, spark).result() == ROW_COUNT

    assert largest_batch(spark) == ROW_COUNT


def test_outer_batch_limit_is_restored_after_nested_context_raises(spark):
    with small_batches(spark, "64k"):
        with pytest.raises(ZeroDivisionError), small_batches(spark, "8k"):
            assert largest_batch(spark) <= 9
            raise ZeroDivisionError

        assert 9 < largest_batch(spark) <= 65


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(
    spark, set_for_test
):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    set_for_test(config_key, "false")

    with ExitStack() as first_context:
        first_context.enter_context(shuffles_discarded(spark))
        with shuffles_discarded(spark):
            first_context.close()
            assert spark.conf.get(config_key) == "true"

    assert spark.conf.get(config_key) == "false"
