"""Repartitioning for CPU-heavy work. Spark sizes tasks by bytes, a poor proxy for geometry or compression cost."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

# A partition with fewer rows than this finishes too quickly to justify a shuffle.
MIN_ROWS_TO_REPARTITION = 10_000


def task_count(spark: SparkSession, tasks_needed: float = math.inf) -> int:
    """Return the session's shuffle partition count, capped at the larger of `tasks_needed` and the core count.

    If the setting is not configured, it defaults to one partition per core in local mode, and to at least Spark's
    default on a cluster.
    """
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    min_partitions = (
        1
        if spark.sparkContext.master.startswith("local")
        else int(spark.conf.get(conf_key))
    )
    return math.ceil(
        min(
            int(spark.conf.get(conf_key, None) or max(cores, min_partitions)),
            max(tasks_needed, cores),
        )
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` with an explicit `task_count`, so adaptive query execution does not coalesce the result."""
    return df.repartition(task_count(df.sparkSession), *keys)


def on_all_cores(scan: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. A scan with enough partitions is never shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.isStreaming or 2 * scan.rdd.getNumPartitions() >= cores:
        return scan
    return scan.repartition(cores)


def rebalance_scan(scan: DataFrame) -> DataFrame:
    """Repartition a filtered scan that has too few partitions or is skewed. Runs a count job to detect skew."""
    if (repartitioned := on_all_cores(scan)) is not scan:
        return repartitioned
    cores = scan.sparkSession.sparkContext.defaultParallelism
    row_counts = [
        count
        for _, count in scan.select(spark_partition_id().alias("split"))
        .groupBy("split")
        .count()
        .collect()
    ]
    is_skewed = max(row_counts, default=0) > max(
        2 * sum(row_counts) / cores, MIN_ROWS_TO_REPARTITION
    )
    return scan.repartition(cores) if is_skewed else scan
