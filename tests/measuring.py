"""Helpers for reading cumulative job metrics from a Spark session."""

from pyspark.sql import SparkSession


def bytes_shuffled(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by all tasks in a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
