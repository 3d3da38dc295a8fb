"""Crawler monitoring: sessionize each area's record arrivals and track late-arriving data."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from hearthgrid.feeds import FEEDS
from hearthgrid.functions.dates import is_late_arriving
from hearthgrid.operators.runs import list_load_days
from hearthgrid.scratch import materialize
from hearthgrid.sources.tables import PAGE_METADATA_SCHEMA, stream_table
from hearthgrid.sources.warehouse import Warehouse
from hearthgrid.streaming.runner import start_transactional_stream

SESSIONS_TABLE = "sessions"
SESSION_GAP = timedelta(minutes=10)

_CRAWLER_KEYS = ["feed", "area_id"]


def stream_arrivals(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Union the page metadata of both feeds into one stream, tagged with the feed name."""
    streams = [
        stream_table(
            spark, data_dir, feed.table, files_per_batch, PAGE_METADATA_SCHEMA
        ).withColumn("feed", lit(feed.name))
        for feed in FEEDS.values()
    ]
    return reduce(DataFrame.unionByName, streams)


def _merge_spans(grouped_spans: GroupedData) -> DataFrame:
    """Merge each group of time spans into one and derive its `last_day` partition column."""
    return grouped_spans.agg(
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.sum("records").alias("records"),
        F.sum("late_records").alias("late_records"),
        F.min("oldest_day").alias("oldest_day"),
        F.max("last_landed_at").cast("date").alias("last_day"),
    )


def _aggregate_time_buckets(records_df: DataFrame, session_gap: timedelta) -> DataFrame:
    """Pre-aggregate records into tumbling windows of length `session_gap`, which never span two sessions."""
    spans_df = records_df.select(
        *_CRAWLER_KEYS,
        col("landed_at").alias("first_landed_at"),
        col("landed_at").alias("last_landed_at"),
        lit(1).alias("records"),
        is_late_arriving().cast("int").alias("late_records"),
        col("scrape_day").alias("oldest_day"),
    )
    time_bucket = window("first_landed_at", f"{session_gap.total_seconds()} seconds")
    return _merge_spans(spans_df.groupBy(*_CRAWLER_KEYS, time_bucket)).drop("window")


def _sessionize(spans_df: DataFrame, session_gap: timedelta) -> DataFrame:
    crawler_window = Window.partitionBy(*_CRAWLER_KEYS).orderBy("first_landed_at")
    previous_end = F.max("last_landed_at").over(
        crawler_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "after_pause", col("first_landed_at") > previous_end + lit(session_gap)
    )
    numbered_df = flagged_df.withColumn(
        "session_no", count_if("after_pause").over(crawler_window)
    )
    return _merge_spans(numbered_df.groupBy(*_CRAWLER_KEYS, "session_no")).drop(
        "session_no"
    )


def track_sessions(
    stream: DataFrame,
    warehouse: Warehouse,
    session_gap: timedelta = SESSION_GAP,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain crawl sessions per feed and area. A late-arriving record can extend a session or merge two.

    Pre-aggregation limits skew: even the busiest area contributes only a few time buckets per hour to
    sessionization. Sessions that ended well before a batch's first record are neither read nor rewritten.
    """
    lookback = timedelta(days=(2 * session_gap).days + 1)

    def process_batch(batch_df: DataFrame) -> None:
        time_buckets_df = materialize(_aggregate_time_buckets(batch_df, session_gap))
        days = list_load_days(time_buckets_df, "last_day")
        affected_days = [
            day
            for day in warehouse.days(SESSIONS_TABLE)
            if days and days[0] - day <= lookback
        ]
        spans_df = time_buckets_df.unionByName(
            warehouse.read_or_empty(
                SESSIONS_TABLE, time_buckets_df.schema, affected_days
            )
        )
        warehouse.replace_partitions(
            SESSIONS_TABLE,
            _sessionize(spans_df, session_gap),
            {*days, *affected_days},
            by="last_day",
        )

    return start_transactional_stream(
        stream, warehouse, process_batch, trigger_interval
    )


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return each area's crawl sessions with total and late record counts."""
    warehouse = Warehouse.temporary(spark)
    track_sessions(stream_arrivals(spark, data_dir), warehouse)
    return warehouse.read(SESSIONS_TABLE).drop("last_day")
