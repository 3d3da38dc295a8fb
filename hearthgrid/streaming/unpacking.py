"""Streaming extraction of zipped pages into a raw records table, processing each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get_json_object, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from hearthgrid.feeds import FEEDS
from hearthgrid.scratch import new_scratch_path
from hearthgrid.sources.archives import filter_page_files, unpack_records
from hearthgrid.sources.tables import stream_table
from hearthgrid.streaming.runner import start

_UNPACKED_SCHEMA = """
    file_path string, landed_at timestamp_ntz, record_no int, raw_json string,
    status string, feed string, scrape_day date
"""


def unpack_archive(
    file_stream: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the records from a file stream to `<root>/pages`, partitioned by status, feed and day.

    Unreadable files are quarantined in the partitions for their error status. The output is append-only, so
    Spark's built-in file sink provides exactly-once semantics.
    """
    unpacked_df = unpack_records(filter_page_files(file_stream)).filter(
        (col("status") != "ok") | isnotnull("raw_json")
    )
    writer = unpacked_df.writeStream.format("parquet").partitionBy(
        "status", "feed", "scrape_day"
    )
    return start(writer.option("path", f"{root}/pages"), root, trigger_interval)


def _read_unpacked_pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_UNPACKED_SCHEMA).parquet(f"{root}/pages")


def read_unpacked_records(spark: SparkSession, root: str) -> DataFrame:
    return (
        _read_unpacked_pages(spark, root).filter(col("status") == "ok").drop("status")
    )


def list_unreadable_files(spark: SparkSession, root: str) -> DataFrame:
    return (
        _read_unpacked_pages(spark, root)
        .filter(col("status") != "ok")
        .drop("record_no", "raw_json")
    )


def stream_archive_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the page archive as a stream and return every stored record's file, position and id."""
    root = new_scratch_path(spark, "unpacked")
    unpack_archive(stream_table(spark, data_dir, "feed_archives"), root)
    id_columns = [
        when(col("feed") == feed.name, get_json_object("raw_json", f"$.{feed.raw_id}"))
        for feed in FEEDS.values()
    ]
    return read_unpacked_records(spark, root).select(
        "file_path",
        "record_no",
        "feed",
        "scrape_day",
        "landed_at",
        coalesce(*id_columns).alias("raw_id"),
    )
