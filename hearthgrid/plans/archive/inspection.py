"""Profile the raw contents of an archive before cleaning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lag,
    lit,
    substring_index,
    try_divide,
    when,
)

from hearthgrid.functions.dates import is_late_arriving
from hearthgrid.sources.archives import (
    count_keys,
    count_records,
    filter_page_files,
    with_page_columns,
)
from hearthgrid.sources.tables import read_table


def scan_pages(files: DataFrame) -> DataFrame:
    """Return each file's status and record count. Non-page files are marked 'ignored' and are not opened."""
    ignored = (
        with_page_columns(files)
        .filter(isnull("scrape_day"))
        .withColumn("status", lit("ignored"))
    )
    scanned = count_records(filter_page_files(files)).unionByName(
        ignored.drop("content"), allowMissingColumns=True
    )
    return scanned.select("file_path", "feed", "scrape_day", "status", "records")


def list_days(files: DataFrame) -> DataFrame:
    """Summarize the archive by feed and day, using only file metadata."""
    daily_stats = (
        filter_page_files(files)
        .groupBy("feed", "scrape_day")
        .agg(
            count("*").alias("files"),
            count_distinct(substring_index("file_path", "/", 1)).alias("areas"),
            count_if(is_late_arriving()).alias("late_files"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    previous_day = lag("scrape_day").over(
        Window.partitionBy("feed").orderBy("scrape_day")
    )
    return daily_stats.withColumn(
        "days_since_previous", datediff("scrape_day", previous_day)
    )


def profile_key_usage(files: DataFrame) -> DataFrame:
    """Return one row per feed and dotted key path, with the fraction of the feed's records that contain it."""
    key_stats = (
        count_keys(filter_page_files(files.select("file_path", "content")))
        .groupBy("feed", "key_path")
        .agg(
            F.sum("records").alias("records"),
            F.sum("null_values").alias("null_values"),
            F.min("scrape_day").alias("first_day"),
            F.max("scrape_day").alias("last_day"),
        )
    )
    total_records = F.max(when(isnull("key_path"), col("records"))).over(
        Window.partitionBy("feed")
    )
    return key_stats.withColumn("share", try_divide("records", total_records)).dropna(
        subset="key_path"
    )


def archive_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archived file with its record count, or the reason it yields no records.

    The status is ok, ignored (not a page path), bad_zip, no_member or bad_json.
    """
    return scan_pages(read_table(spark, data_dir, "feed_archives"))


def archive_day_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's archived days, with late file counts and days since the previous one. No files are opened."""
    return list_days(read_table(spark, data_dir, "feed_archives"))


def archive_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and date range of each feed's JSON keys to detect schema drift.

    Nested keys use dot notation, as in Property.Address.Latitude. Arrays are not traversed.
    """
    return profile_key_usage(read_table(spark, data_dir, "feed_archives"))
