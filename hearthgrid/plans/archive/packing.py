"""Archive raw pages as zipped JSON so that any day can be reprocessed when the cleaning rules change."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import StructType

from hearthgrid.feeds import RENTAL, SALE, Feed
from hearthgrid.functions.sale_fields import format_page_price
from hearthgrid.operators.joins import Lookup
from hearthgrid.plans.crawl.paging import CRAWL, PAGE, page_top_prices
from hearthgrid.scratch import new_scratch_path
from hearthgrid.sources.archives import parse_pages, read_files
from hearthgrid.sources.named_files import FileLayout, write_named_files
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.zipped import Record

_ZIPPED_ARRAY = FileLayout("[", ",", "]", zipped=True)


def _page_path(feed: Feed, label: str, value: Column) -> Column:
    """Build a page's archive path: area_<id>/<feed>/<day>/<feed>_<day>_<label>_<value>.zip."""
    day = col("scrape_day").cast("string")
    feed_name = lit(feed.name)
    area_dir = concat(lit("area_"), col("area_id").cast("string"))
    stem = concat_ws("_", feed_name, day, lit(label), value.cast("string"))
    return concat(concat_ws("/", area_dir, feed_name, day, stem), lit(".zip"))


def _record_json(feed: Feed) -> Column:
    """Serialize a raw row to JSON with the feed's original key casing, excluding the page columns."""
    record_schema = StructType.fromDDL(feed.record)
    return to_json(
        struct(*[name.lower() for name in record_schema.names]).cast(record_schema)
    )


def archive_sale_pages(raw: DataFrame, root: str) -> DataFrame:
    """Write one zip per area, day and maximum page price, and return each file_path with its `pages` count.

    Pages with the same maximum price are written to the same file so that they do not overwrite each other.
    """
    file_path = _page_path(SALE, "maxprice", format_page_price(zeroifnull("top_price")))
    path_lookup = Lookup.of(
        page_top_prices(raw).select(*PAGE, file_path.alias("file_path"))
    )
    write_named_files(
        path_lookup.join(raw.select(*PAGE, _record_json(SALE).alias("text")), PAGE),
        root,
        _ZIPPED_ARRAY,
    )
    return path_lookup.rows.groupBy("file_path").agg(count("*").alias("pages"))


def archive_rental_pages(raw: DataFrame, root: str) -> None:
    """Write one zip per page, plus a trailing empty page per area and day to match the feed's pagination."""
    empty_pages = raw.groupBy(*CRAWL).agg(
        (F.max("page_no").cast("bigint") + 1).alias("page_no")
    )
    records = raw.select(*PAGE, _record_json(RENTAL).alias("text")).unionByName(
        empty_pages, allowMissingColumns=True
    )
    file_path = _page_path(RENTAL, "page", col("page_no"))
    write_named_files(records.withColumn("file_path", file_path), root, _ZIPPED_ARRAY)


def summarize_archive_files(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Read each file in an archive directory and count its records and distinct ids."""
    id_key = feed.raw_id

    def count_records_and_ids(records: Iterator[Record]) -> tuple[int, int]:
        id_counts = Counter(record.fields.get(id_key) for record in records)
        return id_counts.total(), len(id_counts.keys() - {None})

    schema = pa.struct({"records": pa.int64(), "distinct_ids": pa.int64()})
    return parse_pages(
        read_files(spark, root), "counts", schema, count_records_and_ids
    ).select("file_path", "counts.*")


def sale_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw sale feed as zips named by day and maximum price, then read them back and summarize each file.

    Records are archived unfiltered, including duplicates and vacant land. Rerunning overwrites the files.
    """
    root = new_scratch_path(spark, "archive")
    written_files = archive_sale_pages(read_table(spark, data_dir, SALE.table), root)
    return written_files.join(
        summarize_archive_files(spark, root, SALE), "file_path", "left"
    )


def rental_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw rental feed as zips named by page number, then read them back and summarize each file."""
    root = new_scratch_path(spark, "archive")
    archive_rental_pages(read_table(spark, data_dir, RENTAL.table), root)
    return summarize_archive_files(spark, root, RENTAL)
