"""Detect crawls that missed pages or stopped early. Loading one drops active listings and resets first-seen dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    from_json,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from hearthgrid.functions.logic import is_true
from hearthgrid.functions.text import parse_number
from hearthgrid.operators.ranking import with_preceding_max
from hearthgrid.scratch import materialize
from hearthgrid.sources.archives import filter_page_files, unpack_records
from hearthgrid.sources.tables import read_table

CRAWL = ["area", "feed", "scrape_day"]


def _summarize_pages(files: DataFrame) -> DataFrame:
    """Return each page's status and record count, plus its page number (rental) or price range (sale)."""
    is_sale = col("feed") == "sale"
    file_path = col("file_path")
    price_struct = from_json(
        when(is_sale, col("raw_json")), "Property struct<PriceUnformattedValue: string>"
    )
    price = parse_number(col("asked")).or_null
    records = (
        unpack_records(filter_page_files(files.select(file_path, "content")))
        .withColumn("asked", price_struct["Property"]["PriceUnformattedValue"])
        .withColumn("price", when(price >= 0, price))
    )
    pages = records.groupBy(file_path, "feed", "scrape_day", "status").agg(
        count("raw_json").alias("records"),
        F.min("price").alias("least"),
        F.max("price").alias("most"),
    )
    page_no = regexp_extract(file_path, r"_page_([0-9]{1,9})[.]zip\z", 1).try_cast(
        "bigint"
    )
    is_numbered = ~is_sale & (col("status") == "ok")
    return pages.withColumns(
        {
            "area": substring_index(file_path, "/", 1),
            "page_no": when(is_numbered, page_no),
        }
    )


def _count_price_gaps(pages: DataFrame) -> DataFrame:
    """Count the gaps in each sale crawl, where a page's minimum price exceeds the maximum of all cheaper pages."""
    price_ranges = (
        pages.dropna(subset="least")
        .groupBy(*CRAWL, "least")
        .agg(F.max("most").alias("most"))
    )
    with_max = with_preceding_max(price_ranges, CRAWL, "least", col("most"))
    return with_max.groupBy(*CRAWL).agg(
        count_if(col("least") > col("greatest")).alias("price_gaps")
    )


def audit_crawls(files: DataFrame) -> DataFrame:
    """Return completeness metrics for each archived crawl, with one row per area, feed and day."""
    pages = materialize(_summarize_pages(files))
    last_page = F.max("page_no")
    last_empty_page = F.max(when(col("records") == 0, col("page_no")))
    crawls = pages.groupBy(*CRAWL).agg(
        count("*").alias("pages"),
        count_if(col("status") != "ok").alias("unreadable"),
        (last_page + 1 - count_distinct("page_no")).alias("gaps"),
        when(col("feed") == "rental", is_true(last_empty_page == last_page)).alias(
            "is_closed"
        ),
    )
    return (
        crawls.join(_count_price_gaps(pages), CRAWL, "left")
        .withColumn("gaps", coalesce("gaps", "price_gaps", lit(0)))
        .withColumn(
            "is_suspect", expr("unreadable > 0 OR gaps > 0 OR is_closed IS FALSE")
        )
        .drop("price_gaps")
    )


def crawl_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived crawl's unreadable pages and gaps, and whether it should be excluded from loading.

    Rental pages are numbered from 0 and end with an empty page, so a gap is a missing page number. Sale pages overlap
    in price, so a gap is a price range that no page covers.
    """
    return audit_crawls(read_table(spark, data_dir, "feed_archives"))
