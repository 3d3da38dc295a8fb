"""Replay successive daily runs in one directory to check that storage usage stays bounded."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from hearthgrid.city import WIDE_ROUTES
from hearthgrid.feeds import FEEDS, Feed
from hearthgrid.operators.enrichment import OUTSIDE_FLOOD_MAP, Enricher
from hearthgrid.plans.feeds.current import CURRENT
from hearthgrid.plans.feeds.listings import Listings
from hearthgrid.plans.feeds.snapshots import write_snapshots
from hearthgrid.plans.serving.daily import refresh_serving_tables
from hearthgrid.plans.serving.wide import WIDE_TABLE
from hearthgrid.plans.surroundings.inputs import read_surroundings
from hearthgrid.scratch import new_scratch_path, scratch_scope, run_concurrently
from hearthgrid.sources.warehouse import Warehouse

_REPORT_SCHEMA = """
    feed string, scrape_day date, listings bigint, flood_listings bigint, carried bigint,
    stored_current_rows bigint, stored_wide_rows bigint
"""


def rows_on_disk(warehouse: Warehouse, table: str) -> int:
    """Count the rows in all files under a table's directory, including files the table no longer references."""
    reader = warehouse.spark.read.schema("unread int").option(
        "recursiveFileLookup", True
    )
    return reader.parquet(f"{warehouse.root}/{table}").count()


def _measure(warehouse: Warehouse, feed: Feed, day: date) -> tuple:
    flood_count = count_if(col("flood_risk") != OUTSIDE_FLOOD_MAP)
    carryover_count = (
        count_if(col("first_seen_dt") < col("scrape_dt"))
        if feed.dates_first_sighting
        else lit(None)
    )
    served_counts, *stored_counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.read(WIDE_TABLE)
        .agg(count("*"), flood_count, carryover_count)
        .first(),
        *[partial(rows_on_disk, warehouse, table) for table in (CURRENT, WIDE_TABLE)],
    )
    return feed.name, day, *served_counts, *stored_counts


def daily_storage_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each feed's loads in order, and report the served and on-disk row counts after each load.

    Each load reopens the warehouse and identifies expired versions from on-disk state alone. This application wrote all
    of them, so it also deletes them; see `Warehouse.expire` for versions left by other applications.
    """
    output_dir = new_scratch_path(spark, "daily")
    enricher = Enricher(
        read_surroundings(spark, data_dir),
        [route for name in FEEDS for route in WIDE_ROUTES[name]],
    )

    def replay_loads(feed: Feed) -> list[tuple]:
        listings = Listings(spark, data_dir, feed)
        root = f"{output_dir}/{feed.name}"
        report = []
        for day in listings.loads:
            with scratch_scope(spark):
                warehouse = Warehouse(spark, root)
                write_snapshots(warehouse, feed, listings.raw, [day])
                refresh_serving_tables(
                    warehouse, feed, day, enricher.limited_to(WIDE_ROUTES[feed.name])
                )
            report.append(_measure(Warehouse(spark, root), feed, day))
        return report

    reports = run_concurrently(
        spark, *[partial(replay_loads, feed) for feed in FEEDS.values()]
    )
    return spark.createDataFrame(
        [row for report in reports for row in report], _REPORT_SCHEMA
    )
