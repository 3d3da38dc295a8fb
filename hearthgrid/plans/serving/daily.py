"""The daily pipeline for each feed, from raw records to published reports."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hearthgrid import city
from hearthgrid.feeds import FEEDS, RENTAL, SALE, Feed
from hearthgrid.operators.enrichment import GROCERY_COLUMNS, Enricher, EnrichmentSources
from hearthgrid.operators.routes import Route
from hearthgrid.operators.search import Search
from hearthgrid.plans.archive.backfill import backfill_snapshots
from hearthgrid.plans.feeds.current import load_current
from hearthgrid.plans.feeds.snapshots import SNAPSHOTS, write_snapshots
from hearthgrid.plans.serving.reports import publish_reports, read_reports
from hearthgrid.plans.serving.wide import refresh_wide
from hearthgrid.plans.surroundings.inputs import read_surroundings
from hearthgrid.scratch import new_scratch_path, scratch_scope, run_concurrently
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.warehouse import Warehouse


def run_day(
    spark: SparkSession,
    feed: Feed,
    input_dir: str,
    output_dir: str,
    day: date | None = None,
    *,
    searches: Sequence[Search] | None = None,
    routes: Sequence[Route] | None = None,
    surroundings: EnrichmentSources | None = None,
    force: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Clean the pending days, load and enrich one of them, and publish its reports.

    The current and wide tables are updated in one transaction. The job is safe to rerun after a failure at any point:
    completed days are not reprocessed, and first-seen dates are preserved.

    Args:
        spark: The Spark session.
        feed: The feed to process.
        input_dir: The directory containing the input tables.
        output_dir: Tables are written to `<output_dir>/<feed>` and reports to `<output_dir>/reports`.
        day: The day to load. Defaults to the latest. Later records are ignored.
        searches: The searches to publish. Defaults to the city's searches for this feed.
        routes: The routes to add as wide table columns. Defaults to the city's routes for this feed.
        surroundings: Commute bands, flood map and stores. Read from the input tables by default.
        force: Reprocess completed days to pick up late-arriving pages.
        strict: Fail on a malformed record instead of quarantining it.

    Returns:
        The wide table rows listed in the published reports, with search_name, report and position.
    """
    searches = searches or city.SEARCHES[feed.name]
    routes = routes or city.WIDE_ROUTES[feed.name]
    warehouse = Warehouse(spark, f"{output_dir}/{feed.name}")
    reports_dir = f"{output_dir}/reports"
    raw = read_table(spark, input_dir, feed.table)
    if day is not None:
        raw = raw.filter(col("scrape_day") <= day)

    with scratch_scope(spark):
        enricher, _ = run_concurrently(
            spark,
            lambda: Enricher(
                surroundings or read_surroundings(spark, input_dir), routes
            ),
            lambda: write_snapshots(warehouse, feed, raw, force=force, strict=strict),
        )
        return _load_and_publish(
            warehouse, feed, day, enricher, searches, reports_dir
        ).drop("listing_id")


def refresh_serving_tables(
    warehouse: Warehouse, feed: Feed, day: date | None, enricher: Enricher
) -> DataFrame:
    """Rebuild the current and wide tables from a day's snapshot, expire old versions and return the wide table."""
    with warehouse.transaction():
        load_current(warehouse, feed, day)
        wide = refresh_wide(warehouse, enricher)
    warehouse.expire()
    return wide


def _load_and_publish(
    warehouse: Warehouse,
    feed: Feed,
    day: date | None,
    enricher: Enricher,
    searches: Sequence[Search],
    reports_dir: str,
) -> DataFrame:
    wide = refresh_serving_tables(warehouse, feed, day, enricher)
    publish_reports(wide, feed, searches, reports_dir)
    listings = wide.withColumn("listing_id", col(feed.key).cast("string"))
    return read_reports(warehouse.spark, searches, reports_dir).join(
        listings, "listing_id"
    )


def run_archive_day(
    spark: SparkSession,
    archive: DataFrame | str,
    surroundings: EnrichmentSources,
    output_dir: str,
    day: date | None = None,
    force: bool = False,
) -> DataFrame:
    """Run both feeds' daily jobs from zipped pages, and return the published report rows.

    `archive` is a directory of pages or the feed_archives table. Each feed loads its latest day on or before `day`; a
    feed with no such day gets empty reports. Otherwise behaves like `run_day` with the city's searches and routes.
    """
    warehouses = {
        feed: Warehouse(spark, f"{output_dir}/{feed.name}") for feed in FEEDS.values()
    }
    routes = [route for feed in warehouses for route in city.WIDE_ROUTES[feed.name]]

    def publish_feed(feed: Feed) -> DataFrame:
        warehouse = warehouses[feed]
        feed_enricher = enricher.limited_to(city.WIDE_ROUTES[feed.name])
        loads = list(warehouse.days(SNAPSHOTS))
        target_day = max(
            (load for load in loads if load <= (day or load)),
            default=day if loads else None,
        )
        published = _load_and_publish(
            warehouse,
            feed,
            target_day,
            feed_enricher,
            city.SEARCHES[feed.name],
            f"{output_dir}/reports",
        )
        output_columns = [
            "link",
            "price",
            expr(feed.recency).alias("recency"),
            "scrape_dt",
            "flood_risk",
            *GROCERY_COLUMNS,
        ]
        return published.select(
            "search_name", "report", "listing_id", "position", *output_columns
        )

    with scratch_scope(spark):
        backfills = [
            partial(backfill_snapshots, warehouses[feed], feed, archive, force, day)
            for feed in warehouses
        ]
        enricher, *_ = run_concurrently(
            spark, lambda: Enricher(surroundings, routes), *backfills
        )
        return reduce(
            DataFrame.union,
            run_concurrently(
                spark, *[partial(publish_feed, feed) for feed in warehouses]
            ),
        )


def sale_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily sale job end to end, and return the rows of the three searches' `full` and `new` reports.

    The `new` report contains the matches with the most recent listing or price change within each search.
    """
    published = run_day(spark, SALE, data_dir, new_scratch_path(spark, "daily"))
    output_columns = [
        "link",
        "price",
        "mls_insert_dt",
        "price_change_dt",
        "flood_risk",
        *GROCERY_COLUMNS,
    ]
    return published.select(
        "search_name", "report", "mls_id", "position", *output_columns
    )


def rental_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily rental job end to end, and return the rows of the rental search's `full` and `new` reports.

    The `new` report contains the matches with the latest first-seen date, which is not necessarily today.
    """
    published = run_day(spark, RENTAL, data_dir, new_scratch_path(spark, "daily"))
    output_columns = [
        "link",
        "price",
        "first_seen_dt",
        "scrape_dt",
        "flood_risk",
        *GROCERY_COLUMNS,
    ]
    return published.select("report", "rental_id", "position", *output_columns)


def archive_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both feeds' daily jobs end to end from the zipped page archive, and return the rows of all eight reports.

    A day counts as a load only if at least one of its readable pages contains a record.
    """
    archive = read_table(spark, data_dir, "feed_archives")
    return run_archive_day(
        spark,
        archive,
        read_surroundings(spark, data_dir),
        new_scratch_path(spark, "daily"),
    )
