"""Streaming ingestion that incrementally updates a feed's snapshot, quarantine and current tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from hearthgrid.feeds import RENTAL, SALE, Feed
from hearthgrid.operators import cleaning, constraints
from hearthgrid.operators.partitioning import on_all_cores
from hearthgrid.operators.runs import list_load_days
from hearthgrid.plans.feeds.current import CURRENT, load_current
from hearthgrid.plans.feeds.snapshots import REJECTED, SNAPSHOTS
from hearthgrid.plans.feeds.validation import validate_snapshots
from hearthgrid.scratch import run_concurrently
from hearthgrid.sources.tables import stream_table
from hearthgrid.sources.warehouse import Warehouse
from hearthgrid.streaming.runner import start_transactional_stream


def start_ingest_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    feed: Feed,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that refreshes the snapshot of each day in a batch, and the current table if affected.

    Cleaning is row-level, so a day's new snapshot is the deduplicated union of its existing snapshot and the batch.
    Earlier raw records are never reprocessed.
    """

    def process_batch(batch_df: DataFrame) -> None:
        days = list_load_days(batch_df)
        cleaned_df = cleaning.clean(feed, on_all_cores(batch_df))
        snapshots_df = cleaned_df.unionByName(
            warehouse.read_or_empty(SNAPSHOTS, cleaned_df.schema, days)
        ).distinct()
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_partitions(SNAPSHOTS, snapshots_df, days),
            lambda: warehouse.append_partitions(
                REJECTED, cleaning.rejected(feed, batch_df), days
            ),
        )
        is_all_late = days and days[-1] < max(warehouse.days(SNAPSHOTS))
        if is_all_late and not feed.dates_first_sighting:
            validate_snapshots(warehouse, feed, days)
        else:
            load_current(warehouse, feed, also_validate=days)

    return start_transactional_stream(
        stream, warehouse, process_batch, trigger_interval
    )


def _ingest_to_warehouse(spark: SparkSession, data_dir: str, feed: Feed) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    start_ingest_stream(stream_table(spark, data_dir, feed.table), warehouse, feed)
    return warehouse


def stream_sale_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sale feed as a stream and return each day's accepted listings with an `is_current` flag.

    A late-arriving page adds listings to its own scrape day and can cause a conflict for a previously accepted id.
    """
    warehouse = _ingest_to_warehouse(spark, data_dir, SALE)
    current_df = warehouse.read(CURRENT).select(
        "mls_id", "scrape_dt", lit(True).alias("is_current")
    )
    return (
        constraints.accepted(SALE, warehouse.read(SNAPSHOTS))
        .join(current_df, ["mls_id", "scrape_dt"], "left")
        .select(
            "mls_id",
            "scrape_day",
            "price",
            "bedrooms",
            "sq_feet_in",
            "mls_insert_dt",
            "is_current",
        )
        .fillna(False)
    )


def stream_rental_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rental feed as a stream and return the current rentals with their first-seen dates.

    A late-arriving page can fill a gap and move a first-seen date earlier. A late-arriving day counts as a new load
    and resets the first-seen date of rentals missing from it.
    """
    current_df = _ingest_to_warehouse(spark, data_dir, RENTAL).read(CURRENT)
    return current_df.select(
        "rental_id", "price", "rented", "scrape_dt", "first_seen_dt"
    )
