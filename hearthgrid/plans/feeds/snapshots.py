"""Write one cleaned, typed Parquet snapshot per feed and day, and quarantine unparseable records."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when, zeroifnull

from hearthgrid.feeds import RENTAL, SALE, Feed
from hearthgrid.functions.dates import to_date_array, to_midnight, scrape_day_filter
from hearthgrid.operators import cleaning
from hearthgrid.operators.partitioning import rebalance_scan
from hearthgrid.operators.runs import list_load_days
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.warehouse import Warehouse

SNAPSHOTS = "snapshots"
REJECTED = "rejected"
DAYS_PER_COMMIT = 14

log = logging.getLogger(__name__)


class RejectedRecordError(ValueError):
    """Raised when a record cannot be parsed in strict mode."""


def pending_days(
    warehouse: Warehouse, rows: DataFrame, force: bool = False
) -> list[date]:
    """Return the days in `rows` that have no committed snapshot, or all of them if `force` is set.

    Committed days are filtered out first so that their partitions are pruned.
    """
    return list_load_days(
        rows
        if force
        else rows.filter(~scrape_day_filter(list(warehouse.days(SNAPSHOTS))))
    )


def write_snapshots(
    warehouse: Warehouse,
    feed: Feed,
    raw: DataFrame,
    days: Sequence[date] | None = None,
    force: bool = False,
    strict: bool = False,
) -> list[date]:
    """Write snapshots for the pending days in `days` (default: all days with records) and return those days.

    Committed days are skipped unless `force` is set, even if they have late-arriving pages. A long backlog is
    committed in batches. With `strict`, any unparseable record fails the run before its day is committed.
    """
    if days is None:
        pending = pending_days(warehouse, raw, force)
    else:
        pending = sorted(
            set(days) if force else set(days) - set(warehouse.days(SNAPSHOTS))
        )

    for start in range(0, len(pending), DAYS_PER_COMMIT):
        _clean_days(
            warehouse, feed, raw, pending[start : start + DAYS_PER_COMMIT], strict
        )
    if SNAPSHOTS not in warehouse:
        # Create empty tables for a feed with no records so that downstream steps can read them.
        _clean_days(warehouse, feed, raw, [], strict)
    log.info("cleaned %d days of the %s feed", len(pending), feed.name)
    return pending


def _clean_days(
    warehouse: Warehouse, feed: Feed, raw: DataFrame, days: Sequence[date], strict: bool
) -> None:
    rows = cleaning.sorted_out(
        feed, rebalance_scan(raw.filter(scrape_day_filter(days)))
    )
    with warehouse.replacing_partitions(
        SNAPSHOTS, rows, days, aside="rejected"
    ) as rejected_df:
        warehouse.replace_partitions(
            REJECTED, cleaning.explode_rejected_records(rejected_df), days
        )
        if strict and (rejected_row := warehouse.read(REJECTED, days).first()):
            raise RejectedRecordError(
                f"a {feed.name} record of {rejected_row.scrape_day} has {rejected_row.reasons}"
            )


def read_snapshots(warehouse: Warehouse, feed: Feed, days: Sequence[date]) -> DataFrame:
    """Read the distinct snapshot rows for `days` in the feed's schema, dropping extra columns added by a backfill."""
    stored_df = warehouse.read(SNAPSHOTS, days)
    feed_df = stored_df.select(*feed.values, "scrape_day")
    return (
        feed_df.distinct()
        if feed.keeps_unknown_keys and feed_df.columns != stored_df.columns
        else feed_df
    )


def build_snapshot_warehouse(
    spark: SparkSession, data_dir: str, feed: Feed
) -> Warehouse:
    """Build a temporary warehouse with a snapshot for every day of a feed."""
    warehouse = Warehouse.temporary(spark)
    write_snapshots(warehouse, feed, read_table(spark, data_dir, feed.table))
    return warehouse


def sale_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sale snapshots and read them back as flattened, typed, deduplicated rows.

    Vacant land is excluded. Null ids and conflicting rows for the same id are left to the serving constraints.
    """
    return (
        build_snapshot_warehouse(spark, data_dir, SALE)
        .read(SNAPSHOTS)
        .drop("scrape_day")
    )


def rental_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily rental snapshots and read them back as typed, deduplicated rows.

    Offices, parking spots, storage, shared rooms and buildings without a vacancy are excluded.
    """
    return (
        build_snapshot_warehouse(spark, data_dir, RENTAL)
        .read(SNAPSHOTS)
        .drop("scrape_day")
    )


def snapshot_catch_up(
    spark: SparkSession, data_dir: str, outage: timedelta = timedelta(days=5)
) -> DataFrame:
    """Simulate a sale cleaning outage and report daily row counts before it, after catch-up and after a full rebuild.

    The first run sees only records that landed before the outage. The second processes only the pending days, and the
    third forces a rebuild. The difference between the last two comes from late-arriving pages for committed days.
    """
    raw = read_table(spark, data_dir, SALE.table)
    warehouse = Warehouse.temporary(spark)
    days = list_load_days(raw)
    outage_start = to_midnight(lit(days[-1] - outage if days else None))

    def count_snapshot_rows(alias: str) -> DataFrame:
        return (
            warehouse.read(SNAPSHOTS).groupBy("scrape_day").agg(count("*").alias(alias))
        )

    initial_days = write_snapshots(
        warehouse, SALE, raw.filter(col("landed_at") < outage_start)
    )
    initial_counts = count_snapshot_rows("first")
    catch_up_days = write_snapshots(warehouse, SALE, raw, days)
    catch_up_counts = count_snapshot_rows("second")
    write_snapshots(warehouse, SALE, raw, days, force=True)

    report = spark.range(1).select(explode(to_date_array(days)).alias("scrape_day"))
    for counts in (initial_counts, catch_up_counts, count_snapshot_rows("forced")):
        report = report.join(counts, "scrape_day", "left")
    return report.select(
        "scrape_day",
        scrape_day_filter(catch_up_days).alias("was_pending"),
        when(scrape_day_filter(initial_days), zeroifnull("first")).alias("rows_first"),
        zeroifnull("second").alias("rows_second"),
        zeroifnull("forced").alias("rows_forced"),
    )
