"""Load the current listings table by overwriting it from one daily snapshot at a time."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from hearthgrid.feeds import RENTAL, SALE, Feed
from hearthgrid.functions.dates import scrape_day_filter
from hearthgrid.operators import constraints
from hearthgrid.operators.runs import with_first_seen
from hearthgrid.plans.feeds.listings import Listings
from hearthgrid.plans.feeds.snapshots import (
    SNAPSHOTS,
    read_snapshots,
    build_snapshot_warehouse,
    write_snapshots,
)
from hearthgrid.plans.feeds.validation import quarantine_refused
from hearthgrid.scratch import run_concurrently
from hearthgrid.sources.warehouse import Warehouse

CURRENT = "current"
FIRST_SEEN = "first_seen"

log = logging.getLogger(__name__)


def load_current(
    warehouse: Warehouse,
    feed: Feed,
    day: date | None = None,
    also_validate: Sequence[date] = (),
) -> int:
    """Overwrite the current table with the valid rows for `day` (default: the latest) and return the row count.

    If the feed tracks first-seen dates, earlier loads that are unapplied, or whose snapshots have since changed, are
    applied first. Rows that violate constraints on any of those days, or on the days in `also_validate`, are
    quarantined. All writes are committed atomically.
    """
    snapshot_days = warehouse.days(SNAPSHOTS)
    if day is not None and day not in snapshot_days:
        raise LookupError(f"there is no {feed.name} snapshot for {day}")
    load_days = [
        load_day for load_day in snapshot_days if day is None or load_day <= day
    ]
    stale_days = (
        _find_stale_first_seen_loads(warehouse, load_days)
        if feed.dates_first_sighting
        else []
    )
    days_to_validate = sorted({*load_days[-1:], *stale_days, *also_validate})
    checked_df = constraints.with_violation_reasons(
        feed, read_snapshots(warehouse, feed, days_to_validate)
    )

    with warehouse.transaction():
        row_count, _ = run_concurrently(
            warehouse.spark,
            lambda: _replace_current(
                warehouse,
                feed,
                constraints.select_valid_rows(feed, checked_df),
                load_days,
                stale_days,
            ),
            lambda: quarantine_refused(warehouse, checked_df, days_to_validate),
        )
    log.info("loaded %d current %s listings", row_count, feed.name)
    return row_count


def _find_stale_first_seen_loads(
    warehouse: Warehouse, load_days: list[date]
) -> list[date]:
    """Return all load days from the first whose first-seen partition is missing or older than an upstream snapshot."""
    snapshot_versions = warehouse.days(SNAPSHOTS)
    first_seen_versions = warehouse.days(FIRST_SEEN)
    max_snapshot_version = 0
    for i, load_day in enumerate(load_days):
        max_snapshot_version = max(max_snapshot_version, snapshot_versions[load_day])
        if first_seen_versions.get(load_day, 0) < max_snapshot_version:
            return load_days[i:]
    return []


def _replace_current(
    warehouse: Warehouse,
    feed: Feed,
    valid_df: DataFrame,
    load_days: list[date],
    stale_days: list[date],
) -> int:
    current_df = valid_df.filter(scrape_day_filter(load_days[-1:]))
    if feed.dates_first_sighting:
        # First-seen dates are stored per load, so a late-arriving page only requires recomputing from its day onward.
        fresh_days = load_days[: len(load_days) - len(stale_days)]
        previous_df = (
            warehouse.read(FIRST_SEEN, fresh_days[-1:])
            if fresh_days and stale_days
            else None
        )
        daily_keys = valid_df.filter(scrape_day_filter(stale_days)).select(
            feed.key, "scrape_day"
        )
        warehouse.replace_partitions(
            FIRST_SEEN,
            with_first_seen(daily_keys, feed.key, stale_days, previous_df),
            stale_days,
        )
        current_df = current_df.join(
            warehouse.read(FIRST_SEEN, load_days[-1:]), [feed.key, "scrape_day"]
        )

    observation = Observation()
    observed_df = constraints.to_serving_schema(feed, current_df).observe(
        observation, count("*").alias("rows")
    )
    warehouse.replace(CURRENT, observed_df)
    return observation.get["rows"]


def _replay_last_two_loads(warehouse: Warehouse, feed: Feed) -> DataFrame:
    load_days = list(warehouse.days(SNAPSHOTS))
    if len(load_days) > 1:
        load_current(warehouse, feed, load_days[-2])
    load_current(warehouse, feed)
    return warehouse.read(CURRENT)


def sale_current_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current sale table after the latest load has overwritten the previous one.

    Storeys are served as integers, and invalid coordinates as nulls.
    """
    sales = Listings(spark, data_dir, SALE)
    warehouse = Warehouse.temporary(spark)
    write_snapshots(warehouse, SALE, sales.raw, sales.loads[-2:])
    return _replay_last_two_loads(warehouse, SALE)


def rental_current_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rentals, each with the date since which it has been continuously listed.

    A rental that is missing from a load, or fails validation in it, gets a new first-seen date when it reappears.
    """
    return _replay_last_two_loads(
        build_snapshot_warehouse(spark, data_dir, RENTAL), RENTAL
    )
