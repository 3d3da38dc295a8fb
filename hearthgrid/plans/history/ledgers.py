"""Incremental history tables for the sale feed, updated without rereading earlier loads.

Each load has a revision string that changes when more of its pages land. Each table tracks the revisions it has
merged, so it handles both late-arriving loads and late-arriving pages, and merges are idempotent.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import groupby, pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    nullif,
)

from hearthgrid.feeds import SALE
from hearthgrid.functions.dates import to_date_array, next_load_date, scrape_day_filter
from hearthgrid.plans.feeds.listings import Listings
from hearthgrid.sources.warehouse import Warehouse

PRICE_HISTORY = "price_history"
MASTER = "master"
SIGHTINGS = "master_sightings"
LOADS_PER_COMMIT = 6


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge each listing's adjacent spans (valid_from, valid_to, price) with the same price into numbered versions."""
    listing_window = Window.partitionBy("mls_id").orderBy("valid_from")
    price = col("price")
    previous_price = lag("price").over(listing_window)
    extends_previous = col("valid_from").eqNullSafe(
        lag("valid_to").over(listing_window)
    ) & price.eqNullSafe(previous_price)
    return (
        spans.withColumns({"opens": ~extends_previous, "step": price - previous_price})
        .withColumn("version_no", count_if("opens").over(listing_window).cast("int"))
        .groupBy("mls_id", "version_no")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.min(price).alias("price"),
            min_by("step", "valid_from").alias("price_delta"),
        )
    )


def get_load_revisions(raw: DataFrame) -> dict[date, str]:
    """Map each load date to its revision, ordered by the time the load's last page landed."""
    load_stats = raw.groupBy("scrape_day").agg(F.max("landed_at"), count("*")).collect()
    sorted_stats = sorted(
        (completed_at, day, record_count)
        for day, completed_at, record_count in load_stats
    )
    return {
        day: f"{record_count} records by {completed_at}"
        for completed_at, day, record_count in sorted_stats
    }


def _get_merged_loads(warehouse: Warehouse, table: str) -> dict[date, str]:
    return {
        date.fromisoformat(day): revision
        for day, revision in warehouse.notes.get(table, {}).items()
    }


def _get_pending_loads(
    warehouse: Warehouse, table: str, load_revisions: Mapping[date, str]
) -> list[date]:
    merged_loads = _get_merged_loads(warehouse, table)
    return [
        day
        for day, revision in load_revisions.items()
        if merged_loads.get(day) != revision
    ]


def _mark_loads_merged(
    warehouse: Warehouse,
    table: str,
    load_revisions: Mapping[date, str],
    days: Sequence[date],
) -> None:
    warehouse.notes[table] = warehouse.notes.get(table, {}) | {
        str(day): load_revisions[day] for day in days
    }


def _subtract_loads_from_spans(
    spans: DataFrame, days: Sequence[date], all_loads: Sequence[date]
) -> DataFrame:
    """Trim or split spans to exclude the intervals covered by the loads on `days`."""
    run_starts = [next(run) for _, run in groupby(all_loads, set(days).__contains__)]
    retained_ranges = [
        (start, end or date.max)
        for start, end in pairwise([*run_starts, None])
        if start not in days
    ]
    range_array = arrays_zip(
        to_date_array([start for start, _ in retained_ranges]),
        to_date_array([end for _, end in retained_ranges]),
    )
    clipped_spans = spans.select(
        "*", inline(range_array).alias("start", "end")
    ).withColumns(
        {
            "valid_from": greatest("valid_from", "start"),
            "valid_to": least("valid_to", "end"),
        }
    )
    non_empty_spans = clipped_spans.filter(col("valid_from") < col("valid_to"))
    return non_empty_spans.withColumn(
        "valid_to", nullif("valid_to", to_date_array([date.max])[0])
    ).select(*spans.columns)


def merge_price_history(
    warehouse: Warehouse, accepted: DataFrame, load_revisions: Mapping[date, str]
) -> DataFrame:
    """Merge new and revised loads into the price history table. Loads may arrive out of order.

    Only rows from those loads are read. A late-arriving load splits the versions it conflicts with and merges
    those it connects.
    """
    pending_loads = _get_pending_loads(warehouse, PRICE_HISTORY, load_revisions)
    if not pending_loads and PRICE_HISTORY in warehouse:
        return warehouse.read(PRICE_HISTORY)

    all_loads = sorted({*_get_merged_loads(warehouse, PRICE_HISTORY), *pending_loads})
    spans = accepted.filter(scrape_day_filter(pending_loads)).select(
        "mls_id",
        col("scrape_day").alias("valid_from"),
        next_load_date(all_loads).alias("valid_to"),
        "price",
    )
    if PRICE_HISTORY in warehouse:
        spans = spans.unionByName(
            _subtract_loads_from_spans(
                warehouse.read(PRICE_HISTORY).select(*spans.columns),
                pending_loads,
                all_loads,
            )
        )
    with warehouse.transaction():
        _mark_loads_merged(warehouse, PRICE_HISTORY, load_revisions, pending_loads)
        return warehouse.replace(PRICE_HISTORY, _merge_adjacent_spans(spans))


def upsert_master(
    warehouse: Warehouse, accepted: DataFrame, load_revisions: Mapping[date, str]
) -> DataFrame:
    """Upsert new and revised loads into the master table, in the order of `load_revisions`.

    Each commit rewrites the table, so a backlog is merged in batches. An interruption loses only the current batch.
    """
    pending_loads = _get_pending_loads(warehouse, MASTER, load_revisions)
    while pending_loads or MASTER not in warehouse:
        with warehouse.transaction():
            _upsert(warehouse, accepted, pending_loads[:LOADS_PER_COMMIT])
            _mark_loads_merged(
                warehouse, MASTER, load_revisions, pending_loads[:LOADS_PER_COMMIT]
            )
        pending_loads = pending_loads[LOADS_PER_COMMIT:]
    return warehouse.read(MASTER)


def _to_master_rows(observations: DataFrame) -> DataFrame:
    return observations.select(
        "mls_id",
        "mls_number",
        lit(1).alias("days_seen"),
        *[col("scrape_day").alias(name) for name in ("first_day", "last_day")],
        *[
            col("price").alias(name)
            for name in ("first_price", "last_price", "lowest_price")
        ],
    )


def _upsert(warehouse: Warehouse, accepted: DataFrame, days: Sequence[date]) -> None:
    merged_loads = _get_merged_loads(warehouse, MASTER)
    revised_loads = [day for day in days if day in merged_loads]
    observations = accepted.filter(scrape_day_filter(days)).select(
        "mls_id", "mls_number", "price", "scrape_day"
    )
    old_observations = warehouse.read_or_empty(
        SIGHTINGS, observations.schema, revised_loads
    )
    warehouse.replace_partitions(SIGHTINGS, observations, days)

    new_rows = _to_master_rows(
        warehouse.read(SIGHTINGS, set(days) - set(revised_loads))
    )
    master_rows = new_rows.unionByName(
        warehouse.read_or_empty(MASTER, new_rows.schema).drop("is_active")
    )
    if revised_loads:
        # A conflicting late page can also remove an observation, so recompute affected listings from their full history.
        new_observations = warehouse.read(SIGHTINGS, revised_loads)
        affected_ids = (
            old_observations.exceptAll(new_observations)
            .union(new_observations.exceptAll(old_observations))
            .select("mls_id")
        )
        recomputed_rows = _to_master_rows(
            warehouse.read(SIGHTINGS).join(affected_ids, "mls_id", "left_semi")
        )
        master_rows = master_rows.join(affected_ids, "mls_id", "left_anti").unionByName(
            recomputed_rows
        )
    # First and last values are chosen by scrape date, so the result is independent of merge order.
    merged = master_rows.groupBy("mls_id").agg(
        max_by("mls_number", "last_day").alias("mls_number"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("days_seen").cast("int").alias("days_seen"),
        min_by("first_price", "first_day").alias("first_price"),
        max_by("last_price", "last_day").alias("last_price"),
        F.min("lowest_price").alias("lowest_price"),
    )
    latest_load = lit(max([*merged_loads, *days], default=None))
    warehouse.replace(
        MASTER, merged.withColumn("is_active", col("last_day") == latest_load)
    )


def sale_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 asking price history of each sale listing, after merging in the latest load.

    A version ends when the price changes or the listing is missing from a load. valid_to is that load's date
    (exclusive), or null for a current version.
    """
    sales = Listings(spark, data_dir, SALE)
    warehouse = Warehouse.temporary(spark)
    accepted = sales.accepted()
    load_revisions = get_load_revisions(sales.raw)
    merge_price_history(warehouse, accepted, dict(sorted(load_revisions.items())[:-1]))
    return merge_price_history(warehouse, accepted, load_revisions)


def sale_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a master table with one row per sale listing ever seen, upserting loads in the order they finished landing.

    Tracks each listing's first, last and lowest price. A late-arriving load never overwrites newer values.
    """
    sales = Listings(spark, data_dir, SALE)
    return upsert_master(
        Warehouse.temporary(spark), sales.accepted(), get_load_revisions(sales.raw)
    )
