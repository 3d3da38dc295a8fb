"""Validate snapshots against the serving schema and reconcile record counts across pipeline stages."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    split,
    when,
)

from hearthgrid.feeds import FEEDS, RENTAL, SALE, Feed
from hearthgrid.functions.logic import any_of
from hearthgrid.functions.sphere import is_valid_point
from hearthgrid.operators import cleaning, constraints
from hearthgrid.operators.partitioning import on_all_cores
from hearthgrid.plans.feeds.snapshots import (
    REJECTED,
    SNAPSHOTS,
    read_snapshots,
    build_snapshot_warehouse,
)
from hearthgrid.scratch import run_concurrently
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.warehouse import Warehouse

REFUSED = "refused"


def quarantine_refused(
    warehouse: Warehouse, checked_df: DataFrame, days: Sequence[date]
) -> None:
    """Quarantine the rows for `days` that violate the serving constraints, with all their columns and reasons."""
    warehouse.replace_partitions(REFUSED, checked_df.filter(col("reasons") != ""), days)


def validate_snapshots(
    warehouse: Warehouse, feed: Feed, days: Sequence[date] | None = None
) -> DataFrame:
    """Return the snapshot rows for `days` (default: all) with their violation `reasons`, quarantining invalid rows."""
    days = list(warehouse.days(SNAPSHOTS)) if days is None else days
    checked_df = constraints.with_violation_reasons(
        feed, read_snapshots(warehouse, feed, days)
    )
    quarantine_refused(warehouse, checked_df, days)
    return checked_df


def _check_constraints(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    checked_df = validate_snapshots(
        build_snapshot_warehouse(spark, data_dir, feed), feed
    )
    return checked_df.select(
        feed.key,
        "scrape_dt",
        "price",
        (col("reasons") == "").alias("is_accepted"),
        "reasons",
    )


def sale_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and violation reasons for each sale snapshot row, quarantining invalid rows.

    A valid row has an id that is unique within its day, a listing number, and text within the column length limits.
    """
    return _check_constraints(spark, data_dir, SALE)


def rental_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and violation reasons for each rental snapshot row, quarantining invalid rows.

    A valid row has an id that is unique within its day, and text within the column length limits.
    """
    return _check_constraints(spark, data_dir, RENTAL)


def audit(feed: Feed, raw: DataFrame) -> DataFrame:
    """Count each day's raw records by outcome: filtered, rejected (parsing), duplicate, refused (constraints), loaded."""
    raw_counts = raw.groupBy("scrape_day").agg(
        count("*").alias("raw_rows"),
        count_if(feed.is_unwanted()).alias("filtered_rows"),
        count_if(cleaning.is_rejected(feed)).alias("rejected_rows"),
    )
    listings = (
        cleaning.snapshot(feed, on_all_cores(raw))
        .groupBy("scrape_day", feed.key)
        .agg(
            count("*").alias("versions"),
            bool_or(any_of(constraints.row_violations(feed).values())).alias(
                "violates"
            ),
            bool_or(is_valid_point()).alias("has_point"),
        )
    )
    is_loaded = (col("versions") == 1) & ~col("violates")
    snapshot_counts = listings.groupBy("scrape_day").agg(
        F.sum(when(~is_loaded, col("versions"))).alias("refused_rows"),
        count_if(is_loaded).alias("loaded_rows"),
        count_if(is_loaded & ~col("has_point")).alias("loaded_without_point"),
    )
    duplicate_count = expr(
        "raw_rows - filtered_rows - rejected_rows - refused_rows - loaded_rows"
    ).alias("repeated_rows")
    daily_counts = raw_counts.join(snapshot_counts, "scrape_day", "left").fillna(0)
    return daily_counts.select(
        lit(feed.name).alias("feed"),
        *raw_counts.columns,
        duplicate_count,
        *snapshot_counts.columns[1:]
    )


def feed_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily record counts for both feeds to detect silent data loss.

    Each record is counted in exactly one of the five outcomes, so they sum to raw_rows.
    """
    audits = [
        audit(feed, read_table(spark, data_dir, feed.table)) for feed in FEEDS.values()
    ]
    return reduce(DataFrame.unionByName, audits)


def count_reasons(warehouse: Warehouse) -> DataFrame:
    """Count quarantined rows per day, quarantine table and reason, and those for which it is the only reason."""
    quarantine_dfs = [
        warehouse.read(table).select(
            "scrape_day", lit(table).alias("quarantine"), "reasons"
        )
        for table in (REJECTED, REFUSED)
    ]
    return (
        reduce(DataFrame.unionByName, quarantine_dfs)
        .withColumn("reason", explode(split("reasons", ",")))
        .groupBy("scrape_day", "quarantine", "reason")
        .agg(
            count("*").alias("held_rows"),
            count_if(col("reasons") == col("reason")).alias("only_reason_rows"),
        )
    )


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily quarantine reasons for both feeds, to detect format changes and identify which rule to fix."""

    def count_feed_reasons(feed: Feed) -> DataFrame:
        warehouse = build_snapshot_warehouse(spark, data_dir, feed)
        validate_snapshots(warehouse, feed)
        return count_reasons(warehouse).select(lit(feed.name).alias("feed"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *[partial(count_feed_reasons, feed) for feed in FEEDS.values()]
        ),
    )
