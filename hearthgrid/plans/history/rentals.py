"""Time-on-market analysis for rentals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    product,
    sequence,
    when,
)

from hearthgrid.feeds import RENTAL
from hearthgrid.functions.dates import to_midnight, scrape_day_filter
from hearthgrid.operators.runs import with_runs
from hearthgrid.plans.feeds.listings import Listings


def survival_curves(accepted: DataFrame, load_dates: Sequence[date]) -> DataFrame:
    """Estimate, per rental type, the probability of still being listed after n loads (Kaplan and Meier, 1958).

    Rentals that are still listed are right-censored at their observed duration. Those present in the first load are
    excluded because their start date is unknown.
    """
    runs = (
        with_runs(accepted, "rental_id", load_dates)
        .groupBy("rental_id", "run_no")
        .agg(
            coalesce(min_by("listing_type", "scrape_day"), lit("unknown")).alias(
                "listing_type"
            ),
            F.max("loads_in_run").alias("length"),
            bool_or(scrape_day_filter(load_dates[:1])).alias("began_unseen"),
            bool_or(scrape_day_filter(load_dates[-1:])).alias("goes_on"),
        )
    )
    duration_counts = (
        runs.filter(~col("began_unseen"))
        .groupBy("listing_type", "length", "goes_on")
        .count()
    )
    is_delisting_event = ~col("goes_on") & (col("loads") == col("length"))
    life_table = (
        duration_counts.withColumn("loads", explode(sequence(lit(1), "length")))
        .groupBy("listing_type", "loads")
        .agg(
            F.sum("count").alias("at_risk"),
            F.sum(when(is_delisting_event, col("count")).otherwise(0)).alias("ended"),
        )
    )
    cumulative_window = Window.partitionBy("listing_type").orderBy("loads")
    return life_table.withColumn(
        "survival", product(1 - col("ended") / col("at_risk")).over(cumulative_window)
    )


def first_seen_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each rental's first-seen date for every scrape day, in one pass over the full history.

    The result matches applying the loads incrementally, so it can be used to rebuild the dates after data loss.
    """
    rentals = Listings(spark, data_dir, RENTAL)
    return with_runs(rentals.accepted(), "rental_id", rentals.loads).select(
        "rental_id",
        "scrape_day",
        to_midnight(col("run_first_day")).alias("first_seen_dt"),
        "run_no",
        "loads_in_run",
    )


def rental_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time-on-market survival curve for each rental type, treating active listings as right-censored."""
    rentals = Listings(spark, data_dir, RENTAL)
    return survival_curves(rentals.accepted(), rentals.loads)
