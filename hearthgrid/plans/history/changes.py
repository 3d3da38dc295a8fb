"""Change data capture for feeds that only deliver full snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, struct, when

from hearthgrid.feeds import RENTAL, SALE
from hearthgrid.functions.dates import to_midnight, scrape_day_filter
from hearthgrid.functions.logic import true_condition_names
from hearthgrid.functions.prices import MIN_SALE_PRICE
from hearthgrid.functions.text import district
from hearthgrid.operators.ranking import top_rows
from hearthgrid.operators.runs import pair_with_previous_load
from hearthgrid.plans.feeds.listings import Listings


def build_change_feed(
    accepted: DataFrame,
    key: str,
    load_dates: Sequence[date],
    may_mean_today: Sequence[str] = (),
) -> DataFrame:
    """Return one row per listing and load in which it was added, removed or changed, with the changed column names.

    A date column in `may_mean_today` is treated as unchanged if it equals the scrape date in both snapshots.
    """
    tracked_columns = sorted(set(accepted.columns) - {key, "scrape_day", "scrape_dt"})
    old, new = col("old"), col("new")

    def has_changed(name: str) -> Column:
        both_match_scrape_date = old[name].eqNullSafe(old["scrape_dt"]) & new[
            name
        ].eqNullSafe(new["scrape_dt"])
        return ~old[name].eqNullSafe(new[name]) & (
            ~both_match_scrape_date if name in may_mean_today else True
        )

    changed_columns = true_condition_names(
        {name: has_changed(name) for name in tracked_columns}
    )
    scrape_dt = to_midnight(col("scrape_day")).alias("scrape_dt")
    return (
        pair_with_previous_load(
            accepted.select(key, "scrape_day", scrape_dt, *tracked_columns),
            key,
            load_dates,
        )
        .filter(old.isNull() | new.isNull() | (changed_columns != ""))
        .select(
            key,
            "scrape_day",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            when(old.isNull() | new.isNull(), "")
            .otherwise(changed_columns)
            .alias("changed_columns"),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
        )
    )


def find_largest_price_cuts(
    accepted: DataFrame, load_dates: Sequence[date], per_district: int
) -> DataFrame:
    """Return each district's current sales with the largest cuts from their peak price, and the last date at that peak."""
    is_current = scrape_day_filter(load_dates[-1:])
    price = col("price")
    peak_price = col("peak.price")
    listing_prices = accepted.groupBy("mls_id").agg(
        F.max(struct("price", "scrape_day")).alias("peak"),
        F.max(when(is_current, price)).alias("price"),
        F.max(when(is_current, col("postal_code"))).alias("postal_code"),
    )
    reduced_listings = listing_prices.filter(
        isnotnull("postal_code") & (price >= MIN_SALE_PRICE) & (price < peak_price)
    )
    price_cuts = reduced_listings.withColumns(
        {"district": district("postal_code"), "cut": peak_price - price}
    )
    return top_rows(
        price_cuts, ["district"], [desc("cut"), "mls_id"], per_district
    ).select(
        "district",
        "position",
        "mls_id",
        price,
        peak_price.alias("peak_price"),
        col("peak.scrape_day").alias("peak_day"),
        "cut",
        (col("cut") / peak_price).alias("cut_share"),
    )


def sale_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of the sale listings added, removed or changed in each load, with the changed columns.

    Each load is compared with the previous one, so a listing that reappears after a gap is reported as added again.
    """
    sales = Listings(spark, data_dir, SALE)
    return build_change_feed(sales.accepted(), SALE.key, sales.loads)


def rental_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of rentals, including rent changes and units that were removed or relisted.

    A unit whose availability stays 'Immediate' is treated as unchanged, although its date advances with every scrape.
    """
    rentals = Listings(spark, data_dir, RENTAL)
    return build_change_feed(
        rentals.accepted(), RENTAL.key, rentals.loads, may_mean_today=["avdate"]
    )


def sale_price_cuts(
    spark: SparkSession, data_dir: str, per_district: int = 10
) -> DataFrame:
    """Return each district's current sales with the largest cuts from their all-time peak asking price.

    The peak may precede a gap in the listing's history. Sales without a postal code are excluded.
    """
    sales = Listings(spark, data_dir, SALE)
    return find_largest_price_cuts(sales.accepted(), sales.loads, per_district)
