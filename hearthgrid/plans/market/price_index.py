"""A matched-pairs price index. Each listing is compared only with itself, so changes in the listing mix do not bias it."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from hearthgrid.feeds import FEEDS
from hearthgrid.functions.dates import to_date_array
from hearthgrid.operators.runs import pair_with_previous_load
from hearthgrid.plans.feeds.listings import Listings


def compute_chained_index(
    accepted: DataFrame, key: str, loads: Sequence[date]
) -> DataFrame:
    """Chain the geometric means of load-over-load price ratios into an index, overall and by listing type."""
    old_price = col("old.price")
    new_price = col("new.price")
    series_keys = ["level", "code"]
    pairs = pair_with_previous_load(
        accepted.select(key, "scrape_day", "price", "listing_type"), key, loads
    )
    levels = expr(
        "stack(2, 'all', '', 'listing_type', coalesce(new.listing_type, 'unknown')) AS (level, code)"
    )
    log_change = when(
        (old_price > 0) & (new_price > 0), log(new_price / old_price)
    ).alias("change")
    changes = pairs.dropna(subset="new").select("scrape_day", levels, log_change)
    # Emit the overall series even if there are no accepted listings.
    overall = accepted.sparkSession.sql("SELECT 'all' AS level, '' AS code")
    dense_series = (
        changes.unionByName(overall, allowMissingColumns=True)
        .groupBy(*series_keys, "scrape_day")
        .agg(
            struct(count("change").alias("pairs"), avg("change").alias("change")).alias(
                "step"
            )
        )
        .groupBy(*series_keys)
        .agg(
            collect_list(
                when(isnotnull("scrape_day"), struct("scrape_day", "step"))
            ).alias("steps")
        )
        .select(
            *series_keys,
            map_from_entries("steps").alias("steps"),
            explode(to_date_array(loads)).alias("scrape_day"),
        )
    )
    step = try_element_at("steps", "scrape_day")
    cumulative_change = F.sum(zeroifnull(step["change"])).over(
        Window.partitionBy(*series_keys).orderBy("scrape_day")
    )
    return dense_series.select(
        "scrape_day",
        *series_keys,
        zeroifnull(step["pairs"]).alias("pairs"),
        exp(step["change"]).alias("price_ratio"),
        (100 * exp(cumulative_change)).alias("price_index"),
    )


def asking_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a base-100 index of asking prices and rents, chained across consecutive loads.

    A pair is a listing with a positive price in two consecutive loads. Unchanged prices are included, and no outliers
    are removed.
    """
    feed_listings = [Listings(spark, data_dir, feed) for feed in FEEDS.values()]
    indexes = {
        listings.feed.name: compute_chained_index(
            listings.accepted(), listings.feed.key, listings.loads
        )
        for listings in feed_listings
    }
    return reduce(
        DataFrame.union,
        [index.select(lit(name).alias("feed"), "*") for name, index in indexes.items()],
    )
