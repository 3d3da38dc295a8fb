"""Market summaries with exact medians that tolerate data skew from a dominant district or landlord."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    isnotnull,
    lit,
    lower,
    substring,
    trim,
    try_divide,
    when,
)

from hearthgrid.feeds import RENTAL, SALE
from hearthgrid.functions.dates import scrape_day_filter
from hearthgrid.functions.prices import overall_price_per_sq_foot
from hearthgrid.functions.sphere import is_valid_point
from hearthgrid.functions.text import ascii_upper, null_if_empty
from hearthgrid.operators.medians import summarize
from hearthgrid.operators.ranking import first_rows
from hearthgrid.plans.feeds.listings import Listings, read_current_listings
from hearthgrid.scratch import materialize, stage


def roll_up(sales: DataFrame) -> DataFrame:
    """Aggregate daily inventory and prices at three levels. Sales without a postal code count only in the overall level."""
    materialized = materialize(
        sales.select(
            "scrape_day",
            "price",
            "sq_feet_in",
            ascii_upper("postal_code").alias("code"),
        )
    )
    codes = {
        "postal_code": col("code"),
        "district": substring("code", 1, 3),
        "all": lit(""),
    }
    levels = materialized.withColumns(codes).unpivot(
        ["scrape_day", "price", "sq_feet_in"], list(codes), "level", "code"
    )
    return summarize(
        levels.dropna(subset="code"),
        ["scrape_day", "level", "code"],
        aggregates=[
            count("*").alias("listings"),
            overall_price_per_sq_foot().alias("price_per_sq_foot"),
        ],
        medians={"median_price": col("price")},
    ).select(
        "scrape_day", "level", "code", "listings", "median_price", "price_per_sq_foot"
    )


def gross_yields(listings: DataFrame, cells_per_degree: int) -> DataFrame:
    """Divide annual median rent by median sale price for each grid cell and bedroom count that has both."""
    price = col("price")
    is_sale = col("feed") == SALE.name
    gridded = listings.filter(
        is_valid_point() & isnotnull("bedrooms") & (price > 0)
    ).select(
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        "bedrooms",
        "feed",
        price,
    )
    cells = summarize(
        materialize(gridded),
        ["cell_x", "cell_y", "bedrooms"],
        aggregates=[
            count_if(is_sale).alias("sale_count"),
            count_if(~is_sale).alias("rental_count"),
        ],
        medians={
            "median_price": when(is_sale, price),
            "median_rent": when(~is_sale, price),
        },
    )
    return cells.withColumn(
        "gross_yield", 12 * col("median_rent") / col("median_price")
    ).dropna()


def profile_landlords(rentals: DataFrame, loads: Sequence[date]) -> DataFrame:
    """Aggregate accepted rentals across all loads into one row per landlord."""
    is_current = scrape_day_filter(loads[-1:])
    neighbourhood = null_if_empty(lower(trim("neighbourhood"))).alias("neighbourhood")
    units = stage(
        rentals.groupBy("user_id", "rental_id", neighbourhood).agg(
            count("*").alias("days"),
            count_if(is_current).alias("on_offer"),
            F.max(when(is_current, col("price"))).alias("rent"),
        ),
        market=count_if(col("on_offer") > 0),
    )
    landlord_units = units.rows.dropna(subset="user_id")
    portfolios = summarize(
        landlord_units,
        ["user_id"],
        aggregates=[
            count_distinct("rental_id").alias("units"),
            F.sum("days").alias("unit_days"),
            F.sum("on_offer").alias("current_units"),
            try_divide(F.sum("on_offer"), lit(units.metrics["market"])).alias(
                "current_share"
            ),
        ],
        medians={"median_rent": col("rent")},
    )
    neighbourhood_counts = (
        landlord_units.dropna(subset="neighbourhood")
        .groupBy("user_id", "neighbourhood")
        .count()
    )
    top_neighbourhoods = first_rows(
        neighbourhood_counts, ["user_id"], [desc("count"), "neighbourhood"]
    ).drop("count")
    return portfolios.join(
        top_neighbourhoods.withColumnRenamed("neighbourhood", "main_neighbourhood"),
        "user_id",
        "left",
    )


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sale inventory, median price and price per square foot by postal code, by district and overall.

    `level` is the row's aggregation level, and `code` is its postal code or district. Medians are exact.
    """
    return roll_up(Listings(spark, data_dir, SALE).accepted())


def rent_to_price(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 16
) -> DataFrame:
    """Compute the ratio of annual median rent to median sale price, by grid cell and bedroom count.

    A high gross_yield means renting is expensive relative to buying. Only cells with both sales and rentals are returned.
    """
    return gross_yields(
        read_current_listings(spark, data_dir, "bedrooms", "price"), cells_per_degree
    )


def landlord_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landlord's all-time and current unit counts, market share, median rent and main neighbourhood.

    The market share denominator includes rentals with no known landlord. The main neighbourhood is the one where the
    landlord has the most units, with names compared case-insensitively.
    """
    rentals = Listings(spark, data_dir, RENTAL)
    return profile_landlords(rentals.accepted(), rentals.loads)
