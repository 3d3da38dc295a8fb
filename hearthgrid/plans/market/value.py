"""Evaluate asking prices against comparable homes, i.e. those with the same listing type and bedroom count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from hearthgrid.feeds import SALE
from hearthgrid.functions.prices import MIN_SALE_PRICE
from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.containment import ZoneIndex
from hearthgrid.operators.frontier import pareto_frontier
from hearthgrid.operators.nearest import NearestIndex
from hearthgrid.operators.ranking import top_rows
from hearthgrid.operators.routes import Route
from hearthgrid.plans.feeds.listings import Listings
from hearthgrid.plans.surroundings.inputs import read_band_polygons
from hearthgrid.scratch import materialize, run_concurrently, stage

SIMILARITY_KEYS = ["listing_type", "bedrooms"]
DRIVE_TO_WORK = Route("work", "CAR")


def _filter_comparable_homes(sales: DataFrame, *columns: str) -> DataFrame:
    """Materialize the sales that meet the minimum price and have no nulls in the comparison columns."""
    valid_sales = sales.filter(col("price") >= MIN_SALE_PRICE)
    return materialize(
        valid_sales.select(
            "mls_id", *SIMILARITY_KEYS, "price", *columns, *POINT_COLUMNS
        ).dropna()
    )


def find_comparables(sales: DataFrame, count: int, within_m: float) -> DataFrame:
    """Return up to `count` comparables per sale, ranked by distance and then id. Co-located homes are included."""
    homes = _filter_comparable_homes(sales)
    # Fetch one extra neighbour to allow for a self-match.
    index = NearestIndex(
        homes, tie_break=["mls_id"], count=count + 1, by=SIMILARITY_KEYS
    )
    neighbours = index.nearest(homes, ["mls_id"], within_m, whole_cm=True).filter(
        col("target.mls_id") != col("mls_id")
    )
    return top_rows(neighbours, ["mls_id"], ["position"], count).select(
        "mls_id",
        "position",
        col("target.mls_id").alias("comparable_id"),
        col("target.price").alias("comparable_price"),
        "distance_m",
    )


def find_best_value(sales: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the sales within one route's bands that no comparable dominates on price, floor area and commute time."""
    homes, index = run_concurrently(
        sales.sparkSession,
        lambda: _filter_comparable_homes(
            sales.filter(col("sq_feet_in") > 0), "sq_feet_in"
        ),
        lambda: ZoneIndex(bands, ["cutoff_time"]),
    )
    columns = homes.drop(*POINT_COLUMNS).columns
    with_commute = (
        index.locate(homes, columns)
        .groupBy(*columns)
        .agg(F.min("cutoff_time").alias("work_minutes"))
    )
    candidates = stage(with_commute, cutoffs=collect_set("work_minutes"))
    criteria = {"cost": "price", "merit": "sq_feet_in", "grade": "work_minutes"}
    return pareto_frontier(
        candidates.rows,
        SIMILARITY_KEYS,
        **criteria,
        grades=candidates.metrics["cutoffs"]
    )


def sale_comparables(
    spark: SparkSession, data_dir: str, count: int = 5, within_m: float = 2000
) -> DataFrame:
    """Return the nearest comparables and their prices for each current sale, to benchmark its asking price.

    A sale in a thin market has fewer than `count` rows, or none.
    """
    return find_comparables(Listings(spark, data_dir, SALE).latest(), count, within_m)


def best_value_frontier(
    spark: SparkSession, data_dir: str, route: Route = DRIVE_TO_WORK
) -> DataFrame:
    """Return the Pareto frontier of price, floor area and commute time within each group of comparable current sales.

    Commute time is the cutoff of the smallest band containing the home. Homes that tie on all three criteria are either
    all kept or all dropped.
    """
    on_route = (col("place_name") == route.place_name) & (
        col("commute_mode") == route.commute_mode
    )
    return find_best_value(
        Listings(spark, data_dir, SALE).latest(),
        read_band_polygons(spark, data_dir).filter(on_route),
    )
