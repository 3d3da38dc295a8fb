"""Flood risk classification of listings and its effect on prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from hearthgrid.feeds import SALE
from hearthgrid.functions.prices import overall_price_per_sq_foot
from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.functions.text import district
from hearthgrid.operators.enrichment import OUTSIDE_FLOOD_MAP, EnrichmentSources
from hearthgrid.plans.feeds.listings import Listings, read_current_listings
from hearthgrid.plans.surroundings.inputs import read_flood_polygons, prepare_enrichment


def exposure_by_district(sales: DataFrame) -> DataFrame:
    """Aggregate sales by district and flood_risk, comparing each group with the district's sales outside flood zones."""
    risk_stats = sales.groupBy(
        district("postal_code").alias("district"), "flood_risk"
    ).agg(
        count("*").alias("listings"),
        zeroifnull(F.sum("price")).alias("total_price"),
        overall_price_per_sq_foot().alias("price_per_sq_foot"),
    )
    district_window = Window.partitionBy("district")
    price_per_sq_foot = col("price_per_sq_foot")
    baseline_per_sq_foot = F.max(
        when(col("flood_risk") == OUTSIDE_FLOOD_MAP, price_per_sq_foot)
    ).over(district_window)
    return risk_stats.select(
        "district",
        "flood_risk",
        "listings",
        (col("listings") / F.sum("listings").over(district_window)).alias("share"),
        "total_price",
        price_per_sq_foot,
        (price_per_sq_foot / baseline_per_sq_foot).alias("ratio_to_outside"),
    )


def listing_flood_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely flood scenario that covers each current sale and rental.

    Fails if a scenario is missing from the map, since every listing would otherwise appear safe from it.
    """
    listings, enricher = prepare_enrichment(
        lambda: read_current_listings(spark, data_dir),
        EnrichmentSources(flood=read_flood_polygons(spark, data_dir)),
    )
    return enricher.enrich(listings).drop(*POINT_COLUMNS)


def flood_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share, total asking price and relative price of each district's sales at each flood risk level.

    ratio_to_outside is the price per square foot divided by that of the same district's sales outside the flood map.
    """
    sales, enricher = prepare_enrichment(
        lambda: Listings(spark, data_dir, SALE)
        .latest()
        .select("mls_id", *POINT_COLUMNS, "price", "sq_feet_in", "postal_code"),
        EnrichmentSources(flood=read_flood_polygons(spark, data_dir)),
    )
    return exposure_by_district(enricher.enrich(sales))
