"""Assign listings to the travel-time bands that contain them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    get,
    lit,
    posexplode,
    shiftright,
    when,
)

from hearthgrid.feeds import RENTAL
from hearthgrid.functions.dates import load_number
from hearthgrid.functions.logic import bit_mask
from hearthgrid.functions.prices import has_price_and_area
from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.containment import ZoneIndex
from hearthgrid.operators.enrichment import EnrichmentSources
from hearthgrid.operators.medians import summarize
from hearthgrid.operators.routes import BAND, ROUTE, Route, band_list, band_name
from hearthgrid.plans.feeds.listings import LISTING, Listings, read_current_listings
from hearthgrid.plans.surroundings.inputs import read_band_polygons, prepare_enrichment
from hearthgrid.scratch import materialize, run_concurrently
from hearthgrid.sources.tables import read_table


def get_stored_routes(isochrones: DataFrame) -> list[Route]:
    """Collect the distinct (place, mode) routes. These are configuration and do not grow with listing volume."""
    return sorted(Route(*row) for row in isochrones.select(*ROUTE).distinct().collect())


def _current_listings_by_route(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> tuple[DataFrame, list[Route]]:
    """Return one row per current listing and route_no with its cutoff bitmask (`mask`), plus the route list."""
    listings, enricher = prepare_enrichment(
        lambda: read_current_listings(spark, data_dir, *columns),
        EnrichmentSources(bands=read_band_polygons(spark, data_dir)),
        get_stored_routes(read_table(spark, data_dir, "isochrones")),
    )
    with_masks = materialize(enricher.with_route_masks(listings))
    return (
        with_masks.select(
            *listings.columns, posexplode("masks").alias("route_no", "mask")
        ),
        enricher.routes,
    )


def _route_attribute_columns(routes: Sequence[Route], *attributes: str) -> list[Column]:
    """Build columns that look up the given route attributes by route_no."""
    return [
        get(
            lit([getattr(route, name) for route in routes]).cast("array<string>"),
            "route_no",
        ).alias(name)
        for name in attributes
    ]


def count_days_in_zones(
    observations: DataFrame, load_dates: Sequence[date], index: ZoneIndex
) -> DataFrame:
    """Count the distinct days on which each id was observed in each zone.

    A listing repeats in every crawl, so each of its distinct points is looked up once, with its load dates as a bitset.
    """
    load_index = col("load")
    bitset_columns = [
        f"loads_{word_index}" for word_index in range(len(load_dates) // 64 + 1)
    ]
    bitset_aggs = [
        bit_or(
            when(
                shiftright(load_index, 6) == word_index, bit_mask(load_index % 64)
            ).otherwise(0)
        ).alias(name)
        for word_index, name in enumerate(bitset_columns)
    ]
    points = (
        observations.withColumn("load", load_number(load_dates))
        .groupBy("id", *POINT_COLUMNS)
        .agg(*bitset_aggs)
    )
    days_inside = sum(bit_count(bit_or(name)) for name in bitset_columns).cast("bigint")
    return (
        index.locate(points, ["id", *bitset_columns])
        .groupBy("id", *index.zone)
        .agg(days_inside.alias("days_inside"))
    )


def commute_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching cutoffs and the smallest band for each current listing, place and mode.

    This is the long format of the wide tables' commute columns, and also covers cycling and all other places.
    """
    listing_routes, routes = _current_listings_by_route(spark, data_dir)
    route_columns = _route_attribute_columns(routes, *ROUTE, "mode_label")
    mask = col("mask")
    return listing_routes.select(
        *LISTING,
        *route_columns,
        band_list(mask).alias("cutoffs"),
        band_name(mask).alias("band"),
    )


def price_by_commute_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median sale prices and rents by place, mode and commute band.

    A listing is counted only in its smallest band, so each route's counts sum to the total number of current listings.
    """
    per_sq_foot = when(has_price_and_area(), col("price") / col("sq_feet_in")).alias(
        "per_sq_foot"
    )
    listing_routes, routes = _current_listings_by_route(
        spark, data_dir, "price", per_sq_foot
    )
    # Keep routes and bands integer-encoded until after the medians, which take several passes over all listing rows.
    band_stats = summarize(
        listing_routes.withColumn("lowest_bit", col("mask").bitwiseAND(-col("mask"))),
        ["feed", "route_no", "lowest_bit"],
        aggregates=[count("*").alias("listings")],
        medians={
            "median_price": col("price"),
            "median_price_per_sq_foot": col("per_sq_foot"),
        },
    )
    label_columns = [
        *_route_attribute_columns(routes, *ROUTE),
        band_name(col("lowest_bit")).alias("band"),
    ]
    return band_stats.select(
        "feed", *label_columns, "listings", "median_price", "median_price_per_sq_foot"
    )


def point_in_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each rental listing to every band it was observed in, and count the days in each.

    Uses the raw records, so it includes listings that cleaning would drop. Bands are not filtered by cutoff.
    """
    rentals = Listings(spark, data_dir, RENTAL)
    index, load_dates = run_concurrently(
        spark,
        lambda: ZoneIndex(read_band_polygons(spark, data_dir), BAND),
        lambda: rentals.loads,
    )
    return count_days_in_zones(rentals.raw.dropna(subset="id"), load_dates, index)
