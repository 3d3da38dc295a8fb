"""Cross-check the external router's car bands against driving times computed from the street map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from hearthgrid.functions.sphere import POINT_COLUMNS, is_valid_point
from hearthgrid.operators.enrichment import EnrichmentSources
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.routes import CUTOFFS, Route
from hearthgrid.plans.feeds.listings import LISTING, read_current_listings
from hearthgrid.plans.streets.network import StreetMap
from hearthgrid.plans.streets.travel import (
    CAR,
    UNPOSTED_SPEED,
    first_cutoff,
    minutes_to_places,
    moves,
    nearest_nodes,
)
from hearthgrid.plans.surroundings.inputs import read_band_polygons, prepare_enrichment
from hearthgrid.scratch import materialize, run_concurrently
from hearthgrid.sources.tables import read_table


def compare_with_router(
    listings: DataFrame, bands: DataFrame, streets: StreetMap, places: DataFrame
) -> DataFrame:
    """Compare the street-network cutoff with the router's cutoff for each listing and place with valid coordinates."""
    spark = listings.sparkSession
    # Safe to collect: places are configuration and do not grow with the number of listings.
    valid_places = places.filter(
        is_valid_point(get("coordinate", 1), get("coordinate", 0))
    ).select("place_name")
    place_names = sorted(name for (name,) in valid_places.collect())
    routes = [Route(name, CAR.name) for name in place_names]
    directed_edges, (valid_listings, enricher) = run_concurrently(
        spark,
        lambda: materialize(moves(streets.segments(), [CAR])),
        lambda: prepare_enrichment(
            lambda: listings.filter(is_valid_point()),
            EnrichmentSources(bands=bands),
            routes,
        ),
    )
    cost_by_place = map_from_entries(collect_list(struct("origin", "cost"))).alias(
        "by_place"
    )
    time_lookup, node_lookup, with_masks = run_concurrently(
        spark,
        lambda: Lookup.of(
            minutes_to_places(directed_edges, places, [CAR])
            .groupBy("node_id")
            .agg(cost_by_place)
        ),
        lambda: Lookup.of(nearest_nodes(directed_edges, valid_listings)),
        lambda: enricher.with_route_masks(valid_listings),
    )
    place_masks = inline(
        arrays_zip(lit(place_names).cast("array<string>"), "masks")
    ).alias("place_name", "mask")
    trips = time_lookup.join(
        node_lookup.join(with_masks, POINT_COLUMNS, "left"), ["node_id"], "left"
    ).select("*", place_masks)

    minutes = col("distance_m") / (UNPOSTED_SPEED * 1000 / 60) + try_element_at(
        "by_place", "place_name"
    )
    band_cutoffs = [
        when(col("mask").bitwiseAND(1 << bit) != 0, cutoff)
        for bit, cutoff in enumerate(CUTOFFS)
    ]
    street_cutoff, router_cutoff = (
        coalesce(name, lit(CUTOFFS[-1] + 1))
        for name in ("street_cutoff", "router_cutoff")
    )
    verdict = when(router_cutoff < street_cutoff, "router_faster").when(
        street_cutoff < router_cutoff, "streets_faster"
    )
    return trips.select(
        *LISTING,
        "place_name",
        "node_id",
        when(minutes <= CUTOFFS[-1], minutes).alias("minutes"),
        first_cutoff(minutes).alias("street_cutoff"),
        coalesce(*band_cutoffs).alias("router_cutoff"),
    ).withColumn("verdict", verdict.otherwise("agree"))


def router_drive_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the router's car band against the street-network driving time for each current listing and place.

    Each trip goes in a straight line to the listing's nearest node, then follows the network. No other node is tried.
    """
    streets = StreetMap.read(spark, data_dir)
    places = read_table(spark, data_dir, "places")
    return compare_with_router(
        read_current_listings(spark, data_dir),
        read_band_polygons(spark, data_dir),
        streets,
        places,
    )
