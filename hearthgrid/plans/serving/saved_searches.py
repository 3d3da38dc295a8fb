"""Evaluate all saved searches against the current listings in a single pass."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnull,
    least,
    lit,
    log2,
    nanvl,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from hearthgrid.feeds import RENTAL, SALE, Feed
from hearthgrid.functions.logic import all_of
from hearthgrid.operators.containment import ZoneIndex
from hearthgrid.operators.enrichment import (
    OUTSIDE_FLOOD_MAP,
    Enricher,
    EnrichmentSources,
)
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.routes import BAND
from hearthgrid.operators.search import with_is_new
from hearthgrid.plans.feeds.listings import LISTING, Listings, select_with_listing_key
from hearthgrid.plans.surroundings.inputs import read_surroundings
from hearthgrid.scratch import materialize, run_concurrently
from hearthgrid.sources.tables import read_table

# Prices are bucketed on a log scale. Listings with a null price get a bucket below all others.
PRICE_BUCKETS_PER_DOUBLING = 4
NO_PRICE, TOP_BRACKET = -1, 120


def _price_bucket(price_col: str, if_null: int) -> Column:
    bucket = floor(
        PRICE_BUCKETS_PER_DOUBLING
        * log2(greatest(nanvl(price_col, lit(float("inf"))), lit(1)))
    )
    return when(isnull(price_col), if_null).otherwise(least(bucket, lit(TOP_BRACKET)))


def _band_id(band: Column) -> Column:
    """Hash a band key struct to a numeric ID, or return null if any key field is null."""
    key_fields = [band[name] for name in BAND]
    return when(
        all_of(field.isNotNull() for field in key_fields), xxhash64(*key_fields)
    )


def _matches_search_filters() -> Column:
    """Build the match predicate. Null filters are ignored, and a non-null filter rejects null listing values."""
    predicates = {
        "price_min": col("price") >= col("price_min"),
        "price_max": col("price") <= col("price_max"),
        "min_bedrooms": col("bedrooms") >= col("min_bedrooms"),
        "min_bathrooms": col("bathrooms") >= col("min_bathrooms"),
        "max_m_to_grocery": col("m_to_grocery") <= col("max_m_to_grocery"),
        "avoid_flood": ~col("avoid_flood") | (col("flood_risk") == OUTSIDE_FLOOD_MAP),
        "wanted_bands": forall(
            "wanted_bands", lambda band_id: array_contains("bands", band_id)
        ),
    }
    return all_of(
        isnull(filter_col) | predicate for filter_col, predicate in predicates.items()
    )


def match_saved_searches(
    searches: DataFrame, listings: DataFrame, sources: EnrichmentSources
) -> DataFrame:
    """Match each search to the listings in its feed that pass all its filters, and flag the newest matches.

    `listings` must have feed, listing_id, coordinates, price, bedrooms, bathrooms and recency. Each search is exploded
    into the price buckets it covers, so a listing is only compared with searches in its own bucket. Only bands
    referenced by at least one search are indexed.
    """
    searches = searches.withColumn(
        "wanted_bands", transform("commutes", _band_id)
    ).drop("commutes")
    buckets = sequence(
        _price_bucket("price_min", if_null=NO_PRICE),
        _price_bucket("price_max", if_null=TOP_BRACKET),
    )
    band_ids = searches.select(explode("wanted_bands").alias("band_id"))
    bands = sources.bands.withColumn("band_id", _band_id(struct(*BAND))).join(
        band_ids, "band_id", "left_semi"
    )

    materialized, search_lookup, band_index, enricher = run_concurrently(
        searches.sparkSession,
        lambda: materialize(listings),
        lambda: Lookup.of(searches.withColumn("bracket", explode(buckets))),
        lambda: ZoneIndex(bands, ["band_id"]),
        lambda: Enricher(EnrichmentSources(flood=sources.flood, stores=sources.stores)),
    )
    band_sets = (
        band_index.locate(materialized, LISTING)
        .groupBy(*LISTING)
        .agg(collect_set("band_id").alias("bands"))
    )
    enriched = enricher.enrich(materialized).join(band_sets, LISTING, "left")

    candidates = search_lookup.join(
        enriched.withColumn("bracket", _price_bucket("price", if_null=NO_PRICE)),
        ["feed", "bracket"],
    )
    matches = candidates.filter(_matches_search_filters()).select(
        "search_id", "listing_id", "requestor", "price", "recency"
    )
    return with_is_new(matches, "search_id").drop("recency")


def saved_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved search against the current sale and rental listings, and flag its newest matches.

    A listing must fall within every band the search references, so a search with an unknown band matches nothing.
    """

    def read_current(feed: Feed) -> DataFrame:
        recency = expr(feed.recency).alias("recency")
        return select_with_listing_key(
            feed,
            Listings(spark, data_dir, feed).current(),
            "price",
            "bedrooms",
            "bathrooms",
            recency,
        )

    searches = read_table(spark, data_dir, "saved_searches")
    listings = read_current(SALE).unionByName(read_current(RENTAL))
    return match_saved_searches(searches, listings, read_surroundings(spark, data_dir))
