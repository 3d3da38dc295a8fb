"""Run individual household searches and report their near misses and changes between loads."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, when

from hearthgrid import city
from hearthgrid.functions.logic import is_true, true_condition_names, count_true
from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.enrichment import Enricher, EnrichmentSources
from hearthgrid.operators.joins import with_group_totals
from hearthgrid.operators.runs import pair_with_previous_load
from hearthgrid.operators.search import Search, combine_predicates
from hearthgrid.plans.feeds.listings import Listings
from hearthgrid.plans.surroundings.inputs import (
    read_band_polygons,
    prepare_enrichment,
    read_surroundings,
)


def run_search(spark: SparkSession, data_dir: str, search: Search) -> DataFrame:
    """Run a search without a stored wide table, enriching only prefiltered listings for the routes it uses."""
    feed = search.feed
    listings, enricher = prepare_enrichment(
        lambda: Listings(spark, data_dir, feed)
        .current()
        .filter(combine_predicates(search.home_tests)),
        read_surroundings(spark, data_dir),
        search.routes_used(city.WIDE_ROUTES[feed.name]),
    )
    return search.ranked(enricher.enrich(listings))


def _failure_conditions(predicates: Mapping[str, str]) -> dict[str, Column]:
    return {name: ~is_true(expr(predicate)) for name, predicate in predicates.items()}


def find_near_misses(wide_df: DataFrame, search: Search) -> DataFrame:
    """Return listings that fail exactly one predicate, with its name (`failed_test`) and its near-miss count."""
    failures = _failure_conditions(search.tests)
    near_misses = wide_df.filter(count_true(failures.values()) == 1).select(
        search.feed.key,
        true_condition_names(failures).alias("failed_test"),
        "price",
        "link",
    )
    with_counts = with_group_totals(
        near_misses, ["failed_test"], count("*").alias("gain_if_dropped")
    )
    return with_counts.select(*near_misses.columns, "gain_if_dropped")


def replay_search_history(
    history: DataFrame, load_dates: Sequence[date], search: Search, enricher: Enricher
) -> DataFrame:
    """Return the loads in which each listing entered or left the search results, with the cause and price at that load.

    `history` is a materialized table of accepted listings from every load, with the key, scrape_day, price,
    coordinates, and a `suits` flag for whether the listing passes the search's listing-level predicates.
    """
    key = search.feed.key
    # Coordinates rarely change, so enrich each distinct location of a listing once rather than once per load.
    join_keys = [key, *POINT_COLUMNS]
    locations = enricher.enrich(history.filter("suits").select(*join_keys).distinct())
    evaluated = history.join(
        locations.select(
            *join_keys, expr(combine_predicates(search.place_tests)).alias("is_near")
        ),
        join_keys,
        "left",
    )
    match_states = evaluated.select(
        key, "scrape_day", "price", (col("suits") & col("is_near")).alias("is_match")
    )

    was_match = is_true(col("old.is_match"))
    is_match = is_true(col("new.is_match"))
    return (
        pair_with_previous_load(match_states, key, load_dates)
        .filter(was_match != is_match)
        .select(
            key,
            "scrape_day",
            when(is_match, "entered").otherwise("left").alias("change"),
            when(isnull("old"), "listed")
            .when(isnull("new"), "delisted")
            .otherwise("changed")
            .alias("cause"),
            "new.price",
        )
    )


def search_sale_commuter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find family homes for sale within commuting range of work, a relative and downtown, newest first.

    Filters are defined in `city.COMMUTER_SEARCH`. Recency is based on the listing date or the most recent price
    change.
    """
    return run_search(spark, data_dir, city.COMMUTER_SEARCH)


def search_sale_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apartments and low-rise homes for sale with covered parking, close to a relative, newest first.

    Filters are defined in `city.COMPACT_SEARCH`.
    """
    return run_search(spark, data_dir, city.COMPACT_SEARCH)


def search_sale_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large houses for sale near downtown but not too close to a relative, newest first.

    Filters are defined in `city.PREMIUM_SEARCH`. Listings with no property type are kept, as they may be houses.
    """
    return run_search(spark, data_dir, city.PREMIUM_SEARCH)


def search_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dog-friendly family rentals within commuting range of work, a relative and downtown, newest first.

    Filters are defined in `city.RENTAL_SEARCH`. Recency is based on the first-seen date.
    """
    return run_search(spark, data_dir, city.RENTAL_SEARCH)


def search_near_misses(
    spark: SparkSession, data_dir: str, search: Search = city.COMMUTER_SEARCH
) -> DataFrame:
    """Find listings that fail exactly one search predicate, to show which filter excludes the most matches."""
    feed = search.feed
    is_candidate = count_true(_failure_conditions(search.home_tests).values()) <= 1
    listings, enricher = prepare_enrichment(
        lambda: Listings(spark, data_dir, feed).latest().filter(is_candidate),
        EnrichmentSources(bands=read_band_polygons(spark, data_dir)),
        search.routes_tested(city.WIDE_ROUTES[feed.name]),
    )
    return find_near_misses(enricher.enrich(listings), search)


def search_daily_changes(
    spark: SparkSession, data_dir: str, search: Search = city.COMMUTER_SEARCH
) -> DataFrame:
    """Replay a search over every load and report when and why each listing entered or left the results.

    The cause is 'listed' or 'delisted' if the listing was added or removed, and 'changed' if only its attributes or
    coordinates changed.
    """
    listings = Listings(spark, data_dir, search.feed)
    listing_filter = expr(combine_predicates(search.home_tests))
    history, enricher = prepare_enrichment(
        lambda: listings.accepted().select(
            search.feed.key,
            "scrape_day",
            "price",
            *POINT_COLUMNS,
            listing_filter.alias("suits")
        ),
        EnrichmentSources(bands=read_band_polygons(spark, data_dir)),
        search.routes_tested(city.WIDE_ROUTES[search.feed.name]),
    )
    return replay_search_history(history, listings.loads, search, enricher)
