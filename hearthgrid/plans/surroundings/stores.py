"""Grocery stores: load the store table and compute proximity metrics for listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from hearthgrid.feeds import SALE
from hearthgrid.functions.sphere import POINT_COLUMNS, is_valid_point
from hearthgrid.functions.text import normalize_name
from hearthgrid.operators.clustering import with_cluster
from hearthgrid.operators.enrichment import STORE, EnrichmentSources
from hearthgrid.operators.joins import Lookup, join_null_safe
from hearthgrid.operators.medians import summarize
from hearthgrid.operators.nearest import NearestIndex
from hearthgrid.operators.radius import RadiusIndex
from hearthgrid.plans.feeds.listings import LISTING, Listings, read_current_listings
from hearthgrid.plans.surroundings.inputs import (
    read_distinct_stores,
    prepare_enrichment,
    parse_store_responses,
)
from hearthgrid.scratch import materialize, new_scratch_path, run_concurrently
from hearthgrid.sources.exchange import read_store_csv, write_store_csv
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.warehouse import Warehouse

STORES_TABLE = "stores"
SHORT_WALK_M, LONG_WALK_M = 500, 1000


def load_stores(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite the store table with the contents of a CSV file or folder."""
    return warehouse.replace(
        STORES_TABLE,
        read_store_csv(warehouse.spark, csv_path).withColumn(
            "has_point", is_valid_point()
        ),
    )


def summarize_catchments(listings: DataFrame, stores: DataFrame) -> DataFrame:
    """Assign listings to their nearest store, and return counts, distances and median sale price for every store."""
    materialized, index = run_concurrently(
        stores.sparkSession,
        lambda: materialize(listings),
        lambda: NearestIndex(stores, tie_break=STORE),
    )
    assigned = index.nearest(materialized, [*LISTING, "price"]).select(
        "feed", "price", "distance_m", "target.*"
    )
    is_sale = col("feed") == SALE.name
    catchment_stats = summarize(
        materialize(assigned),
        STORE,
        aggregates=[
            count_if(is_sale).alias("sale_count"),
            count_if(~is_sale).alias("rental_count"),
            avg("distance_m").alias("mean_m"),
            F.max("distance_m").alias("max_m"),
        ],
        medians={"median_sale_price": when(is_sale, col("price"))},
    )
    return join_null_safe(stores, catchment_stats, STORE, "left").fillna(
        0, ["sale_count", "rental_count"]
    )


def _index_by_chain(stores: DataFrame) -> RadiusIndex:
    """Index stores by `chain`, a name shared by several stores. Unique names can be summed without a distinct count."""
    chains = (
        stores.groupBy("name")
        .count()
        .filter(col("count") > 1)
        .select("name", col("name").alias("chain"))
    )
    weights = {
        "stores": lit(1),
        "own_names": (isnotnull("name") & isnull("chain")).cast("int"),
    }
    return RadiusIndex(
        Lookup.of(chains).join(stores, ["name"], "left").withColumns(weights),
        list(weights),
        ["chain"],
    )


def with_nearby_store_counts(listings: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store counts within the short and long walking radii; null for listings without valid coordinates."""
    materialized, index = run_concurrently(
        stores.sparkSession,
        lambda: materialize(listings),
        lambda: _index_by_chain(stores),
    )
    count_aggs = {
        f"stores_{SHORT_WALK_M}m": F.sum(
            when(col("distance_m") <= SHORT_WALK_M, col("target.stores"))
        ),
        f"stores_{LONG_WALK_M}m": F.sum("target.stores"),
        f"names_{LONG_WALK_M}m": F.sum("target.own_names")
        + count_distinct("target.chain"),
    }
    # Listings in the same building share coordinates, so search each distinct point only once.
    nearby = index.within(
        materialized.select(*POINT_COLUMNS).distinct(), [SHORT_WALK_M, LONG_WALK_M]
    )
    counts_by_point = Lookup.of(
        nearby.groupBy(*POINT_COLUMNS).agg(
            *[agg.alias(name) for name, agg in count_aggs.items()]
        )
    )
    with_counts = counts_by_point.join(materialized, POINT_COLUMNS, "left")
    return with_counts.withColumns(
        {name: when(is_valid_point(), zeroifnull(name)) for name in count_aggs}
    )


def deduplicate_stores(stores: DataFrame, metres: float) -> DataFrame:
    """Merge duplicate records into one row per store at their mean position. Unnamed records are never merged."""
    normalized = materialize(
        stores.select(
            normalize_name("name", blanks=" \t\r\n").alias("name_key"), *POINT_COLUMNS
        )
    )
    merged_stores = (
        with_cluster(normalized.dropna(subset="name_key"), ["name_key"], metres)
        .groupBy("name_key", "cluster")
        .agg(
            count("*").alias("entries"),
            *[avg(name).alias(name) for name in POINT_COLUMNS],
        )
    )
    unnamed_stores = normalized.filter(isnull("name_key")).withColumn("entries", lit(1))
    return merged_stores.drop("cluster").unionByName(unnamed_stores)


def store_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the saved grocery searches to CSV and return the store table loaded from it, including duplicates."""
    csv_path = new_scratch_path(spark, "stores")
    write_store_csv(
        parse_store_responses(read_table(spark, data_dir, "store_responses")), csv_path
    )
    return load_stores(Warehouse.temporary(spark), csv_path)


def nearest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest grocery store to every current sale and rental, however far, and the metres to it.

    Equally near stores are told apart by name. Both columns are null for a listing without a point.
    """
    listings, enricher = prepare_enrichment(
        lambda: read_current_listings(spark, data_dir),
        EnrichmentSources(stores=read_distinct_stores(spark, data_dir)),
    )
    return enricher.enrich(listings).drop(*POINT_COLUMNS)


def store_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the counts, distances and prices of current listings by nearest store.

    Each listing with valid coordinates is assigned to exactly one store. Stores with no listings have counts of 0.
    """
    return summarize_catchments(
        read_current_listings(spark, data_dir, "price"),
        read_distinct_stores(spark, data_dir),
    )


def stores_within_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the grocery stores and distinct store names within walking distance of each current sale listing.

    Uses great-circle distances and exact name matching.
    """
    sales = Listings(spark, data_dir, SALE).latest().select("mls_id", *POINT_COLUMNS)
    return with_nearby_store_counts(sales, read_distinct_stores(spark, data_dir)).drop(
        *POINT_COLUMNS
    )


def store_duplicate_groups(
    spark: SparkSession, data_dir: str, metres: float = 50
) -> DataFrame:
    """Deduplicate stores by clustering nearby records that have the same normalized name.

    Name matching ignores case and spacing. Clustering is transitive, so records in a cluster may be further apart than
    `metres`.
    """
    return deduplicate_stores(read_distinct_stores(spark, data_dir), metres)
