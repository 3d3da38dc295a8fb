"""Entity resolution for homes that were delisted and relisted under a new ID, which makes them look like new listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    replace,
    upper,
)

from hearthgrid.feeds import SALE
from hearthgrid.functions.text import normalize_name, null_if_empty
from hearthgrid.operators.components import with_component_totals
from hearthgrid.operators.joins import Lookup
from hearthgrid.scratch import materialize
from hearthgrid.sources.tables import read_table


def _marks() -> Column:
    """Return the match keys that identify a home across IDs: listing number and normalized address. Either may be null."""
    postal_code = null_if_empty(upper(replace("postalcode", lit(" "))))
    # Spaces are stripped from the postal code, so the delimiter is unambiguous and different addresses cannot collide.
    address_key = concat(
        lit("address "), postal_code, lit(" "), normalize_name("addresstext")
    )
    return array(concat(lit("number "), null_if_empty("mlsnumber")), address_key)


def link_relistings(raw: DataFrame) -> DataFrame:
    """Assign each sale ID to a home: the connected component of IDs linked by shared match keys."""
    versions = raw.dropna(subset="id").groupBy(
        "id", "mlsnumber", "postalcode", "property.address.addresstext"
    )
    versions = materialize(versions.agg(F.min("scrape_day").alias("first_day")))
    match_keys = versions.select("id", explode(_marks()).alias("mark")).dropna()

    # Link each ID to the minimum ID with the same match key, so a key shared by n IDs yields O(n) edges, not O(n^2).
    id_ranges = match_keys.groupBy("mark").agg(
        F.min("id").alias("least_id"), F.max("id").alias("greatest_id")
    )
    shared_keys = Lookup.of(id_ranges.filter(col("least_id") < col("greatest_id")))
    edges = (
        shared_keys.join(match_keys, ["mark"])
        .filter(col("least_id") < col("id"))
        .select("least_id", "id")
    )

    homes = with_component_totals(
        versions.groupBy("id").agg(F.min("first_day").alias("first_day")),
        "id",
        edges.toDF("a", "b"),
        F.min("id").alias("home_id"),
        count("*").alias("home_ids"),
        F.min("first_day").alias("home_first_day"),
    )
    return homes.select("id", "home_id", "home_ids", "first_day", "home_first_day")


def relisting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the sale IDs of relisted homes by listing number or address, and find each home's original first-seen date.

    A home is identified by its minimum ID. Addresses are matched together with their postal codes, ignoring case and
    spacing.
    """
    return link_relistings(read_table(spark, data_dir, SALE.table))
