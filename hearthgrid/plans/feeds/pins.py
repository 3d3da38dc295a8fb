"""Repair listing coordinates (map pins). A mislocated listing fails every commute check and appears flood-safe."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    reverse,
    struct,
    substring,
    when,
)

from hearthgrid.feeds import SALE
from hearthgrid.functions.sphere import POINT_COLUMNS, distance_m, is_valid_point
from hearthgrid.functions.text import ascii_upper, null_if_empty
from hearthgrid.operators import constraints
from hearthgrid.operators.cleaning import clean
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.medians import summarize
from hearthgrid.plans.feeds.listings import Listings
from hearthgrid.scratch import materialize, run_concurrently

MIN_NEIGHBOURS = 3
MAX_ANCHOR_DISTANCE_M = 100_000


def _is_plausible(pin: Column) -> Column:
    return is_valid_point(pin[0], pin[1]) & ((pin[0] != 0) | (pin[1] != 0))


def _compute_anchors(listings: DataFrame, area_col: str) -> Lookup:
    """Compute each area's anchor, the median of its plausible pins, if it has at least MIN_NEIGHBOURS of them."""
    pin = col("pin")
    plausible_df = listings.filter(isnotnull(area_col) & _is_plausible(pin))
    medians = summarize(
        plausible_df, [area_col], [count("*").alias("pins")], {"x": pin[0], "y": pin[1]}
    )
    return Lookup.of(
        medians.filter(col("pins") >= MIN_NEIGHBOURS).select(
            area_col, array("x", "y").alias(f"of_{area_col}")
        )
    )


def repair_pins(sales: DataFrame) -> DataFrame:
    """Return each `mls_id` with its repair `status` and coordinates.

    Expects a `postal_code` column and a `pin` column of [longitude, latitude] arrays.
    """
    postcode = ascii_upper(null_if_empty("postal_code"))
    listings = materialize(
        sales.select(
            "mls_id",
            "pin",
            postcode.alias("code"),
            substring(postcode, 1, 3).alias("district"),
        )
    )
    postcode_anchors, district_anchors = run_concurrently(
        sales.sparkSession,
        lambda: _compute_anchors(listings, "code"),
        lambda: _compute_anchors(listings, "district"),
    )
    listings_with_anchors = district_anchors.join(
        postcode_anchors.join(listings, ["code"], "left"), ["district"], "left"
    )
    pin = col("pin")
    anchor = coalesce("of_code", "of_district")

    def is_near_anchor(point: Column) -> Column:
        return _is_plausible(point) & (
            distance_m(point[0], point[1], anchor[0], anchor[1])
            <= MAX_ANCHOR_DISTANCE_M
        )

    def build_result(status: str, point: Column) -> Column:
        return struct(
            lit(status).alias("status"),
            *(point[i].alias(axis) for i, axis in enumerate(POINT_COLUMNS)),
        )

    repair_result = (
        when(
            is_near_anchor(pin) | (_is_plausible(pin) & anchor.isNull()),
            build_result("kept", pin),
        )
        .when(is_near_anchor(reverse(pin)), build_result("swapped", reverse(pin)))
        .when(anchor.isNotNull(), build_result("imputed", anchor))
        .otherwise(build_result("unknown", anchor))
    )
    return listings_with_anchors.select(
        "mls_id", repair_result.alias("repaired")
    ).select("mls_id", "repaired.*")


def sale_pin_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current sale's coordinates: unchanged, with the axes swapped, or imputed from its postal code.

    The anchor is the postal code's median pin, falling back to the district's if the postal code has too few pins. A
    pin is kept if it is within 100 km of the anchor, and (0, 0) is treated as missing. Repaired pins are not used to
    compute anchors.
    """
    cleaned_df = clean(
        SALE, Listings(spark, data_dir, SALE).latest_records()
    ).withColumn("pin", array(*POINT_COLUMNS))
    return repair_pins(constraints.accepted(SALE, cleaned_df))
