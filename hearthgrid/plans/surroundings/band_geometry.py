"""Audit the nesting of commute bands and compute overlap areas between places."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    cos,
    floor,
    greatest,
    lead,
    least,
    lit,
    radians,
    row_number,
    stack,
    when,
)

from hearthgrid.feeds import RENTAL
from hearthgrid.functions.logic import bit_mask
from hearthgrid.functions.sphere import EARTH_RADIUS_M, POINT_COLUMNS
from hearthgrid.operators.containment import ZoneIndex
from hearthgrid.operators.routes import BAND, ROUTE
from hearthgrid.operators.scanlines import (
    WIDTH_EPSILON,
    compute_adaptive_chords,
    trim_overlaps,
)
from hearthgrid.plans.surroundings.inputs import read_band_polygons
from hearthgrid.scratch import materialize
from hearthgrid.sources.tables import read_table

# Each step (a pair of consecutive bands) uses two bits of a 64-bit word, one per band.
_STEPS_PER_WORD = 32


def _steps(bands: DataFrame) -> DataFrame:
    """Pair consecutive bands on each route, returning the smaller band with next_cutoff, `word` index and bitmasks."""
    route_window = Window.partitionBy(*ROUTE).orderBy("cutoff_time")
    step_index = row_number().over(route_window) - 1
    step_columns = {
        "next_cutoff": lead("cutoff_time").over(route_window),
        "word": floor(step_index / _STEPS_PER_WORD),
        "own_bit": bit_mask(step_index % _STEPS_PER_WORD * 2),
        "next_bit": bit_mask(step_index % _STEPS_PER_WORD * 2 + 1),
    }
    return (
        bands.select(*BAND)
        .distinct()
        .withColumns(step_columns)
        .dropna(subset="next_cutoff")
    )


def audit_nesting(bands: DataFrame, locations: DataFrame) -> DataFrame:
    """Count distinct locations in each materialized band, and those lost and gained in the next larger band."""
    steps = materialize(_steps(bands))
    word_keys = [*ROUTE, "word"]
    cutoff_bits = stack(
        lit(2), "cutoff_time", "own_bit", "next_cutoff", "next_bit"
    ).alias("cutoff_time", "bit")
    band_masks = (
        steps.select(*word_keys, cutoff_bits)
        .groupBy(*word_keys, "cutoff_time")
        .agg(bit_or("bit").alias("bits"))
    )

    # Many locations fall within the same set of bands, so pre-aggregate by bit pattern before joining to the steps.
    pattern_counts = (
        ZoneIndex(bands.join(band_masks, BAND), [*word_keys, "bits"])
        .locate(locations, POINT_COLUMNS)
        .groupBy(*POINT_COLUMNS, *word_keys)
        .agg(bit_or("bits").alias("pattern"))
        .groupBy(*word_keys, "pattern")
        .count()
    )
    in_band, in_next = (
        col("pattern").bitwiseAND(col(bit)) != 0 for bit in ("own_bit", "next_bit")
    )
    conditions = {
        "locations_inside": in_band,
        "locations_lost": in_band & ~in_next,
        "locations_gained": in_next & ~in_band,
    }
    counts = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        steps.join(pattern_counts, word_keys, "left")
        .groupBy(*BAND, "next_cutoff")
        .agg(*counts)
    )


def _join_place_pairs(df: DataFrame, join_keys: list[str]) -> DataFrame:
    pairs = (
        df.alias("a")
        .join(df.alias("b"), join_keys)
        .filter(col("a.place_name") < col("b.place_name"))
    )
    return pairs.withColumns(
        {"place_a": col("a.place_name"), "place_b": col("b.place_name")}
    )


def compute_overlap_areas(bands: DataFrame, slabs_per_degree: int = 1024) -> DataFrame:
    """Compute the overlap in square kilometres per mode, cutoff and pair of places from a materialized band table."""
    join_keys = ["commute_mode", "cutoff_time"]
    pair_keys = [*join_keys, "place_a", "place_b"]
    chords = trim_overlaps(
        compute_adaptive_chords(bands, BAND, join_keys, slabs_per_degree),
        [*BAND, "strip"],
    )

    width = least("a.east", "b.east") - greatest("a.west", "b.west")
    area = (
        radians(width)
        * cos(radians("y"))
        * radians("a.height")
        * (EARTH_RADIUS_M / 1000) ** 2
    )
    intersections = _join_place_pairs(materialize(chords), [*join_keys, "y"]).filter(
        width > WIDTH_EPSILON
    )
    overlaps = intersections.groupBy(*pair_keys).agg(F.sum(area).alias("overlap_km2"))

    pairs = _join_place_pairs(bands.select(*BAND).distinct(), join_keys).select(
        *pair_keys
    )
    return pairs.join(overlaps, pair_keys, "left").fillna(0, "overlap_km2")


def band_nesting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each band nests within the next larger one by counting the rental locations lost and gained.

    A larger cutoff should never lose coverage, so any lost location indicates faulty router output.
    """
    locations = (
        read_table(spark, data_dir, RENTAL.table).select(*POINT_COLUMNS).distinct()
    )
    return audit_nesting(materialize(read_band_polygons(spark, data_dir)), locations)


def commute_overlap_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area in square kilometres within commuting range of two places, for households with two commutes.

    Returns a row for each pair of places with bands of the same mode and cutoff, with 0 if they do not overlap.
    """
    return compute_overlap_areas(materialize(read_band_polygons(spark, data_dir)))
