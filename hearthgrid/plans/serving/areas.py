"""Compute the geographic area that satisfies each saved search's commute, flood and grocery constraints.

Each distinct constraint is converted once to chords on shared latitude scanlines, however many searches use it. On each
scanline, a search's area is the intersection of its commute band and store radius chords, minus the flood chords.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    asin,
    coalesce,
    col,
    collect_set,
    concat,
    cos,
    degrees,
    explode,
    expr,
    format_string,
    greatest,
    lead,
    least,
    lit,
    pi,
    radians,
    rint,
    sin,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from hearthgrid.functions.geojson import bounding_box_aggs
from hearthgrid.functions.sphere import EARTH_RADIUS_M, POINT_COLUMNS, distance_m
from hearthgrid.operators.enrichment import (
    SCENARIOS,
    EnrichmentSources,
    check_scenarios,
)
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.outlines import assemble_outlines
from hearthgrid.operators.partitioning import repartition_by_keys
from hearthgrid.operators.polygons import cells_between, edge_rows
from hearthgrid.operators.routes import BAND
from hearthgrid.operators.scanlines import (
    WIDTH_EPSILON,
    compute_scanline_chords,
    build_shared_scanlines,
    merge_chords,
    build_stepped_outline,
)
from hearthgrid.plans.surroundings.inputs import read_surroundings
from hearthgrid.scratch import materialize, new_scratch_path, materialize_and_cleanup
from hearthgrid.sources.exchange import write_features
from hearthgrid.sources.tables import read_table

# Every point is within 27 m of its scanline and snapping moves an edge at most 14 m, so outlines are accurate to about 30 m.
SCANLINES_PER_DEGREE = 2048
STEPS_PER_DEGREE = 8192

_SCANLINE_KEYS = ["south", "north"]


def _weighted_constraints(searches: DataFrame) -> DataFrame:
    """Return one row per search and distinct constraint, with its `weight` and the search's required total (`needs`)."""
    bands = array_distinct(
        transform("commutes", lambda band: coalesce(to_json(band), lit("no band")))
    )
    required = array_compact(array_append(bands, _grocery_constraint_name()))
    with_required = searches.select(
        "search_id",
        size(required).alias("needs"),
        "avoid_flood",
        required.alias("wanted"),
    )
    constraints = explode(
        array_compact(array_append("wanted", when(col("avoid_flood"), "flood")))
    ).alias("limit")
    weight = when(col("limit") == "flood", -1).otherwise(1)
    return with_required.select("search_id", "needs", constraints).withColumn(
        "weight", weight
    )


def _grocery_constraint_name() -> Column:
    return concat(lit("within "), col("max_m_to_grocery").cast("string"))


def _intersects_bbox(bbox: Row) -> Column:
    """Check whether the bounding box of a row's `rings` intersects `bbox`."""
    longitudes, latitudes = (
        expr(f"transform(rings[0], position -> position[{axis}])") for axis in (0, 1)
    )
    overlaps_longitude = (array_min(longitudes) <= bbox.east) & (
        array_max(longitudes) >= bbox.west
    )
    return (
        overlaps_longitude
        & (array_min(latitudes) <= bbox.north)
        & (array_max(latitudes) >= bbox.south)
    )


def _store_chords(
    stores: DataFrame, radii: list[float], bbox: Row, scanlines: Lookup
) -> DataFrame:
    """Compute circle chords for each radius around the stores that could be nearest to some point in `bbox`."""
    west, south, east, north = (lit(side).cast("double") for side in bbox)
    longitude, latitude, y = *map(col, POINT_COLUMNS), col("y")
    centre_distance = distance_m(
        longitude, latitude, (west + east) / 2, (south + north) / 2
    )
    bbox_span = radians(east - west + north - south) * EARTH_RADIUS_M
    candidates = (
        stores.select(*POINT_COLUMNS)
        .distinct()
        .filter(
            centre_distance
            <= stores.select(F.min(centre_distance)).scalar() + bbox_span
        )
    )

    angle = least(col("max_m_to_grocery") / EARTH_RADIUS_M, pi())
    min_lat = greatest(latitude - degrees(angle), south)
    max_lat = least(latitude + degrees(angle), north)
    circles = candidates.withColumn(
        "max_m_to_grocery", explode(lit(radii).cast("array<double>"))
    )
    strips = repartition_by_keys(
        circles.filter(min_lat <= max_lat), *POINT_COLUMNS
    ).withColumn("strip", cells_between(min_lat, max_lat, SCANLINES_PER_DEGREE))
    # The haversine formula, solved for the difference in longitude.
    longitude_term = F.pow(sin(angle / 2), 2) - F.pow(sin(radians(y - latitude) / 2), 2)
    sine = sqrt(longitude_term / (cos(radians(latitude)) * cos(radians(y))))
    half_width = when(sine < 1, degrees(2 * asin(sine))).otherwise(360)
    endpoints = [
        (longitude - half_width).alias("west"),
        (longitude + half_width).alias("east"),
    ]
    return (
        scanlines.join(strips, ["strip"])
        .filter(longitude_term > 0)
        .select(
            _grocery_constraint_name().alias("limit"), *_SCANLINE_KEYS, y, *endpoints
        )
    )


def _search_area_chords(
    searches: DataFrame, surroundings: EnrichmentSources
) -> DataFrame:
    """Return the chords of each search's area, with columns search_id, south, north, west and east."""
    constraints = Lookup.of(_weighted_constraints(searches))
    named_bands = surroundings.bands.select(
        to_json(struct(*BAND)).alias("limit"), "rings"
    )
    bands = materialize(constraints.join_even(named_bands, ["limit"], "left_semi"))
    bbox = bands.agg(*bounding_box_aggs("rings")).first()
    flood = surroundings.flood.filter(
        col("return_period").isin(*SCENARIOS) & _intersects_bbox(bbox)
    ).select(lit("flood"), "rings")
    edges = materialize(edge_rows(bands.union(flood), ["limit"]))
    scanlines = Lookup.of(build_shared_scanlines(edges, SCANLINES_PER_DEGREE))

    strips = edges.withColumn(
        "strip", cells_between(col("y1"), col("y2"), SCANLINES_PER_DEGREE)
    )
    polygon_chords = compute_scanline_chords(
        scanlines.join(strips, ["strip"]), ["limit", *_SCANLINE_KEYS]
    ).drop("height")
    # Searches are configuration, so there are few enough distinct radii to collect to the driver.
    radii = (
        searches.filter(col("max_m_to_grocery") > 0)
        .agg(collect_set("max_m_to_grocery"))
        .first()[0]
    )
    chords = merge_chords(
        polygon_chords.unionByName(
            _store_chords(surroundings.stores, radii, bbox, scanlines)
        ),
        ["limit", *_SCANLINE_KEYS],
    )

    deltas = expr("stack(2, west, weight, east, -weight) AS (west, change)")
    events = constraints.join(chords, ["limit"]).select(
        "search_id", "needs", *_SCANLINE_KEYS, deltas
    )
    sweep_window = Window.partitionBy("search_id", "south").orderBy("west")
    intervals = events.withColumns(
        {
            "met": F.sum("change").over(sweep_window),
            "east": lead("west").over(sweep_window),
        }
    )
    matching_intervals = intervals.filter(
        (col("met") == col("needs")) & (col("east") - col("west") > WIDTH_EPSILON)
    )
    return matching_intervals.select("search_id", *_SCANLINE_KEYS, "west", "east")


def compute_search_areas(
    searches: DataFrame, surroundings: EnrichmentSources
) -> DataFrame:
    """Compute `area_km2` and a GeoJSON `outline` (null if the area is empty) for each search with a commute band."""
    check_scenarios(surroundings.flood)
    searches = searches.filter(size("commutes") > 0)
    chords = materialize(_search_area_chords(searches, surroundings))

    height = sin(radians("north")) - sin(radians("south"))
    area = (
        F.sum(radians(col("east") - col("west")) * height)
        * (EARTH_RADIUS_M / 1000) ** 2
    )
    snapped = {
        side: rint(col(side) * STEPS_PER_DEGREE) / STEPS_PER_DEGREE
        for side in ("west", "east")
    }
    outlines = assemble_outlines(
        build_stepped_outline(chords.withColumns(snapped), ["search_id"]), ["search_id"]
    )
    areas = (
        chords.groupBy("search_id")
        .agg(area.alias("area_km2"))
        .join(outlines, "search_id", "left")
    )
    return (
        searches.select("search_id")
        .join(areas, "search_id", "left")
        .fillna(0, "area_km2")
    )


def save_search_areas(
    searches: DataFrame, surroundings: EnrichmentSources, output_dir: str
) -> DataFrame:
    """Write each search's area to `<search_id>.geojson` for mapping, and return the areas."""
    areas = materialize_and_cleanup(
        searches.sparkSession, lambda: compute_search_areas(searches, surroundings)
    )
    features = areas.withColumn("file_path", format_string("%d.geojson", "search_id"))
    write_features(
        features.withColumnRenamed("outline", "shape"),
        output_dir,
        "search_id",
        ["area_km2"],
    )
    return areas


def saved_search_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area matching each saved search, independent of current listings, and save it as GeoJSON.

    The area lies inside all of the search's commute bands, within its maximum distance of a store and, if requested,
    outside both flood scenarios. Feed, price and room filters are ignored.
    """
    searches = read_table(spark, data_dir, "saved_searches")
    return save_search_areas(
        searches, read_surroundings(spark, data_dir), new_scratch_path(spark, "areas")
    )
