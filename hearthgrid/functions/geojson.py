"""GeoJSON polygons as nested arrays: polygons > rings (exterior first) > positions > [longitude, latitude]."""

from functools import cache
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    element_at,
    flatten,
    forall,
    get,
    get_json_object,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from hearthgrid.functions.text import normalize_json_object, parse_strict_json

RINGS_SCHEMA = "array<array<array<double>>>"
POLYGONS_SCHEMA = f"array<{RINGS_SCHEMA}>"


def geometry_type(geometry: Column) -> Column:
    return get_json_object(geometry, "$.type")


def _is_valid_ring(ring: Column) -> Column:
    is_finite = forall(
        ring,
        lambda position: (F.abs(get(position, 0)) < inf)
        & (F.abs(get(position, 1)) < inf),
    )
    return (size(ring) >= 4) & (ring[0] == element_at(ring, -1)) & is_finite


def _valid_polygons_or_null(polygons: Column) -> Column:
    has_valid_rings = forall(
        polygons, lambda rings: (size(rings) > 0) & forall(rings, _is_valid_ring)
    )
    return when((size(polygons) > 0) & has_valid_rings, polygons)


@cache
def usable_polygons(column: str) -> Column:
    """Parse a Polygon or MultiPolygon into an array of polygons, or null unless all rings are valid and closed.

    Coordinates are not checked against longitude and latitude bounds.
    """
    geometry = col(column)
    geom_type = geometry_type(geometry)
    single_polygon = array(
        parse_strict_json(geometry, f"struct<coordinates: {RINGS_SCHEMA}>")[
            "coordinates"
        ]
    )
    multi_polygon = parse_strict_json(
        geometry, f"struct<coordinates: {POLYGONS_SCHEMA}>"
    )["coordinates"]
    polygons = when(geom_type == "Polygon", single_polygon).when(
        geom_type == "MultiPolygon", multi_polygon
    )
    return transform(array(polygons), _valid_polygons_or_null)[0]


def invalid_geometry_reason(geometry: Column) -> Column:
    """Return the reason code for a geometry rejected by `usable_polygons`."""
    return (
        when(normalize_json_object(geometry).isNull(), "no_geometry")
        .when(geometry_type(geometry).isin("Polygon", "MultiPolygon"), "bad_rings")
        .otherwise("not_a_polygon")
    )


def to_geojson(geom_type: str, coordinates: Column) -> Column:
    return to_json(
        struct(lit(geom_type).alias("type"), coordinates.alias("coordinates"))
    )


def bounding_box(rings: Column | str) -> dict[str, Column]:
    """Return the west, south, east and north bounds of the given rings."""
    longitudes = transform(flatten(rings), lambda position: position[0])
    latitudes = transform(flatten(rings), lambda position: position[1])
    return {
        "west": array_min(longitudes),
        "south": array_min(latitudes),
        "east": array_max(longitudes),
        "north": array_max(latitudes),
    }


def bounding_box_aggs(rings: Column | str) -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of polygons: west, south, east and north."""
    bound_aggs = zip(bounding_box(rings).items(), (F.min, F.min, F.max, F.max))
    return [agg_func(bound).alias(name) for (name, bound), agg_func in bound_aggs]
