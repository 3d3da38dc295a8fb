"""Generate isochrones (travel-time bands) from the street network without an external router."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    try_divide,
)

from hearthgrid.functions.sphere import EARTH_RADIUS_M, POINT_COLUMNS
from hearthgrid.operators.contours import contour_edges
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.outlines import assemble_outlines
from hearthgrid.operators.polygons import Edge
from hearthgrid.operators.routes import BAND, CUTOFFS
from hearthgrid.plans.streets.network import StreetMap
from hearthgrid.plans.streets.travel import (
    TRAVEL_MODES,
    WALKING_SPEED,
    TravelMode,
    minutes_to_places,
    moves,
)
from hearthgrid.plans.surroundings.bands import expand_places_to_bands
from hearthgrid.scratch import materialize, new_scratch_path
from hearthgrid.sources.exchange import write_isochrone_json
from hearthgrid.sources.tables import read_table

# Bands are rasterized on grid cells about 200 m high. A trip may begin with a straight-line walk to the street.
CELLS_PER_DEGREE = 512
CELL_M = math.radians(1 / CELLS_PER_DEGREE) * EARTH_RADIUS_M
MAX_WALK_TO_STREET_M = 500

_TRIP_KEYS = ["origin", "network"]


def min_travel_time_per_cell(
    directed_edges: DataFrame,
    travel_times: DataFrame,
    cells_per_degree: int,
    leaving: bool = False,
) -> DataFrame:
    """Return the minimum travel time in minutes for each grid cell a street crosses, including partial edges.

    Each edge is sampled at intervals of less than one cell, starting from the endpoint closer in time to the place.
    """
    near, far = ("start", "end") if leaving else ("end", "start")
    edge = Edge(
        *(col(f"{node}.{axis}") for node in (near, far) for axis in POINT_COLUMNS)
    )
    extent = greatest(F.abs(edge.x2 - edge.x1), F.abs(edge.y2 - edge.y1))
    reachable_fraction = least(
        try_divide(CUTOFFS[-1] - col("cost"), "minutes"), lit(1.0)
    )
    samples = (
        Lookup.of(travel_times)
        .join(
            directed_edges.withColumn("node_id", col(f"{near}.node_id")),
            ["network", "node_id"],
        )
        .withColumn("steps", floor(extent * cells_per_degree) + 1)
        .withColumn(
            "step", explode(sequence(lit(0), floor(col("steps") * reachable_fraction)))
        )
    )
    fraction = col("step") / col("steps")
    return samples.groupBy(
        *_TRIP_KEYS,
        floor((edge.x1 + (edge.x2 - edge.x1) * fraction) * cells_per_degree).alias(
            "cell_x"
        ),
        floor((edge.y1 + (edge.y2 - edge.y1) * fraction) * cells_per_degree).alias(
            "cell_y"
        ),
    ).agg(F.min(col("cost") + col("minutes") * fraction).alias("cost"))


def build_isochrones(
    streets: StreetMap, places: DataFrame, modes: Sequence[TravelMode] = TRAVEL_MODES
) -> DataFrame:
    """Build an inbound isochrone per place, mode and cutoff, with the band key, area_km2 and a GeoJSON `shape`.

    A route's bands are always nested. Places without valid coordinates get null shapes.
    """
    directed_edges = materialize(moves(streets.segments(), modes))
    cells = min_travel_time_per_cell(
        directed_edges,
        minutes_to_places(directed_edges, places, modes),
        CELLS_PER_DEGREE,
    )
    walk_options = {
        "reach": MAX_WALK_TO_STREET_M / CELL_M,
        "cost_per_cell": CELL_M / (WALKING_SPEED * 1000 / 60),
    }
    contours = contour_edges(
        cells, _TRIP_KEYS, CUTOFFS, CELLS_PER_DEGREE, **walk_options
    )

    # Spherical area to the left of the directed contour edges, which follow parallels and meridians.
    area = (
        F.sum(radians(col("x1") - col("x2")) * sin(radians("y1")))
        * (EARTH_RADIUS_M / 1000) ** 2
    )
    isochrones = assemble_outlines(contours, [*_TRIP_KEYS, "level"], area).toDF(
        *BAND, "area_km2", "shape"
    )
    expected_bands = expand_places_to_bands(
        places.select("place_name"), [mode.name for mode in modes]
    )
    return expected_bands.join(isochrones, BAND, "left").fillna(0, "area_km2")


def save_isochrones(streets: StreetMap, places: DataFrame, json_path: str) -> DataFrame:
    """Build all isochrones and write them in the JSON format used to load the band table."""
    isochrones = materialize(build_isochrones(streets, places))
    write_isochrone_json(isochrones, json_path)
    return isochrones


def isochrone_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute isochrones for every place, mode and cutoff from the street network, and save them as GeoJSON."""
    streets = StreetMap.read(spark, data_dir)
    places = read_table(spark, data_dir, "places")
    return save_isochrones(streets, places, new_scratch_path(spark, "isochrones"))
