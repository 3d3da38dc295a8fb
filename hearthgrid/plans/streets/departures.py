"""Outbound driving isochrones for each place. One-way streets make outbound and inbound travel times differ."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit

from hearthgrid.functions.logic import is_true
from hearthgrid.operators.contours import contour_edges
from hearthgrid.operators.outlines import assemble_outlines
from hearthgrid.operators.routes import BAND, CUTOFFS
from hearthgrid.plans.streets.isochrones import min_travel_time_per_cell
from hearthgrid.plans.streets.network import StreetMap
from hearthgrid.plans.streets.travel import CAR, minutes_to_places, moves
from hearthgrid.scratch import materialize, new_scratch_path, run_concurrently
from hearthgrid.sources.exchange import read_isochrone_json, write_isochrone_json
from hearthgrid.sources.tables import read_table

# A band consists of every grid cell (about 110 m high) containing a reachable road sample, plus its neighbours. This
# covers all the road between samples and extends no more than about 320 m from it.
CELLS_PER_DEGREE = 1024
NEIGHBOUR_RADIUS_CELLS = 1.5


def save_departure_bands(
    streets: StreetMap, places: DataFrame, json_path: str
) -> DataFrame:
    """Write the bands as isochrone JSON to a dedicated directory, then read them back and add node counts.

    `nodes` counts nodes reachable within the cutoff, and `outbound_only` counts those with no return trip within it.
    """
    directed_edges = materialize(moves(streets.segments(), [CAR]))
    outbound, inbound = run_concurrently(
        places.sparkSession,
        lambda: materialize(
            minutes_to_places(directed_edges, places, [CAR], leaving=True)
        ),
        lambda: minutes_to_places(directed_edges, places, [CAR]).withColumnRenamed(
            "cost", "cost_back"
        ),
    )
    # Add zero-cost self-loops so nodes with no outgoing edge, such as the end of a one-way street, are rasterized.
    self_loops = directed_edges.withColumns({"start": col("end"), "minutes": lit(0.0)})
    cells = min_travel_time_per_cell(
        directed_edges.unionByName(self_loops), outbound, CELLS_PER_DEGREE, leaving=True
    )
    contours = contour_edges(
        cells,
        ["origin", "network"],
        CUTOFFS,
        CELLS_PER_DEGREE,
        NEIGHBOUR_RADIUS_CELLS,
        cost_per_cell=0,
    )
    write_isochrone_json(
        assemble_outlines(contours, ["origin", "network", "level"]).toDF(
            *BAND, "shape"
        ),
        json_path,
    )

    cutoff = col("cutoff_time")
    node_counts = (
        outbound.join(inbound, ["origin", "node_id"], "left")
        .withColumn("cutoff_time", explode(lit(list(CUTOFFS))))
        .filter(col("cost") <= cutoff)
        .groupBy(col("origin").alias("place_name"), cutoff)
        .agg(
            count("*").alias("nodes"),
            count_if(~is_true(col("cost_back") <= cutoff)).alias("outbound_only"),
        )
    )
    saved_bands = read_isochrone_json(places.sparkSession, json_path).drop(
        "commute_mode"
    )
    return node_counts.join(saved_bands, ["place_name", "cutoff_time"])


def departure_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outbound driving isochrones for each place and cutoff from the street network, and save them as GeoJSON.

    Partially traversed segments count up to the point reached. A place's bands are always nested.
    """
    streets = StreetMap.read(spark, data_dir)
    places = read_table(spark, data_dir, "places")
    return save_departure_bands(streets, places, new_scratch_path(spark, "departures"))
