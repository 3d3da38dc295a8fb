"""Build and persist the routing graph of junctions and edges.

Most street map nodes are shape points that only describe road geometry. Excluding them makes the graph several times
smaller; they are stored in a separate table for rendering.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by, when

from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.ranking import with_preceding_max
from hearthgrid.plans.streets.network import ROAD_TAGS, StreetMap
from hearthgrid.plans.streets.travel import CAR, WALK
from hearthgrid.scratch import materialize, scratch_scope, run_concurrently
from hearthgrid.sources.warehouse import Warehouse

JUNCTIONS, EDGES, EDGE_POINTS = GRAPH_TABLES = (
    "street_junctions",
    "street_edges",
    "street_edge_points",
)
EDGE_KEYS = ["way_id", "from_seq"]


class StreetGraph(NamedTuple):
    """Routing graph tables: junctions with coordinates and `degree`, edges, and edge points with sort key `seq`."""

    junctions: DataFrame
    edges: DataFrame
    edge_points: DataFrame


def find_junctions(segments: DataFrame) -> DataFrame:
    """Return all segment endpoints except shape points, which a single way passes through exactly once."""
    endpoints = segments.selectExpr(
        "stack(2, a, a_seq, b, b_seq) AS (node, seq)", "way_id"
    )
    degree = count("*")
    occurs_once = (F.min("way_id") == F.max("way_id")) & (F.min("seq") == F.max("seq"))
    by_node = endpoints.select("node.*", "way_id", "seq").groupBy(
        "node_id", *POINT_COLUMNS
    )
    nodes = by_node.agg(
        degree.alias("degree"), (occurs_once & (degree == 2)).alias("is_bend")
    )
    return nodes.filter("NOT is_bend").drop("is_bend")


def _assign_segments_to_edges(segments: DataFrame, junctions: DataFrame) -> DataFrame:
    """Add `from_seq` to each segment by forward-filling the last junction's sequence number along its way."""
    junction_lookup = Lookup.of(junctions.select("node_id", lit(True).alias("opens")))
    flagged = materialize(
        junction_lookup.join(
            segments.withColumn("node_id", col("a.node_id")), ["node_id"], "left"
        )
    )
    edge_start_seq = when(col("opens"), col("a_seq"))
    with_previous_junction = with_preceding_max(
        flagged, ["way_id"], "a_seq", edge_start_seq
    )
    return with_previous_junction.withColumn(
        "from_seq", coalesce(edge_start_seq, "greatest")
    )


def _aggregate_edges(edge_segments: DataFrame) -> DataFrame:
    edges = edge_segments.groupBy(*EDGE_KEYS, *ROAD_TAGS).agg(
        F.max("b_seq").alias("to_seq"),
        min_by("a.node_id", "a_seq").alias("from_node"),
        max_by("b.node_id", "b_seq").alias("to_node"),
        count("*").alias("segments"),
        F.sum("length_m").alias("length_m"),
    )
    access_columns = {
        "forward_minutes": CAR.minutes(lit(True)),
        "backward_minutes": CAR.minutes(lit(False)),
        "is_walkable": WALK.speed().isNotNull(),
    }
    return edges.withColumns(access_columns).drop(*ROAD_TAGS)


def _edge_points(edge_segments: DataFrame) -> DataFrame:
    endpoints = edge_segments.selectExpr(
        *EDGE_KEYS,
        "stack(2, a_seq = from_seq, a_seq, a, true, b_seq, b) AS (is_new, seq, node)"
    )
    return (
        endpoints.filter("is_new")
        .select(*EDGE_KEYS, "seq", "node.*")
        .sortWithinPartitions(*EDGE_KEYS, "seq")
    )


def build_graph(
    warehouse: Warehouse, streets: StreetMap, force: bool = False
) -> StreetGraph:
    """Return the stored graph, building it from the street map if any table is missing or `force` is set.

    The three tables are written atomically. Every segment belongs to exactly one edge. A missing node splits its
    way, overlapping ways keep separate edges, and an isolated closed way becomes a single self-loop.
    """
    if force or not all(table in warehouse for table in GRAPH_TABLES):
        with scratch_scope(warehouse.spark), warehouse.transaction():
            segments = materialize(streets.segments())
            edge_segments = _assign_segments_to_edges(
                segments, warehouse.replace(JUNCTIONS, find_junctions(segments))
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.replace(EDGES, _aggregate_edges(edge_segments)),
                lambda: warehouse.replace(EDGE_POINTS, _edge_points(edge_segments)),
            )
    return StreetGraph(*map(warehouse.read, GRAPH_TABLES))


def street_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the routing graph, and return its edges with their lengths, driving times and walking access.

    Forward and backward driving times are relative to the way's node order, and are null where cars are not allowed.
    """
    return build_graph(
        Warehouse.temporary(spark), StreetMap.read(spark, data_dir)
    ).edges
