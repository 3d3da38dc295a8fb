"""Split the street map into segments, clip it to a city and find its connected components."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    floor,
    isnotnull,
    lit,
    min_by,
    struct,
)

from hearthgrid.city import STREET_MAP_BBOX
from hearthgrid.functions.sphere import distance_m, is_valid_point
from hearthgrid.operators.components import connected_components
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.ranking import with_previous
from hearthgrid.operators.tiles import Box
from hearthgrid.scratch import materialize, run_concurrently, stage
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.warehouse import Warehouse

MAP_TABLES = ("map_nodes", "map_ways", "map_way_nodes")
ROAD_TAGS = ("highway", "oneway", "maxspeed")


@dataclass(frozen=True)
class StreetMap:
    nodes: DataFrame
    ways: DataFrame
    way_nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(*(read_table(spark, data_dir, name) for name in MAP_TABLES))

    def segments(self) -> DataFrame:
        """Return consecutive road nodes as structs `a` and `b`, with `a_seq`, `b_seq`, length_m and way attributes.

        A missing node, or one with invalid coordinates, splits its way. Skew from high-degree nodes and very long
        ways is spread across tasks.
        """
        node = struct(
            "node_id", col("lon").alias("longitude"), col("lat").alias("latitude")
        ).alias("node")
        node_lookup, road_lookup = run_concurrently(
            self.nodes.sparkSession,
            lambda: Lookup.of(
                self.nodes.filter(is_valid_point("lon", "lat")).select("node_id", node)
            ),
            lambda: Lookup.of(
                self.ways.dropna(subset="highway").select("way_id", *ROAD_TAGS)
            ),
        )
        lagged = with_previous(
            self.way_nodes, ["way_id"], "seq", "seq", "node_id"
        ).filter(isnotnull("previous.seq"))
        pairs = lagged.select("way_id", "previous.*", "seq", "node_id").toDF(
            "way_id", "a_seq", "a_id", "b_seq", "b_id"
        )
        segments = road_lookup.join_costly(pairs, ["way_id"])
        for endpoint in ("a", "b"):
            segments = node_lookup.renamed(f"{endpoint}_id", endpoint).join_costly(
                segments, [f"{endpoint}_id"]
            )
        length = distance_m(
            col("a.longitude"), col("a.latitude"), col("b.longitude"), col("b.latitude")
        )
        return segments.select(
            "a", "b", length.alias("length_m"), *ROAD_TAGS, "way_id", "a_seq", "b_seq"
        )


def clip_map(warehouse: Warehouse, streets: StreetMap, box: Box) -> StreetMap:
    """Store the nodes in a bounding box and the complete ways that use them, so no road is cut at the boundary."""
    in_box = box.contains("lon", "lat")
    inside_nodes = Lookup.of(streets.nodes.filter(in_box).select("node_id"))
    inside_way_nodes = inside_nodes.join(
        streets.way_nodes.select("way_id", "node_id"), ["node_id"], "left_semi"
    )
    retained_way_ids = Lookup.of(inside_way_nodes.select("way_id").distinct())

    def write_clipped(table: str, df: DataFrame) -> DataFrame:
        return warehouse.replace(
            table, retained_way_ids.join(df, ["way_id"], "left_semi")
        )

    with warehouse.transaction():
        ways, way_nodes = run_concurrently(
            warehouse.spark,
            lambda: write_clipped("map_ways", streets.ways),
            lambda: write_clipped("map_way_nodes", streets.way_nodes),
        )
        outside_nodes = streets.nodes.filter(~in_box).join(
            way_nodes.select("node_id").distinct(), "node_id", "left_semi"
        )
        nodes = warehouse.replace(
            "map_nodes", streets.nodes.filter(in_box).unionByName(outside_nodes)
        )
    return StreetMap(nodes, ways, way_nodes)


def find_network_components(segments: DataFrame) -> DataFrame:
    """Label each node with its connected component (identified by minimum node ID) and flag the largest component."""
    edges = segments.select(
        floor(col("a.longitude") * 4), "a.latitude", "a.node_id", "b.node_id"
    )
    nodes = materialize(
        connected_components(edges.toDF("column", "latitude", "a", "b"))
    )
    sizes = nodes.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("component_nodes")
    )
    components = stage(
        sizes,
        main=min_by("component_id", array(-col("component_nodes"), "component_id")),
    )

    is_main = col("component_id") == lit(components.metrics["main"])
    labelled = (
        Lookup.staged(components)
        .join(nodes, ["component"])
        .withColumnRenamed("node", "node_id")
    )
    return labelled.select(
        "node_id", "component_id", "component_nodes", is_main.alias("is_main")
    )


def map_clip_to_box(
    spark: SparkSession, data_dir: str, box: Box = STREET_MAP_BBOX
) -> DataFrame:
    """Clip the regional street map to the city, and return each stored node with the number of ways that use it.

    A way is kept only if one of its nodes is inside the bounding box; crossing the box between two nodes is not enough.
    """
    clipped_map = clip_map(
        Warehouse.temporary(spark), StreetMap.read(spark, data_dir), box
    )
    way_counts = clipped_map.way_nodes.groupBy("node_id").agg(
        count_distinct("way_id").alias("kept_ways")
    )
    nodes = clipped_map.nodes.withColumn("in_box", box.contains("lon", "lat"))
    return nodes.join(way_counts, "node_id", "left").fillna(0, "kept_ways")


def street_network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's connected component, to detect disconnected streets before routing.

    The graph is treated as undirected, and roads that cross without sharing a node are not connected.
    """
    return find_network_components(StreetMap.read(spark, data_dir).segments())
