"""Geometry operations on the flood map. Source rivers are split across map sheets, and ponds may overlap them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    flatten,
    lit,
    posexplode,
    sha2,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from hearthgrid.functions.geojson import to_geojson, geometry_type, usable_polygons
from hearthgrid.operators.components import with_component_totals
from hearthgrid.operators.coverage import compute_cell_coverage
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.outlines import NO_POLYGONS, assemble_outlines
from hearthgrid.operators.overlay import Overlay
from hearthgrid.operators.partitioning import on_all_cores
from hearthgrid.operators.polygons import Edge, parse_shapes
from hearthgrid.operators.simplify import simplify_polygons
from hearthgrid.plans.surroundings.inputs import read_flood_polygons
from hearthgrid.scratch import (
    materialize,
    materialize_and_cleanup,
    scratch_scope,
    run_concurrently,
)
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.warehouse import Warehouse

FLOOD_OUTLINES = "flood_outlines"


class FloodZones:
    """Groups flood features into contiguous zones, each identified by its minimum feature_id.

    Identical shapes within a scenario are deduplicated before the overlay, with their minimum ID as the `owner`.
    """

    def __init__(self, features: DataFrame):
        self._features = features.withColumns(
            {"layer": col("return_period"), "digest": sha2("shape", 256)}
        )
        distinct_shapes = self._features.groupBy("layer", "digest").agg(
            F.min("feature_id").alias("owner"),
            count("*").alias("copies"),
            first("shape").alias("shape"),
        )
        parts = posexplode(usable_polygons("shape")).alias("part", "rings")
        self._polygons = materialize(
            distinct_shapes.select("layer", "digest", "owner", "copies", parts)
        )
        self._overlay = Overlay(self._polygons)

    def members(self) -> DataFrame:
        """Return each valid feature with its zone_id and the zone's feature count."""
        features = Lookup.of(self._zones_of_owners()).join(
            self._features.drop("shape"), ["layer", "digest"]
        )
        return features.select(
            "feature_id", "return_period", "zone_id", "zone_features"
        )

    def outlines(self) -> DataFrame:
        """Return each zone's dissolved outline as GeoJSON, with its area in square degrees and perimeter in degrees."""
        zone_lookup, edges = run_concurrently(
            self._features.sparkSession,
            lambda: Lookup.of(self._zones_of_owners().drop("digest")),
            lambda: materialize(self._overlay.outline_edges()),
        )
        # Measure x from a meridian through the zone to avoid the floating-point cancellation of a distant origin.
        edge, meridian = Edge.of_row(), col("meridian")
        area = F.sum(
            ((edge.x1 - meridian) + (edge.x2 - meridian)) / 2 * (edge.y2 - edge.y1)
        )
        aggs = [area.alias("area"), F.sum(edge.length()).alias("length")]
        dissolved = assemble_outlines(
            zone_lookup.join(edges, ["layer", "owner"]), ["zone_id"], *aggs
        )
        zones = zone_lookup.rows.filter(col("owner") == col("zone_id"))
        return zones.join(dissolved, "zone_id", "left").select(
            col("layer").alias("return_period"),
            "zone_id",
            col("zone_features").alias("features"),
            zeroifnull("area").alias("area_sq_deg"),
            zeroifnull("length").alias("boundary_deg"),
            coalesce("outline", lit(NO_POLYGONS)).alias("outline"),
        )

    def _zones_of_owners(self) -> DataFrame:
        first_longitude = col("rings")[0][0][0].alias("longitude")
        owners = self._polygons.filter(col("part") == 0).select(
            "layer", "digest", "owner", "copies", first_longitude
        )
        return with_component_totals(
            owners,
            "owner",
            self._overlay.touching_owners(),
            F.min("owner").alias("zone_id"),
            F.sum("copies").alias("zone_features"),
            F.min("longitude").alias("meridian"),
        )


def dissolve_flood_map(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Dissolve features into zone outlines and overwrite the outlines table."""
    with scratch_scope(warehouse.spark):
        return warehouse.replace(FLOOD_OUTLINES, FloodZones(features).outlines())


def compute_coverage_by_cell(polygons: DataFrame, cells_per_degree: int) -> DataFrame:
    """Compute the fraction of each grid cell covered by each scenario's polygons, using the outline of their union."""
    layers = polygons.select(
        col("return_period").alias("layer"), xxhash64("rings").alias("owner"), "rings"
    )
    outline = materialize_and_cleanup(
        polygons.sparkSession, lambda: Overlay(materialize(layers)).outline_edges()
    )
    return compute_cell_coverage(
        outline.withColumnRenamed("layer", "return_period"),
        ["return_period"],
        cells_per_degree,
    )


def simplify_features(features: DataFrame, tolerance: float) -> DataFrame:
    """Return each valid feature as simplified GeoJSON of the same type, with position counts before and after."""
    valid_features = parse_shapes(features).dropna(subset="polygons")
    simplified = col("kept")
    is_polygon = geometry_type(col("shape")) == "Polygon"
    return valid_features.withColumn(
        "kept", simplify_polygons("polygons", tolerance)
    ).select(
        "feature_id",
        size(flatten("polygons")).alias("rings"),
        size(flatten(flatten("polygons"))).alias("positions_before"),
        size(flatten(flatten(simplified))).alias("positions_after"),
        when(is_polygon, to_geojson("Polygon", simplified[0]))
        .otherwise(to_geojson("MultiPolygon", simplified))
        .alias("shape"),
    )


def flood_connected_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flood feature to a zone: a connected component of intersecting features within its scenario.

    One shared point connects two features, but gaps are not bridged. An island in another feature's hole is a
    separate zone.
    """
    return materialize_and_cleanup(
        spark,
        lambda: FloodZones(read_table(spark, data_dir, "flood_features")).members(),
    )


def flood_zone_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each flood zone into one outline without internal edges or overlaps, and return the stored table.

    Dry areas enclosed by a zone become holes. Area and perimeter are planar measurements in longitude/latitude.
    """
    return dissolve_flood_map(
        Warehouse.temporary(spark), read_table(spark, data_dir, "flood_features")
    )


def flood_cover_by_cell(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 64
) -> DataFrame:
    """Return the flooded fraction of each grid cell per scenario, for a heat map. Overlaps are counted once."""
    return compute_coverage_by_cell(
        read_flood_polygons(spark, data_dir), cells_per_degree
    )


def flood_shape_simplify(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0005
) -> DataFrame:
    """Simplify each flood feature for map rendering, with a maximum deviation of `tolerance` degrees.

    Features are simplified independently, so gaps may appear between them. Use the original shapes to assess risk.
    """
    features = read_table(spark, data_dir, "flood_features").select(
        "feature_id", "shape"
    )
    return simplify_features(on_all_cores(features), tolerance)
