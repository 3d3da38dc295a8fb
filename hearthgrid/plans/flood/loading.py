"""Load each scenario's polygons from GeoJSON FeatureCollections into the flood map table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    posexplode,
    zeroifnull,
)

from hearthgrid.functions.geojson import bounding_box_aggs
from hearthgrid.operators.polygons import parse_shapes, select_invalid_shapes
from hearthgrid.scratch import materialize, new_scratch_path, run_concurrently
from hearthgrid.sources.exchange import (
    read_feature_collections,
    write_feature_collections,
)
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.warehouse import Warehouse

FLOOD_MAP = "flood_map"
UNUSABLE_FEATURES = "unusable_flood_features"


def scenario_name() -> Column:
    return format_string("1 in %d chance flood", "return_period").alias("scenario")


def load_scenario(
    warehouse: Warehouse, return_period: int, path: str, start_afresh: bool = False
) -> None:
    """Overwrite one scenario's partition with its deduplicated polygons, or the whole flood map if `start_afresh`.

    The `features` column counts each valid feature against its first polygon only, so it sums to the number of
    valid features.
    """
    features = read_feature_collections(warehouse.spark, path).withColumn(
        "return_period", lit(return_period)
    )
    parsed = materialize(parse_shapes(features))
    polygons = (
        parsed.select("return_period", posexplode("polygons").alias("part", "rings"))
        .groupBy("return_period", "rings")
        .agg(count_if(col("part") == 0).alias("features"))
    )

    def write_partition(table: str, df: DataFrame) -> None:
        if start_afresh:
            warehouse.forget(table)
        warehouse.replace_partitions(table, df, [return_period], by="return_period")

    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            lambda: write_partition(FLOOD_MAP, polygons),
            lambda: write_partition(UNUSABLE_FEATURES, select_invalid_shapes(parsed)),
        )


def load_flood_map(warehouse: Warehouse, scenario_paths: Mapping[int, str]) -> None:
    """Atomically replace the flood map with the given scenarios, loaded in descending order of return period."""
    with warehouse.transaction():
        for index, period in enumerate(sorted(scenario_paths, reverse=True)):
            load_scenario(
                warehouse, period, scenario_paths[period], start_afresh=index == 0
            )


def describe_flood_map(warehouse: Warehouse) -> DataFrame:
    """Return each stored scenario's bounding box and its counts of features, rejected features, polygons and holes."""
    invalid_features = warehouse.read(UNUSABLE_FEATURES).select(
        "return_period", lit(1).alias("features")
    )
    combined = warehouse.read(FLOOD_MAP).unionByName(
        invalid_features, allowMissingColumns=True
    )
    return combined.groupBy(scenario_name()).agg(
        F.sum("features").alias("features"),
        count_if(isnull("rings")).alias("rejected"),
        count("rings").alias("polygons"),
        F.sum(zeroifnull(array_size("rings") - 1)).alias("holes"),
        *bounding_box_aggs("rings"),
    )


def flood_map_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each flood scenario as GeoJSON, load the files into one flood map, and return summary statistics.

    Lines, malformed rings and missing geometries are quarantined and counted as rejected. Polygons are not
    dissolved here.
    """
    root = new_scratch_path(spark, "flood")
    warehouse = Warehouse.temporary(spark)
    scenario_paths = write_feature_collections(
        read_table(spark, data_dir, "flood_features"), root
    )
    # Empty input produces no scenario directories, so load the empty root to create an empty map.
    load_flood_map(warehouse, scenario_paths or {0: root})
    return describe_flood_map(warehouse)
