"""Load raw flood map features, published as one large GeoJSON file per scenario, into a staging table."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, flatten, isnotnull, lit

from hearthgrid.functions.geojson import bounding_box
from hearthgrid.operators.polygons import parse_shapes
from hearthgrid.plans.flood.loading import scenario_name
from hearthgrid.scratch import new_scratch_path, scratch_scope, run_concurrently
from hearthgrid.sources.exchange import (
    read_feature_collections,
    write_feature_collections,
)
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.warehouse import Warehouse

PUBLISHED_FEATURES = "published_flood_features"

_SCHEMA = "return_period int, feature_no bigint, feature_id string, shape string"


def stage_published_maps(
    warehouse: Warehouse, scenario_files: Mapping[int, str]
) -> DataFrame:
    """Overwrite each given return period's partition with all features in its file, leaving other partitions unchanged.

    IDs and geometries are stored as strings, whether valid or not. If any file is truncated or contains a feature
    that is malformed JSON, the load fails and the table is left unchanged.
    """
    spark = warehouse.spark

    def read_scenario(period: int, path: str) -> DataFrame:
        return read_feature_collections(spark, path).withColumn(
            "return_period", lit(period)
        )

    with scratch_scope(spark):
        scenario_dfs = run_concurrently(
            spark,
            *[partial(read_scenario, *scenario) for scenario in scenario_files.items()],
        )
        features = reduce(
            DataFrame.unionByName, scenario_dfs or [spark.createDataFrame([], _SCHEMA)]
        )
        warehouse.replace_partitions(
            PUBLISHED_FEATURES, features, scenario_files, by="return_period"
        )
    return warehouse.read(PUBLISHED_FEATURES)


def describe_features(features: DataFrame) -> DataFrame:
    """Report whether each staged feature is valid and, if so, its polygon count, position count and bounding box."""
    return parse_shapes(features).select(
        scenario_name(),
        "feature_no",
        col("feature_id").try_cast("bigint"),
        isnotnull("polygons").alias("is_usable"),
        array_size("polygons").cast("bigint").alias("polygons"),
        array_size(flatten(flatten("polygons"))).cast("bigint").alias("positions"),
        *[
            bound.alias(name)
            for name, bound in bounding_box(flatten("polygons")).items()
        ],
    )


def flood_published_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each flood scenario as a single-line GeoJSON file, stage the files, and describe each feature.

    Each feature keeps its index in the source file. Invalid and duplicate shapes are retained so they can be
    reported to the provider.
    """
    scenario_files = write_feature_collections(
        read_table(spark, data_dir, "flood_features"), new_scratch_path(spark, "flood")
    )
    return describe_features(
        stage_published_maps(Warehouse.temporary(spark), scenario_files)
    )
