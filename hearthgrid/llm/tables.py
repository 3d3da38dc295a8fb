"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.sources.folders import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Spark creates at most one scan task per input split of this size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning only if it is too small to use every core."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, f"{data_dir}/{name}.parquet").size()
        < parallelism * MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small else df
