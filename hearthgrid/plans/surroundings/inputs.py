"""Read commute bands, flood polygons and stores directly from the input tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from hearthgrid.functions.sphere import is_valid_point
from hearthgrid.functions.text import null_if_empty
from hearthgrid.operators.enrichment import STORE, Enricher, EnrichmentSources
from hearthgrid.operators.polygons import polygon_rows
from hearthgrid.operators.routes import BAND, Route
from hearthgrid.scratch import materialize, run_concurrently
from hearthgrid.sources.tables import read_table


def read_band_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid polygons of each commute band as nested arrays."""
    return polygon_rows(read_table(spark, data_dir, "isochrones"), BAND)


def read_flood_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid polygons of each flood scenario as nested arrays."""
    return polygon_rows(
        read_table(spark, data_dir, "flood_features"), ["return_period"]
    )


def parse_store_responses(responses: DataFrame) -> DataFrame:
    """Flatten saved grocery search responses into one row per result, with name, latitude and longitude."""
    results = responses.select(explode("results").alias("result"))
    return results.select(
        null_if_empty("result.name").alias("name"), "result.geocodes.main.*"
    )


def read_distinct_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stores with valid coordinates, deduplicated across searches by name and location."""
    return (
        parse_store_responses(read_table(spark, data_dir, "store_responses"))
        .filter(is_valid_point())
        .select(*STORE)
        .distinct()
    )


def read_surroundings(spark: SparkSession, data_dir: str) -> EnrichmentSources:
    return EnrichmentSources(
        bands=read_band_polygons(spark, data_dir),
        flood=read_flood_polygons(spark, data_dir),
        stores=read_distinct_stores(spark, data_dir),
    )


def prepare_enrichment(
    read_listings: Callable[[], DataFrame],
    sources: EnrichmentSources,
    routes: Sequence[Route] = (),
) -> tuple[DataFrame, Enricher]:
    """Materialize the listings and index the enrichment sources concurrently."""
    listings, enricher = run_concurrently(
        sources.spark,
        lambda: materialize(read_listings()),
        lambda: Enricher(sources, routes),
    )
    return listings, enricher
