"""Travel-time bands (isochrones): plan routing requests and load the responses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
)

from hearthgrid.city import ROUTER_MODES
from hearthgrid.functions.dates import to_date_array, service_date
from hearthgrid.functions.geojson import bounding_box_aggs
from hearthgrid.operators.polygons import parse_shapes, select_invalid_shapes
from hearthgrid.operators.routes import BAND, CUTOFFS
from hearthgrid.plans.surroundings.inputs import read_band_polygons
from hearthgrid.scratch import materialize, new_scratch_path, run_concurrently
from hearthgrid.sources import exchange
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.warehouse import Warehouse

BANDS_TABLE = "bands"
INVALID_BANDS_TABLE = "unusable_bands"


def load_bands(
    warehouse: Warehouse, json_path: str, is_array: bool = False
) -> DataFrame:
    """Overwrite the band table from router JSON, with one row per polygon of each distinct valid shape.

    `part` is the polygon's zero-based index within its shape. Invalid shapes are quarantined with a rejection reason.
    """
    parsed = materialize(
        parse_shapes(exchange.read_isochrone_json(warehouse.spark, json_path, is_array))
    )
    shapes = parsed.select(*BAND, "polygons").distinct()
    polygons = shapes.select(*BAND, posexplode("polygons").alias("part", "rings"))
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(BANDS_TABLE, polygons),
            lambda: warehouse.replace(
                INVALID_BANDS_TABLE, select_invalid_shapes(parsed)
            ),
        )
    return warehouse.read(BANDS_TABLE)


def describe_bands(bands: DataFrame) -> DataFrame:
    """Return geometry counts and the bounding box for each band in the band table."""
    return bands.groupBy(*BAND).agg(
        count_if(col("part") == 0).alias("shapes"),
        count("*").alias("polygons"),
        F.sum(size("rings") - 1).alias("holes"),
        F.sum(size(flatten("rings"))).alias("positions"),
        *bounding_box_aggs("rings"),
    )


def expand_places_to_bands(places: DataFrame, modes: Sequence[str]) -> DataFrame:
    """Explode each place into one row per commute_mode and cutoff_time."""
    routes = places.withColumn("commute_mode", explode(lit(list(modes))))
    return routes.withColumn("cutoff_time", explode(lit(list(CUTOFFS))))


def plan_requests(
    places: DataFrame,
    bands: DataFrame,
    as_of_days: Sequence[date],
    modes: Sequence[str] = ROUTER_MODES,
) -> DataFrame:
    """Build one routing request per day, place, mode and cutoff, flagging those already loaded in `bands`."""
    requests = expand_places_to_bands(places, modes).withColumn(
        "as_of", explode(to_date_array(as_of_days))
    )
    loaded_bands = bands.select(*BAND).distinct().withColumn("found", lit(True))
    return requests.join(loaded_bands, BAND, "left").select(
        "as_of",
        *BAND,
        (col("cutoff_time") * 60).alias("cutoff_sec"),
        get("coordinate", 0).alias("latitude"),
        get("coordinate", 1).alias("longitude"),
        "arrive_time",
        date_format(service_date(col("as_of"), col("weekday")), "MM-dd-yyyy").alias(
            "service_date"
        ),
        isnotnull("found").alias("is_loaded"),
    )


def isochrone_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the router's isochrones to JSON, load them into the band table, and summarize each band's geometry.

    Identical shapes within a band are deduplicated; distinct shapes are all kept.
    """
    json_path = new_scratch_path(spark, "isochrones")
    exchange.write_isochrone_json(read_table(spark, data_dir, "isochrones"), json_path)
    return describe_bands(load_bands(Warehouse.temporary(spark), json_path))


def isochrone_request_plan(
    spark: SparkSession,
    data_dir: str,
    as_of_days: Sequence[date] = (date(2024, 3, 6), date(2024, 3, 10)),
) -> DataFrame:
    """Return the isochrone requests with their service dates, flagging bands that are already loaded.

    Places are round-tripped through the JSON file format that households use to configure them.
    """
    folder = new_scratch_path(spark, "places")
    exchange.write_places_json(read_table(spark, data_dir, "places"), folder)
    return plan_requests(
        exchange.read_places_json(spark, folder),
        read_band_polygons(spark, data_dir),
        as_of_days,
    )
