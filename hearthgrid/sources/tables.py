"""Input table readers and their explicit schemas. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.sources.folders import Folder

# Record schemas for the two feeds, with field names in their source casing. Table columns are lowercase.
SALE_RECORD_SCHEMA = """
    Id bigint, MlsNumber string, PublicRemarks string,
    Building struct<StoriesTotal: string, Bedrooms: string, BathroomTotal: string, SizeInterior: string,
                    Type: string, Ammenities: string>,
    Property struct<PriceUnformattedValue: string, Type: string,
                    Address: struct<AddressText: string, Longitude: string, Latitude: string>,
                    OwnershipType: string, ParkingType: string, ParkingSpaceTotal: string>,
    Land struct<SizeTotal: string>,
    PostalCode string, RelativeDetailsURL string, PriceChangeDateUTC string, InsertedDateUTC string
"""
RENTAL_RECORD_SCHEMA = """
    id bigint, userId bigint, link string, title string, type string, location string, sq_feet string,
    avdate string, availability string, smoking string, lease_term string, garage_size string,
    bedrooms string, den string, baths string, cats boolean, dogs boolean, utilities_included string,
    longitude double, latitude double, price string, rented string
"""
PAGE_METADATA_SCHEMA = (
    "scrape_day date, area_id bigint, page_no int, landed_at timestamp_ntz"
)

SCHEMAS = {
    "sale_listings": f"{SALE_RECORD_SCHEMA.lower()}, {PAGE_METADATA_SCHEMA}",
    "rental_listings": f"{RENTAL_RECORD_SCHEMA.lower()}, {PAGE_METADATA_SCHEMA}",
    "feed_archives": "file_path string, landed_at timestamp_ntz, content binary",
    "places": "place_name string, coordinate array<double>, arrive_time string, weekday boolean",
    "isochrones": "place_name string, commute_mode string, cutoff_time int, shape string",
    "flood_features": "feature_id bigint, return_period int, shape string, attributes string",
    "store_responses": """
        ne_corner string, sw_corner string,
        results array<struct<name: string,
                             geocodes: struct<main: struct<latitude: double, longitude: double>>>>
    """,
    "map_nodes": "node_id bigint, lon double, lat double",
    "map_ways": "way_id bigint, highway string, oneway string, maxspeed string",
    "map_way_nodes": "way_id bigint, seq int, node_id bigint",
    "saved_searches": """
        search_id bigint, requestor string, feed string, price_min double, price_max double,
        min_bedrooms int, min_bathrooms int,
        commutes array<struct<place_name: string, commute_mode: string, cutoff_time: int>>,
        max_m_to_grocery double, avoid_flood boolean
    """,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be one file or a folder of files, partitioned or not."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read an input table as a stream, processing each Parquet file once as it arrives.

    Pass a narrower `schema` to prune the other columns.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{data_dir}/{name}.parquet"
    # The file source accepts a single file only through a glob, hence the braces.
    return reader.parquet(
        path if Folder(spark, path).exists() else f"{data_dir}/{{{name}.parquet}}"
    )
