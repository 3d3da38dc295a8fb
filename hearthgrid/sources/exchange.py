"""Readers and writers for enrichment data interchange formats: store CSV, places and isochrone JSON, and GeoJSON."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    explode,
    format_string,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    struct,
    to_json,
    when,
)

from hearthgrid.functions.logic import prevent_pushdown
from hearthgrid.functions.text import (
    normalize_json_object,
    null_if_empty,
    parse_strict_json,
)
from hearthgrid.sources.json_arrays import read_array_elements
from hearthgrid.sources.named_files import FileLayout, write_named_files

STORE_CSV_SCHEMA = "name string, latitude double, longitude double"
PLACES_JSON_SCHEMA = (
    "map<string, struct<coordinate: array<double>, time: string, weekday: boolean>>"
)
ISOCHRONE_JSON_SCHEMA = "place_name string, mode string, cutoff_time int, shape string"
FEATURE_SCHEMA = "struct<id: string, geometry: string>"
FEATURE_COLLECTION_LAYOUT = FileLayout(
    '{"type":"FeatureCollection","features":[', ",", "]}"
)

# Use RFC 4180 quoting, and preserve whitespace and line breaks in names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _json_members(value: Column) -> Column:
    """Serialize a struct or map to JSON without the enclosing braces."""
    return regexp_extract(
        to_json(value, {"ignoreNullFields": "false"}), r"(?s)\{(.*)\}", 1
    )


def _to_json_with_nested_objects(record: Column, **fields: Column) -> Column:
    """Serialize a struct to single-line JSON, nesting the JSON strings in `fields`. Non-object values become null."""
    nested = [
        concat(
            lit(f',"{key}":'), coalesce(normalize_json_object(fields[key]), lit("null"))
        )
        for key in fields
    ]
    return concat(lit("{"), _json_members(record), *nested, lit("}"))


def write_store_csv(stores: DataFrame, path: str) -> None:
    stores.select("name", "latitude", "longitude").write.options(
        **_CSV_OPTIONS, quoteAll=True
    ).csv(path)


def read_store_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read stores from CSV files with headers. CSV cannot distinguish empty from missing names, so both become null."""
    stores = (
        spark.read.schema(STORE_CSV_SCHEMA)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )
    return stores.withColumn("name", null_if_empty("name"))


def write_places_json(
    places: DataFrame, folder: str, file_name: str = "places.json"
) -> None:
    """Write commute destinations as one JSON object keyed by name."""
    details = struct("coordinate", col("arrive_time").alias("time"), "weekday")
    member = _json_members(create_map("place_name", details))
    members = places.select(lit(file_name).alias("file_path"), member.alias("text"))
    write_named_files(members, folder, FileLayout("{", ",\n", "}\n"), order=["text"])


def read_places_json(spark: SparkSession, path: str) -> DataFrame:
    """Read commute destinations from a JSON object keyed by name into the places table schema."""
    files = spark.read.text(path, wholetext=True)
    entries = files.select(
        explode(from_json("value", PLACES_JSON_SCHEMA)).alias("place_name", "details")
    )
    return entries.select("place_name", "details.*").withColumnRenamed(
        "time", "arrive_time"
    )


def write_isochrone_json(isochrones: DataFrame, path: str) -> None:
    """Write isochrones as JSON Lines, each with its shape as a nested GeoJSON object."""
    band = struct("place_name", col("commute_mode").alias("mode"), "cutoff_time")
    isochrones.select(
        _to_json_with_nested_objects(band, shape=col("shape"))
    ).write.text(path)


def read_isochrone_json(
    spark: SparkSession, path: str, is_array: bool = False
) -> DataFrame:
    """Read isochrones from JSON Lines or, if `is_array`, from files that each contain one JSON array."""
    records = (
        spark.read.schema(ISOCHRONE_JSON_SCHEMA)
        .option("multiLine", is_array)
        .json(path)
    )
    return records.withColumnRenamed("mode", "commute_mode")


def _write_collections(
    rows: DataFrame, root: str, id_column: str, properties: Column
) -> None:
    feature = struct(lit("Feature").alias("type"), col(id_column).alias("id"))
    text = _to_json_with_nested_objects(
        feature, properties=properties, geometry=col("shape")
    )
    write_named_files(
        rows.select("file_path", id_column, text.alias("text")),
        root,
        FEATURE_COLLECTION_LAYOUT,
        order=[id_column],
    )


def write_features(
    rows: DataFrame, root: str, id_column: str, property_columns: Sequence[str]
) -> None:
    """Write each row's GeoJSON `shape` as a feature in the FeatureCollection at its `file_path` under `root`."""
    _write_collections(
        rows,
        root,
        id_column,
        to_json(struct(*property_columns), {"ignoreNullFields": "false"}),
    )


def write_feature_collections(features: DataFrame, root: str) -> dict[int, str]:
    """Write one FeatureCollection per return period, sorted by feature id, and return each period's output folder."""
    with_paths = features.withColumn(
        "file_path", format_string("%d/flood.geojson", "return_period")
    )
    _write_collections(with_paths, root, "feature_id", col("attributes"))
    return {
        period: f"{root}/{period}"
        for (period,) in features.select("return_period").distinct().collect()
    }


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per feature, with its index in the file (`feature_no`), string id and GeoJSON geometry (`shape`).

    Files of any size are split across tasks. A truncated file or a feature with malformed JSON raises an error.
    """
    error_msg = format_string(
        "feature %d of %s is no JSON object", "element_no", "file_path"
    )
    feature = coalesce(
        parse_strict_json(col("json"), FEATURE_SCHEMA),
        when(col("json") != "null", raise_error(error_msg)),
    )
    features = read_array_elements(spark, path, "features").withColumn(
        "feature", prevent_pushdown(feature)
    )
    return features.select("element_no", "feature.*").toDF(
        "feature_no", "feature_id", "shape"
    )
