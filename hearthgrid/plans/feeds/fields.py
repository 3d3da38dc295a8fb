"""Row-level views of the feeds' parsed free-text fields, for checking parsing rules against real records.

Records are not deduplicated, and the only filter is the crawl scope.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthgrid.city import CITY_BBOX
from hearthgrid.feeds import RENTAL, SALE
from hearthgrid.functions import rental_fields, sale_fields
from hearthgrid.functions.logic import any_of
from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.functions.text import ParseResult, parse_number
from hearthgrid.operators.tiles import Box
from hearthgrid.sources.tables import read_table

CRAWLED_PRICES = (0, 10_000_000)
RESIDENTIAL = ("Single Family",)
SCOPE_COLUMNS = ["id", "scrape_day", "area_id", "page_no", "price", *POINT_COLUMNS]


def _parse_fields(raw: DataFrame, **fields: ParseResult) -> DataFrame:
    """Select each field's parsed value (null on failure) and an `is_bad` flag set if any field failed to parse."""
    parsed_cols = [field.or_null.alias(name) for name, field in fields.items()]
    has_parse_error = any_of(field.is_bad for field in fields.values())
    return raw.select("id", "scrape_day", *parsed_cols, has_parse_error.alias("is_bad"))


def sale_building_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bedrooms, floor area and storeys of each raw sale record, flagging parse failures.

    An unparseable field is null and sets is_bad. Cleaning would reject such a record.
    """
    bedrooms_above, bedrooms_below, bedrooms = sale_fields.bedrooms(
        col("building.bedrooms")
    )
    return _parse_fields(
        read_table(spark, data_dir, SALE.table),
        bedrooms_above=bedrooms_above,
        bedrooms_below=bedrooms_below,
        bedrooms=bedrooms,
        sq_feet_in=sale_fields.parse_floor_area(col("building.sizeinterior")),
        stories=parse_number(col("building.storiestotal")),
    )


def sale_listing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw sale record's listing and price change times, the latter with and without its AM/PM marker."""
    price_change_text = col("pricechangedateutc")
    return _parse_fields(
        read_table(spark, data_dir, SALE.table),
        price_change_dt=sale_fields.parse_am_pm_timestamp(price_change_text),
        price_change_marked_dt=sale_fields.parse_am_pm_timestamp(
            price_change_text, honour_marker=True
        ),
        mls_insert_dt=sale_fields.parse_tick_timestamp(col("inserteddateutc")),
    )


def rental_id_and_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the unit id and availability date of each raw rental record.

    Dates are resolved relative to the scrape day, so reprocessing a past day is deterministic. rental_id is null if
    the record's link is malformed.
    """
    return read_table(spark, data_dir, RENTAL.table).select(
        "id",
        "link",
        "scrape_day",
        rental_fields.parse_unit_id(col("id"), col("link")).or_null.alias("rental_id"),
        rental_fields.parse_available_date(
            col("availability"), as_of=col("scrape_day")
        ).alias("avdate"),
    )


def rental_rooms_and_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the floor area, bedrooms, den and baths of each raw rental record, flagging parse failures."""
    return _parse_fields(
        read_table(spark, data_dir, RENTAL.table),
        sq_feet_in=ParseResult(
            rental_fields.floor_area(col("sq_feet")), is_bad=lit(False)
        ),
        bedrooms=rental_fields.bedrooms(col("bedrooms")),
        den=rental_fields.parse_den(col("den"), col("bedrooms")),
        baths=rental_fields.parse_baths(col("baths")),
    )


def rental_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each raw rental record is an available home, is rented, and includes each utility."""
    raw = read_table(spark, data_dir, RENTAL.table)
    col_exprs = RENTAL.values
    term_cols = [
        col_exprs[name].alias(name)
        for name in ("link", "rented", *rental_fields.UTILITIES)
    ]
    is_available_home = (~RENTAL.is_unwanted()).alias("is_home_on_offer")
    return raw.withColumns(RENTAL.helpers()).select(
        "id", "scrape_day", is_available_home, *term_cols
    )


def with_scope_values(raw: DataFrame) -> DataFrame:
    """Add property_type, price, longitude and latitude columns to raw sale records. Unparseable numbers are null."""
    coords = {
        name: sale_fields.parse_raw_coordinate(name).or_null for name in POINT_COLUMNS
    }
    return raw.withColumns(
        {
            "property_type": col("property.type"),
            "price": sale_fields.parse_raw_price().or_null,
        }
        | coords
    )


def is_in_scope(
    box: Box, price_range: tuple[float, float], property_types: Sequence[str]
) -> Column:
    """Build a bounding box, price range and property type predicate on the columns added by `with_scope_values`."""
    return (
        col("property_type").isin(*property_types)
        & box.contains()
        & col("price").between(*price_range)
    )


def listing_scope(
    spark: SparkSession,
    data_dir: str,
    box: Box = CITY_BBOX,
    price_range: tuple[float, float] = CRAWLED_PRICES,
    property_types: Sequence[str] = RESIDENTIAL,
) -> DataFrame:
    """Filter the raw sale feed to the records that a crawl for residential property in the city would request.

    All bounds are inclusive. Records with an unparseable price or coordinates are out of scope.
    """
    records = with_scope_values(read_table(spark, data_dir, SALE.table))
    return records.filter(is_in_scope(box, price_range, property_types)).select(
        *SCOPE_COLUMNS
    )
