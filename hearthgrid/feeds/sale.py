"""Sale listing feed: nested records in which every leaf field is a string."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from hearthgrid.feeds.base import Feed
from hearthgrid.functions import sale_fields
from hearthgrid.functions.dates import to_midnight
from hearthgrid.functions.text import ParseResult, parse_integer, parse_number
from hearthgrid.sources.tables import SALE_RECORD_SCHEMA


class SaleFeed(Feed):
    """Sale feed rules. Set `honour_time_marker` to apply the AM/PM marker when parsing price change timestamps."""

    name = "sale"
    table = "sale_listings"
    record = SALE_RECORD_SCHEMA
    raw_id = "Id"
    key = "mls_id"
    required = {"null_id": "mls_id", "null_number": "mls_number"}
    # Maximum lengths of the serving schema's string columns, in characters.
    max_lengths = {
        "mls_number": 8,
        "listing_description": 5000,
        "listing_type": 50,
        "amenities": 300,
        "property_type": 50,
        "listing_address": 200,
        "ownership_type": 50,
        "parking": 300,
        "lot_size": 300,
        "postal_code": 6,
        "link": 200,
    }
    serving_schema = """
        mls_id bigint, mls_number string, stories int, listing_description string, bedrooms_above int,
        bedrooms_below int, bedrooms int, bathrooms int, sq_feet_in double, listing_type string,
        amenities string, price double, property_type string, listing_address string, longitude double,
        latitude double, ownership_type string, parking string, parking_spaces int, lot_size string,
        postal_code string, link string, price_change_dt timestamp_ntz, mls_insert_dt timestamp_ntz,
        scrape_dt timestamp_ntz
    """
    recency = "greatest(mls_insert_dt, price_change_dt)"

    def __init__(self, origin: str, honour_time_marker: bool = False):
        super().__init__(origin)
        self.honour_time_marker = honour_time_marker

    def is_unwanted(self) -> Column:
        return col("property.type").eqNullSafe("Vacant Land")

    def read_fields(self) -> dict[str, Column | ParseResult]:
        above_grade, below_grade, total_bedrooms = sale_fields.bedrooms(
            col("building.bedrooms")
        )
        return {
            "mls_id": col("id"),
            "mls_number": col("mlsnumber"),
            "stories": parse_number(col("building.storiestotal")),
            "listing_description": col("publicremarks"),
            "bedrooms_above": above_grade.value,
            "bedrooms_below": below_grade.value,
            "bedrooms": total_bedrooms,
            "bathrooms": parse_integer(col("building.bathroomtotal")),
            "sq_feet_in": sale_fields.parse_floor_area(col("building.sizeinterior")),
            "listing_type": col("building.type"),
            "amenities": col("building.ammenities"),
            "price": sale_fields.parse_raw_price(),
            "property_type": col("property.type"),
            "listing_address": col("property.address.addresstext"),
            "longitude": sale_fields.parse_raw_coordinate("longitude"),
            "latitude": sale_fields.parse_raw_coordinate("latitude"),
            "ownership_type": col("property.ownershiptype"),
            "parking": col("property.parkingtype"),
            "parking_spaces": parse_integer(col("property.parkingspacetotal")),
            "lot_size": col("land.sizetotal"),
            "postal_code": col("postalcode"),
            "link": concat(lit(self.origin), "relativedetailsurl"),
            "price_change_dt": sale_fields.parse_am_pm_timestamp(
                col("pricechangedateutc"), self.honour_time_marker
            ),
            "mls_insert_dt": sale_fields.parse_tick_timestamp(col("inserteddateutc")),
            "scrape_dt": to_midnight(col("scrape_day")),
        }

    def served(self) -> dict[str, Column]:
        return super().served() | {"stories": F.round("stories").try_cast("int")}
