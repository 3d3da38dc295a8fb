"""Rental listing feed: flat records, largely free text entered by landlords."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, concat, lit

from hearthgrid.feeds.base import Feed
from hearthgrid.functions import rental_fields
from hearthgrid.functions.dates import to_midnight
from hearthgrid.functions.logic import is_true
from hearthgrid.functions.text import ParseResult, parse_number
from hearthgrid.sources.tables import RENTAL_RECORD_SCHEMA

# Listing types that are not self-contained homes.
NON_RESIDENTIAL_TYPES = ("Office Space", "Parking Spot", "Storage", "Shared")


class RentalFeed(Feed):
    """Rental feed rules. Listings are undated, so their age is measured from the load in which they first appeared."""

    name = "rental"
    table = "rental_listings"
    record = RENTAL_RECORD_SCHEMA
    raw_id = "id"
    key = "rental_id"
    required = {}
    # Maximum lengths of the serving schema's string columns, in characters.
    max_lengths = {
        "listing_description": 5000,
        "link": 200,
        "smoking": 20,
        "lease_term": 50,
        "garage_size": 100,
    }
    serving_schema = """
        rental_id string, price double, listing_description string, sq_feet_in double, avdate timestamp_ntz,
        link string, rented boolean, smoking string, lease_term string, garage_size string, bedrooms int,
        den boolean, bathrooms int, cats boolean, dogs boolean, electricity boolean, water boolean, heat boolean,
        internet boolean, cable boolean, util_check_listing boolean, scrape_dt timestamp_ntz,
        first_seen_dt timestamp_ntz, longitude double, latitude double
    """
    recency = "first_seen_dt"
    dates_first_sighting = True
    keeps_unknown_keys = True

    def is_unwanted(self) -> Column:
        return is_true(
            col("type").isin(*NON_RESIDENTIAL_TYPES) | (col("avdate") == "No Vacancy")
        )

    def helpers(self) -> dict[str, Column]:
        return {"utility_list": rental_fields.utility_list(col("utilities_included"))}

    def read_fields(self) -> dict[str, Column | ParseResult]:
        return {
            "rental_id": rental_fields.parse_unit_id(col("id"), col("link")),
            "user_id": col("userid"),
            "listing_type": col("type"),
            "neighbourhood": col("location"),
            "price": parse_number(col("price")),
            "listing_description": col("title"),
            "raw_sq_feet": col("sq_feet"),
            "sq_feet_in": rental_fields.floor_area(col("sq_feet")),
            "avdate": rental_fields.parse_available_date(
                col("availability"), as_of=col("scrape_day")
            ),
            "link": concat(lit(self.origin), "link"),
            "rented": ~col("rented").eqNullSafe("Not-Rented"),
            "smoking": col("smoking"),
            "lease_term": col("lease_term"),
            "garage_size": col("garage_size"),
            "bedrooms": rental_fields.bedrooms(col("bedrooms")),
            "den": rental_fields.parse_den(col("den"), col("bedrooms")),
            "baths": rental_fields.parse_baths(col("baths")),
            "cats": col("cats"),
            "dogs": col("dogs"),
            **rental_fields.parse_utility_flags(
                col("utilities_included"), col("utility_list")
            ),
            "longitude": col("longitude"),
            "latitude": col("latitude"),
            "scrape_dt": to_midnight(col("scrape_day")),
        }

    def served(self) -> dict[str, Column]:
        return super().served() | {"bathrooms": bround("baths").try_cast("int")}
