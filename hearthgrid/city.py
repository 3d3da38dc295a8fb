"""Default deployment configuration: one city, its commute destinations and four household searches.

Jobs take all of these settings as arguments; copy this module to configure another city.
"""

from hearthgrid.feeds import RENTAL, SALE
from hearthgrid.operators.routes import Route
from hearthgrid.operators.search import Search
from hearthgrid.operators.tiles import Box, Grid

# Bounding boxes for the city limits and for the wider area that the street map is clipped to.
CITY_BBOX = Box(west=-114.3157587, south=50.842526, east=-113.8600018, north=51.2125013)
STREET_MAP_BBOX = Box(
    west=-114.455184, south=50.838713, east=-113.713607, north=51.268603
)
SEARCH_GRID = Grid(CITY_BBOX, lines=20)

# Travel modes requested from the routing engine, and the routes that get columns in each feed's wide table.
ROUTER_MODES = ("CAR", "WALK", "BICYCLE", "WALK, TRANSIT", "WALK, BICYCLE, TRANSIT")
WIDE_MODES = ("CAR", "WALK, TRANSIT", "WALK")
WIDE_PLACES = {
    "sale": ("downtown", "work", "relative_a", "highway", "relative_b"),
    "rental": ("downtown", "work", "relative_a", "highway"),
}
WIDE_ROUTES = {
    feed: [Route(place, mode) for mode in WIDE_MODES for place in places]
    for feed, places in WIDE_PLACES.items()
}

_COVERED_PARKING_FILTER = (
    "contains(parking, 'Garage') OR contains(parking, 'Underground')"
)
_FAMILY_COMMUTE_FILTERS = {
    flag: flag
    for flag in ("work_car_30", "relative_a_car_40", "downtown_walk_transit_40")
}
_SALE_SUMMARY_COLUMNS = (
    "link",
    "price",
    "mls_insert_dt",
    "price_change_dt",
    "scrape_dt",
    "flood_risk",
)
_GROCERY_COLUMNS = ("grocery_store_name", "m_to_grocery")

COMMUTER_SEARCH = Search(
    name="commuter",
    feed=SALE,
    home_tests={
        "price": "price BETWEEN 300000 AND 650000",
        "bedrooms": "bedrooms >= 3",
        "bathrooms": "bathrooms >= 2",
        "parking": _COVERED_PARKING_FILTER,
        "listing_type": "listing_type NOT IN ('Mobile Home', 'Apartment')",
    },
    place_tests=_FAMILY_COMMUTE_FILTERS,
    columns=(
        *_SALE_SUMMARY_COLUMNS,
        "downtown_walk_time",
        "downtown_walk_transit_time",
        "work_car_time",
        "relative_a_car_time",
        "highway_car_time",
        *_GROCERY_COLUMNS,
        "sq_feet_in",
        "listing_description",
    ),
)
COMPACT_SEARCH = Search(
    name="compact",
    feed=SALE,
    home_tests={
        "price": "price BETWEEN 300000 AND 550000",
        "floor_area": "sq_feet_in >= 1000",
        "bathrooms": "bathrooms >= 2",
        "bedrooms": "bedrooms_above >= 2 AND bedrooms <= 3",
        "parking": _COVERED_PARKING_FILTER,
        "few_stairs": "listing_type = 'Apartment' OR (listing_type IS NOT NULL AND stories < 3)",
    },
    place_tests={"near_relative": "relative_a_car_20"},
    columns=(
        *_SALE_SUMMARY_COLUMNS,
        "relative_a_car_time",
        "downtown_car_time",
        "work_car_time",
        *_GROCERY_COLUMNS,
        "listing_description",
    ),
)
PREMIUM_SEARCH = Search(
    name="premium",
    feed=SALE,
    home_tests={
        "price": "price BETWEEN 900000 AND 1500000",
        "bedrooms": "bedrooms_above >= 3",
        "bathrooms": "bathrooms > 3",
        "parking": "parking_spaces >= 2",
        "listing_type": "listing_type = 'House' OR listing_type IS NULL",
        "floor_area": "sq_feet_in >= 2000",
    },
    place_tests={
        "near_downtown": "downtown_car_25 OR downtown_walk_30",
        "away_from_relative": "NOT relative_b_car_10",
    },
    columns=(
        "mls_number",
        *_SALE_SUMMARY_COLUMNS,
        "listing_description",
        "downtown_walk_time",
        "downtown_walk_transit_time",
        "downtown_car_time",
        "highway_car_time",
        "relative_b_car_time",
        *_GROCERY_COLUMNS,
    ),
)
RENTAL_SEARCH = Search(
    name="rental",
    feed=RENTAL,
    home_tests={
        "price": "price BETWEEN 1900 AND 3500",
        "bedrooms": "bedrooms >= 3 OR (bedrooms >= 2 AND den)",
        "bathrooms": "bathrooms >= 2",
        "available": "NOT rented",
        "dogs": "dogs",
        "smoking": "smoking = 'Non-Smoking'",
        "parking": "garage_size <> 'street parking'",
    },
    place_tests=_FAMILY_COMMUTE_FILTERS,
    columns=(
        "link",
        "price",
        "first_seen_dt",
        "scrape_dt",
        "flood_risk",
        "downtown_walk_time",
        "downtown_walk_transit_time",
        "work_car_time",
        "relative_a_car_time",
        *_GROCERY_COLUMNS,
        "listing_description",
    ),
)
SEARCHES = {
    "sale": (COMMUTER_SEARCH, COMPACT_SEARCH, PREMIUM_SEARCH),
    "rental": (RENTAL_SEARCH,),
}
