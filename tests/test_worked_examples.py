"""Test queries on small datasets against hand-calculated expected results."""

import json
import math
from datetime import datetime

import pytest

from hearthgrid.catalog import all_queries
from hearthgrid.plans.surroundings.bands import plan_requests
from hearthgrid.sources.exchange import read_places_json
from tests.brute_force import haversine_metres
from tests.comparing import assert_same_rows
from tests.made_up import (
    make_archived_page,
    make_band,
    make_dataframe,
    march,
    polygon,
    rectangle,
    rental,
    sale,
    default_surroundings,
    make_store_response,
)


@pytest.fixture
def run(spark, tables):
    """Return a helper that runs a query on the default tables plus overrides and collects all or selected columns."""

    def run_query(query: str, *columns: str, **table_rows: list[dict]) -> list:
        return (
            all_queries()[query](spark, tables(**default_surroundings() | table_rows))
            .selectExpr(*columns or "*")
            .collect()
        )

    return run_query


def make_priced_sale(
    listing_id: int, price: int | str | None, day: int = 10, **overrides
) -> dict:
    return sale(
        listing_id, day, priceunformattedvalue=price and str(price), **overrides
    )


def strip(place: str, mode: str, cutoff: int, west: float, east: float) -> dict:
    return make_band(place, mode, cutoff, polygon(rectangle(west, 51.0, east, 51.1)))


# Per search: a matching base listing, its isochrones, (accepted, rejected) boundary values for each field,
# and a special case that must also match.
BOUNDARIES = {
    "search_sale_compact": (
        {"bedrooms": "2 + 0"},
        [
            strip("relative_a", "CAR", 20, -114.1, -114.0),
            strip("relative_a", "CAR", 25, -115, -114.0),
        ],
        {
            "priceunformattedvalue": (["300000", "550000"], ["299999", "550001", None]),
            "sizeinterior": (["1000 sqft"], ["999 sqft", None]),
            "bathroomtotal": (["2"], ["1", None]),
            "bedrooms": (["2 + 1", "3"], ["1 + 1", "2 + 2"]),
            "parkingtype": (
                ["Heated Underground", "Garage"],
                ["garage", "Street", None],
            ),
            "storiestotal": (["2.4"], ["2.5", None]),
            "building_type": (["Duplex"], [None]),
            "longitude": (["-114.099"], ["-114.101"]),
        },
        {"building_type": "Apartment", "storiestotal": "30"},
    ),
    "search_sale_premium": (
        {
            "priceunformattedvalue": "1000000",
            "bathroomtotal": "4",
            "sizeinterior": "2500 sqft",
        },
        [
            strip("downtown", "CAR", 25, -114.1, -114.0),
            strip("downtown", "WALK", 30, -114.3, -114.2),
            strip("downtown", "CAR", 30, -115, -114.0),
            strip("relative_b", "CAR", 10, -114.05, -114.0),
        ],
        {
            "priceunformattedvalue": (["900000", "1500000"], ["899999", "1500001"]),
            "bedrooms": (["3"], ["2 + 3", None]),
            "bathroomtotal": (["4"], ["3"]),
            "parkingspacetotal": (["2"], ["1", None]),
            "sizeinterior": (["2000 sqft"], ["1999 sqft"]),
            "building_type": (["House"], ["Duplex", "house"]),
            "longitude": (["-114.051", "-114.25"], ["-114.049", "-114.15"]),
        },
        {"building_type": None},
    ),
}


@pytest.mark.parametrize("query", BOUNDARIES)
def test_search_filters_at_boundary_values(run, query):
    base, bands, boundary_values, special_case = BOUNDARIES[query]
    accepted, rejected = (
        [
            {field: value}
            for field in boundary_values
            for value in boundary_values[field][side]
        ]
        for side in (0, 1)
    )
    sales = [
        sale(i, **base | overrides)
        for i, overrides in enumerate([special_case, *accepted, *rejected])
    ]

    matches = run(query, "mls_id", sale_listings=sales, isochrones=bands)

    assert sorted(row.mls_id for row in matches) == list(range(1 + len(accepted)))


def test_saved_search_matches(run):
    sales = [
        sale(1),
        sale(2, longitude="-114.015", inserteddateutc="638410000000000000"),
    ]
    sales += [make_priced_sale(3, 500_000, bedrooms="2", longitude="-114.2")]
    work_commute = {"place_name": "work", "commute_mode": "CAR", "cutoff_time": 30}
    filters = [
        {},
        {"price_min": 500_000.0},
        {"min_bedrooms": 4, "avoid_flood": True},
        {"max_m_to_grocery": 200.0},
    ]
    filters += [
        {"commutes": [work_commute]},
        {"commutes": [work_commute | {"cutoff_time": 35}]},
        {"min_bathrooms": 3},
    ]
    searches = [
        {"search_id": i, "requestor": "x", "feed": "sale", **criteria}
        for i, criteria in enumerate(filters)
    ]

    columns = ("search_id", "listing_id", "is_new")
    rows = run(
        "saved_search_matches", *columns, sale_listings=sales, saved_searches=searches
    )

    new_matches = [(0, "2"), (1, "3"), (2, "1"), (3, "1"), (4, "2")]
    old_matches = [(0, "1"), (0, "3"), (4, "1")]
    assert_same_rows(
        rows, [(*match, match in new_matches) for match in new_matches + old_matches]
    )


def test_search_daily_changes(run):
    sales = [
        make_priced_sale(1, 400_000, 1),
        make_priced_sale(1, 700_000, 2),
        make_priced_sale(1, 650_000, 4),
        sale(2, 2),
    ]
    expected = [
        (1, 1, "entered", "listed", 4e5),
        (1, 2, "left", "changed", 7e5),
        (1, 4, "entered", "changed", 6.5e5),
    ]
    expected += [(2, 2, "entered", "listed", 4e5), (2, 4, "left", "delisted", None)]
    rows = run(
        "search_daily_changes",
        "mls_id",
        "day(scrape_day)",
        "change",
        "cause",
        "price",
        sale_listings=sales,
    )
    assert_same_rows(rows, expected)


def test_rental_daily_changes(run):
    before = ["April 1", "Immediate", "Immediate", "March 2"]
    after = ["September 1", "Immediate", "May 1", "Immediate"]
    rentals = [
        rental(i, day, availability=availabilities[i])
        for day, availabilities in ((1, before), (2, after))
        for i in range(4)
    ]
    rows = run(
        "rental_daily_changes", "rental_id", "changed_columns", rental_listings=rentals
    )
    assert sorted(row for row in rows if row.changed_columns) == [
        ("0_0", "avdate"),
        ("2_0", "avdate"),
    ]


def test_sale_price_cuts(run):
    sales = [
        make_priced_sale(1, 500_000, 1),
        make_priced_sale(1, 500_000, 2),
        make_priced_sale(1, 400_000),
        make_priced_sale(2, 250_000, 1),
        make_priced_sale(2, 50_000),
    ]
    sales += [
        make_priced_sale(3, 100_000, 1),
        make_priced_sale(3, 9_999),
        make_priced_sale(4, 100_000, 1),
        make_priced_sale(4, 120_000),
    ]
    expected = [
        ("ZZA", 1, 2, 5e4, 2.5e5, march(1), 2e5, 0.8),
        ("ZZA", 2, 1, 4e5, 5e5, march(2), 1e5, 0.2),
    ]
    assert_same_rows(run("sale_price_cuts", sale_listings=sales), expected)


def test_rent_to_price(run):
    sales = [
        make_priced_sale(i, price, bedrooms="3")
        for i, price in enumerate([300_000, 500_000, "0"])
    ] + [sale(9)]
    rentals = [
        rental(i, price=price) for i, price in enumerate(["1000", "2000", "9000"])
    ]
    rentals += [rental(9, longitude=1.0)]
    rows = run("rent_to_price", sale_listings=sales, rental_listings=rentals)
    assert_same_rows(rows, [(-1826, 816, 3, 2, 3, 4e5, 2000.0, 0.06)])


def test_landlord_portfolios(run):
    rentals = [rental(1, day, location="Alder") for day in (8, 9, 10)]
    rentals += [
        rental(2, price="3000", location=" BIRCH"),
        rental(3, 9, location="birch"),
    ]
    rentals += [
        rental(4, userid=None),
        rental(5, userid=None),
        rental(6, 9, userid=8, location=""),
    ]
    rows = run("landlord_portfolios", rental_listings=rentals)
    assert_same_rows(
        rows, [(7, 3, 5, 2, 0.5, 2500.0, "birch"), (8, 1, 1, 0, 0.0, None, None)]
    )


def test_flood_exposure(run):
    sales = [
        make_priced_sale(1, 600_000),
        make_priced_sale(2, 360_000),
        make_priced_sale(3, None),
        make_priced_sale(4, 240_000, longitude="-114.015"),
    ]
    sales += [make_priced_sale(5, 120_000, longitude="-114.025", postalcode=None)]
    expected = [
        ("ZZA", "Outside flood map", 3, 0.75, 9.6e5, 400.0, 1.0),
        ("ZZA", "1 in 20 flood risk", 1, 0.25, 2.4e5, 200.0, 0.5),
        ("unknown", "1 in 100 flood risk", 1, 1.0, 1.2e5, 100.0, None),
    ]
    assert_same_rows(run("flood_exposure", sale_listings=sales), expected)


def test_store_catchments(run):
    stores = [
        make_store_response(
            ("A", -114.07, 51.046), ("B", -114.07, 51.046), (None, 0.0, 0.0)
        )
    ]
    sales = [
        make_priced_sale(1, 100_000),
        make_priced_sale(2, 200_000, latitude="51.049"),
        sale(3, latitude=None),
    ]
    distance_m = haversine_metres((-114.07, 51.046), (-114.07, 51.049))
    rows = run(
        "store_catchments",
        sale_listings=sales,
        rental_listings=[rental(1)],
        store_responses=stores,
    )
    empty_catchments = [
        (*store, 0, 0, None, None, None)
        for store in (("B", -114.07, 51.046), (None, 0.0, 0.0))
    ]
    assert_same_rows(
        rows,
        [
            ("A", -114.07, 51.046, 2, 1, distance_m / 3, distance_m, 1.5e5),
            *empty_catchments,
        ],
    )


def test_price_by_commute_band(run):
    bands = [
        strip("work", "CAR", 10, -114.1, -114.0),
        strip("work", "CAR", 20, -114.2, -114.0),
    ]
    sales = [
        make_priced_sale(1, 120_000),
        make_priced_sale(2, 360_000),
        make_priced_sale(3, 600_000, longitude="-114.15", sizeinterior=None),
    ]
    rows = run(
        "price_by_commute_band",
        sale_listings=[*sales, make_priced_sale(4, None, longitude="5")],
        isochrones=bands,
    )
    expected = [("up_to_10_min", 2, 2.4e5, 200.0), ("up_to_20_min", 1, 6e5, None)]
    expected += [("over_60_or_unknown", 1, None, None)]
    assert_same_rows(rows, [("sale", "work", "CAR", *row) for row in expected])


def test_band_nesting_audit(run):
    bands = [
        strip("work", "CAR", 10, 0, 3),
        make_band("work", "CAR", 15, None),
        strip("work", "CAR", 30, 1, 6),
    ]
    rentals = [rental(i, longitude=i % 6 + 0.5) for i in range(12)]
    assert run("band_nesting_audit", rental_listings=rentals, isochrones=bands) == [
        ("work", "CAR", 10, 30, 3, 1, 3)
    ]


def test_page_price_manifest(run):
    page_prices = [(0, 7), (0, "10.5"), (2, 10), (3, "ask"), (4, -1), (4, 99)]
    sales = [make_priced_sale(1, price, page=page) for page, price in page_prices]
    expected = [
        (0, 2, 10.5, "00000010", 0, 9, False),
        (2, 1, 10.0, "00000010", 9, 9, True),
    ]
    expected += [
        (3, 1, None, None, 9, None, False),
        (4, 2, 99.0, "00000099", None, 98, False),
    ]
    assert_same_rows(
        run("page_price_manifest", sale_listings=sales),
        [(1, march(10), *row) for row in expected],
    )


def test_tile_saturation(run):
    responses = [make_store_response(*[None] * 49)] * 2 + [
        make_store_response(*[("A", 0.0, 0.0)] * 50, ne="1,2,3")
    ]
    expected = [
        (51.1, -114.0, 51.0, -114.1, 2, 49, False),
        (None, None, 51.0, -114.1, 1, 50, True),
    ]
    assert_same_rows(
        [row[2:] for row in run("tile_saturation", store_responses=responses)], expected
    )


def test_archive_day_list(run):
    late_page = make_archived_page(1, b"") | {"landed_at": datetime(2024, 3, 2)}
    files = [
        make_archived_page(0, b"[]"),
        late_page | {"file_path": late_page["file_path"].replace("area_1", "area_2")},
    ]
    files += [
        make_archived_page(0, b"[]", day=4),
        late_page | {"file_path": "area_1/rental/2024-03-09/notes.txt"},
    ]
    expected = [
        (march(1), 2, 2, 1, datetime(2024, 3, 2), None),
        (march(4), 1, 1, 0, datetime(2024, 3, 4, 2), 3),
    ]
    assert_same_rows(
        run("archive_day_list", feed_archives=files),
        [("rental", *row) for row in expected],
    )


def test_pin_repair_uses_median_of_neighbours(run):
    coordinates = [
        ("-114.0", "51.0"),
        ("-114.2", "51.2"),
        ("-114.1", "51.1"),
        ("51.05", "-114.05"),
        ("0", "0"),
        ("10", "10"),
    ]
    sales = [
        sale(i, longitude=lon, latitude=lat) for i, (lon, lat) in enumerate(coordinates)
    ]
    sales += [
        sale(6, longitude=None, postalcode="ZZA002"),
        sale(7, longitude=None, postalcode="YYY001"),
    ]
    sales += [sale(8, longitude="10", latitude="10", postalcode=None)]

    # The postal code's median uses the first three points and the outlier at (10, 10). Latitude -114.05 is invalid.
    median_point = (-114.05, 51.05)
    expected = [
        ("kept", -114.0, 51.0),
        ("kept", -114.2, 51.2),
        ("kept", -114.1, 51.1),
        ("swapped", -114.05, 51.05),
    ]
    expected += [("imputed", *median_point)] * 3 + [
        ("unknown", None, None),
        ("kept", 10.0, 10.0),
    ]
    assert_same_rows(
        run("sale_pin_repair", sale_listings=sales),
        [(i, *row) for i, row in enumerate(expected)],
    )


def test_price_index_uses_only_matched_listing_pairs(run):
    sales = [
        make_priced_sale(1, 100, 1),
        make_priced_sale(1, 400, 2),
        make_priced_sale(1, 200, 5),
        make_priced_sale(2, 300, 1),
        make_priced_sale(2, 300, 2),
    ]
    sales += [
        make_priced_sale(3, 7, 1, building_type="Duplex"),
        make_priced_sale(3, 9000, 5, building_type="Duplex"),
    ]

    columns = ["code", "day(scrape_day)", "pairs", "price_ratio", "price_index"]
    house_rows = [(1, 0, None, 100.0), (2, 2, 2.0, 200.0), (5, 1, 0.5, 100.0)]
    expected = [(code, *row) for code in ("", "House") for row in house_rows]
    expected += [("Duplex", day, 0, None, 100.0) for day in (1, 2, 5)]
    assert_same_rows(run("asking_price_index", *columns, sale_listings=sales), expected)


def test_compares_router_isochrones_with_street_network_drive_times(run):
    # A 60 km/h road along the equator, with a node every 0.1 degrees (11.12 km). The place's entry nodes are 0 to 2.
    nodes = [
        {"node_id": i, "lon": i / 10, "lat": 0.0, "way_id": 1, "seq": i}
        for i in range(9)
    ]
    rows = run(
        "router_drive_comparison",
        *[
            "listing_id",
            "node_id",
            "round(minutes, 2)",
            "street_cutoff",
            "router_cutoff",
            "verdict",
        ],
        sale_listings=[
            sale(i, longitude=f"0.{i}", latitude="0.01") for i in (2, 3, 4, 8)
        ],
        places=[{"place_name": "work", "coordinate": [0.0, 0.0]}],
        isochrones=[make_band("work", "CAR", 15, polygon(rectangle(0, -1, 0.45, 1)))],
        map_nodes=nodes,
        map_way_nodes=nodes,
        map_ways=[{"way_id": 1, "highway": "primary", "maxspeed": "60"}],
    )

    # Each listing is 1.112 km (1.33 minutes) from its nearest node.
    assert sorted(rows) == [
        ("2", 2, 1.33, 10, 15, "streets_faster"),
        ("3", 3, 12.45, 15, 15, "agree"),
        ("4", 4, 23.57, 25, 15, "router_faster"),
        ("8", 8, None, None, None, "agree"),
    ]


def test_plans_requests_from_handwritten_places_json(spark, tmp_path):
    (tmp_path / "places.json").write_text("""{
          "work":   {"time": "7:30am", "weekday": true, "coordinate": [51.04, -114.07], "floor": 3},
          "caf\\u00e9": {"coordinate": [51], "weekday": false},
          "unsure": {}
        }""")
    places_df = read_places_json(spark, str(tmp_path / "places.json"))
    loaded_df = make_dataframe(
        spark, "isochrones", [make_band("work", "WALK", 15, None)] * 2
    )

    requests_df = plan_requests(places_df, loaded_df, [march(6), march(10)])

    # The two input dates plus one week are Wednesday the 13th and Sunday the 17th.
    assert (requests_df.count(), requests_df.filter("is_loaded").count()) == (330, 2)
    assert sorted(
        requests_df.filter("commute_mode = 'WALK' AND cutoff_time = 15").collect()
    ) == [
        (march(6), "café", "WALK", 15, 900, 51, None, None, "03-16-2024", False),
        (march(6), "unsure", "WALK", 15, 900, None, None, None, None, False),
        (
            march(6),
            "work",
            "WALK",
            15,
            900,
            51.04,
            -114.07,
            "7:30am",
            "03-13-2024",
            True,
        ),
        (march(10), "café", "WALK", 15, 900, 51, None, None, "03-17-2024", False),
        (march(10), "unsure", "WALK", 15, 900, None, None, None, None, False),
        (
            march(10),
            "work",
            "WALK",
            15,
            900,
            51.04,
            -114.07,
            "7:30am",
            "03-18-2024",
            True,
        ),
    ]


def test_completeness_audit_flags_crawls_with_missing_pages(run):
    def make_sale_page(page_number: int, day: int, *prices: object) -> dict:
        records = [
            {"Property": {"PriceUnformattedValue": price}} for price in prices
        ] + [{"Property": "none"}]
        return make_archived_page(
            page_number, json.dumps(records).encode(), day, "sale"
        )

    rental_pages = {
        1: {0: b"[{}]", "00": b"[{}]", 1: b"[]"},
        2: {1: b"[]", 4: b"[{}]", "x": b"[]", 10**9: b"[]"},
        3: {0: b"[{}]", 1: b"[{", 2: b"[]"},
        4: {0: b"{}"},
    }
    files = [
        make_archived_page(page_number, content, day)
        for day in rental_pages
        for page_number, content in rental_pages[day].items()
    ]
    files += [
        make_sale_page(1, 1, "0", "900000"),
        make_sale_page(2, 1, "5", "7"),
        make_sale_page(3, 1, 900000, "950000.5"),
    ]
    files += [
        make_sale_page(1, 2, "10", "20"),
        make_sale_page(2, 2, "20.01", "-5", "1e9"),
        make_sale_page(3, 2, "700000"),
    ]
    files += [
        make_sale_page(4, 2),
        make_sale_page(1, 3, "ask"),
        files[0] | {"file_path": "area_1/notes.txt"},
    ]

    assert sorted(run("crawl_completeness_audit", feed_archives=files)) == [
        ("area_1", "rental", march(1), 3, 0, 0, True, False),
        ("area_1", "rental", march(2), 4, 0, 3, False, True),
        ("area_1", "rental", march(3), 3, 1, 1, True, True),
        ("area_1", "rental", march(4), 1, 1, 0, False, True),
        ("area_1", "sale", march(1), 3, 0, 0, None, False),
        ("area_1", "sale", march(2), 4, 0, 2, None, True),
        ("area_1", "sale", march(3), 1, 0, 0, None, False),
    ]


def test_keyword_search_ranks_each_feed_independently(run, either_join):
    remarks = {
        9: "Yard, YARD; fruit",
        10: "fruit yard-yard",
        3: "backyard Café_2",
        4: None,
    }
    sales = [
        sale(listing_id, publicremarks=text) for listing_id, text in remarks.items()
    ]

    rows = run(
        "description_keyword_search",
        sale_listings=sales,
        rental_listings=[rental(1, title="yard")],
    )

    # The sale feed has 9 tokens in 4 descriptions, so the BM25 length normalisation term
    # for a 3-token description is 1.2 * (0.25 + 0.75 * 3 / 2.25) = 1.5.
    yard_fruit_score = math.log(2) * (4.4 / 3.5 + 2.2 / 2.5)
    expected = [
        ("yard fruit trees", "sale", "10", 1, 2, yard_fruit_score),
        ("yard fruit trees", "sale", "9", 2, 2, yard_fruit_score),
        ("yard fruit trees", "rental", "1_0", 1, 1, math.log(4 / 3)),
        ("CAFÉ, transit", "sale", "3", 1, 1, math.log(1 + 3.5 / 1.5) * 2.2 / 2.5),
    ]
    assert_same_rows(rows, expected)
