"""Small, hand-computed test cases that document the expected behaviour of each analysis."""

from hearthgrid.feeds import SALE
from hearthgrid.operators.search import Search
from hearthgrid.operators.tiles import Box, Grid, split_dense_tiles
from hearthgrid.plans.crawl.paging import plan_cursor
from hearthgrid.plans.crawl.tiling import count_by_tile
from hearthgrid.plans.history.changes import build_change_feed
from hearthgrid.plans.history.relisting import link_relistings
from hearthgrid.plans.history.rentals import survival_curves
from hearthgrid.plans.market.summaries import roll_up
from hearthgrid.plans.serving.searches import find_near_misses, run_search
from hearthgrid.plans.surroundings.stores import with_nearby_store_counts
from tests.comparing import assert_same_rows
from tests.made_up import make_dataframe, march, sale, default_surroundings

LOAD_DATES = [march(day) for day in (1, 2, 4, 5)]
# One hundred metres, in degrees along the equator.
DEGREES_PER_100_M = 100 / 111_195.08


def test_change_feed_marks_reappearing_listing_as_added(spark):
    rows = [
        (1, march(1), 9.0, "a"),
        (1, march(2), 8.0, None),
        (1, march(5), 8.0, None),
        (2, march(4), None, "b"),
    ]
    accepted_df = spark.createDataFrame(
        rows, "id int, scrape_day date, price double, note string"
    )

    assert_same_rows(
        build_change_feed(accepted_df, "id", LOAD_DATES).collect(),
        [
            (1, march(1), "added", "", None, 9.0),
            (1, march(2), "changed", "note,price", 9.0, 8.0),
            (1, march(4), "removed", "", 8.0, None),
            (1, march(5), "added", "", None, 8.0),
            (2, march(4), "added", "", None, None),
            (2, march(5), "removed", "", None, None),
        ],
    )


def test_survival_curves_treat_active_rentals_as_right_censored(spark):
    days_seen = {
        "age unknown": [1, 2],
        "brief": [2],
        "longer": [2, 4],
        "still there": [2, 4, 5],
        "just listed": [5],
    }
    rows = [
        (rental_id, march(day), "House")
        for rental_id, days in days_seen.items()
        for day in days
    ]

    curve_df = survival_curves(
        spark.createDataFrame(rows, ["rental_id", "scrape_day", "listing_type"]),
        LOAD_DATES,
    )

    assert_same_rows(
        curve_df.drop("listing_type").collect(),
        [(1, 4, 1, 0.75), (2, 2, 1, 0.375), (3, 1, 0, 0.375)],
    )


def test_cursor_stalls_on_page_of_identical_prices(spark):
    prices = [10.0, 20.0, 30.5, 50.0, 50.0, 50.0, 50.0, 90.0]
    rows = [(1, march(1), price) for price in prices]

    plan_df = plan_cursor(
        spark.createDataFrame(rows, ["area_id", "scrape_day", "price"]),
        page_size=3,
        price_max=100,
    )

    steps_df = plan_df.select("price_floor", "top_price", "remaining", "is_last")
    assert_same_rows(
        steps_df.collect(),
        [(0, 30.5, 5, False), (29, 50.0, 1, False), (49, 50.0, 1, True)],
    )


def test_tile_bounds_include_north_and_east_edges(spark):
    rows = [(1, 2.0, 2.0), (2, 1.0, 1.0), (3, 0.0, 0.0), (3, 0.5, 0.5), (4, 2.1, 1.0)]

    tiles_df = count_by_tile(
        spark.createDataFrame(rows, ["id", "longitude", "latitude"]),
        Grid(Box(0, 0, 2, 2), lines=3),
    )

    assert dict(tiles_df.select("tile_no", "listings").collect()) == {
        0: 1,
        1: 0,
        2: 0,
        3: 2,
    }


def test_only_dense_tiles_are_split(spark):
    points_df = spark.createDataFrame(
        [(0.1, 0.1), (0.1, 0.1), (0.7, 0.1), (-0.5, 0.5)], ["longitude", "latitude"]
    )

    tiles_df = split_dense_tiles(points_df, crowded=2, last_depth=3)

    assert_same_rows(tiles_df.collect(), [(0, -1, 0, 1), (1, 1, 0, 1), (3, 0, 0, 2)])


def test_relistings_are_linked_transitively_by_mls_number_and_address(spark):
    records = [
        sale(1, 1, mlsnumber="A"),
        sale(2, 4, mlsnumber="A", addresstext="5 Elm Road"),
        sale(3, 9, addresstext=" 5  ELM road", postalcode="zza 001"),
        sale(4, 2, mlsnumber="", addresstext=None),
        sale(5, 3, mlsnumber="", addresstext=None),
    ]

    homes = link_relistings(make_dataframe(spark, SALE.table, records)).collect()

    actual = {row.id: (row.home_id, row.home_first_day.day) for row in homes}
    assert actual == {1: (1, 1), 2: (1, 1), 3: (1, 1), 4: (4, 2), 5: (5, 3)}


def test_roll_up_counts_null_postal_code_only_in_grand_total(spark):
    rows = [
        (march(1), "zza001", 100.0, 10.0),
        (march(1), "ZZA002", 300.0, None),
        (march(1), None, 800.0, 20.0),
    ]
    sales_df = spark.createDataFrame(
        rows, ["scrape_day", "postal_code", "price", "sq_feet_in"]
    )

    assert_same_rows(
        roll_up(sales_df).drop("scrape_day").collect(),
        [
            ("postal_code", "ZZA001", 1, 100.0, 10.0),
            ("postal_code", "ZZA002", 1, 300.0, None),
            ("district", "ZZA", 2, 200.0, 10.0),
            ("all", "", 3, 300.0, 30.0),
        ],
    )


def test_near_misses_treat_null_predicate_as_failed(spark):
    search = Search(
        "small", SALE, {"cheap": "price < 10", "roomy": "bedrooms > 2"}, {}, ["price"]
    )
    rows = [
        (1, 5.0, 3, ""),
        (2, 5.0, None, ""),
        (3, 5.0, 1, ""),
        (4, 50.0, 3, ""),
        (5, 50.0, 1, ""),
    ]

    misses_df = find_near_misses(
        spark.createDataFrame(
            rows, "mls_id int, price double, bedrooms int, link string"
        ),
        search,
    )

    assert_same_rows(
        misses_df.drop("price", "link").collect(),
        [(2, "roomy", 2), (3, "roomy", 2), (4, "cheap", 1)],
    )


def test_chain_branches_count_as_one_distinct_store_name(spark):
    store_offsets = [
        ("Chain", 1),
        ("Chain", 6),
        ("Chain", 11),
        ("Corner", 4),
        ("Deli", 4),
        (None, 9),
    ]
    stores = [(name, offset * DEGREES_PER_100_M, 0.0) for name, offset in store_offsets]
    homes = [(1, 0.0, 0.0), (2, 1.0, 1.0), (3, None, None)]

    counts_df = with_nearby_store_counts(
        spark.createDataFrame(homes, "id int, longitude double, latitude double"),
        spark.createDataFrame(stores, "name string, longitude double, latitude double"),
    )

    assert_same_rows(
        counts_df.drop("longitude", "latitude").collect(),
        [(1, 3, 5, 3), (2, 0, 0, 0), (3, *[None] * 3)],
    )


def test_custom_search_can_filter_on_grocery_distance_and_omit_date_columns(
    spark, tables
):
    grocery_search = Search(
        "shop",
        SALE,
        {},
        {"near": "work_car_30 AND m_to_grocery < 200"},
        ["grocery_store_name"],
    )
    homes = [
        sale(1),
        sale(2, inserteddateutc="638500000000000000"),
        sale(3, longitude="-114.05"),
    ]

    result_df = run_search(
        spark, tables(sale_listings=homes, **default_surroundings()), grocery_search
    )

    assert_same_rows(
        result_df.collect(), [(2, 1, "Corner Shop"), (1, 2, "Corner Shop")]
    )
