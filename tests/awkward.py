"""Synthetic edge-case rows for every rule. The malformed strings and geometries are intentional."""

import math
from datetime import timedelta
from itertools import count

from tests.made_up import (
    make_band,
    flood,
    multipolygon,
    polygon,
    rectangle,
    rental,
    sale,
    make_store_response,
)

NUMBER_TEXTS = [
    None,
    "",
    " ",
    " 7 ",
    "+2",
    "-0",
    "-3",
    "2.5",
    "2.",
    ".5",
    "1,200",
    "1e3",
    "NaN",
    "3\n",
    "\t3",
    "٣",
]
NUMBER_TEXTS += ["999999999", "1234567890"]

SALE_TEXTS = {
    "bedrooms": [
        "2",
        "3+1",
        "Studio",
        "",
        None,
        "a + b",
        "1 + 1 + 1",
        " 2  +  1 ",
        "-1 + +2",
        " + ",
        "2.5",
    ],
    "sizeinterior": [
        "100 m2",
        "95m2",
        "1,250 sqft",
        " sqft",
        "",
        None,
        "12 m2 m2",
        "0 sqft",
        "800",
    ],
    "storiestotal": NUMBER_TEXTS,
    "bathroomtotal": NUMBER_TEXTS,
    "priceunformattedvalue": [
        *NUMBER_TEXTS,
        "300000",
        "650000",
        "650000.01",
        "10000000",
        "10000",
    ],
    "longitude": [
        None,
        "",
        "180",
        "-180",
        "180.0001",
        "0",
        "x",
        "-114.3157587",
        "-113.8600018",
    ],
    "latitude": ["90", "-90", "90.1", "50.842526", "51.2125013"],
    "pricechangedateutc": [
        "",
        "2024-02-30 01:00:00 AM",
        "2024-02-29 12:04:05 am",
        "2024-03-10 02:30:00 PM",
        "2024-03-01 24:00:00 AM",
        "2024-03-01 15:04:05 PM",
        "2024-03-01 03:04:60 PM",
        "2024-3-1 03:04:05 PM",
        "0000-01-01 03:04:05 PM",
    ],
    "inserteddateutc": [
        None,
        "",
        "-1",
        " 1",
        "0638400000000000009",
        "3155378976000000000",
        "9" * 25,
    ],
    "mlsnumber": [None, "", "123456789", "🏡" * 8, "SHARED", "SHARED"],
    "postalcode": [None, "", "zza001", "zza 001", "ßéa001", " za"],
    "addresstext": [None, " ", "1  twin  ROAD ", "1 Twin Road"],
    "publicremarks": [
        None,
        "",
        'Say "<b>hi</b>" &amp;\r\n</td>\u2028 🏡',
        "é" * 5000,
        "é" * 5001,
    ],
    "relativedetailsurl": [None, '/a?b="<c>"&d', "/" + "x" * 179, "/" + "x" * 180],
    "building_type": [None, "Apartment", "house"],
    "property_type": [None, "Vacant Land", "vacant land"],
    "building": [None],
    "property": [None],
}
RENTAL_TEXTS = {
    "link": [
        None,
        "",
        "55",
        "/a/",
        "/a/_",
        "/a/77_2",
        "/a/abc",
        "/a/1_2_3",
        "/a/5\n",
        "/a/9/",
    ],
    "availability": [
        None,
        "March 10",
        "march  9",
        "APRIL 01",
        "February 29",
        "April 31",
        "May 0",
        "Mar 15",
        " May 1",
    ],
    "sq_feet": [
        None,
        "",
        "0",
        "00",
        "~1,200 sq. ft.",
        "750.5",
        "750 - 900",
        "900+",
        "800 Plus",
        "-5",
        "1" * 10,
    ],
    "bedrooms": [
        None,
        "",
        "bachelor",
        "Bachelor",
        "none",
        "2 + Den",
        " + Den",
        "x + Den",
        "2.5",
        " 4 ",
    ],
    "den": [None, "", "Yes", "yes"],
    "baths": [*NUMBER_TEXTS, "none", "1.5", "3.5"],
    "price": [*NUMBER_TEXTS, "1900", "3500"],
    "utilities_included": [
        "",
        "[]",
        ' ["Heat", null, 3]',
        '["Heating", "water"]',
        '["Heat"] and Water',
        '["Heating"',
        "['Heating']",
        '{"Cable": true}',
        '[["Heat"], "See Full Description"]',
    ],
    "longitude": [None, math.nan, math.inf, 181.0, 0.0],
    "type": [None, "Shared", "shared", "unknown"],
    "avdate": ["No Vacancy"],
    "rented": [None, "Rented"],
    "garage_size": [None, "", "street parking"],
    "smoking": ["x" * 21],
    "userid": [None],
    "location": [None, " ", " SAMPLETON ", "Éast"],
}


def _single_field_variants(make_row, values_by_field: dict[str, list]) -> list[dict]:
    ids = count(1000)
    return [
        make_row(next(ids), **{field: value})
        for field, values in values_by_field.items()
        for value in values
    ]


def _listing_histories(make_row, price_field: str) -> list[dict]:
    """Build listing histories with duplicates, conflicts, delistings, relistings, price changes and late arrivals."""
    prices = [
        (1, "2000"),
        (3, "2000"),
        (4, None),
        (6, None),
        (8, "2500"),
        (9, "400000"),
        (10, "350000"),
    ]
    return [
        *(make_row(1, day, **{price_field: price}) for day, price in prices),
        *(
            make_row(2, day, late=timedelta(days=day % 3, minutes=10 * day))
            for day in (4, 6, 9, 10)
        ),
        *(make_row(3, day, page=page) for day in (8, 9, 10) for page in (0, 7)),
        make_row(3, 9, **{price_field: "1"}),
        make_row(4, 9),
        *[make_row(None)] * 2,
        make_row(2**40),
    ]


def _sale_rows() -> list[dict]:
    same_price_rows = [
        sale(5000 + i, area=90, page=i // 40, priceunformattedvalue="333333.5")
        for i in range(120)
    ]
    increasing_price_rows = [
        sale(6000 + i, area=91, priceunformattedvalue=f"{500000 + i / 8}")
        for i in range(250)
    ]
    coordinates = [
        (10.01, 10.01),
        (10.02, 10.01),
        (10.0, 10.01),
        (10.02, 10.02),
        (10.03, 10.01),
        (-179.999, 0.0),
    ]
    return [
        *_single_field_variants(sale, SALE_TEXTS),
        *_listing_histories(sale, "priceunformattedvalue"),
        *same_price_rows,
        *increasing_price_rows,
        sale(5999, area=90, page=3),
        sale(5, 9),
        sale(5, 10, longitude="-114.2"),
        *(sale(6, day, longitude=None) for day in (9, 10)),
        sale(7, 7, property_type="Vacant Land", priceunformattedvalue="-5"),
        sale(8, inserteddateutc="0"),
        sale(9, inserteddateutc="3155378975999999999"),
        *(
            sale(7000 + i, longitude=str(x), latitude=str(y))
            for i, (x, y) in enumerate(coordinates)
        ),
    ]


INVALID_SHAPES = [
    None,
    "",
    "null",
    "[]",
    '{"type":"Polygon"}',
    '{"type":"Point","coordinates":[1,2]}',
    '{"type":"Polygon","coordinates":[]}',
    polygon(rectangle(0, 0, 1, 1))[:-1],
    polygon(rectangle(0, 0, 1, 1)) + " and more",
    polygon(rectangle(0, 0, 1, 1)).replace('"', "'"),
    polygon(rectangle(0, 0, 1, 1)[:-1]),
    polygon([[0, 0], [1, 1], [0, 0]]),
    multipolygon(rectangle(0, 0, 1, 1)),
    multipolygon([rectangle(0, 0, 1, 1)], []),
]


def _street_map_rows() -> dict[str, list[dict]]:
    nodes = {
        -1: (20.0, 20.0),
        -2: (20.001, 20.0),
        -3: (20.001, 20.0),
        -4: (20.002, 20.001),
        -5: (200.0, 20.0),
    }
    ways = [
        ("residential", "yes", " 30 ", {0: -1, 70_000: -2, 200_000: -3}),
        ("service", "-1", "0", {-4: -3, 9: -4, 10: -4}),
        ("residential", None, "25 mph", {1: -1, 2: -99, 3: -4, 4: -5}),
        (None, None, None, {1: -1, 2: -4}),
    ]
    return {
        "map_nodes": [
            {"node_id": node, "lon": lon, "lat": lat}
            for node, (lon, lat) in nodes.items()
        ],
        "map_ways": [
            {"way_id": -i, "highway": highway, "oneway": oneway, "maxspeed": speed}
            for i, (highway, oneway, speed, _) in enumerate(ways, 1)
        ],
        "map_way_nodes": [
            {"way_id": -i, "seq": seq, "node_id": node}
            for i, (*_, nodes_by_seq) in enumerate(ways, 1)
            for seq, node in nodes_by_seq.items()
        ],
    }


def build_edge_case_rows() -> dict[str, list[dict]]:
    west = polygon(rectangle(10.0, 10.0, 10.02, 10.02))
    east = polygon(
        rectangle(10.02, 10.0, 10.04, 10.02), rectangle(10.025, 10.005, 10.035, 10.015)
    )
    in_hole = polygon(rectangle(10.026, 10.006, 10.027, 10.007))
    stores = [
        ("Twin", 10.01, 10.011),
        ("", 10.01, 10.011),
        ("Ánother", 10.01, 10.011),
        (" twin\n", 10.0104, 10.011),
    ]
    stores += [
        ("TWIN", 10.0108, 10.011),
        (None, 179.999, 0.0),
        ('a,"b"\r\nc\\', 0.1 + 0.2, 1e-7),
        ("Lost", None, 5.0),
    ]
    return {
        "sale_listings": _sale_rows(),
        "rental_listings": [
            *_single_field_variants(rental, RENTAL_TEXTS),
            *_listing_histories(rental, "price"),
            rental(7, 5, type="Storage"),
            *(
                rental(8, day, longitude=longitude, latitude=10.01)
                for day, longitude in [(9, 10.02), (10, 10.0)]
            ),
        ],
        "places": [
            {"place_name": 'no "point"', "coordinate": [51.0]},
            {"place_name": "island", "coordinate": [20.0, 20.001], "weekday": False},
        ],
        "isochrones": [
            *(
                make_band("far", "WALK", cutoff, shape)
                for cutoff in (7, 10)
                for shape in (west, west, east)
            ),
            make_band("far", "WALK", 20, west.replace(" ", "")),
            *(
                make_band("it's ${broken}", "CAR", 10, shape)
                for shape in INVALID_SHAPES
            ),
        ],
        "flood_features": [
            *flood(west, west, east, in_hole, *INVALID_SHAPES, first_id=9000),
            *flood(west, return_period=500, first_id=9100),
            *flood(None, return_period=5, first_id=9200),
        ],
        "store_responses": [
            make_store_response(
                *stores, None, ("Far", 190.0, math.nan), ne=" 1.5 , -2", sw="1,2,3"
            ),
            *[make_store_response(*[("Full", 30.0, 30.0)] * 49, ne="x,1", sw="")] * 2,
        ],
        "saved_searches": [
            {"search_id": 1000 + i, "requestor": "tester", "feed": feed, **filters}
            for i, (feed, filters) in enumerate(
                [
                    ("sale", {}),
                    ("auction", {}),
                    ("sale", {"price_max": 0.0, "commutes": []}),
                    ("sale", {"price_min": 650000.0, "price_max": 300000.0}),
                    (
                        "rental",
                        {"price_min": -5.0, "price_max": math.inf, "avoid_flood": True},
                    ),
                    ("rental", {"commutes": [None]}),
                    (
                        "sale",
                        {
                            "commutes": [
                                {
                                    "place_name": "far",
                                    "commute_mode": "WALK",
                                    "cutoff_time": 7,
                                }
                            ]
                            * 2
                        },
                    ),
                ]
            )
        ],
        **_street_map_rows(),
    }
