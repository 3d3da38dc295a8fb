"""Table-driven tests for the field transformations. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, day, hour, lit

from hearthgrid.functions import dates, rental_fields, sale_fields, sphere, text

EXAMPLES = {
    "sale bedrooms": (
        lambda raw: array(*[part.or_null for part in sale_fields.bedrooms(raw)]),
        {
            "3 + 1": [3, 1, 4],
            "2": [2, 0, 2],
            "3+1": [0, 0, 0],
            "": [0, 0, 0],
            None: [None] * 3,
            "a + b": [None] * 3,
        },
    ),
    "sale floor area": (
        lambda raw: sale_fields.parse_floor_area(raw).or_null,
        {
            "1200 sqft": 1200,
            "100 m2": pytest.approx(1076.39),
            "large": None,
            "95m2": None,
        },
    ),
    "time, marker ignored": (
        lambda raw: sale_fields.parse_am_pm_timestamp(raw).or_null,
        {
            "2022-01-05 03:04:05 PM": datetime(2022, 1, 5, 3, 4, 5),
            "2022-02-30 03:04:05 PM": None,
        },
    ),
    "time, marker honoured": (
        lambda raw: hour(
            sale_fields.parse_am_pm_timestamp(raw, honour_marker=True).or_null
        ),
        {
            "2022-01-05 03:04:05 pm": 15,
            "2022-01-05 12:04:05 AM": 0,
            "2022-01-05 15:04:05 PM": 15,
        },
    ),
    "ticks": (
        lambda raw: sale_fields.parse_tick_timestamp(raw).or_null,
        {
            "637765920000000000": datetime(2022, 1, 1),
            "638132256000000009": datetime(2023, 3, 1),
            "": None,
        },
    ),
    "price tag": (
        lambda raw: sale_fields.format_page_price(raw.cast("double")),
        {"2.5": "00000002", "3.5": "00000004", "1e8": "100000000"},
    ),
    "availability": (
        lambda raw: rental_fields.parse_available_date(
            raw, as_of=lit(date(2024, 3, 10))
        ).cast("date"),
        {
            "Immediate": date(2024, 3, 10),
            "March 10": date(2024, 3, 10),
            "march 5": date(2025, 3, 5),
            "February 28": date(2025, 2, 28),
            "February 29": None,
            "Mar 15": None,
        },
    ),
    "rental floor area": (
        rental_fields.floor_area,
        {
            "about 750": 750,
            "750.5": 7505,
            "750 to 900": 750900,
            "00": 0,
            "0": None,
            "900+": None,
            "8 Plus": None,
        },
    ),
    "unit id": (
        lambda raw: rental_fields.parse_unit_id(lit(123), raw).or_null,
        {
            "/a/123": "123_0",
            "/a/123_2": "123_2",
            "/a/999": "123_0",
            "/a/": "123_0",
            "/a/abc": None,
            "/a/1_2_3": None,
        },
    ),
    "rental bedrooms": (
        lambda raw: rental_fields.bedrooms(raw).or_null,
        {"1 + Den": 1, "bachelor": 0, "": None, "two": None},
    ),
    "utility list": (
        rental_fields.utility_list,
        {
            '["Heat", "Water"]': ["Heat", "Water"],
            '[ "H\\u0065at" ]': ["Heat"],
            "[]": [],
            '["Heat",]': None,
            "x": None,
        },
    ),
    "weekday service date": (
        lambda raw: day(dates.service_date(raw.cast("date"), lit(True))),
        {"2024-01-03": 10, "2024-01-06": 15, "2024-01-07": 15},
    ),
    "weekend service date": (
        lambda raw: day(dates.service_date(raw.cast("date"), lit(False))),
        {"2024-01-03": 13, "2024-01-07": 14},
    ),
    "distance": (
        lambda raw: F.round(
            sphere.distance_m(lit(0), lit(0), raw.cast("double"), lit(0)), 2
        ),
        {"1": 111_195.08, "0": 0, "180": 20_015_114.35, None: None},
    ),
    "district": (text.district, {"zßa001": "ZßA", " a": " A", None: "unknown"}),
    "escaping": (
        text.html_escaped,
        {'<a b="c">&amp;\n': "&lt;a b=&quot;c&quot;&gt;&amp;amp; ", None: ""},
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_field_transform_returns_expected_values(spark, name):
    transform, expected = EXAMPLES[name]
    input_df = spark.createDataFrame([(raw,) for raw in expected], "raw string")
    assert dict(input_df.select("raw", transform(col("raw"))).collect()) == expected
