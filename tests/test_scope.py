"""Tests for crawl scope filters on the raw feed and the spatially clustered table."""

import random
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from hearthgrid.operators.tiles import Box, z_order
from hearthgrid.plans.feeds.fields import listing_scope
from hearthgrid.plans.feeds.scope import (
    clustered_listing_scope,
    store_by_location,
    read_sales_in_scope,
)
from tests.made_up import make_dataframe, sale

# Boundary cases for each field, as (accepted values, rejected values).
BOUNDS = {
    "priceunformattedvalue": (
        ["0", " 10000000 "],
        ["-0.01", "10000000.01", "1e5", "400,000", "", None],
    ),
    "longitude": (
        ["-114.3157587", "-113.8600018"],
        ["-114.3157588", "-113.8600017", "NaN", None],
    ),
    "latitude": (
        ["50.842526", "+51.2125013"],
        ["50.8425259", "51.2125014", "999", None],
    ),
    "property_type": (
        ["Single Family"],
        ["single family", "Single Family ", "Vacant Land", None],
    ),
}


@pytest.mark.parametrize("query", [listing_scope, clustered_listing_scope])
def test_every_bound_is_inclusive(spark, tables, query):
    accepted, rejected = (
        [{name: value} for name in BOUNDS for value in BOUNDS[name][index]]
        for index in (0, 1)
    )
    records = [
        sale(listing_id, **overrides)
        for listing_id, overrides in enumerate(accepted + rejected, 1)
    ]
    records += [sale(None, bedrooms="a + b")] * 2

    in_scope_rows = query(spark, tables(sale_listings=records)).collect()

    assert sorted(row.id or 0 for row in in_scope_rows) == [
        0,
        0,
        *range(1, len(accepted) + 1),
    ]


def test_z_order_keeps_quadrants_contiguous(spark):
    corners = [(float(x), float(y)) for y in (-176, -174) for x in (-176, -174)]
    expected = [(x + dx, y + dy) for x, y in corners for dy in (0, 1) for dx in (0, 1)]
    assert (
        spark.createDataFrame(sorted(expected), ["longitude", "latitude"])
        .orderBy(z_order())
        .collect()
        == expected
    )


def test_small_bounding_box_prunes_most_row_groups(
    spark, warehouse, capsys, set_for_test
):
    rng, bbox = random.Random(1), Box(3, 3, 4, 4)
    points = [
        (round(rng.uniform(0, 16), 4), round(rng.uniform(0, 16), 4))
        for _ in range(4000)
    ] + [(9, 9)] * 2000
    expected_ids = [
        i for i, point in enumerate(points) if 3 <= min(point) and max(point) <= 4
    ]
    records = [
        sale(i, longitude=f"{x:.4f}", latitude=f"{y:.4f}")
        for i, (x, y) in enumerate(points)
    ]
    set_for_test("spark.sql.shuffle.partitions", "40")
    store_by_location(warehouse, make_dataframe(spark, "sale_listings", records))

    in_scope_df = read_sales_in_scope(warehouse, bbox, (0, 500_000), ["Single Family"])

    assert sorted(row.id for row in in_scope_df.collect()) == expected_ids
    in_scope_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(longitude,3.0), LessThanOrEqual(longitude,4.0)"
        in capsys.readouterr().out
    )
    row_groups = [
        pq.read_metadata(unquote(urlparse(file).path)).row_group(0)
        for file in in_scope_df.inputFiles()
    ]
    extents = [
        [group.column(column_index).statistics for column_index in (5, 6)]
        for group in row_groups
    ]
    assert (
        sum(
            all(stats.min <= 4 and stats.max >= 3 for stats in extent)
            for extent in extents
        )
        <= 4
    )
    assert len(row_groups) == 40 and max(group.num_rows for group in row_groups) < 400
