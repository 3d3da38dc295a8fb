from dataclasses import replace
from html.parser import HTMLParser
from pathlib import Path

import pytest

from hearthgrid import city
from hearthgrid.feeds import RENTAL, SALE
from hearthgrid.functions.dates import scrape_day_filter
from hearthgrid.operators.enrichment import Enricher, MissingScenarioError
from hearthgrid.plans.feeds.current import CURRENT
from hearthgrid.plans.feeds.listings import Listings
from hearthgrid.plans.feeds.snapshots import SNAPSHOTS
from hearthgrid.plans.flood.risk import listing_flood_risk
from hearthgrid.plans.serving import daily, wide
from hearthgrid.plans.serving.reports import publish_reports
from hearthgrid.plans.serving.views import ServingViews
from hearthgrid.plans.surroundings.inputs import read_surroundings
from hearthgrid.sources.warehouse import Warehouse
from tests.comparing import assert_same_frames, connect_duckdb
from tests.made_up import (
    flood,
    march,
    polygon,
    rectangle,
    rental,
    sale,
    default_surroundings,
)

COLUMNS = {
    "commuter": """
        mls_id position link price mls_insert_dt price_change_dt scrape_dt flood_risk downtown_walk_time
        downtown_walk_transit_time work_car_time relative_a_car_time highway_car_time grocery_store_name m_to_grocery
        sq_feet_in listing_description""",
    "compact": """
        mls_id position link price mls_insert_dt price_change_dt scrape_dt flood_risk relative_a_car_time
        downtown_car_time work_car_time grocery_store_name m_to_grocery listing_description""",
    "premium": """
        mls_id position mls_number link price mls_insert_dt price_change_dt scrape_dt flood_risk listing_description
        downtown_walk_time downtown_walk_transit_time downtown_car_time highway_car_time relative_b_car_time
        grocery_store_name m_to_grocery""",
    "rental": """
        rental_id position link price first_seen_dt scrape_dt flood_risk downtown_walk_time downtown_walk_transit_time
        work_car_time relative_a_car_time grocery_store_name m_to_grocery listing_description""",
}


class ReportTableParser(HTMLParser):
    """Parse an HTML report into rows of unescaped cell text."""

    def __init__(self, path: Path):
        super().__init__()
        self.rows: list[list[str]] = []
        self.feed(path.read_text(encoding="utf-8"))

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append([])
        elif tag in ("td", "th"):
            self.rows[-1].append("")

    def handle_data(self, data):
        if self.rows and data != "\n":
            self.rows[-1][-1] += data


def test_refresh_enriches_incrementally_and_updates_views(
    spark, tables, warehouse, monkeypatch
):
    before = [sale(1, 9), sale(2, 9), sale(3, 9), sale(4, 9, longitude=None)]
    after = [
        sale(1, priceunformattedvalue="1"),
        sale(2, longitude="-114.025"),
        sale(4, longitude=None),
        sale(5),
    ]
    data_dir = tables(sale_listings=before + after, **default_surroundings())
    sales = Listings(spark, data_dir, SALE)
    routes = city.WIDE_ROUTES["sale"]
    surroundings = read_surroundings(spark, data_dir)
    enricher = Enricher(surroundings, routes)
    original_findings = Enricher.findings
    enriched_longitudes = []
    full_refresh_df = enricher.enrich(sales.current())

    def spy(self, points, *args):
        enriched_longitudes.append(sorted(row.longitude for row in points.collect()))
        return original_findings(self, points, *args)

    monkeypatch.setattr(Enricher, "findings", spy)
    warehouse.replace(
        CURRENT,
        sales.accepted()
        .filter(scrape_day_filter([march(9)]))
        .select(*sales.current().columns),
    )
    wide.refresh_wide(warehouse, enricher)
    views = ServingViews(warehouse, SALE, [city.COMMUTER_SEARCH])
    views.create()
    assert {row.mls_id for row in spark.table("commuter_candidates").collect()} == {
        1,
        2,
        3,
    }

    warehouse.replace(CURRENT, sales.current())
    assert_same_frames(wide.refresh_wide(warehouse, enricher), full_refresh_df)
    risks = dict(
        spark.sql("SELECT mls_id, flood_risk FROM commuter_candidates").collect()
    )
    assert risks == {2: "1 in 100 flood risk", 5: "Outside flood map"}

    no_stores_enricher = Enricher(
        replace(surroundings, stores=surroundings.stores.limit(0)), routes
    )
    no_stores_df = wide.refresh_wide(warehouse, no_stores_enricher)
    assert {row.m_to_grocery for row in no_stores_df.collect()} == {None}
    assert enriched_longitudes == [[-114.07], [-114.025], [-114.07, -114.025]]

    for _ in range(2):
        views.drop()
    assert not any(map(spark.catalog.tableExists, views.names))


def test_reports_and_views_include_id_and_position_for_each_search(
    spark, tables, tmp_path, capsys
):
    inputs = {
        "sale_listings": [sale(5), sale(40, inserteddateutc="638410000000000000")],
        "rental_listings": [rental(1)],
    }
    expected = {
        "commuter": [["40", "1"], ["5", "2"]],
        "compact": [],
        "premium": [],
        "rental": [["1_0", "1"]],
    }

    for feed, warehouse in wide.build_serving_warehouses(
        spark, tables(**inputs, **default_surroundings()), SALE, RENTAL
    ).items():
        publish_reports(
            warehouse.read(wide.WIDE_TABLE),
            feed,
            city.SEARCHES[feed.name],
            str(tmp_path),
        )
        ServingViews(warehouse, feed, city.SEARCHES[feed.name]).create()

    for search, columns in COLUMNS.items():
        view, (full, new) = spark.table(f"{search}_candidates"), map(
            ReportTableParser, sorted((tmp_path / search).iterdir())
        )
        assert view.columns == full.rows[0] == new.rows[0] == columns.split()
        assert [row[:2] for row in full.rows[1:]] == [
            list(map(str, row[:2])) for row in view.collect()
        ]
        assert [row[:2] for row in full.rows[1:]] == expected[search]
        view.explain()
        assert "Window" not in capsys.readouterr().out


def test_missing_flood_scenario_raises(spark, tables):
    features = flood(polygon(rectangle(0, 0, 1, 1))) + flood(
        None, return_period=20, first_id=2
    )
    with pytest.raises(MissingScenarioError, match="1 in 20"):
        listing_flood_risk(
            spark, tables(sale_listings=[sale(1)], flood_features=features)
        )


def test_daily_run_resumes_after_failure_and_overwrites_reports(
    spark, tables, tmp_path, monkeypatch
):
    title = '<script>"made up"</script> & 🏡'
    rentals = [
        rental(1, 1, dogs=False),
        rental(1, 2, title=title),
        rental(2, 2),
        rental(9, 3),
    ]
    run_args = (
        spark,
        RENTAL,
        tables(rental_listings=rentals, **default_surroundings()),
        str(tmp_path),
    )
    reports_dir = tmp_path / "reports/rental"

    assert daily.run_day(*run_args, march(1)).isEmpty()
    assert ReportTableParser(reports_dir / "new.html").rows == [
        COLUMNS["rental"].split()
    ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily, "refresh_wide", lambda *_: 1 / 0)
        daily.run_day(*run_args, march(2))
    after_failure = Warehouse(spark, str(tmp_path / "rental"))
    assert (
        after_failure.read(CURRENT).count()
        == after_failure.read(wide.WIDE_TABLE).count()
        == 1
    )

    published = daily.run_day(*run_args, march(2)).collect()

    assert Warehouse(spark, after_failure.root).days(SNAPSHOTS) == after_failure.days(
        SNAPSHOTS
    )
    report_rows = sorted(
        (row.report, row.position, row.rental_id, row.first_seen_dt.day)
        for row in published
    )
    assert report_rows == [
        ("full", 1, "2_0", 2),
        ("full", 2, "1_0", 1),
        ("new", 1, "2_0", 2),
    ]
    assert [row[-1] for row in ReportTableParser(reports_dir / "full.html").rows] == [
        "listing_description",
        "A made-up rental",
        title,
    ]
    assert sorted(path.name for path in reports_dir.iterdir()) == [
        "full.html",
        "new.html",
    ]
