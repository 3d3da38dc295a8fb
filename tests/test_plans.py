"""Tests for physical plan properties that matter at scale but do not show up in results on small datasets."""

import re

import pytest
from pyspark.sql import DataFrame

from hearthgrid.feeds import RENTAL, SALE
from hearthgrid.operators import cleaning, joins
from hearthgrid.operators.enrichment import Enricher, EnrichmentSources
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.partitioning import on_all_cores
from hearthgrid.operators.routes import Route
from hearthgrid.plans.archive.inspection import archive_day_list
from hearthgrid.plans.feeds import listings
from hearthgrid.plans.feeds.current import CURRENT
from hearthgrid.plans.feeds.fields import listing_scope
from hearthgrid.plans.feeds.listings import Listings
from hearthgrid.plans.feeds.snapshots import REJECTED, SNAPSHOTS, write_snapshots
from hearthgrid.plans.serving.retention import rows_on_disk
from hearthgrid.plans.serving.wide import refresh_wide
from hearthgrid.plans.surroundings.inputs import read_band_polygons, read_flood_polygons
from hearthgrid.sources.warehouse import Warehouse
from tests.comparing import assert_same_frames
from tests.made_up import (
    flood,
    append_table_file,
    march,
    polygon,
    rectangle,
    sale,
    default_surroundings,
)

# The JVM interprets larger methods instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scans_prune_columns_and_push_down_filters(spark, small_dir, plan):
    scope_plan = plan(listing_scope(spark, small_dir))
    assert "EqualTo(property.type,Single Family)" in scope_plan
    assert "publicremarks" not in scope_plan and "parkingtype" not in scope_plan
    assert "content" not in plan(archive_day_list(spark, small_dir))
    assert "EqualTo(scrape_day," in plan(Listings(spark, small_dir, SALE).latest())


def test_scan_is_repartitioned_only_with_too_few_splits(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert on_all_cores(df) is df
    assert (
        on_all_cores(df.coalesce(1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("feed", [SALE, RENTAL], ids=["sale", "rental"])
def test_large_feed_cleaning_is_jit_compilable_with_one_pruned_shuffle(
    spark, small_dir, plan, monkeypatch, feed
):
    monkeypatch.setattr(listings, "on_all_cores", lambda df: df)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        accepted_df = Listings(spark, small_dir, feed).accepted()
        projected_df = accepted_df.select(feed.key, "price")
        physical_plan = plan(projected_df)
        generated_code = plan(projected_df, "codegen") + plan(accepted_df, "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)

    (exchange,) = re.findall(r"\) Exchange\nInput.*", physical_plan)
    assert "listing_description" not in exchange and "Python" not in physical_plan
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_pending_day_is_scanned_once_for_snapshot_and_quarantine(
    spark, tables, warehouse, monkeypatch
):
    monkeypatch.setattr(cleaning, "COPIES_PER_LOT", 2)
    records = [
        sale(1),
        sale(1),
        *[sale(2, bedrooms="a + b")] * 5,
        sale(3, property_type="Vacant Land"),
    ]
    raw_df = Listings(spark, tables(sale_listings=records), SALE).raw
    tables_scanning_raw = []
    original_write = Warehouse._write_partitions

    def spy_write(self, table, df, *args, **kwargs):
        tables_scanning_raw.extend(
            [table] * bool(set(df.inputFiles()) & set(raw_df.inputFiles()))
        )
        return original_write(self, table, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "_write_partitions", spy_write)
    write_snapshots(warehouse, SALE, raw_df)

    assert (
        tables_scanning_raw == [SNAPSHOTS] and rows_on_disk(warehouse, SNAPSHOTS) == 1
    )
    assert_same_frames(warehouse.read(SNAPSHOTS), cleaning.snapshot(SALE, raw_df))
    assert_same_frames(warehouse.read(REJECTED), cleaning.rejected(SALE, raw_df))


def test_refresh_does_not_scan_or_shuffle_wide_rows(
    spark, tables, warehouse, plan, either_join, monkeypatch
):
    data_dir = tables(
        sale_listings=[sale(1), sale(2, longitude=None)], **default_surroundings()
    )
    enricher = Enricher(
        EnrichmentSources(read_band_polygons(spark, data_dir)), [Route("work", "CAR")]
    )
    warehouse.replace(CURRENT, Listings(spark, data_dir, SALE).current())
    initial_df = refresh_wide(warehouse, enricher)
    original_replace = warehouse.replace
    plans = []
    monkeypatch.setattr(
        warehouse,
        "replace",
        lambda table, df: plans.append(plan(df)) or original_replace(table, df),
    )

    assert_same_frames(refresh_wide(warehouse, enricher), initial_df)

    scans_and_exchanges = re.findall(r"(?:Exchange|Scan parquet) *\n.*", "".join(plans))
    assert scans_and_exchanges and not [
        node for node in scans_and_exchanges if "work_car" in node
    ]


def test_lookup_is_broadcast_when_small_and_salted_when_large(spark, plan, monkeypatch):
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    assert "BroadcastHashJoin" in plan(Lookup.of(lookup_df).join(skewed_df, ["key"]))

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 100)
    large_lookup = Lookup.of(lookup_df)
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted_df = large_lookup.join(skewed_df, ["key"], how)
        assert re.search(r"hashpartitioning\(key#\w+, _shard", plan(salted_df))
        assert sorted(salted_df.collect()) == sorted(
            skewed_df.join(lookup_df, "key", how).collect()
        )


def test_bands_use_one_broadcast_join_when_flood_map_exceeds_threshold(
    spark, tables, plan, monkeypatch
):
    surroundings = default_surroundings()
    surroundings["flood_features"] += flood(
        polygon(rectangle(10, 0, 10.01, 8)), first_id=3
    )
    data_dir = tables(**surroundings)
    sources = EnrichmentSources(
        read_band_polygons(spark, data_dir), read_flood_polygons(spark, data_dir)
    )
    points_df = spark.createDataFrame(
        [(-114.07, 51.05), (-114.015, 51.05), (10.005, 4.0)], ["longitude", "latitude"]
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1000)

    enricher = Enricher(sources, [Route("work", "CAR")])

    joins_on_cells = re.findall(
        r"(\w+Join) \[cell#.* Inner", plan(enricher.findings(points_df), "simple")
    )
    assert joins_on_cells == ["BroadcastHashJoin", "SortMergeJoin"]
    assert sorted(
        enricher.enrich(points_df)
        .select("longitude", "work_car_30", "flood_risk")
        .collect()
    ) == [
        (-114.07, True, "Outside flood map"),
        (-114.015, True, "1 in 20 flood risk"),
        (10.005, False, "1 in 100 flood risk"),
    ]


def test_refresh_does_not_shuffle_large_flood_map_for_few_new_points(
    spark, tables, warehouse, plan, monkeypatch
):
    surroundings = default_surroundings()
    surroundings["flood_features"] += flood(
        polygon(rectangle(10, 0, 10.01, 8)), first_id=3
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1000)
    enricher = Enricher(
        EnrichmentSources(flood=read_flood_polygons(spark, tables(**surroundings)))
    )
    points_df = spark.createDataFrame(
        [(-114.07, 51.05), (-114.015, 51.05), (10.005, 4.0)], ["longitude", "latitude"]
    )
    warehouse.replace(CURRENT, points_df.filter("longitude = -114.07"))
    refresh_wide(warehouse, enricher)
    warehouse.replace(CURRENT, points_df)
    original_replace, plans = warehouse.replace, []
    monkeypatch.setattr(
        warehouse,
        "replace",
        lambda table, df: plans.append(plan(df)) or original_replace(table, df),
    )

    assert_same_frames(refresh_wide(warehouse, enricher), enricher.enrich(points_df))

    assert plans and "hashpartitioning(cell#" not in "".join(plans)


def test_day_in_single_split_is_repartitioned_before_cleaning(
    spark, tmp_path, warehouse, monkeypatch
):
    for day, num_listings in {1: 12_000, 2: 1, 3: 1}.items():
        append_table_file(
            tmp_path,
            "sale_listings",
            [sale(mls_id, day) for mls_id in range(num_listings)],
        )
    original_fn, input_dfs = cleaning.sorted_out, []
    monkeypatch.setattr(
        cleaning,
        "sorted_out",
        lambda feed, df: input_dfs.append(df) or original_fn(feed, df),
    )

    write_snapshots(
        warehouse, SALE, Listings(spark, str(tmp_path), SALE).raw, [march(1)]
    )

    assert (
        input_dfs[0].selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert warehouse.read(SNAPSHOTS).count() == 12_000
