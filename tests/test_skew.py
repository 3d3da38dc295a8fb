"""Tests for data skew, where one key, point or geometry accounts for at least a third of all rows."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from hearthgrid.operators import joins
from hearthgrid.operators.joins import Lookup
from hearthgrid.plans.feeds.validation import feed_load_audit
from hearthgrid.plans.flood.shapes import flood_zone_outlines
from hearthgrid.plans.history.relisting import relisting_chains
from hearthgrid.plans.market.value import find_comparables
from hearthgrid.plans.streets.network import StreetMap
from tests.comparing import assert_same_frames
from tests.made_up import flood, polygon, rectangle, sale


@pytest.fixture
def many_tasks(set_for_test):
    """Use 20 shuffle partitions and disable AQE and automatic broadcast joins to expose partition skew."""
    set_for_test("spark.sql.shuffle.partitions", "20")
    set_for_test("spark.sql.adaptive.enabled", "false")
    set_for_test("spark.sql.autoBroadcastJoinThreshold", "-1")


def max_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, many_tasks, monkeypatch, hot_key
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 100)
    df = spark.range(30_000).select(
        when(col("id") % 3 == 0, hot_key).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(30_000).select(
        col("id").alias("key"), lit(1).alias("value")
    )

    joined_df = Lookup.of(lookup_df).join(df, ["key"], "left")

    assert max_partition_share(joined_df) < 0.12
    assert joined_df.agg(count("*"), F.sum("value")).first() == (
        30_000,
        20_000 if hot_key is None else 30_000,
    )


def test_join_without_hot_keys_does_not_materialize_input(spark):
    df = spark.range(300).selectExpr("id % 100 AS key", "id AS payload")
    lookup = Lookup(
        spark.range(50).selectExpr("id AS key", "-id AS value"), is_small=False
    )

    joined_df = lookup.join(df, ["key"])

    assert joined_df.inputFiles() == []
    assert sorted(joined_df.collect()) == sorted(
        (n % 100, n, -(n % 100)) for n in range(300) if n % 100 < 50
    )


def test_hot_key_detection_evaluates_only_join_keys(spark):
    df = spark.range(300).selectExpr(
        "id AS key", "CAST(raise_error('computed') AS int) AS costly"
    )

    joined_df = Lookup(spark.range(50).toDF("key"), is_small=False).join(df, ["key"])

    assert joined_df.select("key").count() == 50


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_exceeding_hot_key_limit_uses_larger_shards_without_dropping_rows(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 2)
    monkeypatch.setattr(joins, "MOST_HOT_KEYS", 8)
    df = spark.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 20 END AS key", "id % 2 AS payload"
    )
    lookup_df = spark.range(20).selectExpr("id % 10 AS key", "id AS value")

    assert_same_frames(
        Lookup(lookup_df, is_small=False).join(df, ["key"], how),
        df.join(lookup_df, "key", how),
    )


def test_segments_sharing_hub_node_are_distributed_across_partitions(
    spark, many_tasks, either_join
):
    ids = spark.range(6001, numPartitions=20)
    nodes = ids.selectExpr("id AS node_id", "id / 1e4 AS lon", "0d AS lat")
    ways = ids.filter("id > 0").selectExpr(
        "id AS way_id", "'primary' AS highway", "'no' AS oneway", "'50' AS maxspeed"
    )
    way_nodes = ways.select(
        "way_id", posexplode(array("way_id", lit(0))).alias("seq", "node_id")
    )

    segments = StreetMap(nodes, ways, way_nodes).segments()

    assert max_partition_share(segments) < 0.12
    assert sorted(segments.select("a.node_id", "b.node_id").collect()) == [
        (node, 0) for node in range(1, 6001)
    ]


def test_find_comparables_avoids_cross_join_of_colocated_listings(spark):
    # Cross joining the 40,000 listings at the same coordinates would produce over a billion rows.
    is_colocated = col("id") % 3 == 0
    sales = spark.range(120_000).select(
        col("id").alias("mls_id"),
        lit("Apartment").alias("listing_type"),
        lit(2).alias("bedrooms"),
        lit(300_000.0).alias("price"),
        when(is_colocated, -114.0).otherwise(col("id") % 400 / 10).alias("longitude"),
        when(is_colocated, 51.0)
        .otherwise(floor(col("id") / 400) / 10)
        .alias("latitude"),
    )

    comparable_counts = (
        find_comparables(sales, count=2, within_m=2000).groupBy("comparable_id").count()
    )

    assert dict(comparable_counts.collect()) == {0: 39_999, 3: 39_999, 6: 2}


def test_duplicate_geometries_are_overlaid_once(spark, tables):
    repeated = polygon(rectangle(0, 0, 0.002, 0.002))
    overlapping = polygon(rectangle(0.001, 0, 0.003, 0.002))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))

    (zone,) = flood_zone_outlines(
        spark, tables(flood_features=flood(overlapping, *[repeated] * 20_000))
    ).collect()

    assert [
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.glob("*/*")) - existing_paths
    ] == ["warehouse"]
    assert (zone.zone_id, zone.features, zone.area_sq_deg) == (
        1,
        20_001,
        pytest.approx(6e-6),
    )


def test_audit_and_relisting_handle_skewed_id_and_mls_number(spark, tables):
    same_id_records = [
        sale(1, priceunformattedvalue=str(price % 1000)) for price in range(3000)
    ]
    same_mls_number_records = [
        sale(listing_id, mlsnumber="SAME") for listing_id in range(10, 3010)
    ]
    data_dir = tables(sale_listings=same_id_records + same_mls_number_records)

    (audit_row,) = feed_load_audit(spark, data_dir).collect()
    homes = relisting_chains(spark, data_dir).select("home_id", "home_ids").distinct()

    assert (audit_row.repeated_rows, audit_row.refused_rows, audit_row.loaded_rows) == (
        2000,
        1000,
        3000,
    )
    assert dict(homes.collect()) == {1: 1, 10: 3000}
