import random
import statistics

import pytest
from pyspark.sql.functions import col, count, desc_nulls_first

from hearthgrid.operators import medians, ranking
from hearthgrid.operators.frontier import pareto_frontier


@pytest.mark.parametrize(
    "sortable_values", [5, 1000], ids=["narrowed repeatedly", "sorted"]
)
def test_medians_are_exact(spark, either_join, monkeypatch, sortable_values):
    monkeypatch.setattr(medians, "SORTABLE_VALUES", sortable_values)
    rng = random.Random(1)
    groups = {
        "crowded": [1000 + rng.random() / 1000 for _ in range(1000)],
        "tied": [5.0] * 300 + [1.0, 9.0],
        "either side of zero": [-3.0, -0.0, 0.5, 1e9],
        None: [4.0, None, 2.0, 3.0],
        "no values": [None],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, v double",
    )

    median_columns = {"up": col("v"), "down": -col("v")}
    actual = medians.summarize(
        df, ["key"], [count("*").alias("size")], median_columns
    ).collect()

    assert len(actual) == len(groups)
    for row in actual:
        values = [value for value in groups[row.key] if value is not None]
        assert row.size == len(groups[row.key])
        assert row.up == (statistics.median(values) if values else None)
        assert row.down == (-row.up if values else None)


def test_positions_are_consecutive_across_partitions(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 2, None]), row_id) for row_id in range(500)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        df = spark.createDataFrame(rows, "age int, no int")
        actual = ranking.with_positions(
            df, [desc_nulls_first("age"), col("no")]
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    expected = [
        row_id for _, row_id in sorted(rows, key=lambda row: (-(row[0] or 9), row[1]))
    ]
    assert sorted((row.position, row.no) for row in actual) == list(
        enumerate(expected, 1)
    )


def test_pareto_frontier_matches_brute_force(spark):
    rng = random.Random(3)
    costs = [rng.choice([1000, 2000, 9000]) + rng.randrange(8) for _ in range(600)]
    rows = [
        (
            row_id,
            row_id % 2,
            cost,
            cost // 500 + rng.randrange(9),
            rng.choice([10, 20, 45]),
        )
        for row_id, cost in enumerate(costs)
    ]
    df = spark.createDataFrame(
        rows, "no int, kind int, price int, area int, minutes int"
    )

    actual = pareto_frontier(
        df, ["kind"], "price", "area", "minutes", [10, 15, 20, 45]
    ).collect()

    def dominates(a: tuple, b: tuple) -> bool:
        return (
            a[1] == b[1]
            and a[2] <= b[2]
            and a[3] >= b[3]
            and a[4] <= b[4]
            and a[2:] != b[2:]
        )

    assert sorted(map(tuple, actual)) == [
        row for row in rows if not any(dominates(other, row) for other in rows)
    ]


def test_with_previous_handles_bucket_boundaries_and_gaps(spark):
    sequence_numbers = [
        -3,
        0,
        1,
        ranking.STRETCH - 1,
        ranking.STRETCH,
        5 * ranking.STRETCH,
        2**31 - 1,
    ]
    rows = [
        (way, seq, None if seq == 1 else seq)
        for way in "ab"
        for seq in sequence_numbers
    ]

    actual = ranking.with_previous(
        spark.createDataFrame(rows, "way string, no int, value int"),
        ["way"],
        "no",
        "value",
    )

    expected = [None, *[(value,) for _, _, value in rows[: len(sequence_numbers) - 1]]]
    assert [row.previous for row in sorted(actual.collect())] == expected * 2


def test_running_totals_span_partitions_without_int32_overflow(spark):
    df = spark.range(500).selectExpr(
        "IF(id % 3 = 0, 7, id * 37 % 101) AS key", "id", "id % 5 * 1000000000 AS size"
    )

    actual = sorted(ranking.with_preceding_sum(df, ["key", "id"], "size").collect())

    assert [row.before for row in actual] == [
        sum(row.size for row in actual[:i]) for i in range(500)
    ]
    assert ranking.with_preceding_sum(df.limit(0), ["id"], "size").collect() == []
