"""Exact row numbering, top-N and lag operations that never require a whole table or group to fit in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    from_json,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.partitioning import task_count
from hearthgrid.scratch import materialize

STRETCH = 1 << 16


def with_positions(
    rows: DataFrame, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a 1-based row number over all rows or within each group of non-null `by` keys.

    `order` must break all ties. Rows are sorted globally and numbered within each partition, so a group may span
    many partitions. Only one row count per partition is collected to the driver.
    """
    if by:
        numbered = with_positions(rows, [*map(col, by), *order])
        group_starts = Lookup.of(
            numbered.groupBy(*by).agg(F.min("position").alias("_first"))
        )
        return group_starts.join(numbered, by).select(
            *rows.columns, expr("position - _first + 1 AS position")
        )
    id_cols = {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    # A global sort samples its input before reading it, so materialize the input to avoid computing it twice.
    partitioned = materialize(materialize(rows).orderBy(*order).withColumns(id_cols))
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.count("*"), F.min("_serial")).collect()
    )

    first_positions = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=1
    )
    offsets = {
        partition_id: position - min_id
        for (partition_id, _, min_id), position in zip(partition_stats, first_positions)
    }
    offset = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )[col("_slice")]
    return partitioned.withColumn("position", col("_serial") + offset).drop(*id_cols)


def with_preceding_sum(
    materialized: DataFrame, order: Sequence[str], size: str
) -> DataFrame:
    """Add `before`, the cumulative sum of the `size` column over all preceding rows. `order` must break all ties.

    Rows are range-partitioned by `order` and summed within each partition. Only one total per partition is collected.
    """
    num_partitions = task_count(materialized.sparkSession)
    partitioned = materialize(
        materialized.repartitionByRange(num_partitions, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    totals = dict(partitioned.groupBy("_slice").agg(F.sum(size)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )

    offset = from_json(lit(str(list(offsets))), "array<bigint>")[col("_slice")]
    local_sum = F.sum(size).over(Window.partitionBy("_slice").orderBy(*order)) - col(
        size
    )
    return partitioned.withColumn("before", offset + local_sum).drop("_slice")


def top_rows(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group with their `position`. Spark limits groups before the shuffle."""
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= count)


def first_rows(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_rows(rows, by, order, 1).drop("position")


def with_previous(
    rows: DataFrame, by: Sequence[str], order_col: str, *columns: str
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row in each group, or null for the first row.

    `order_col` must be an integer column that is unique within each group. Groups are sorted in range buckets of that
    column, and each bucket's last row is carried over to the next, so even a very large group cannot overload a task.
    """
    values = struct(*columns)
    bucket_keys = [*by, "_stretch"]
    bucketed = rows.withColumn("_stretch", floor(col(order_col) / STRETCH))
    carryover = (
        bucketed.groupBy(*bucket_keys)
        .agg(max_by(values, order_col).alias("_last"))
        .select(
            *bucket_keys,
            lag("_last")
            .over(Window.partitionBy(*by).orderBy("_stretch"))
            .alias("_handed_on")
        )
        .filter(isnotnull("_handed_on"))
    )
    windowed = bucketed.withColumn(
        "previous",
        lag(values).over(Window.partitionBy(*bucket_keys).orderBy(order_col)),
    )
    previous = coalesce("previous", "_handed_on").alias("previous")
    return windowed.join(carryover, bucket_keys, "left").select(*rows.columns, previous)


def with_preceding_max(
    rows: DataFrame, by: Sequence[str], order_col: str, value: Column
) -> DataFrame:
    """Add `greatest`, the maximum `value` over all preceding rows in each group, or null if there is none.

    `order_col` must be a numeric column that is unique within each group. As in `with_previous`, each range bucket
    is sorted separately.
    """

    def preceding_window(partition_keys: Sequence[str], order: str) -> Window:
        return (
            Window.partitionBy(*partition_keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    bucket_keys = [*by, "_stretch"]
    bucketed = rows.withColumn("_stretch", floor(col(order_col) / STRETCH))
    bucket_maxima = bucketed.groupBy(*bucket_keys).agg(F.max(value).alias("_handed_on"))
    carryover = bucket_maxima.withColumn(
        "_handed_on", F.max("_handed_on").over(preceding_window(by, "_stretch"))
    ).dropna()
    windowed = bucketed.withColumn(
        "greatest", F.max(value).over(preceding_window(bucket_keys, order_col))
    )
    preceding_max = greatest("greatest", "_handed_on").alias("greatest")
    return windowed.join(carryover, bucket_keys, "left").select(
        *rows.columns, preceding_max
    )
