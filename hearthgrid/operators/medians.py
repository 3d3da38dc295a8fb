"""Exact medians for groups of any size.

Spark's built-in median collects a group's values in one task. Here, groups are sorted only if a count shows that
all of them are small. Otherwise a histogram locates each group's two middle values, and only the bins that contain
them are refined, iteratively, until they are small enough to sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    count_if,
    floor,
    log1p,
    posexplode,
    signum,
    struct,
    when,
)

from hearthgrid.operators.joins import Lookup, join_null_safe
from hearthgrid.scratch import stage

BINS = 64
SORTABLE_VALUES = 100_000


def summarize(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    medians: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group with the given aggregates and exact medians. Medians ignore nulls.

    `rows` is read more than once, so pass a materialized DataFrame.
    """
    grouped = rows.groupBy(*keys)
    if grouped.count().filter(col("count") > SORTABLE_VALUES).isEmpty():
        middle_values = _with_middle_values(rows, keys, medians).groupBy(*keys)
        return middle_values.agg(
            *aggregates, *[avg(name).alias(name) for name in medians]
        )
    return join_null_safe(
        grouped.agg(*aggregates),
        _medians_by_histogram(rows, keys, medians),
        keys,
        "left",
    )


def _with_middle_values(
    rows: DataFrame, keys: Sequence[str], medians: Mapping[str, Column]
) -> DataFrame:
    """Add a column per median that is null except in the one or two middle rows of each group."""
    window = Window.partitionBy(*keys)
    middle_cols = {}
    for name in medians:
        row_number = F.row_number().over(window.orderBy(asc_nulls_last(name)))
        middle_cols[name] = when(
            F.abs(2 * row_number - 1 - count(name).over(window)) <= 1, col(name)
        )
    return rows.withColumns(dict(medians)).withColumns(middle_cols)


def _medians_by_histogram(
    rows: DataFrame, keys: Sequence[str], medians: Mapping[str, Column]
) -> DataFrame:
    measures = array(*[measure.cast("double") for measure in medians.values()])
    values = (
        rows.select(*keys, posexplode(measures).alias("_measure", "_value"))
        .select(struct(*keys, "_measure").alias("series"), col("_value").alias("value"))
        .dropna(subset="value")
    )
    value = col("value")
    low = col("low")
    high = col("high")
    oversized_count = count_if((col("size") > SORTABLE_VALUES) & (low < high))
    refined_bin = when(
        low < high, floor((value - low) / (high - low) * BINS)
    ).otherwise(0)

    median_bins = stage(_find_initial_bins(values), too_full=oversized_count)
    while median_bins.metrics["too_full"]:
        median_bins = stage(
            _refine_bins(values, Lookup.staged(median_bins), refined_bin),
            too_full=oversized_count,
        )

    middle_values = _refine_bins(values, Lookup.staged(median_bins), value).select(
        "series.*", "low"
    )
    median_exprs = [
        avg(when(col("_measure") == i, low)).alias(name)
        for i, name in enumerate(medians)
    ]
    return middle_values.groupBy(*keys).agg(*median_exprs)


def _histogram(values: DataFrame, bin_expr: Column, *group_cols: str) -> DataFrame:
    bins = values.groupBy(*group_cols, bin_expr.alias("bin"))
    return bins.agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_initial_bins(values: DataFrame) -> DataFrame:
    """Return the log-scale bins that contain the lower and upper middle values of each series."""
    bins = _histogram(
        values, floor(signum("value") * log1p(F.abs("value")) * BINS), "series"
    )
    bins = bins.withColumn(
        "centre", (F.sum("size").over(Window.partitionBy("series")) + 1) / 2
    )
    ranks = posexplode(array(floor("centre"), ceil("centre"))).alias("middle", "rank")
    return _bin_at_rank(bins.select("*", ranks))


def _refine_bins(values: DataFrame, median_bins: Lookup, bin_expr: Column) -> DataFrame:
    candidates = median_bins.join(values, ["series"]).filter(
        col("value").between(col("low"), col("high"))
    )
    return _bin_at_rank(_histogram(candidates, bin_expr, "series", "middle", "rank"))


def _bin_at_rank(bins: DataFrame) -> DataFrame:
    """Return the bin that contains each target rank, with the rank made relative to the start of that bin."""
    preceding_count = F.sum("size").over(
        Window.partitionBy("series", "middle").orderBy("bin")
    ) - col("size")
    target_bins = bins.withColumn("rank", col("rank") - preceding_count).filter(
        col("rank").between(1, col("size"))
    )
    return target_bins.select("series", "middle", "rank", "size", "low", "high")
