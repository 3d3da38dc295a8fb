"""Pareto frontier (skyline query) over three criteria, computed without pairwise row comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, isnull, lit, log1p, signum, when

from hearthgrid.operators.joins import Lookup

# Buckets per unit of log cost. Bucketing avoids sorting an entire group in one task.
NUM_BUCKETS = 256


def _preceding_max(merit: str, keys: Sequence[str], order_by: str) -> Column:
    return F.max(merit).over(
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def pareto_frontier(
    rows: DataFrame,
    by: Sequence[str],
    cost: str,
    merit: str,
    grade: str,
    grades: Sequence[int],
) -> DataFrame:
    """Return the non-dominated rows in each group.

    A row is dominated if another is at least as good in all three columns and strictly better in one. Lower is
    better for `cost` and `grade`, higher for `merit`. `grade` must be one of the few values in `grades`. For each
    grade, a running maximum over rows of that grade or better, in ascending cost order, gives the highest merit
    available at a lower cost.
    """
    level_keys = [*by, "level"]
    cost_bucket = floor(signum(cost) * log1p(F.abs(cost)) * NUM_BUCKETS)
    candidates = (
        rows.withColumn("level", explode(lit(list(grades)).cast("array<int>")))
        .filter(col(grade) <= col("level"))
        .groupBy(*level_keys, cost, cost_bucket.alias("bracket"))
        .agg(
            F.max(merit).alias("best"),
            F.max(when(col(grade) < col("level"), col(merit))).alias("of_better_grade"),
        )
    )
    buckets = candidates.groupBy(*level_keys, "bracket").agg(F.max("best").alias("top"))
    buckets = buckets.withColumn(
        "in_cheaper_bracket", _preceding_max("top", level_keys, "bracket")
    )

    def has_higher_merit(other_col: str) -> Column:
        return isnull(other_col) | (col("best") > col(other_col))

    frontier = (
        candidates.join(buckets, [*level_keys, "bracket"])
        .filter(has_higher_merit("in_cheaper_bracket"))
        .withColumn("cheaper", _preceding_max("best", [*level_keys, "bracket"], cost))
        .filter(has_higher_merit("cheaper") & has_higher_merit("of_better_grade"))
        .select(*by, cost, col("best").alias(merit), col("level").alias(grade))
    )
    return (
        Lookup.of(frontier)
        .join(rows, frontier.columns, "left_semi")
        .select(*rows.columns)
    )
