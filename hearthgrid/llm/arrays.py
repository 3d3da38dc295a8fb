"""Array expressions that Spark's built-in functions lack."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, log2, sequence, size, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return transform(F.array(value), lambda x: body(x))[0]


def index_range(last: Column, step: Column | int = 1) -> Column:
    """Return indices from 0 to `last` inclusive, by `step`. Unlike `sequence`, empty if `last` is negative or null."""
    return when(last >= 0, sequence(lit(0), last, lit(step))).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation, in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x))
        )

    return let(
        values,
        lambda array: aggregate(
            index_range(log2(size(array)).cast("int")), array, scan_step
        ),
    )
