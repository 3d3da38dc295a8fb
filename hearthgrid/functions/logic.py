"""Helpers for building and combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat_ws,
    explode,
    lit,
    when,
)


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be safely negated."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. All conditions must be non-null."""
    return sum((condition.cast("int") for condition in conditions), lit(0))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or an empty string if none is true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression in a generator to block predicate pushdown.

    Pushing down a filter on a regular column inlines the column's expression, which is then evaluated twice.
    Filters on a generator's output are not pushed down.
    """
    return explode(array(expr))


def bit_mask(position: Column) -> Column:
    """Return a bigint mask with only the bit at `position` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
