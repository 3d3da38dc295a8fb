"""Enforce serving schema constraints: non-null columns, maximum string lengths, and one row per listing and day."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    first,
    isnotnull,
    isnull,
    length,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import StructType

from hearthgrid.feeds import Feed
from hearthgrid.functions.logic import any_of, is_true, true_condition_names
from hearthgrid.operators.joins import Lookup


@cache
def row_violations(feed: Feed) -> dict[str, Column]:
    """Return a predicate for each row-level constraint violation, keyed by rejection reason."""
    # The byte length check is cheap and short-circuits the code point count for nearly every row.
    too_long = any_of(
        (octet_length(name) > limit) & (length(name) > limit)
        for name, limit in feed.max_lengths.items()
    )
    return {reason: isnull(name) for reason, name in feed.required.items()} | {
        "too_long": is_true(too_long)
    }


def with_violation_reasons(feed: Feed, snapshot_df: DataFrame) -> DataFrame:
    """Add a `reasons` column to a materialized snapshot, listing each row's violations (empty for valid rows).

    Only the keys are shuffled to find the few duplicate ids, which are then joined back to the full rows.
    """
    keys = ["scrape_day", feed.key]
    key_counts_df = snapshot_df.groupBy(*keys).agg(count(feed.key).alias("_versions"))
    is_duplicate = col("_versions") > 1
    reasons = true_condition_names(
        row_violations(feed) | {"duplicate_id": is_duplicate}
    )
    joined_df = Lookup.of(key_counts_df.filter(is_duplicate)).join(
        snapshot_df, keys, "left"
    )
    return joined_df.select(*snapshot_df.columns, reasons.alias("reasons"))


def select_valid_rows(feed: Feed, checked_df: DataFrame) -> DataFrame:
    """Keep the rows from `with_violation_reasons` that have no violations and apply the feed's serving expressions."""
    return (
        checked_df.filter(col("reasons") == "")
        .drop("reasons")
        .withColumns(feed.served())
    )


@cache
def _row_hash(*columns: str) -> Column:
    # xxhash64 skips nulls, so hash the null flags too. Referencing every column twice also makes Spark generate a
    # separate method for this step; fused with the cleaning step, the method is too large for the JVM to compile.
    return xxhash64(*columns, *map(isnull, columns))


def accepted(feed: Feed, rows: DataFrame) -> DataFrame:
    """Return the same rows as `select_valid_rows`, from unmaterialized cleaned rows that may contain exact duplicates.

    A single aggregation deduplicates and detects conflicts by comparing 64-bit row hashes per listing and day.
    As a result, only columns used downstream are shuffled, with at most one row per key and task.
    """
    keys = [feed.key, "scrape_day"]
    flagged_df = rows.filter(isnotnull(feed.key)).withColumns(
        {
            "_content": _row_hash(*rows.columns),
            "_violates": any_of(row_violations(feed).values()),
        }
    )
    is_valid = (F.min("_content") == F.max("_content")) & ~bool_or("_violates")
    value_aggs = [first(name).alias(name) for name in rows.columns if name not in keys]
    deduped_df = flagged_df.groupBy(*keys).agg(*value_aggs, is_valid.alias("_passes"))
    return deduped_df.filter("_passes").drop("_passes").withColumns(feed.served())


def to_serving_schema(feed: Feed, rows: DataFrame) -> DataFrame:
    """Select and cast columns to match the declared schema of the feed's current table."""
    schema = StructType.fromDDL(feed.serving_schema)
    return rows.select(*schema.names).to(schema)
