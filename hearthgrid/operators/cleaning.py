"""Clean raw feed records into typed snapshot rows."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from hearthgrid.feeds import Feed
from hearthgrid.functions.logic import any_of, prevent_pushdown, true_condition_names

COPIES_PER_LOT = 1 << 16


@cache
def is_rejected(feed: Feed) -> Column:
    """Return a predicate for raw records that pass the feed's filter but cannot be parsed."""
    return ~feed.is_unwanted() & any_of(feed.faults.values())


@cache
def _snapshot_columns(feed: Feed) -> list[Column]:
    return [expr.alias(name) for name, expr in feed.values.items()]


def clean(feed: Feed, raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Drop excluded and malformed records and select the snapshot columns. Stateless, so it also works on streams."""
    is_dropped = prevent_pushdown(any_of([feed.is_unwanted(), *feed.faults.values()]))
    valid_df = raw.withColumn("_dropped", is_dropped).filter(~col("_dropped"))
    return valid_df.withColumns(feed.helpers()).select(
        *_snapshot_columns(feed), *passthrough_cols, "scrape_day"
    )


def _deduplicate(feed: Feed, rows: DataFrame) -> DataFrame:
    dedup_keys = [name for name in rows.columns if name not in feed.remarks]
    remark_aggs = [F.min(name).alias(name) for name in feed.remarks]
    return rows.groupBy(*dedup_keys).agg(*remark_aggs, count("*").alias("_copies"))


def snapshot(feed: Feed, raw: DataFrame) -> DataFrame:
    """Clean raw records and remove the duplicates caused by overlapping pages and areas."""
    return _deduplicate(feed, clean(feed, raw)).drop("_copies")


def sorted_out(feed: Feed, raw: DataFrame) -> DataFrame:
    """Return the `snapshot` rows and the rejected records in one DataFrame, computed in a single pass.

    Rejected rows have a null scrape_day, and their snapshot columns should be ignored. Their `rejected` struct holds
    the `record`, as returned by `rejected()`, and its occurrence count in `copies`.
    """
    record = struct(*raw.columns, true_condition_names(feed.faults).alias("reasons"))
    filtered_df = raw.filter(~feed.is_unwanted()).withColumn(
        "_is_bad", prevent_pushdown(any_of(feed.faults.values()))
    )
    flagged_df = filtered_df.withColumn("_record", when(col("_is_bad"), record))
    parsed_df = flagged_df.withColumns(feed.helpers()).select(
        *_snapshot_columns(feed), "scrape_day", "_record"
    )

    is_valid = isnull("_record")
    output_cols = {
        "scrape_day": when(is_valid, col("scrape_day")),
        "rejected": when(
            ~is_valid, F.expr("named_struct('record', _record, 'copies', _copies)")
        ),
    }
    return (
        _deduplicate(feed, parsed_df)
        .withColumns(output_cols)
        .drop("_record", "_copies")
    )


def explode_rejected_records(rejected_df: DataFrame) -> DataFrame:
    """Expand each `rejected` struct into one row per occurrence, exploding in chunks to keep array sizes bounded."""
    chunks_df = rejected_df.selectExpr(
        "rejected.*",
        f"explode(sequence(1, rejected.copies, {COPIES_PER_LOT})) AS first",
    )
    copies_df = chunks_df.selectExpr(
        "record",
        f"explode(sequence(first, least(first + {COPIES_PER_LOT - 1}, copies)))",
    )
    return copies_df.select("record.*")


def rejected(feed: Feed, raw: DataFrame) -> DataFrame:
    """Return malformed records with their raw values and a `reasons` column listing the invalid fields."""
    return raw.filter(is_rejected(feed)).withColumn(
        "reasons", true_condition_names(feed.faults)
    )
