"""Join utilities that handle skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hearthgrid.scratch import StagedResult, materialize, stage
from hearthgrid.sources.folders import Folder

# A table is broadcast only if it is within both thresholds. Size in bytes is measured from its Parquet files.
BROADCAST_BYTES = 32 * 1024 * 1024
BROADCAST_ROWS = 500_000
# Otherwise, hot keys are salted into shards of this many rows. The shard size grows if there are too many hot keys.
ROWS_PER_SHARD = 100_000
MOST_HOT_KEYS = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table. Uses a broadcast join if its measured size is small, otherwise a salted join."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Create a lookup by materializing `rows` and measuring the result."""
        return cls.staged(stage(rows))

    @classmethod
    def staged(cls, table: StagedResult) -> Self:
        folder = Folder(table.rows.sparkSession, table.path)
        return cls(
            table.rows,
            table.count <= BROADCAST_ROWS and folder.size() <= BROADCAST_BYTES,
        )

    @classmethod
    def stored(cls, scan: DataFrame) -> Self:
        """Create a lookup from a direct file scan, measuring its file sizes and row count."""
        sizes = accumulate(
            Folder(scan.sparkSession, unquote(file)).size()
            for file in scan.inputFiles()
        )
        return cls(
            scan,
            all(size <= BROADCAST_BYTES for size in sizes)
            and scan.count() <= BROADCAST_ROWS,
        )

    @classmethod
    def counted(cls, rows: DataFrame, max_rows: int) -> Self:
        """Create a lookup from a narrow table known to have at most `max_rows` rows."""
        return cls(rows, max_rows <= BROADCAST_ROWS)

    def renamed(self, *names: str) -> Self:
        """Return a copy with renamed columns, so the table can be joined in another role."""
        return replace(self, rows=self.rows.toDF(*names))

    def join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `rows` (the left side) to the lookup table. `how` is inner, left, left_semi or left_anti.

        Unless the table is broadcast, a first pass counts rows per key. `rows` is only materialized if a key is hot.
        """
        if self.is_small:
            return self.join_even(rows, keys, how)
        hot_keys = _find_hot_keys(rows, keys)
        return _salted_join(
            materialize(rows) if hot_keys.count else rows,
            hot_keys,
            self.rows,
            list(keys),
            how,
        )

    def join_stored(
        self, scan: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join a direct file scan, which can be salted without materializing another copy."""
        if self.is_small:
            return self.join_even(scan, keys, how)
        return _salted_join(
            scan, _find_hot_keys(scan, keys), self.rows, list(keys), how
        )

    def join_costly(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join rows that are cheaper to materialize than to recompute, such as the output of a long join chain."""
        return self.join_stored(rows if self.is_small else materialize(rows), keys, how)

    def join_even(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join on keys with no skew, such as an ID, skipping salting and materialization."""
        return rows.join(
            broadcast(self.rows) if self.is_small else self.rows, list(keys), how
        )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> StagedResult:
    """Return the keys that need multiple `_shards`. Shards are sized so that at most MOST_HOT_KEYS keys qualify."""
    size = col("_size")

    def stage_hot_keys(df: DataFrame, shard_size: float) -> StagedResult:
        return stage(
            df.filter(size > shard_size).withColumn("_shards", ceil(size / shard_size)),
            total=F.sum(size),
        )

    hot = stage_hot_keys(
        rows.groupBy(*keys).agg(count("*").alias("_size")), ROWS_PER_SHARD
    )
    return (
        hot
        if hot.count <= MOST_HOT_KEYS
        else stage_hot_keys(hot.rows, hot.metrics["total"] / MOST_HOT_KEYS)
    )


def _salted_join(
    left: DataFrame, hot: StagedResult, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join by salting hot keys on the left and replicating only their right-side rows to each shard."""
    if not hot.count:
        return left.join(right.hint("merge"), keys, how)
    hot_keys = broadcast(hot.rows.select(*keys, "_shards"))
    num_shards = coalesce("_shards", lit(1))

    # Salt on file name and row index, which distinguish exact duplicates and are deterministic across task retries.
    hashed = left.withColumn(
        "_shard", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    salted = join_null_safe(hashed, hot_keys, keys, "left").withColumn(
        "_shard", pmod("_shard", num_shards)
    )
    shard_ids = explode(sequence(lit(0), num_shards - 1))
    replicated = (
        right.join(hot_keys, keys, "left")
        .withColumn("_shard", shard_ids)
        .drop("_shards")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_shard"], how).drop(
        "_shard", "_shards"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other. Key columns are taken from the left side."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Grouping keys must not be null.

    Uses map-side aggregation and joins the result back, since a window would move an entire group into one task.
    """
    materialized = materialize(rows)
    return Lookup.of(materialized.groupBy(*keys).agg(*agg_exprs)).join_stored(
        materialized, keys
    )
