"""Table-backed streaming state whose update cost scales with batch size rather than state size."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from hearthgrid.sources.warehouse import Warehouse

PartitionValue = date | int

# A partition is compacted once it has grown by this ratio or exceeds this number of appends.
MAX_GROWTH_RATIO = 0.5
MAX_APPENDS = 16


class _Tally(NamedTuple):
    """Partition statistics: the row count after the last compaction, and the rows and batches appended since."""

    merged: int = 0
    appended: int = 0
    appends: int = 0

    def after(self, row_count: int) -> "_Tally":
        return _Tally(self.merged, self.appended + row_count, self.appends + 1)

    @property
    def is_due(self) -> bool:
        return (
            self.appended >= MAX_GROWTH_RATIO * self.merged
            or self.appends > MAX_APPENDS
        )


@dataclass(frozen=True)
class MergeOnReadState:
    """A state table partitioned on column `by` and compacted with `merge`, which must preserve the logical state.

    Small batches are only appended, so readers must merge on read. Partitions that a batch does not affect are
    neither read nor written.
    """

    warehouse: Warehouse
    table: str
    by: str
    merge: Callable[[DataFrame], DataFrame]

    def sizes(self, df: DataFrame) -> dict[PartitionValue, int]:
        """Return the row count of each non-empty partition. Only one row per day or bucket is collected."""
        return dict(sorted(df.groupBy(self.by).count().collect()))

    def add(self, df: DataFrame, row_counts: dict[PartitionValue, int]) -> None:
        """Add materialized rows to the state, given their per-partition `row_counts` from `sizes`."""
        with self.warehouse.transaction():
            saved_stats = self.warehouse.notes.get(self.table, {})
            batch_stats = {
                partition: _Tally(*saved_stats.get(str(partition), ())).after(size)
                for partition, size in row_counts.items()
            }
            to_compact = {
                partition: stats.merged + stats.appended
                for partition, stats in batch_stats.items()
                if stats.is_due
            }
            if to_append := batch_stats.keys() - to_compact.keys():
                self.warehouse.append_partitions(
                    self.table, self._within(df, to_append), to_append, self.by
                )
            if to_compact or self.table not in self.warehouse:
                batch_stats |= self._rewrite(df, to_compact)
            self.warehouse.notes[self.table] = saved_stats | {
                str(partition): list(stats) for partition, stats in batch_stats.items()
            }

    def _rewrite(
        self, df: DataFrame, to_compact: dict[PartitionValue, int]
    ) -> dict[PartitionValue, _Tally]:
        """Compact the given partitions with the new rows. The returned counts assume all shrink by the same ratio."""
        existing_df = self.warehouse.read_or_empty(
            self.table, df.schema, list(to_compact)
        )
        write_metrics = Observation()
        merged_df = self.merge(
            self._within(df, to_compact).unionByName(existing_df)
        ).observe(write_metrics, count("*").alias("rows"))
        self.warehouse.replace_partitions(self.table, merged_df, to_compact, self.by)
        input_count = sum(to_compact.values())
        return {
            partition: _Tally(size * write_metrics.get["rows"] // input_count)
            for partition, size in to_compact.items()
        }

    def _within(
        self, df: DataFrame, partitions: Collection[PartitionValue]
    ) -> DataFrame:
        return df.filter(col(self.by).isin(list(partitions)))
