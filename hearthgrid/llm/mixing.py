"""Interleave sources by target weight using proportionate-fair (Pfair) scheduling and only built-in Spark functions.

Each source's documents are shuffled and split into fixed-size blocks, and every slot of the mixture holds one block.
For a source of weight w, block j (zero-based) is released at slot floor(j / w) and due before slot ceil((j + 1) / w).
Slots are assigned to released blocks earliest deadline first. This meets every deadline, so after any number of
slots t each source's block count differs from w * t by less than one (Baruah, Cohen, Plaxton and Varvel, 1996).

Weights are represented as exact integer shares of an arbitrarily long period, after which the schedule repeats. The
period is split into intervals that are scheduled in parallel, since the backlog at the start of an interval can be
computed without scheduling the earlier ones. Consecutive sources with equal shares form a cohort. Within a cohort,
blocks with the same index have the same release and deadline, so they are processed as one batch.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from hearthgrid.llm.arrays import let
from hearthgrid.llm.tables import read_table
from hearthgrid.operators.joins import ROWS_PER_SHARD, Lookup
from hearthgrid.operators.partitioning import task_count
from hearthgrid.operators.ranking import with_positions
from hearthgrid.scratch import materialize, stage

# Slots per scheduling interval, raised to the number of cohorts if that is larger. Does not affect the schedule.
STRETCH_SLOTS = 512
# Target bucket size and minimum bucket count for assigning row numbers within a source.
DOCUMENTS_PER_BUCKET = 20_000
MIN_BUCKETS = 1024
# Without explicit targets, up to this fraction of the corpus is excluded from the largest sources to balance the mix.
EXCLUDED_FRACTION = 0.1


@dataclass(frozen=True)
class MixtureTable:
    """A mixture defined by a `streams` table of `source`, `stream` number, integer `share` and `cohort`.

    Streams in a cohort have consecutive numbers and the same share. A null source is the fallback for unlisted sources.
    """

    streams: DataFrame
    block_size: int = 4
    slots: int | None = None
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A mixture defined by relative `weights` that set each source's share of the documents.

    The None key holds the combined weight of all unlisted sources, including null. The mixture ends after `slots`
    slots, or by default at the first slot whose source is exhausted. Weights are never rounded.
    """

    weights: Mapping[str | None, float]
    block_size: int = 4
    slots: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.block_size < 1 or not all(
            0 <= weight < math.inf for weight in self.weights.values()
        ):
            raise ValueError(
                "a block needs a document, and weights must be finite and not negative"
            )

    def shares(self) -> list[int]:
        """Convert each weight to a number of slots per period."""
        exact_weights = [Fraction(str(weight)) for weight in self.weights.values()]
        proportions = [weight / (sum(exact_weights) or 1) for weight in exact_weights]
        period = math.lcm(*(proportion.denominator for proportion in proportions))
        return [int(proportion * period) for proportion in proportions]

    def as_table(self, spark: SparkSession) -> MixtureTable:
        shares = [
            (share, cohort)
            for cohort, (_, group) in enumerate(groupby(self.shares()))
            for share in group
        ]
        rows = [
            {"source": source, "stream": stream, "share": share, "cohort": cohort}
            for stream, (source, (share, cohort)) in enumerate(
                zip(self.weights, shares)
            )
        ]
        schema = "array<struct<source: string, stream: bigint, share: decimal(38, 0), cohort: bigint>>"
        _check_overflow(sum(row["share"] for row in rows))
        streams = spark.range(1, numPartitions=1).select(
            inline(from_json(lit(json.dumps(rows)), schema))
        )
        return MixtureTable(streams, self.block_size, self.slots, self.seed)


def _check_overflow(product: int, position: int = 0) -> None:
    if product >= 10**38 or position >= 2**63:
        raise ValueError(
            "the weights have too many digits, or lie too far apart, to be scheduled exactly"
        )


def _integer_divide(dividend: Column, divisor: Column | Decimal | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _release_slot(block: Column, share: Column, period: Decimal) -> Column:
    return _integer_divide(block * period, share)


def _deadline_slot(block: Column, share: Column, period: Decimal) -> Column:
    return _integer_divide((block + 1) * period + share - 1, share)


def _build_candidate_batches(
    cohorts: DataFrame, period: Decimal, slots: int, length: int, tasks: int
) -> DataFrame:
    """Return the candidate batches for each interval `start`, with the total blocks `released` by the interval's end."""
    start = col("start")
    share = col("share")
    turn = col("turn")
    first = _integer_divide(start * share, period)
    last = _integer_divide((start + length) * share - 1, period)
    released = F.sum(col("blocks") * (last + 1)).over(Window.partitionBy("start"))
    # Explode each cohort's intervals in two steps so no single task generates them all. Yields at most a row per slot.
    task_starts = sequence(
        lit(0).cast("bigint"), lit((tasks - 1) * length), lit(length)
    )
    initial = (
        cohorts.withColumn("start", explode(task_starts))
        .filter(start < slots)
        .repartition(tasks, "start")
    )
    starts = sequence(start, lit(slots - 1), lit(tasks * length))
    pairs = (
        initial.withColumn("start", explode(starts))
        .repartition(tasks, "start")
        .withColumn("released", released)
    )
    bounds = {
        "release": _release_slot(turn, share, period),
        "deadline": _deadline_slot(turn, share, period),
    }
    return (
        pairs.withColumn("turn", explode(sequence(first, last)))
        .withColumns(bounds)
        .drop("share")
    )


def _handed_on(batches: DataFrame, length: int) -> DataFrame:
    """Return carried-over batches (released before an interval's `start` and due after it) with their `room`.

    No slot is idle, so the backlog at any time is the number of blocks released minus the slots elapsed. `room` is the
    minimum backlog since a batch's release: an upper bound on the blocks still pending from it and all earlier batches.
    """
    end = col("start") + length
    release = col("release")
    released = col("released")
    latest_first = Window.partitionBy("start").orderBy(release.desc())
    backlog = when(
        release >= col("start"), released - F.sum("blocks").over(latest_first) - release
    )
    min_later_backlog = F.min("backlog").over(
        latest_first.rangeBetween(Window.unboundedPreceding, -1)
    )
    bounded = batches.withColumn("backlog", backlog).withColumn(
        "room", least(min_later_backlog, released - end)
    )
    capacity = F.min("room").over(
        Window.partitionBy("last_stream", "turn").orderBy("start")
    )
    return (
        bounded.filter(col("deadline") > end)
        .withColumn("room", capacity)
        .withColumn("start", end)
        .drop("backlog")
    )


def _pending_batches(batches: Column) -> Column:
    """Trim carried-over batches, sorted latest deadline first, to their pending `blocks` by filling `room` in order."""

    def allocate_batch(state: Column, batch: Column) -> Column:
        def reserve_capacity(blocks: Column) -> Column:
            remaining = zip_with(
                caps,
                state["left"],
                lambda cap, free: free - blocks * (cap >= batch_cap).cast("int"),
            )
            return struct(
                remaining.alias("left"),
                array_append(state["blocks"], blocks).alias("blocks"),
            )

        batch_cap = batch["room"]
        limits = zip_with(
            caps, state["left"], lambda cap, free: when(cap >= batch_cap, free)
        )
        return let(least(batch["blocks"], array_min(limits)), reserve_capacity)

    caps = batches["room"]
    initial = struct(caps.alias("left"), array().cast("array<bigint>").alias("blocks"))
    pending = aggregate(batches, initial, allocate_batch)["blocks"]
    return zip_with(
        batches, pending, lambda batch, blocks: batch.withField("blocks", blocks)
    )


def _assign_slots(batches: Column, start: Column, length: int) -> Column:
    """Assign an interval's batches, sorted earliest deadline first, the first free `slots` at or after their release."""

    def schedule_batch(state: Column, batch: Column) -> Column:
        def reserve_slots(slots: Column) -> Column:
            free = F.filter(state["free"], lambda slot: ~array_contains(slots, slot))
            return struct(
                free.alias("free"), array_append(state["slots"], slots).alias("slots")
            )

        eligible = F.filter(state["free"], lambda slot: slot >= batch["release"])
        return let(
            F.slice(eligible, 1, least(batch["blocks"], lit(length)).cast("int")),
            reserve_slots,
        )

    initial = struct(sequence(start, start + length - 1), array())
    assigned = aggregate(
        batches,
        initial.cast("struct<free: array<bigint>, slots: array<array<bigint>>>"),
        schedule_batch,
    )["slots"]
    return zip_with(
        batches, assigned, lambda batch, slots: batch.withField("slots", slots)
    )


def _build_schedule(streams: DataFrame, period: Decimal, slots: int) -> DataFrame:
    """Return the slot `offset` of each (`stream`, `turn`) in the first `slots` slots. Ties go to the lower stream."""
    cohort_aggs = F.count("*").alias("blocks"), F.max("stream").alias("last_stream")
    cohorts = stage(streams.groupBy("cohort", "share").agg(*cohort_aggs).drop("cohort"))
    spark = streams.sparkSession
    length = max(STRETCH_SLOTS, cohorts.count)
    tasks = task_count(spark, slots / length)
    batches = materialize(
        _build_candidate_batches(cohorts.rows, period, slots, length, tasks)
    )

    start = col("start")
    is_new = col("release") >= col("start")
    rows = batches.filter(is_new).unionByName(
        _handed_on(batches, length).filter(start < slots), allowMissingColumns=True
    )
    batch = struct("deadline", "last_stream", "turn", "release", "blocks", "room")
    new = collect_list(when(is_new, batch))
    old = sort_array(collect_list(when(~is_new, batch)), asc=False)
    intervals = (
        rows.repartition(tasks, "start")
        .groupBy("start")
        .agg(new.alias("new"), old.alias("old"))
    )
    by_deadline = sort_array(concat("new", _pending_batches(col("old"))))
    scheduled = intervals.select(
        inline(let(by_deadline, lambda ordered: _assign_slots(ordered, start, length)))
    )

    # A cohort's streams are scheduled in order, so any carried-over blocks belong to its last streams.
    stream = col("last_stream") - col("blocks") + 1 + col("member")
    exploded = scheduled.select(
        "last_stream", "blocks", "turn", posexplode("slots").alias("member", "offset")
    )
    return exploded.select(stream.alias("stream"), "turn", "offset")


def _with_shuffled_row_number(
    rows: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a shuffled, zero-based row `number` per stream, and a table of each stream's `size`.

    Rows are sorted only within hash buckets and offset by cumulative bucket sizes, so a large stream causes no skew.
    """
    num_buckets = max(MIN_BUCKETS, rows.count() // DOCUMENTS_PER_BUCKET)
    row_hash = xxhash64(col("row").cast("string"))
    sort_key = xxhash64("row.doc_id", when(isnull("row.doc_id"), row_hash), lit(seed))
    bucketed = rows.withColumn("bucket", pmod(sort_key, num_buckets))
    offset = F.sum("count").over(Window.partitionBy("stream").orderBy("bucket")) - col(
        "count"
    )
    bucket_offsets = Lookup.of(
        bucketed.groupBy("stream", "bucket").count().withColumn("earlier", offset)
    )
    bucket_rank = row_number().over(
        Window.partitionBy("stream", "bucket").orderBy(sort_key, "row.doc_id", row_hash)
    )
    joined = bucket_offsets.join_even(bucketed, ["stream", "bucket"])
    numbered = joined.select(
        *rows.columns, (col("earlier") + bucket_rank - 1).alias("number")
    )
    return numbered, bucket_offsets.rows.groupBy("stream").agg(
        F.sum("count").alias("size")
    )


def mix_sources(documents: DataFrame, mixture: Mixture | MixtureTable) -> DataFrame:
    """Return all rows with `block`, `release`, `deadline`, `slot`, `position` and `in_mix` columns added.

    Ordered by position, the rows in the mix follow the target weights. The remaining rows continue the schedule, with
    exhausted sources leaving their slots empty; a source's last block may be partial. Rows from an unweighted source
    have no slot and are not in the mix. Texts of any length pass through, duplicate rows each get their own position,
    and existing columns with the names above are overwritten. Deadline ties go to the source listed first. Rows with
    duplicate or null ids are shuffled by a hash of their content. Empty input produces empty output.
    """
    if isinstance(mixture, Mixture):
        mixture = mixture.as_table(documents.sparkSession)
    block, share = col("block"), col("share")
    fallback_aggs = {
        name: F.max(when(isnull("source"), col(name))) for name in ("stream", "share")
    }
    decimal_streams = mixture.streams.withColumn("share", share.cast("decimal(38, 0)"))
    streams = stage(decimal_streams, period=F.sum(share), **fallback_aggs)
    period = Decimal(streams.metrics["period"] or 0)
    weighted = streams.rows.filter(share > 0)

    packed = documents.select(
        struct("*").alias("row"), col("source").cast("string").alias("source")
    )
    stream = coalesce("stream", lit(streams.metrics["stream"]), lit(-1)).alias("stream")
    resolved_share = nullif(
        coalesce(share, lit(streams.metrics["share"])), lit(0)
    ).alias("share")
    assigned = (
        Lookup.staged(streams)
        .join(packed, ["source"], "left")
        .select("row", stream, resolved_share)
    )
    numbered, sizes = _with_shuffled_row_number(assigned, mixture.seed)

    # Only schedule one period, or up to the point where every source is exhausted if that comes first.
    num_blocks = ceil(coalesce("size", lit(0)) / mixture.block_size)
    first_missing = weighted.join(sizes, "stream", "left").withColumn(
        "block", num_blocks
    )
    (periods,) = first_missing.agg(F.max((block + 2) / share.cast("double"))).first()
    horizon = math.ceil((periods or 0) * int(period))
    schedule_slots = min(horizon, int(period))
    margin = schedule_slots + STRETCH_SLOTS + streams.count
    _check_overflow(
        (horizon + margin) * int(period), (horizon + margin) * mixture.block_size
    )
    schedule = Lookup.of(_build_schedule(weighted, period, schedule_slots))
    # Each join key gets one block per period, so skew only justifies materializing the texts over very many periods.
    join = (
        schedule.join
        if (periods or 0) * mixture.block_size > ROWS_PER_SHARD
        else schedule.join_even
    )

    def with_slot(blocks: DataFrame) -> DataFrame:
        # Unweighted sources have no match in the schedule; key them by block number to spread them across tasks.
        turn = coalesce((block % share).cast("bigint"), block.cast("bigint"))
        joined = join(blocks.withColumn("turn", turn), ["stream", "turn"], "left")
        return joined.withColumn(
            "slot",
            (_integer_divide(block, share) * period).cast("bigint") + col("offset"),
        )

    slots = mixture.slots
    if slots is None:
        (slots,) = with_slot(first_missing.filter(block > 0)).agg(F.min("slot")).first()

    scheduled = with_slot(
        numbered.withColumn("block", _integer_divide(col("number"), mixture.block_size))
    )
    new_columns = {
        "block": block,
        "release": _release_slot(block, share, period),
        "deadline": _deadline_slot(block, share, period),
        "slot": col("slot"),
        "position": col("slot") * mixture.block_size
        + col("number") % mixture.block_size,
        "in_mix": coalesce(col("slot") < slots, lit(False)),
    }
    passthrough = (
        col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in new_columns
    )
    return scheduled.select(
        *passthrough, *(value.alias(name) for name, value in new_columns.items())
    )


def _level(size_histogram: list[tuple[int, int]], length: int) -> float:
    """Return the per-source cap that yields `length` documents when sources below the cap are used in full."""
    num_sources = sum(count for _, count in size_histogram)
    for size, count in sorted(size_histogram):
        if size * num_sources >= length:
            return length / num_sources
        length = length - size * count
        num_sources = num_sources - count
    return math.inf


def even_mixture(
    documents: DataFrame, length: int | None = None, block_size: int = 4
) -> MixtureTable:
    """Compute the most uniform weights that yield `length` documents without repetition (Chung et al., 2023).

    The length defaults to 90% of the corpus, or more if a source no larger than the mean would otherwise lose
    documents. Every source gets its own weight regardless of cardinality; null counts as a single source.
    """
    if block_size < 1 or (length or 0) < 0:
        raise ValueError(
            "a block needs a document, and the length must not be negative"
        )
    sizes = stage(
        documents.groupBy(col("source").cast("string").alias("source")).count(),
        total=F.sum("count"),
    )
    # Safe to collect: with n documents in total, there are fewer than sqrt(2 n) distinct source sizes.
    histogram = sizes.rows.groupBy(col("count").alias("size")).count().collect()
    total = sizes.metrics["total"] or 0
    if length is None:
        source_cap = max(
            _level(histogram, math.ceil(total * (1 - EXCLUDED_FRACTION))),
            total / max(sizes.count, 1),
        )
    else:
        source_cap = _level(histogram, length)
    quotas = sizes.rows.withColumn(
        "share", ceil(least("count", lit(source_cap)) / block_size)
    )
    (slots,) = quotas.agg(F.sum("share")).first()

    # Sorting by size makes sources with equal shares consecutive. The null source sorts last, in its own cohort.
    ranked = with_positions(quotas, [isnull("source"), desc("count"), col("source")])
    cohort = when(isnotnull("source"), col("share")).alias("cohort")
    streams = ranked.select(
        "source", (col("position") - 1).alias("stream"), "share", cohort
    )
    return MixtureTable(streams, block_size, slots or 0)


def target_mixture(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    length: int | None = None,
) -> Mixture | MixtureTable:
    """Build a mixture of `length` documents, rounded up to whole blocks, from `weights` or else `even_mixture`."""
    if weights is None:
        return even_mixture(documents, length)
    return Mixture(
        weights,
        slots=None if length is None else math.ceil(length / Mixture.block_size),
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str | None, float] | None = None,
    length: int | None = None,
) -> DataFrame:
    """Return each document's position in the source mixture defined by `target_mixture`."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(documents, target_mixture(documents, weights, length))
