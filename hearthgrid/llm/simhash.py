"""SimHash fingerprints of sliding windows and their multi-index keys, in built-in expressions only.

A fingerprint's bit is set if most of the window's feature hashes have it set (Charikar, 2002). The 64 tallies are
kept in the bytes of eight integers, the lanes, so one addition advances eight of them. Features are tallied once, in
small tiles; larger tiles add up two smaller ones, and a window adds up a few neighbouring tiles.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
)

from hearthgrid.llm.arrays import index_range

LANE_COLUMNS = [f"lane_{number}" for number in range(8)]
LOWEST_BITS = 0x0101010101010101
EVEN_BITS = 0x5555555555555555
# Sums that fill all 64 bits start with the sign bit set, so that they cannot overflow. That inverts their top bit.
SIGN_BIT = -(1 << 63)
# What an index takes in memory for each entry, and for each key that has any.
ENTRY_BYTES, KEY_BYTES = 9, 80


class WindowShape(NamedTuple):
    """Windows of so many `tiles` of `tile` features each, of which one starts every `step` tiles."""

    tile: int
    tiles: int
    step: int

    @property
    def stride(self) -> int:
        return self.tile * self.step

    @property
    def span(self) -> int:
        """Any run of this many features holds a whole window, wherever it starts."""
        return self.tile * self.tiles + self.stride - 1


# From small to large, each spanning about half as much again as the one before. A tally can count up to 127.
WINDOW_SHAPES = (
    *(WindowShape(1, tiles, 1) for tiles in (1, 2, 3, 4)),
    WindowShape(2, 3, 1),
    *(
        WindowShape(tile, tiles, step)
        for tile in (3, 6, 12, 24)
        for tiles, step in ((3, 1), (4, 2))
    ),
)


def select_window_shape(features: Column) -> Column:
    """The number of the largest shape that spans no more than so many features."""
    return greatest(
        *(
            when(features >= shape.span, number)
            for number, shape in enumerate(WINDOW_SHAPES)
        )
    )


def _combine_groups(
    parts: Column, size: int, combine: Callable[[list[Column]], Column]
) -> Column:
    """One value for each whole group of so many neighbouring parts."""
    starts = index_range(F.size(parts) - size, size)
    groups = transform(
        starts,
        lambda first: struct(
            *(parts[first + at].alias(f"_{at}") for at in range(size))
        ),
    )
    return transform(
        groups, lambda group: combine([group[f"_{at}"] for at in range(size)])
    )


def _build_base_tiles(features: Column, size: int) -> Column:
    """The lanes of tiles of up to three features. Their tallies fit two bits, so two sums hold all 64 at first."""

    def total(hashes: list[Column]) -> Column:
        first, *others = (one.bitwiseAND(EVEN_BITS) for one in hashes)
        return reduce(add, others, first.bitwiseOR(SIGN_BIT)).bitwiseXOR(SIGN_BIT)

    def packed(hashes: list[Column]) -> Column:
        return struct(
            total(hashes).alias("even"),
            total([shiftright(one, 1) for one in hashes]).alias("odd"),
        )

    def lanes(sums: Column) -> Column:
        shifted = (
            shiftright(sums[half], shift)
            for shift in (0, 2, 4, 6)
            for half in ("even", "odd")
        )
        return struct(
            *(
                bits.bitwiseAND(3 * LOWEST_BITS).alias(name)
                for bits, name in zip(shifted, LANE_COLUMNS)
            )
        )

    return transform(_combine_groups(features, size, packed), lanes)


def _merge_tile_pairs(tiles: Column) -> Column:
    return _combine_groups(
        tiles,
        2,
        lambda pair: struct(
            *((pair[0][name] + pair[1][name]).alias(name) for name in LANE_COLUMNS)
        ),
    )


def _with_tiles(rows: DataFrame, size: int) -> DataFrame:
    if f"tiles_of_{size}" in rows.columns:
        return rows
    if size <= 3:
        return rows.withColumn(
            f"tiles_of_{size}", _build_base_tiles(col("features"), size)
        )
    return _with_tiles(rows, size // 2).withColumn(
        f"tiles_of_{size}", _merge_tile_pairs(col(f"tiles_of_{size // 2}"))
    )


def window_fingerprints(rows: DataFrame, shapes: Sequence[int]) -> DataFrame:
    """Replace the array `features` by a row for each window: its `shape`, its `start` and its `fingerprint`."""
    carried = [name for name in rows.columns if name != "features"]
    rows = reduce(
        _with_tiles, sorted({WINDOW_SHAPES[shape].tile for shape in shapes}), rows
    )

    def described(shape: int) -> Column:
        fields = {
            "shape": shape,
            **WINDOW_SHAPES[shape]._asdict(),
            "tallies": col(f"tiles_of_{WINDOW_SHAPES[shape].tile}"),
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    first = col("first_tile")
    tiles = col("tiles")
    most_tiles = max(WINDOW_SHAPES[shape].tiles for shape in shapes)
    windows = (
        rows.select(*carried, inline(array(*map(described, shapes))))
        .withColumn(
            "first_tile", explode(index_range(F.size("tallies") - tiles, col("step")))
        )
        .withColumns(
            {
                f"part_{at}": when(tiles > at, get("tallies", first + at))
                for at in range(most_tiles)
            }
        )
        # Added to a lane, this raises the top bit of exactly those bytes whose tally is over half the window.
        .withColumn(
            "bias",
            ((127 - shiftright(col("tile") * tiles, 1)) * LOWEST_BITS).bitwiseOR(
                SIGN_BIT
            ),
        )
    )

    def majority(lane: int) -> Column:
        parts = (
            coalesce(col(f"part_{at}")[LANE_COLUMNS[lane]], lit(0))
            for at in range(most_tiles)
        )
        return shiftleft(
            shiftright(reduce(add, parts, col("bias")), 7).bitwiseAND(LOWEST_BITS), lane
        )

    # The inverted top bits of the eight lanes make up the top byte.
    fingerprint = reduce(
        lambda bits, lane: bits.bitwiseXOR(majority(lane)),
        range(len(LANE_COLUMNS)),
        lit(-1 << 56),
    )
    return windows.select(
        *carried,
        "shape",
        (first * col("tile")).alias("start"),
        fingerprint.alias("fingerprint"),
    )


def _block_widths(blocks: int) -> list[int]:
    return [(64 + block) // blocks for block in range(blocks)]


def block_keys(fingerprint: Column, shape: Column, blocks: int) -> Column:
    """One join key for each of the `blocks` runs of bits that a fingerprint is cut into."""
    widths = _block_widths(blocks)
    values = (
        shiftright(fingerprint, sum(widths[:at])).bitwiseAND((1 << widths[at]) - 1)
        for at in range(blocks)
    )
    tables = (
        shiftleft(shape.cast("bigint") * blocks + at, max(widths))
        for at in range(blocks)
    )
    return array(*(table.bitwiseOR(value) for table, value in zip(tables, values)))


def multi_probe_masks(radius: int, blocks: int) -> list[tuple[int, int]]:
    """The (block, bits to flip) under which a fingerprint is indexed, to be met by all within `radius` bits.

    If two fingerprints differed by more than its allowance in every block, they would differ by more than the
    radius in all (Norouzi, Punjani and Fleet, 2012).
    """
    allowances = [(radius - block) // blocks for block in range(blocks)]
    return [
        (block, sum(1 << bit for bit in bits))
        for block, (width, allowance) in enumerate(
            zip(_block_widths(blocks), allowances)
        )
        for flipped in range(allowance + 1)
        for bits in combinations(range(width), flipped)
    ]


def index_capacity(most_bytes: int, shapes: int, radius: int, blocks: int) -> int:
    """How many fingerprints of so many shapes fit into an index of that size. Narrow blocks have few keys to fill."""
    all_keys = shapes * sum(1 << width for width in _block_widths(blocks))
    entries = max(
        most_bytes // (ENTRY_BYTES + KEY_BYTES),
        (most_bytes - all_keys * KEY_BYTES) // ENTRY_BYTES,
    )
    return max(entries // len(multi_probe_masks(radius, blocks)), 1)


def hamming_join(
    probes: DataFrame, indexed: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Pair each of the `probes` with every `indexed` fingerprint of its shape within `radius` bits, as `near`.

    A pair comes once for each block in which it meets. The index is broadcast, so the caller must keep within
    its `index_capacity`: it has one entry per indexed fingerprint and key flip.
    """
    keys = block_keys(col("fingerprint"), col("shape"), blocks)
    flips = ", ".join(
        f"named_struct('block', {block}, 'bits', {bits}L)"
        for block, bits in multi_probe_masks(radius, blocks)
    )
    # Kept side by side in one array, the fingerprints under a key are compared without chasing pointers.
    index = (
        indexed.select(
            "fingerprint", keys.alias("keys"), expr(f"inline(array({flips}))")
        )
        .groupBy(col("keys")[col("block")].bitwiseXOR(col("bits")).alias("key"))
        .agg(collect_list("fingerprint").alias("near"))
    )
    met = (
        probes.withColumn("key", explode(keys))
        .join(broadcast(index), "key")
        .drop("key")
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("near")))
    return met.withColumn("near", explode("near")).filter(distance <= radius)
