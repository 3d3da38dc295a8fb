"""Exact nearest-neighbour join on the sphere, with both sides of any size.

Targets are sorted along a Z-order curve and split into equal-sized blocks, regardless of spatial skew. Each query point
is first routed to its nearest block, where a task finds its nearest candidates. It probes another block only if that
block lies within the candidates' distance. Most points are therefore shuffled once, however far they are from the targets.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    asin,
    bit_xor,
    broadcast,
    ceil,
    col,
    conv,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    to_json,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from hearthgrid.functions.logic import all_of
from hearthgrid.functions.sphere import (
    EARTH_RADIUS_M,
    POINT_COLUMNS,
    chord_length,
    is_valid_point,
    metres_to,
    unit_vector,
)
from hearthgrid.operators.boxes import BoxTree, to_boxes, to_lines
from hearthgrid.operators.partitioning import repartition_by_keys, task_count
from hearthgrid.operators.ranking import top_rows
from hearthgrid.scratch import materialize, stage

# Blocks exceed this size only if there would otherwise be too many to send the block index to every task.
TARGETS_PER_BLOCK = 1 << 14
MAX_BLOCKS = 1 << 13
# A block probed by more points than this is sharded across several tasks.
POINTS_PER_SHARD = 1 << 15
# Distance bounds are padded by this much, so that floating-point error never prunes a tied target.
CHORD_TOLERANCE = chord_length(0.05)
# Spacing between groups on a fourth axis. It exceeds the distance between any two points on the unit sphere.
GROUP_SPACING = 4

_SHARD = ["block", "shard"]


def _fields(struct_col: str, names: Sequence[str]) -> list[str]:
    return [f"{struct_col}.{name}" for name in names]


def _group_key(struct_col: str, by: Sequence[str]) -> Column:
    """Serialize a struct's `by` fields into a single string key."""
    return (
        to_json(array(*[col(name).cast("string") for name in _fields(struct_col, by)]))
        if by
        else lit("")
    )


def _group_coordinate(struct_col: str, by: Sequence[str]) -> Column:
    """Hash the group key to a fourth-axis coordinate for block selection. Collisions only cause extra probes."""
    return (F.hash(_group_key(struct_col, by)).cast("double") * GROUP_SPACING).alias(
        "layer"
    )


def _z_order_key(struct_col: str) -> Column:
    """Return a point's Z-order (Morton) code. Parsing binary digits in base four spreads the bits for interleaving."""
    quantized = [
        floor((col(name) + 180) * (1 << 21))
        for name in _fields(struct_col, POINT_COLUMNS)
    ]
    lon_bits, lat_bits = (
        conv(F.bin(coord), 4, 10).cast("bigint") for coord in quantized
    )
    return 2 * lon_bits + lat_bits


def _to_vectors(
    structs: pa.ChunkedArray, coord_cols: Sequence[str], layers: np.ndarray
) -> np.ndarray:
    lon, lat = (
        np.radians(pc.struct_field(structs, name).to_numpy().astype(float))
        for name in coord_cols
    )
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat), layers]
    )


def _replace_column(rows: pa.Table, name: str, values: np.ndarray) -> pa.Table:
    return rows.set_column(rows.schema.get_field_index(name), name, pa.array(values))


class _BlockIndex:
    """Spatial index of the blocks. Each has a few dozen bounding boxes, one per whole cell in its Z-order range."""

    def __init__(self, targets: DataFrame, endpoint_cols: Sequence[Sequence[str]]):
        sort_key = struct("layer", "place")
        block_ranges = targets.groupBy("block").agg(
            F.min(sort_key).alias("head"), F.max(sort_key).alias("tail")
        )
        cell_keys = [
            expr(f"IF(layer = {end}.layer, length(bin(place ^ {end}.place)), 0)")
            for end in ("head", "tail")
        ]
        start, end = (unit_vector(_fields("target", cols)) for cols in endpoint_cols)
        lower_bounds = [F.min(least(start[axis], end[axis])) for axis in "xyz"] + [
            F.min("layer")
        ]
        upper_bounds = [F.max(greatest(start[axis], end[axis])) for axis in "xyz"] + [
            F.max("layer")
        ]
        cells = targets.join(broadcast(block_ranges), "block").groupBy(
            "block", *cell_keys
        )
        boxes = (
            cells.agg(array(*lower_bounds, *upper_bounds).alias("box"))
            .select("block", "box")
            .collect()
        )
        self._blocks = np.array([row.block for row in boxes], np.int64)
        self._tree = BoxTree(
            *map(
                np.ascontiguousarray, np.hsplit(np.array([row.box for row in boxes]), 2)
            ),
            to_boxes,
        )

    def first_visits(self, probes: pa.Table) -> pa.Table:
        """Assign each point to its nearest `block`, dropping points with no block within their distance bound."""
        point_idx, block_ids = self._blocks_around(probes, count=1)
        point_idx, first_idx = np.unique(point_idx, return_index=True)
        return _replace_column(probes.take(point_idx), "block", block_ids[first_idx])

    def further_visits(self, probes: pa.Table) -> pa.Table:
        """Pair each point with every other `block` within its distance bound."""
        point_idx, block_ids = self._blocks_around(probes, count=math.inf)
        point_idx, block_ids = np.unique(
            np.stack([point_idx, block_ids])[
                :, block_ids != probes["block"].to_numpy()[point_idx]
            ],
            axis=1,
        )
        return _replace_column(probes.take(point_idx), "block", block_ids)

    def _blocks_around(
        self, probes: pa.Table, count: float
    ) -> tuple[np.ndarray, np.ndarray]:
        vectors = _to_vectors(
            probes["point"], POINT_COLUMNS, probes["layer"].to_numpy()
        )
        point_idx, box_idx = self._tree.search(
            vectors, probes["bound"].to_numpy().copy(), count, CHORD_TOLERANCE
        )
        return point_idx, self._blocks[box_idx]


def _search_block(
    probes: pa.Table,
    targets: pa.Table,
    endpoint_cols: Sequence[Sequence[str]],
    count: int,
    block_index: _BlockIndex | None,
) -> pa.Table:
    """Pair each probe with every candidate `target`. Follow-up probes from `block_index` have a null `target`."""

    def with_null_target(rows: pa.Table) -> pa.Table:
        return rows.append_column("target", pa.nulls(len(rows), targets["target"].type))

    group_keys = pa.chunked_array(probes["group"].chunks + targets["group"].chunks)
    probes = probes.drop_columns("group")
    if not (len(probes) and len(targets)):
        return with_null_target(probes.slice(0, 0))
    group_ids = group_keys.combine_chunks().dictionary_encode().indices.to_numpy()
    point_layers, target_layers = np.split(
        group_ids * float(GROUP_SPACING), [len(probes)]
    )
    tree = BoxTree(
        *(
            _to_vectors(targets["target"], cols, target_layers)
            for cols in endpoint_cols
        ),
        to_lines,
    )
    bounds = probes["bound"].to_numpy().copy()
    point_idx, target_idx = tree.search(
        _to_vectors(probes["point"], POINT_COLUMNS, point_layers),
        bounds,
        count,
        CHORD_TOLERANCE,
    )
    results = [
        probes.take(point_idx).append_column(
            "target", targets["target"].take(target_idx)
        )
    ]
    if block_index:
        results.append(
            with_null_target(
                block_index.further_visits(_replace_column(probes, "bound", bounds))
            )
        )
    return pa.concat_tables(results)


class NearestIndex:
    """Spatial index of targets (rows with longitude and latitude) for finding the `count` nearest to any point.

    Equidistant targets are ordered by the `tie_break` columns, nulls last. With `by`, a point matches only the
    targets that have the same non-null values in those columns.
    """

    # Coordinate columns of a target's two endpoints, which coincide for point targets.
    _ends = (POINT_COLUMNS, POINT_COLUMNS)

    def __init__(
        self,
        targets: DataFrame,
        tie_break: Sequence[str],
        count: int = 1,
        by: Sequence[str] = (),
    ):
        self._count = count
        self._by = list(by)
        self._tie_break = [asc_nulls_last(f"target.{name}") for name in tie_break]

        target_structs = self._placed(targets).select(
            *by, *POINT_COLUMNS, struct("*").alias("target")
        )
        staged_targets = stage(
            self._eligible(target_structs).select("target"),
            digest=bit_xor(xxhash64("target")),
        )
        self.digest: int | None = staged_targets.metrics["digest"]

        self._sites = staged_targets.rows.withColumn("block", lit(0).cast("bigint"))
        self._directory = None
        if staged_targets.count > TARGETS_PER_BLOCK:
            self._sites = self._in_blocks(staged_targets.rows, staged_targets.count)
            self._directory = _BlockIndex(self._sites, self._ends)

    def nearest(
        self,
        points: DataFrame,
        keys: Sequence[str],
        within_m: float = math.inf,
        whole_cm: bool = False,
    ) -> DataFrame:
        """Return each point's nearest targets as its unique `keys`, `position`, `distance_m` and the struct `target`.

        With `whole_cm`, distances that round to the same centimetre count as ties.
        """
        queries = self._placed(points).select(
            struct(*dict.fromkeys([*keys, *self._by, *POINT_COLUMNS])).alias("point")
        )
        initial_cols = {
            "bound": lit(chord_length(within_m) + CHORD_TOLERANCE),
            "block": lit(0).cast("bigint"),
        }
        candidates = self._candidates(
            queries.select("point", _group_coordinate("point", self._by)).withColumns(
                initial_cols
            )
        )
        distances = self._measure(candidates.select("point.*", "target")).select(
            *keys, "distance_m", "target"
        )
        if within_m < math.inf:
            distances = distances.filter(col("distance_m") <= within_m)
        sort_key = (
            floor(col("distance_m") * 100 + 0.5) if whole_cm else col("distance_m")
        )
        ranked = top_rows(distances, keys, [sort_key, *self._tie_break], self._count)
        return ranked.select(*keys, "position", "distance_m", "target")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.filter(is_valid_point() & all_of(map(isnotnull, self._by)))

    def _eligible(self, targets: DataFrame) -> DataFrame:
        """Keep the first `count` targets per group and location, since the rest can never be selected."""
        return top_rows(
            targets, [*self._by, *POINT_COLUMNS], self._tie_break, self._count
        ).drop("position")

    def _measure(self, candidates: DataFrame) -> DataFrame:
        """Add `distance_m`, the distance from each point to its target."""
        return candidates.withColumn("distance_m", metres_to("target"))

    def _in_blocks(self, targets: DataFrame, count: int) -> DataFrame:
        """Assign each target to a `block`. Any assignment gives the same neighbours; Z-ordering keeps blocks compact."""
        block_size = max(TARGETS_PER_BLOCK, math.ceil(count / MAX_BLOCKS))
        sort_cols = ["layer", "place"]
        keyed = targets.select(
            "target",
            _group_coordinate("target", self._by),
            _z_order_key("target").alias("place"),
        )
        partitioned = keyed.repartitionByRange(
            task_count(targets.sparkSession, count / block_size), *sort_cols
        )
        block_id = floor(monotonically_increasing_id() / block_size)
        return materialize(
            partitioned.sortWithinPartitions(*sort_cols).withColumn("block", block_id)
        )

    def _candidates(self, probes: DataFrame) -> DataFrame:
        """Pair each `point` with the nearest `target` candidates from every block it has to probe."""
        if not (block_index := self._directory):
            return self._search(materialize(probes))

        def route_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
            return block_index.first_visits(pa.table(batch)).to_batches()

        schema = probes.schema.toNullable()
        routed = materialize(
            probes.mapInArrow(
                lambda batches: chain.from_iterable(map(route_batch, batches)), schema
            )
        )
        is_pending = isnull("target")
        results = stage(self._search(routed, block_index), due=count_if(is_pending))
        if not results.metrics["due"]:
            return results.rows
        return results.rows.filter(~is_pending).unionByName(
            self._search(results.rows.filter(is_pending).drop("target"))
        )

    def _search(
        self, probes: DataFrame, block_index: _BlockIndex | None = None
    ) -> DataFrame:
        """Cogroup materialized probes with their blocks and search each shard. Blocks with no probes are not shuffled."""
        endpoint_cols = self._ends
        count = self._count
        num_shards = col("shards")
        shard_counts = broadcast(
            probes.groupBy("block").agg(
                ceil(F.count("*") / POINTS_PER_SHARD).alias("shards")
            )
        )
        salt = pmod(xxhash64("point"), num_shards).alias("shard")
        salted = probes.join(shard_counts, "block").select(
            *probes.columns, _group_key("point", self._by).alias("group"), salt
        )
        all_salts = explode(sequence(lit(0), num_shards - 1)).alias("shard")
        replicated = self._sites.join(shard_counts, "block").select(
            "target", "block", _group_key("target", self._by).alias("group"), all_salts
        )

        def search_shard(shard_probes: pa.Table, shard_targets: pa.Table) -> pa.Table:
            return _search_block(
                shard_probes.drop_columns("shard"),
                shard_targets,
                endpoint_cols,
                count,
                block_index,
            )

        points, targets = (
            repartition_by_keys(df, *_SHARD).groupBy(*_SHARD)
            for df in (salted, replicated)
        )
        return points.cogroup(targets).applyInArrow(
            search_shard, StructType([*probes.schema, self._sites.schema["target"]])
        )


class SegmentIndex(NearestIndex):
    """Nearest-neighbour index of short segments, each from (longitude, latitude) to (end_longitude, end_latitude).

    A segment is approximated by a straight 3D chord, which is off by millimetres if it is a few hundred metres long.
    """

    _ends = (POINT_COLUMNS, ["end_longitude", "end_latitude"])

    def __init__(self, segments: DataFrame, by: Sequence[str] = ()):
        super().__init__(segments.distinct(), tie_break=POINT_COLUMNS, by=by)

    def _eligible(self, targets: DataFrame) -> DataFrame:
        return targets

    def _measure(self, candidates: DataFrame) -> DataFrame:
        for prefix, cols in zip(
            ("", "site_", "end_"),
            [POINT_COLUMNS, *(_fields("target", end) for end in self._ends)],
        ):
            candidates = candidates.withColumns(
                {prefix + axis: value for axis, value in unit_vector(cols).items()}
            )
        direction = {axis: col(f"end_{axis}") - col(f"site_{axis}") for axis in "xyz"}
        offset = {axis: col(axis) - col(f"site_{axis}") for axis in "xyz"}
        projection = try_divide(
            *(
                sum(direction[axis] * vector[axis] for axis in "xyz")
                for vector in (offset, direction)
            )
        )
        displacement = [offset[axis] - col("along") * direction[axis] for axis in "xyz"]
        chord_distance = sqrt(
            reduce(operator.add, [component * component for component in displacement])
        )
        distance_m = 2 * EARTH_RADIUS_M * asin(least(chord_distance / 2, lit(1.0)))
        projected = candidates.withColumn(
            "along", least(greatest(projection, lit(0.0)), lit(1.0))
        )
        return projected.withColumn("distance_m", distance_m)
