"""Exact counts of the targets within given radii of each point, without visiting every target in dense areas.

Where targets are sparse, each point is joined directly to nearby targets. Where they are dense, they are
pre-aggregated into clusters by grid cell. A cluster entirely inside or outside each search circle is handled as a
whole, and only clusters that straddle a circle's boundary are expanded, level by level.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    radians,
    struct,
    when,
    xxhash64,
)

from hearthgrid.functions.logic import any_of
from hearthgrid.functions.sphere import (
    EARTH_RADIUS_M,
    POINT_COLUMNS,
    chord_length,
    is_valid_point,
    metres_to,
    unit_vector,
)
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.partitioning import repartition_by_keys
from hearthgrid.scratch import materialize

# Grid resolutions for clustering dense targets: cells about 200 m, 25 m, 3 m and 40 cm high.
CELLS_PER_DEGREE = (2**9, 2**12, 2**15, 2**18)
DENSE_CELL_THRESHOLD = 32
# Well above the floating-point error of a distance calculation.
TOLERANCE_M = 0.001


def join_within_radius(
    points: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Join each point to every target within `radius_m` (inclusive), adding a `target` struct and `distance_m`.

    The join key is a cell in a 3D grid of cubes as wide as the search diameter. Each target is replicated to the
    eight cubes that its search radius can overlap.
    """
    chord_radius = chord_length(radius_m + TOLERANCE_M)
    vector = unit_vector()
    cube_keys = {
        f"cube_{axis}": floor(value / (2 * chord_radius))
        for axis, value in vector.items()
    }
    keyed_targets = targets.filter(is_valid_point()).withColumn("target", struct("*"))
    for name, value in zip(cube_keys, vector.values()):
        min_index = floor((value - chord_radius) / (2 * chord_radius))
        keyed_targets = keyed_targets.withColumn(
            name, explode(array(min_index, min_index + 1))
        )

    # Deduplicated points are already partitioned by their columns, so Spark would skip a shuffle on the same keys.
    keyed_points = repartition_by_keys(
        points.filter(is_valid_point()), xxhash64(*points.columns)
    ).withColumns(cube_keys)
    pairs = (
        Lookup.of(keyed_targets.select(*cube_keys, "target"))
        .join(keyed_points, list(cube_keys))
        .select(*points.columns, "target")
    )
    return pairs.withColumn("distance_m", metres_to("target")).filter(
        col("distance_m") <= radius_m
    )


def _cell_key(by: Sequence[str], per_degree: int) -> Column:
    """Build a join key from a row's grid cell and `by` values. Wrapping them in a struct makes equality null-safe."""
    return struct(
        *by, *[floor(col(name) * per_degree).alias(name) for name in POINT_COLUMNS]
    )


def _select_grid_resolutions(locations: DataFrame, by: Sequence[str]) -> Sequence[int]:
    """Return the resolutions up to and including the first with no dense cell, or none if no cell is dense."""
    for level, per_degree in enumerate(CELLS_PER_DEGREE):
        if (
            locations.groupBy(_cell_key(by, per_degree))
            .count()
            .filter(col("count") > DENSE_CELL_THRESHOLD)
            .isEmpty()
        ):
            return CELLS_PER_DEGREE[: level + 1] if level else ()
    return CELLS_PER_DEGREE


class RadiusIndex:
    """Hierarchical spatial index for summing target `weights` around any point, grouped by the `by` columns."""

    def __init__(
        self, targets: DataFrame, weights: Sequence[str], by: Sequence[str] = ()
    ):
        weight_sums = [F.sum(name).alias(name) for name in weights]
        locations = materialize(
            targets.filter(is_valid_point())
            .groupBy(*by, *POINT_COLUMNS)
            .agg(*weight_sums)
        )
        resolutions = _select_grid_resolutions(locations, by)
        self._widest_m = (
            2 * math.radians(1 / resolutions[0]) * EARTH_RADIUS_M if resolutions else 0
        )

        # A cluster is represented by one of its locations, and all the others are within `width_m` of it.
        extent_degrees = sum(F.max(name) - F.min(name) for name in POINT_COLUMNS)
        cluster_aggs = [
            F.min(struct(*POINT_COLUMNS)).alias("spot"),
            (radians(extent_degrees) * EARTH_RADIUS_M).alias("width_m"),
        ]
        levels = [
            locations.groupBy(*by, _cell_key(by, per_degree).alias("cell"))
            .agg(*weight_sums, *cluster_aggs)
            .select("*", "spot.*")
            for per_degree in resolutions
        ]
        levels.append(
            locations.withColumns(
                {"cell": _cell_key(by, CELLS_PER_DEGREE[-1]), "width_m": lit(0.0)}
            )
        )

        columns = [*by, *POINT_COLUMNS, *weights, "cell", "width_m"]
        self._top = levels[0].select(*columns)
        self._finer = [
            Lookup.of(
                level.select(
                    _cell_key(by, per_degree).alias("parent"),
                    struct(*columns).alias("part"),
                )
            )
            for per_degree, level in zip(resolutions, levels[1:])
        ]

    def within(self, points: DataFrame, radii_m: Sequence[float]) -> DataFrame:
        """Join each point to every cluster within the largest radius, adding a `target` struct and `distance_m`.

        Every target within a radius belongs to exactly one cluster whose `distance_m` is within that radius, so
        weights can be summed conditionally on `distance_m`. Deduplicate the points first if many rows share one.
        """
        distance = col("distance_m")
        width = col("target.width_m")
        straddles_radius = any_of(
            F.abs(distance - radius) <= width + TOLERANCE_M for radius in radii_m
        )
        matches = join_within_radius(points, self._top, max(radii_m) + self._widest_m)
        for level in self._finer:
            parents = matches.withColumn(
                "parent", when(straddles_radius, col("target.cell"))
            )
            expanded = level.join_costly(parents, ["parent"], "left")
            matches = expanded.select(
                *points.columns, coalesce("part", "target").alias("target")
            )
            matches = matches.withColumn("distance_m", metres_to("target"))
        return matches.filter(distance <= max(radii_m))
