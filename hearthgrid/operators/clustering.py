"""Grid-based single-linkage clustering that avoids pairwise comparisons in dense areas (Gunawan, 2013).

Space is divided into cubes small enough that all points in a cube are within the linkage distance. Connectivity
between nearby cubes is then determined with one nearest-neighbour search per point and neighbouring cube.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
)

from hearthgrid.functions.sphere import POINT_COLUMNS, chord_length, unit_vector
from hearthgrid.operators.components import connected_components
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.nearest import NearestIndex
from hearthgrid.scratch import materialize, run_concurrently

_CUBE = ["cube_x", "cube_y", "cube_z"]
# Width of a cube's neighbourhood: an edge can span up to two cubes in either direction along each axis.
_BLOCK = 5


def _find_neighbouring_cubes(cubes: Lookup, by: Sequence[str]) -> DataFrame:
    """Return (`home`, `cube_id`) pairs of non-empty cubes that are close enough to be connected."""
    # Only generate offsets past the centre of the neighbourhood, so each pair appears once.
    offsets_df = cubes.rows.withColumn(
        "place", explode(sequence(lit(_BLOCK**3 // 2 + 1), lit(_BLOCK**3 - 1)))
    )
    offsets = [
        floor(col("place") / _BLOCK**axis) % _BLOCK - _BLOCK // 2 for axis in range(3)
    ]
    neighbour_coords = [
        (col(name) + offset).alias(name) for name, offset in zip(_CUBE, offsets)
    ]
    candidates_df = offsets_df.select(
        *by, *neighbour_coords, col("cube_id").alias("home")
    )
    return cubes.join(candidates_df, [*by, *_CUBE]).select("home", "cube_id")


def with_cluster(df: DataFrame, by: Sequence[str], metres: float) -> DataFrame:
    """Add a `cluster` label shared by points in the same `by` group that are connected by hops of at most `metres`."""
    cube_size = 0.999 * chord_length(metres) / math.sqrt(3)
    join_keys = [*by, *_CUBE]
    binned_df = df.withColumns(
        {
            name: floor(axis / cube_size)
            for name, axis in zip(_CUBE, unit_vector().values())
        }
    )
    # The ids are non-deterministic, but are materialized before use.
    cubes = Lookup.of(
        binned_df.select(*join_keys)
        .distinct()
        .withColumn("cube_id", monotonically_increasing_id())
    )
    members_df = materialize(
        cubes.join(binned_df, join_keys).select(*df.columns, "cube_id")
    )

    locations_df = members_df.select("cube_id", *POINT_COLUMNS)
    neighbours, index = run_concurrently(
        df.sparkSession,
        lambda: Lookup.of(_find_neighbouring_cubes(cubes, by)),
        lambda: NearestIndex(locations_df, tie_break=POINT_COLUMNS, by=["cube_id"]),
    )
    queries_df = neighbours.join(
        locations_df.distinct().withColumnRenamed("cube_id", "home"), ["home"]
    )
    edges_df = (
        index.nearest(queries_df, queries_df.columns, within_m=metres)
        .select("home", "cube_id")
        .toDF("a", "b")
    )

    clusters = Lookup.of(connected_components(edges_df).toDF("cube_id", "cluster"))
    labelled_df = clusters.join(members_df, ["cube_id"], "left")
    return labelled_df.select(
        *df.columns, coalesce("cluster", "cube_id").alias("cluster")
    )
