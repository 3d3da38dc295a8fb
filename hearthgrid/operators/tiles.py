"""Spatial tiling with a uniform grid over a bounding box, or a quadtree that adapts to point density."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    conv,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    when,
)


@dataclass(frozen=True)
class Box:
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def contains(
        self, longitude: str = "longitude", latitude: str = "latitude"
    ) -> Column:
        return col(longitude).between(self.west, self.east) & col(latitude).between(
            self.south, self.north
        )


def z_order(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Return a point's Z-order (Morton) index on a grid of roughly two-metre cells."""

    def spread_bits(degrees: str) -> Column:
        cell = floor((greatest(least(degrees, lit(180.0)), lit(-180.0)) + 180) * 2**16)
        # Parsing binary digits as base 4 inserts a zero between bits, so the two axes can be interleaved.
        return conv(F.bin(cell), 4, 10).cast("bigint")

    return spread_bits(longitude) + 2 * spread_bits(latitude)


@dataclass(frozen=True)
class _Axis:
    """Evenly spaced grid lines in descending coordinate order."""

    first: float
    last: float
    tiles: int

    @property
    def step(self) -> float:
        return (self.last - self.first) / self.tiles

    def line(self, index: Column) -> Column:
        return when(index == self.tiles, self.last).otherwise(
            self.first + index * self.step
        )

    def tile(self, coordinate: Column) -> Column:
        # Find the nearest grid line, then compare against it directly so rounding cannot pick the wrong side.
        nearest = floor((coordinate - self.first) / self.step + 0.5)
        return least(
            nearest - (coordinate > self.line(nearest)).cast("int"), lit(self.tiles - 1)
        )


class Grid:
    """A uniform grid over a bounding box. Tiles are numbered north to south, and east to west within each row."""

    def __init__(self, box: Box, lines: int):
        if lines < 2:
            raise ValueError("a grid needs at least two lines each way")
        self.box = box
        self._side = lines - 1
        self._rows = _Axis(box.north, box.south, self._side)
        self._columns = _Axis(box.east, box.west, self._side)

    def tiles(self, spark: SparkSession) -> DataFrame:
        """Return every tile with its number, row, column and bounds."""
        tile_no = col("id").cast("int")
        row = (tile_no / self._side).cast("int")
        column = tile_no % self._side
        return spark.range(self._side**2).select(
            tile_no.alias("tile_no"),
            row.alias("tile_row"),
            column.alias("tile_col"),
            self._rows.line(row).alias("north"),
            self._rows.line(row + 1).alias("south"),
            self._columns.line(column).alias("east"),
            self._columns.line(column + 1).alias("west"),
        )

    def tile_no(self) -> Column:
        """Return the tile number of a row's point, which must be in the box. North and east edges are inclusive."""
        return (
            self._rows.tile(col("latitude")) * self._side
            + self._columns.tile(col("longitude"))
        ).cast("int")


def split_dense_tiles(points: DataFrame, crowded: int, last_depth: int) -> DataFrame:
    """Find the non-empty leaves of a quadtree that splits tiles with at least `crowded` points, up to `last_depth`.

    Returns depth, tile_x, tile_y and entries; tiles at depth 0 are one degree wide. No iteration is needed: counts
    roll up from the deepest level, and a tile is a leaf if its parent is split and it is not.
    """
    depth = col("depth")
    cell_counts = points.groupBy(
        floor(col("longitude") * 2**last_depth).alias("x"),
        floor(col("latitude") * 2**last_depth).alias("y"),
    ).count()
    ancestor = [
        call_function("shiftright", col(axis), last_depth - depth).alias(f"tile_{axis}")
        for axis in "xy"
    ]
    tiles = (
        cell_counts.withColumn("depth", explode(sequence(lit(0), lit(last_depth))))
        .groupBy(depth, *ancestor)
        .agg(F.sum("count").alias("entries"))
    )
    sibling_window = Window.partitionBy(
        depth, shiftright("tile_x", 1), shiftright("tile_y", 1)
    )
    is_in_tree = (depth == 0) | (F.sum("entries").over(sibling_window) >= crowded)
    is_leaf = (depth == last_depth) | (col("entries") < crowded)
    return (
        tiles.withColumn("_is_final", is_in_tree & is_leaf)
        .filter("_is_final")
        .drop("_is_final")
    )
