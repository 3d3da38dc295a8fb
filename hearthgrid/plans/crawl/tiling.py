"""Map search tiling. Each search returns a limited number of results, so an area must be queried tile by tile."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    size,
    split,
    when,
)

from hearthgrid.city import SEARCH_GRID
from hearthgrid.feeds import SALE
from hearthgrid.functions.sale_fields import parse_raw_coordinate
from hearthgrid.functions.sphere import POINT_COLUMNS, is_valid_point
from hearthgrid.functions.text import NUMBER_PATTERN, is_full_match
from hearthgrid.operators.tiles import Grid, split_dense_tiles
from hearthgrid.sources.tables import read_table

RESULT_CAP = 50


def _sale_pins(raw: DataFrame) -> DataFrame:
    """Return the distinct coordinates of each sale id across all crawls."""
    coordinates = [
        parse_raw_coordinate(name).or_null.alias(name) for name in POINT_COLUMNS
    ]
    return raw.dropna(subset="id").select("id", *coordinates).distinct()


def count_by_tile(points: DataFrame, grid: Grid) -> DataFrame:
    """Count the distinct ids in each grid tile, including empty tiles."""
    points_by_tile = points.filter(grid.box.contains()).groupBy(
        grid.tile_no().alias("tile_no")
    )
    counts = points_by_tile.agg(count_distinct("id").alias("listings"))
    return (
        grid.tiles(points.sparkSession)
        .join(counts, "tile_no", "left")
        .fillna(0, "listings")
    )


def _parse_corner(col_name: str, *aliases: str) -> list[Column]:
    """Parse a 'latitude,longitude' string into two aliased double columns, both null if it is malformed."""
    parts = when(
        is_full_match(col(col_name), f"{NUMBER_PATTERN},{NUMBER_PATTERN}"),
        split(col_name, ","),
    )
    return [parts[i].cast("double").alias(name) for i, name in enumerate(aliases)]


def flag_capped_responses(responses: DataFrame, cap: int) -> DataFrame:
    """Return one row per searched tile with its bounds, its maximum result count and whether that reached `cap`."""
    max_results = greatest(F.max(size("results")), lit(0))
    return responses.groupBy("ne_corner", "sw_corner").agg(
        *_parse_corner("ne_corner", "north", "east"),
        *_parse_corner("sw_corner", "south", "west"),
        count("*").alias("responses"),
        max_results.alias("most_results"),
        (max_results >= cap).alias("is_saturated"),
    )


def grid_tile_counts(
    spark: SparkSession, data_dir: str, grid: Grid = SEARCH_GRID
) -> DataFrame:
    """Count the distinct sale listings ever seen in each tile of the search grid.

    A listing whose coordinates changed is counted in every tile it appeared in. Listings outside the grid's bounding
    box are excluded.
    """
    return count_by_tile(_sale_pins(read_table(spark, data_dir, SALE.table)), grid)


def tile_refinement(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP, last_depth: int = 16
) -> DataFrame:
    """Split search tiles until each is below the result cap, flagging those still saturated at `last_depth`.

    Each distinct location of a sale id counts as one result. A high-rise can saturate even the smallest tile.
    """
    points = _sale_pins(read_table(spark, data_dir, SALE.table)).filter(
        is_valid_point()
    )
    return split_dense_tiles(points, cap, last_depth).withColumn(
        "is_saturated", col("entries") >= cap
    )


def tile_saturation(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Return each grocery search tile, flagged if a response reached the cap and may therefore be truncated.

    Tiles queried more than once are evaluated on their largest response.
    """
    return flag_capped_responses(read_table(spark, data_dir, "store_responses"), cap)
