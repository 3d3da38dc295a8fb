"""Cluster sale records by location so that repeated bounding box queries avoid a full scan of the feed.

The raw feed stores coordinates and prices as strings, so filters on them cannot be pushed down. Here they are parsed
once and the records are sorted in Z-order. Each row group then covers a small area, and its statistics enable data
skipping.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.city import CITY_BBOX
from hearthgrid.feeds import SALE
from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.partitioning import task_count
from hearthgrid.operators.tiles import Box, z_order
from hearthgrid.plans.feeds.fields import (
    CRAWLED_PRICES,
    RESIDENTIAL,
    SCOPE_COLUMNS,
    is_in_scope,
    with_scope_values,
)
from hearthgrid.scratch import materialize, scratch_scope
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.warehouse import Warehouse

SALES_BY_LOCATION = "sales_by_location"


def store_by_location(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the Z-ordered table with the raw sale records that have a parseable price and coordinates."""
    parsed_df = (
        with_scope_values(raw)
        .select(*SCOPE_COLUMNS, "property_type")
        .dropna(subset=["price", *POINT_COLUMNS])
    )
    # Break ties on the id and page columns to avoid skew: a high-rise's many records would otherwise go to one task.
    sort_keys = [z_order(), "id", "scrape_day", "area_id", "page_no"]
    with scratch_scope(warehouse.spark):
        partitioned_df = materialize(parsed_df).repartitionByRange(
            task_count(warehouse.spark), *sort_keys
        )
        warehouse.replace(
            SALES_BY_LOCATION, partitioned_df.sortWithinPartitions(*sort_keys)
        )


def read_sales_in_scope(
    warehouse: Warehouse,
    box: Box,
    price_range: tuple[float, float],
    property_types: Sequence[str],
) -> DataFrame:
    """Read the stored records matching a bounding box, price range and property types. All filters are pushed down."""
    return (
        warehouse.read(SALES_BY_LOCATION)
        .filter(is_in_scope(box, price_range, property_types))
        .select(*SCOPE_COLUMNS)
    )


def clustered_listing_scope(
    spark: SparkSession, data_dir: str, box: Box = CITY_BBOX
) -> DataFrame:
    """Cluster the sale feed by location, then read back the city's residential records using data skipping.

    Returns the same rows as listing_scope, which is cheaper for a single query.
    """
    warehouse = Warehouse.temporary(spark)
    store_by_location(warehouse, read_table(spark, data_dir, SALE.table))
    return read_sales_in_scope(warehouse, box, CRAWLED_PRICES, RESIDENTIAL)
