"""Temporary views for querying a feed's tables and search results with SQL."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hearthgrid.city import SEARCHES
from hearthgrid.feeds import RENTAL, SALE, Feed
from hearthgrid.operators.enrichment import GROCERY_COLUMNS
from hearthgrid.operators.search import Search
from hearthgrid.plans.feeds.current import CURRENT
from hearthgrid.plans.serving.wide import WIDE_TABLE, build_serving_warehouses
from hearthgrid.scratch import ScratchTable
from hearthgrid.sources.warehouse import Warehouse


class ServingViews:
    """Manage a feed's temporary views in one Spark session.

    `<feed>_current` and `<feed>_wide` expose the stored tables. `<feed>_commutes`, `<feed>_grocery` and `<feed>_flood`
    are projections of the wide table, and `<search>_candidates` lists a search's matches with their position.
    Ranking in SQL would run in a single task, so matches are ranked and materialized whenever the wide table changes.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed, searches: Sequence[Search]):
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._feed = feed
        self._searches = searches
        self._ranked = {search.name: ScratchTable() for search in searches}

    @property
    def names(self) -> list[str]:
        """All view names, with dependencies first."""
        feed_views = [
            self._name(suffix)
            for suffix in (CURRENT, WIDE_TABLE, "commutes", "grocery", "flood")
        ]
        return feed_views + [f"{search.name}_candidates" for search in self._searches]

    def create(self) -> None:
        """Register all views. They stay up to date when the tables are refreshed through the same warehouse."""
        wide_view = self._name(WIDE_TABLE)
        self._warehouse.expose(CURRENT, self._name(CURRENT))
        self._warehouse.expose(WIDE_TABLE, wide_view)
        non_commute_columns = {
            *self._spark.table(self._name(CURRENT)).columns,
            *GROCERY_COLUMNS,
            "flood_risk",
        }
        projections = {
            "commutes": [
                name
                for name in self._spark.table(wide_view).columns
                if name not in non_commute_columns
            ],
            "grocery": GROCERY_COLUMNS,
            "flood": ["flood_risk"],
        }
        for suffix, columns in projections.items():
            select_list = ", ".join(f"`{name}`" for name in [self._feed.key, *columns])
            self._define(self._name(suffix), f"SELECT {select_list} FROM {wide_view}")
        for search in self._searches:
            self._warehouse.expose(
                WIDE_TABLE, f"{search.name}_candidates", partial(self._rank, search)
            )

    def drop(self) -> None:
        """Drop the views in reverse dependency order, ignoring missing ones. Warehouse tables are preserved."""
        for name in reversed(self.names):
            self._warehouse.withdraw(name)
        for scratch_table in self._ranked.values():
            scratch_table.drop()

    def describe(self) -> DataFrame:
        """Query each view by name for its row count and its minimum and maximum ID, compared as strings."""
        listing_id = col(self._feed.key).cast("string")
        aggregates = [
            count("*").alias("row_count"),
            F.min(listing_id).alias("least_id"),
            F.max(listing_id).alias("greatest_id"),
        ]
        stats = [
            self._spark.table(name).select(lit(name).alias("object_name"), *aggregates)
            for name in self.names
        ]
        return reduce(DataFrame.unionByName, stats)

    def _rank(self, search: Search, wide_df: DataFrame) -> DataFrame:
        return (
            self._ranked[search.name]
            .replace(self._spark, lambda: search.ranked(wide_df))
            .orderBy("position")
        )

    def _name(self, suffix: str) -> str:
        return f"{self._feed.name}_{suffix}"

    def _define(self, name: str, query: str) -> None:
        self._spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def serving_views_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, drop and recreate the serving views for both feeds, and return summary statistics for each view.

    The views remain registered in the session. A feed's two table views and three projections must report identical
    statistics.
    """
    summaries = []
    for feed, warehouse in build_serving_warehouses(
        spark, data_dir, SALE, RENTAL
    ).items():
        views = ServingViews(warehouse, feed, SEARCHES[feed.name])
        views.drop()
        views.create()
        views.drop()
        views.create()
        summaries.append(views.describe())
    return reduce(DataFrame.unionByName, summaries)
