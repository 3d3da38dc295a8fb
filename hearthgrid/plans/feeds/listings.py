"""Read a feed's listings directly from its raw table, for analyses that do not need stored snapshots."""

from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hearthgrid.feeds import FEEDS, Feed
from hearthgrid.functions.dates import scrape_day_filter
from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators import constraints
from hearthgrid.operators.cleaning import clean
from hearthgrid.operators.partitioning import on_all_cores
from hearthgrid.operators.runs import list_load_days, with_first_seen
from hearthgrid.sources.tables import read_table

# Composite key that identifies a listing across both feeds.
LISTING = ["feed", "listing_id"]


class Listings:
    """Reader for one feed in a data directory. Day filters are pushed down, and unused columns are never shuffled."""

    def __init__(self, spark: SparkSession, data_dir: str, feed: Feed):
        self.feed = feed
        self.raw = read_table(spark, data_dir, feed.table)

    @cached_property
    def loads(self) -> list[date]:
        """The days on which the feed was crawled, in order."""
        return list_load_days(self.raw)

    def accepted(self) -> DataFrame:
        """Return the rows from all loads that pass cleaning and the serving constraints, one per listing and day."""
        return self._accept(on_all_cores(self.raw))

    def latest_records(self) -> DataFrame:
        """Return the raw records from the latest load."""
        return self.raw.filter(
            col("scrape_day") == self.raw.select(F.max("scrape_day")).scalar()
        )

    def latest(self) -> DataFrame:
        """Return the valid rows from the latest load."""
        return self._accept(self.latest_records())

    def current(self) -> DataFrame:
        """Return the rows that the feed's current table would contain after applying every load."""
        rows, key = self.latest(), self.feed.key
        if self.feed.dates_first_sighting:
            first_seen_df = with_first_seen(
                self.accepted().select(key, "scrape_day"), key, self.loads
            )
            rows = rows.join(
                first_seen_df.filter(scrape_day_filter(self.loads[-1:])).drop(
                    "scrape_day"
                ),
                key,
            )
        return constraints.to_serving_schema(self.feed, rows)

    def _accept(self, raw: DataFrame) -> DataFrame:
        return constraints.accepted(self.feed, clean(self.feed, raw))


def select_with_listing_key(
    feed: Feed, rows: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the composite key (feed, listing_id), the coordinates and `columns` from one feed's rows."""
    listing_id = col(feed.key).cast("string").alias("listing_id")
    return rows.select(
        lit(feed.name).alias("feed"), listing_id, *POINT_COLUMNS, *columns
    )


def read_current_listings(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Return all current sale and rental listings with their feed, listing_id, coordinates and `columns`."""
    feed_dfs = [
        select_with_listing_key(
            feed, Listings(spark, data_dir, feed).latest(), *columns
        )
        for feed in FEEDS.values()
    ]
    return reduce(DataFrame.unionByName, feed_dfs)
