"""Streaming detection of asking price changes, with corrections for out-of-order data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, pmod
from pyspark.sql.streaming import StreamingQuery

from hearthgrid.feeds import SALE
from hearthgrid.functions.sale_fields import parse_raw_price
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.ranking import top_rows
from hearthgrid.scratch import run_concurrently, stage
from hearthgrid.sources.tables import stream_table
from hearthgrid.sources.warehouse import Warehouse
from hearthgrid.streaming.runner import start_transactional_stream
from hearthgrid.streaming.state import MergeOnReadState

DAILY_PRICES_TABLE = "daily_prices"
RECENT_PRICES_TABLE = "recent_prices"
PRICE_CHANGES_TABLE = "price_changes"


def _min_price_per_day(prices: DataFrame) -> DataFrame:
    return (
        prices.groupBy("id", "scrape_day", "bucket")
        .agg(F.min("price").alias("price"))
        .dropna()
    )


def _latest_two_daily_prices(prices: DataFrame) -> DataFrame:
    return top_rows(_min_price_per_day(prices), ["id"], [desc("scrape_day")], 2).drop(
        "position"
    )


def _detect_price_changes(daily_prices: DataFrame) -> DataFrame:
    listing_window = Window.partitionBy("id").orderBy("scrape_day")
    return daily_prices.select(
        "id",
        "scrape_day",
        lag("scrape_day").over(listing_window).alias("previous_day"),
        lag("price").over(listing_window).alias("old_price"),
        col("price").alias("new_price"),
    ).filter(col("old_price") != col("new_price"))


def track_price_changes(
    stream: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    num_buckets: int = 8,
) -> StreamingQuery:
    """Incrementally maintain each sale id's minimum daily price and the days on which that price changes.

    A batch affects only the ids it contains, from each id's earliest day in the batch onward. The latest two prices
    per id are kept in a state table, so the full history is read only for rows older than their id's latest price.
    That table is hash-partitioned by id into `num_buckets` buckets, a count fixed by the warehouse's first batch.
    Each batch reads only its own buckets, filtered to its ids. Small batches are appended without rewriting bucket
    or daily price partitions.
    """
    daily_state = MergeOnReadState(
        warehouse, DAILY_PRICES_TABLE, "scrape_day", _min_price_per_day
    )
    recent_state = MergeOnReadState(
        warehouse, RECENT_PRICES_TABLE, "bucket", _latest_two_daily_prices
    )

    def process_batch(batch_df: DataFrame) -> None:
        bucket = pmod(F.hash("id"), warehouse.notes.setdefault("buckets", num_buckets))
        staged = stage(_min_price_per_day(batch_df.withColumn("bucket", bucket)))
        spark, incoming_df = warehouse.spark, staged.rows
        day_counts, bucket_counts = run_concurrently(
            spark,
            lambda: daily_state.sizes(incoming_df),
            lambda: recent_state.sizes(incoming_df),
        )
        affected_ids = Lookup.counted(
            incoming_df.groupBy("id").agg(F.min("scrape_day").alias("since")),
            staged.count,
        )
        recent_df = affected_ids.join_even(
            warehouse.read_or_empty(
                RECENT_PRICES_TABLE, incoming_df.schema, bucket_counts
            ),
            ["id"],
        )
        late_ids, *_ = run_concurrently(
            spark,
            lambda: stage(
                recent_df.filter("scrape_day > since").select("id").distinct()
            ),
            lambda: daily_state.add(incoming_df, day_counts),
            lambda: recent_state.add(incoming_df, bucket_counts),
        )
        history_df = incoming_df.unionByName(recent_df.drop("since"))
        if late_ids.count:
            history_df = history_df.unionByName(
                Lookup.staged(late_ids).join_even(
                    warehouse.read(DAILY_PRICES_TABLE), ["id"]
                )
            )

        affected_days = [
            day
            for day in warehouse.days(DAILY_PRICES_TABLE)
            if day >= min(day_counts, default=date.max)
        ]
        is_affected = "scrape_day >= since"
        recomputed_df = (
            affected_ids.join_even(
                _detect_price_changes(_min_price_per_day(history_df)), ["id"]
            )
            .filter(is_affected)
            .drop("since")
        )
        existing_df = warehouse.read_or_empty(
            PRICE_CHANGES_TABLE, recomputed_df.schema, affected_days
        )
        unaffected_df = (
            affected_ids.join_even(existing_df, ["id"], "left")
            .filter(f"({is_affected}) IS NOT TRUE")
            .drop("since")
        )
        warehouse.replace_partitions(
            PRICE_CHANGES_TABLE, recomputed_df.unionByName(unaffected_df), affected_days
        )

    return start_transactional_stream(
        stream.select("id", "scrape_day", parse_raw_price().or_null.alias("price")),
        warehouse,
        process_batch,
        trigger_interval,
    )


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale feed and return every asking price change with the day of the previous price."""
    warehouse = Warehouse.temporary(spark)
    track_price_changes(stream_table(spark, data_dir, SALE.table), warehouse)
    return warehouse.read(PRICE_CHANGES_TABLE)
