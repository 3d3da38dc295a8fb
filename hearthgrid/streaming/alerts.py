"""Streaming alerts, raised as soon as any record of a listing matches a household's search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, struct
from pyspark.sql.streaming import StreamingQuery

from hearthgrid.city import RENTAL_SEARCH, WIDE_ROUTES
from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.cleaning import clean
from hearthgrid.operators.enrichment import GROCERY_COLUMNS, Enricher
from hearthgrid.operators.ranking import first_rows
from hearthgrid.operators.runs import list_load_days
from hearthgrid.operators.search import Search, combine_predicates
from hearthgrid.plans.surroundings.inputs import read_surroundings
from hearthgrid.scratch import materialize
from hearthgrid.sources.tables import stream_table
from hearthgrid.sources.warehouse import Warehouse
from hearthgrid.streaming.runner import start_transactional_stream

ALERTS_TABLE = "alerts"

# Sort order used to deduplicate a listing's matching records into a single alert.
_EARLIEST_MATCH_ORDER = ["alerted_at", "scrape_day", "price", *POINT_COLUMNS]


def _upsert_alerts(warehouse: Warehouse, key: str, candidates_df: DataFrame) -> None:
    """Upsert candidates that are new or precede the listing's existing alert, rewriting only affected partitions."""
    sort_key = struct(*_EARLIEST_MATCH_ORDER)
    existing_sort_key = col("raised")
    existing_df = warehouse.read_or_empty(ALERTS_TABLE, candidates_df.schema).select(
        key, sort_key.alias("raised")
    )
    updates_df = materialize(
        candidates_df.join(existing_df, key, "left").filter(
            existing_sort_key.isNull() | (sort_key < existing_sort_key)
        )
    )

    days = list_load_days(
        updates_df.select(
            explode(array("scrape_day", "raised.scrape_day")).alias("scrape_day")
        )
    )
    unchanged_df = warehouse.read_or_empty(
        ALERTS_TABLE, candidates_df.schema, days
    ).join(updates_df, key, "left_anti")
    warehouse.replace_partitions(
        ALERTS_TABLE, unchanged_df.unionByName(updates_df.drop("raised")), days
    )


def start_alert_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    search: Search,
    enricher: Enricher,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains one alert per listing that ever matched, based on its earliest matching record.

    Each record is evaluated independently. An out-of-order match with an earlier `landed_at` replaces the alert.
    Duplicates and relistings do not create new alerts.
    """
    feed = search.feed
    dedup_keys = [search.feed.key, *POINT_COLUMNS]
    records_df = (
        clean(feed, stream_df, "landed_at")
        .withColumns(feed.served())
        .withColumnRenamed("landed_at", "alerted_at")
    )
    filtered_df = records_df.filter(combine_predicates(search.home_tests)).select(
        feed.key, *_EARLIEST_MATCH_ORDER
    )

    def process_batch(batch_df: DataFrame) -> None:
        enriched_df = enricher.enrich(
            materialize(first_rows(batch_df, dedup_keys, _EARLIEST_MATCH_ORDER))
        )
        matches_df = first_rows(
            enriched_df.filter(combine_predicates(search.place_tests)),
            [feed.key],
            _EARLIEST_MATCH_ORDER,
        )
        _upsert_alerts(
            warehouse,
            feed.key,
            matches_df.select(
                feed.key, *_EARLIEST_MATCH_ORDER, "flood_risk", *GROCERY_COLUMNS
            ),
        )

    return start_transactional_stream(
        filtered_df, warehouse, process_batch, trigger_interval
    )


def stream_search_alerts(
    spark: SparkSession, data_dir: str, search: Search = RENTAL_SEARCH
) -> DataFrame:
    """Stream the search's feed and return one alert per matching listing, with its flood risk and nearest store."""
    warehouse = Warehouse.temporary(spark)
    enricher = Enricher(
        read_surroundings(spark, data_dir),
        search.routes_tested(WIDE_ROUTES[search.feed.name]),
    )
    start_alert_stream(
        stream_table(spark, data_dir, search.feed.table), warehouse, search, enricher
    )
    return warehouse.read(ALERTS_TABLE).drop(*POINT_COLUMNS)
