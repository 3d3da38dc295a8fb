"""Build the wide table: current listings enriched with commute flags and bands, nearest store and flood risk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from hearthgrid.city import WIDE_ROUTES
from hearthgrid.feeds import RENTAL, SALE, Feed
from hearthgrid.functions.dates import scrape_day_filter
from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.constraints import to_serving_schema
from hearthgrid.operators.enrichment import GROCERY_COLUMNS, Enricher
from hearthgrid.operators.joins import Lookup
from hearthgrid.plans.feeds.current import CURRENT
from hearthgrid.plans.feeds.listings import Listings
from hearthgrid.plans.surroundings.inputs import read_surroundings
from hearthgrid.scratch import materialize, run_concurrently
from hearthgrid.sources.warehouse import Warehouse

WIDE_TABLE = "wide"
FINDINGS_TABLE = "findings"


def refresh_wide(warehouse: Warehouse, enricher: Enricher) -> DataFrame:
    """Atomically refresh the wide table from the current table and return it.

    Enrichment depends only on coordinates, so results are cached per point in a narrow table and only new points are
    enriched. The previous wide table is never read, and the wide columns are added after the last shuffle. The cache
    is invalidated if the bands, stores, flood map or routes have changed since the last refresh.
    """
    current = warehouse.read(CURRENT)
    points = current.select(*POINT_COLUMNS).dropna().distinct()
    if (
        FINDINGS_TABLE in warehouse
        and warehouse.notes.get("surroundings") == enricher.fingerprint
    ):
        cached = warehouse.read(FINDINGS_TABLE)
        uncached = Lookup.of(points.join(cached, POINT_COLUMNS, "left_anti"))
        enrichment = cached.join(points, POINT_COLUMNS, "left_semi").unionByName(
            enricher.findings(uncached.rows, uncached.is_small)
        )
    else:
        enrichment = enricher.findings(points)
    with warehouse.transaction():
        warehouse.notes["surroundings"] = enricher.fingerprint
        lookup = Lookup.stored(warehouse.replace(FINDINGS_TABLE, enrichment))
        return warehouse.replace(
            WIDE_TABLE,
            enricher.widened(
                lookup.join_stored(current, POINT_COLUMNS, "left"), current.columns
            ),
        )


def build_serving_warehouses(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> dict[Feed, Warehouse]:
    """Build a temporary warehouse per feed with its current and wide tables, indexing enrichment sources only once."""
    warehouses = {feed: Warehouse.temporary(spark) for feed in feeds}
    routes = [route for feed in feeds for route in WIDE_ROUTES[feed.name]]

    def load_current(feed: Feed) -> None:
        warehouses[feed].replace(CURRENT, Listings(spark, data_dir, feed).current())

    enricher, *_ = run_concurrently(
        spark,
        lambda: Enricher(read_surroundings(spark, data_dir), routes),
        *[partial(load_current, feed) for feed in feeds]
    )

    def refresh(feed: Feed) -> None:
        refresh_wide(warehouses[feed], enricher.limited_to(WIDE_ROUTES[feed.name]))

    run_concurrently(spark, *[partial(refresh, feed) for feed in feeds])
    return warehouses


def classify_refresh_actions(
    previous: DataFrame, updated: DataFrame, key: str
) -> DataFrame:
    """Return each listing in either table with its updated columns and an `action`: insert, delete, move or reuse."""
    old = col("_old_point")
    new = col("_new_point")
    before = previous.select(key, struct(*POINT_COLUMNS).alias("_old_point"))
    after = updated.withColumn("_new_point", struct(*POINT_COLUMNS))
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old == new, "reuse")
        .otherwise("move")
    )
    return before.join(after, key, "full").select(
        *updated.columns, action.alias("action")
    )


def sale_wide_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich current sale listings with commutes for five places and three modes, nearest store and flood risk.

    The sale searches query this table. Each route has a flag per cutoff, such as work_car_30, and the label of the
    smallest band containing the listing, such as work_car_time.
    """
    return build_serving_warehouses(spark, data_dir, SALE)[SALE].read(WIDE_TABLE)


def rental_wide_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich current rental listings with commutes for four places and three modes, nearest store and flood risk."""
    return build_serving_warehouses(spark, data_dir, RENTAL)[RENTAL].read(WIDE_TABLE)


def wide_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the wide sale table from the previous load to the latest, and report each listing's action.

    Only new listings and those with changed coordinates are enriched, which is usually a small fraction of the total.
    """
    sales = Listings(spark, data_dir, SALE)
    warehouse = Warehouse.temporary(spark)
    previous_load = to_serving_schema(
        SALE, sales.accepted().filter(scrape_day_filter(sales.loads[-2:-1]))
    )
    enricher, previous, latest = run_concurrently(
        spark,
        lambda: Enricher(read_surroundings(spark, data_dir), WIDE_ROUTES[SALE.name]),
        lambda: warehouse.replace(CURRENT, previous_load),
        lambda: materialize(sales.current()),
    )
    refresh_wide(warehouse, enricher)
    with warehouse.transaction():
        warehouse.replace(CURRENT, latest)
        updated = refresh_wide(warehouse, enricher)
    output_columns = [
        "price",
        "work_car_time",
        "downtown_walk_transit_time",
        *GROCERY_COLUMNS,
        "flood_risk",
    ]
    return classify_refresh_actions(previous, updated, SALE.key).select(
        SALE.key, "action", *output_columns
    )
