"""Publish two HTML reports per search: one with all matches and one with only the newest."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc_nulls_first,
    explode,
    expr,
    format_string,
    lit,
    map_from_arrays,
    regexp_extract,
    substring_index,
    when,
)

from hearthgrid.city import SEARCHES
from hearthgrid.feeds import RENTAL, SALE, Feed
from hearthgrid.operators.search import Search, combine_predicates, with_is_new
from hearthgrid.plans.serving.wide import WIDE_TABLE, build_serving_warehouses
from hearthgrid.scratch import new_scratch_path, run_concurrently
from hearthgrid.sources.html_reports import (
    read_html_tables,
    render_table_cells,
    write_html_tables,
)

REPORT_TYPES = ("full", "new")


def _report_columns(searches: Sequence[Search]) -> dict[str, Sequence[str]]:
    return {
        f"{search.name}/{report}.html": search.result_columns
        for search in searches
        for report in REPORT_TYPES
    }


def _render_matches(
    wide: DataFrame, feed: Feed, searches: Sequence[Search]
) -> DataFrame:
    """Return each search's matches with their recency and rendered table cells, in a single scan of the wide table."""
    cells = [
        when(
            expr(combine_predicates(search.tests)),
            render_table_cells(search.result_columns),
        )
        for search in searches
    ]
    cells_by_search = map_from_arrays(
        lit([search.name for search in searches]), array(*cells)
    )
    rendered = wide.select(
        feed.key, expr(feed.recency).alias("recency"), explode(cells_by_search)
    )
    return rendered.withColumnsRenamed({"key": "search_name", "value": "cells"}).dropna(
        subset="cells"
    )


def publish_reports(
    wide: DataFrame, feed: Feed, searches: Sequence[Search], root: str
) -> None:
    """Write `<search>/full.html` and `<search>/new.html` for each search, overwriting existing files."""
    matches = with_is_new(_render_matches(wide, feed, searches), "search_name")
    entries = (
        matches.withColumn("report", explode(lit(list(REPORT_TYPES))))
        .filter(col("is_new") | (col("report") == "full"))
        .withColumn("file_path", format_string("%s/%s.html", "search_name", "report"))
        .withColumn("listing_id", col(feed.key).cast("string"))
    )
    write_html_tables(
        entries,
        root,
        _report_columns(searches),
        [desc_nulls_first("recency"), asc(feed.key)],
    )


def read_reports(
    spark: SparkSession,
    searches: Sequence[Search],
    root: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Read the published reports, returning search_name, report, position, listing_id and the HTML of `columns`."""
    return read_html_tables(
        spark, root, list(_report_columns(searches)), columns
    ).select(
        substring_index("file_path", "/", 1).alias("search_name"),
        regexp_extract("file_path", "/(.*)[.]html", 1).alias("report"),
        "position",
        "listing_id",
        *columns,
    )


def candidate_html_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four searches as HTML, and return each row's link and description as read back from the files.

    Every search gets a `full` and a `new` report, even without matches. All text is escaped and never truncated.
    """
    root = new_scratch_path(spark, "reports")
    warehouses = build_serving_warehouses(spark, data_dir, SALE, RENTAL)

    def publish_feed(feed: Feed) -> None:
        publish_reports(
            warehouses[feed].read(WIDE_TABLE), feed, SEARCHES[feed.name], root
        )

    run_concurrently(spark, *[partial(publish_feed, feed) for feed in warehouses])
    html_aliases = {"link": "link_html", "listing_description": "description_html"}
    searches = [search for feed in warehouses for search in SEARCHES[feed.name]]
    return read_reports(spark, searches, root, list(html_aliases)).withColumnsRenamed(
        html_aliases
    )
