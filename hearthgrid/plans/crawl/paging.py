"""Price-based pagination of the sale feed: each page starts just below the previous page's maximum price.

The cursor stalls when all listings on a page have the same price, so higher-priced listings are never fetched.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, floor, isnull, when

from hearthgrid.feeds import SALE
from hearthgrid.functions.logic import is_true
from hearthgrid.functions.sale_fields import (
    next_page_min_price,
    format_page_price,
    parse_raw_price,
)
from hearthgrid.operators.partitioning import repartition_by_keys
from hearthgrid.operators.ranking import with_previous
from hearthgrid.scratch import materialize
from hearthgrid.sources.tables import read_table

CRAWL = ["area_id", "scrape_day"]
PAGE = [*CRAWL, "page_no"]


class _CursorStep(NamedTuple):
    """One page of a planned crawl. Its maximum price is that of the entry at `rank_in_bin` in price bin `bin`."""

    step_no: int
    price_floor: int
    entries: int
    bin: int
    rank_in_bin: int
    entries_from_bin_on: int


def page_top_prices(raw: DataFrame) -> DataFrame:
    """Return each page's `records` count and `top_price`, its maximum parseable, non-negative price."""
    max_price = F.max(parse_raw_price().or_null)
    return raw.groupBy(*PAGE).agg(
        count("*").alias("records"), when(max_price >= 0, max_price).alias("top_price")
    )


def page_cursors(raw: DataFrame) -> DataFrame:
    """Return each page with its file tag and its current and next price floors, flagged as stalled if they match."""
    cursor_cols = {
        "file_tag": format_page_price(col("top_price")),
        "price_floor": when(isnull("previous"), 0).otherwise(
            next_page_min_price(col("previous.top_price"))
        ),
        "next_floor": next_page_min_price(col("top_price")),
    }
    pages = with_previous(
        materialize(page_top_prices(raw)), CRAWL, "page_no", "top_price"
    ).withColumns(cursor_cols)
    return pages.withColumn(
        "is_stalled", is_true(col("next_floor") == col("price_floor"))
    ).drop("previous")


def _walk(
    bins: np.ndarray, bin_counts: np.ndarray, page_size: int
) -> Iterator[_CursorStep]:
    """Yield cursor steps over a price histogram until the price floor stops increasing."""
    offsets = np.concatenate([[0], bin_counts.cumsum()])
    total, price_floor = offsets[-1], 0
    for step_no in range(len(bins) + 1):
        start = offsets[bins.searchsorted(2 * price_floor)]
        end = min(start + page_size, total)
        bin_idx = offsets.searchsorted(end) - 1
        yield _CursorStep(
            step_no,
            price_floor,
            end - start,
            bins[bin_idx],
            end - offsets[bin_idx],
            total - offsets[bin_idx],
        )
        next_price_floor = (bins[bin_idx] + 1) // 2 - 1
        if next_price_floor <= price_floor:
            return
        price_floor = next_price_floor


def plan_cursor(entries: DataFrame, page_size: int, price_max: int) -> DataFrame:
    """Compute the price cursor steps for each crawl's entries (area_id, scrape_day, price).

    Each step depends on the previous one, so a crawl must be processed in a single task. The task receives only a
    histogram with half-unit bins, which is enough to determine every price floor. Its input size is therefore bounded
    by `price_max` rather than by the number of listings. The exact maximum prices are joined back afterwards.
    """

    def compute_crawl_steps(crawl_key: tuple, histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("bin")
        steps = np.array(
            list(
                _walk(
                    histogram["bin"].to_numpy(), histogram["size"].to_numpy(), page_size
                )
            )
        )
        key_cols = {
            name: pa.repeat(value, len(steps)) for name, value in zip(CRAWL, crawl_key)
        }
        return pa.table(key_cols | dict(zip(_CursorStep._fields, steps.T)))

    price = col("price")
    running_count = col("reached")
    price_counts = (
        entries.filter(price.between(0, price_max)).groupBy(*CRAWL, price).count()
    )
    binned_prices = materialize(
        price_counts.withColumn("bin", floor(price) + bround(price).cast("bigint"))
    )
    histograms = binned_prices.groupBy(*CRAWL, "bin").agg(F.sum("count").alias("size"))
    schema = ", ".join(
        [
            "area_id bigint",
            "scrape_day date",
            *(f"{name} bigint" for name in _CursorStep._fields),
        ]
    )
    steps = (
        repartition_by_keys(histograms, *CRAWL)
        .groupBy(*CRAWL)
        .applyInArrow(compute_crawl_steps, schema)
    )

    ranked = binned_prices.withColumn(
        "reached", F.sum("count").over(Window.partitionBy(*CRAWL, "bin").orderBy(price))
    )
    contains_rank = col("rank_in_bin").between(
        running_count - col("count") + 1, running_count
    )
    steps_with_prices = steps.join(ranked, [*CRAWL, "bin"]).filter(contains_rank)
    return steps_with_prices.select(
        *CRAWL,
        col("step_no").cast("int"),
        "price_floor",
        col("entries").cast("int"),
        price.alias("top_price"),
        (col("entries_from_bin_on") - running_count).alias("remaining"),
        (next_page_min_price(price) <= col("price_floor")).alias("is_last"),
    )


def page_price_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled sale page with its maximum price, its current and next price floors, and a stall flag.

    The first page of a crawl has a price floor of 0. The next floor is null if a page has no parseable price.
    """
    return page_cursors(read_table(spark, data_dir, SALE.table))


def price_cursor_plan(
    spark: SparkSession,
    data_dir: str,
    page_size: int = 100,
    price_max: int = 10_000_000,
) -> DataFrame:
    """Plan the price floors for paginating each area's sales, and count the listings missed if the cursor stalls.

    The plan depends only on prices, not on the pages that were fetched. In a crawl's last step, `remaining` is the
    number of listings that the cursor never reaches.
    """
    raw = read_table(spark, data_dir, SALE.table).dropna(subset="id")
    return plan_cursor(
        raw.select(*CRAWL, "id", parse_raw_price().or_null.alias("price")).distinct(),
        page_size,
        price_max,
    )
