"""Track listings across loads. A listing has at most one row per load, so window partitions stay small."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    least,
    lit,
    stack,
    struct,
    when,
)

from hearthgrid.functions.dates import load_number, to_midnight, next_load_date


def list_load_days(df: DataFrame, column: str = "scrape_day") -> list[date]:
    """Return the sorted, distinct load days. Collecting is safe because there is only one result row per day."""
    return sorted(day for (day,) in df.select(column).distinct().collect() if day)


def with_runs(df: DataFrame, key: str, load_days: Sequence[date]) -> DataFrame:
    """Add run_no, run_first_day and loads_in_run for each listing's runs of consecutive loads (gaps and islands)."""
    window = Window.partitionBy(key).orderBy("scrape_day")
    load_no = col("_load")
    is_run_start = col("_starts")
    flagged = df.withColumn("_load", load_number(load_days))
    flagged = flagged.withColumn(
        "_starts", ~load_no.eqNullSafe(lag(load_no).over(window) + 1)
    )
    run_columns = {
        "run_no": count_if(is_run_start).over(window).cast("int"),
        "run_first_day": F.max(when(is_run_start, col("scrape_day"))).over(window),
        "loads_in_run": load_no - F.max(when(is_run_start, load_no)).over(window) + 1,
    }
    return flagged.withColumns(run_columns).drop("_load", "_starts")


def with_first_seen(
    df: DataFrame,
    key: str,
    load_days: Sequence[date],
    previous: DataFrame | None = None,
) -> DataFrame:
    """Add first_seen_dt to a batch of consecutive loads, with the same result as loading them incrementally.

    `previous` holds the key and first_seen_dt of the preceding load. Runs that continue from it keep its dates.
    """
    runs = with_runs(df, key, load_days)
    first_seen = to_midnight(col("run_first_day"))
    if previous is not None:
        runs = runs.join(
            previous.select(key, col("first_seen_dt").alias("_carried")), key, "left"
        )
        first_seen = least(
            first_seen, when(col("run_first_day") == load_days[0], col("_carried"))
        )
    return runs.select(*df.columns, first_seen.alias("first_seen_dt"))


def pair_with_previous_load(
    df: DataFrame, key: str, load_days: Sequence[date]
) -> DataFrame:
    """Pair each load with the previous one, returning key, scrape_day, and `old` and `new` structs (null if absent)."""
    window = Window.partitionBy(key).orderBy("scrape_day")
    day = col("scrape_day")
    next_day = col("next_day")
    state = col("state")
    fields = [name for name in df.columns if name not in (key, "scrape_day")]
    paired = df.select(
        key,
        day,
        struct(*fields).alias("state"),
        next_load_date(load_days).alias("next_day"),
    ).withColumns(
        {
            "old": when(lag(next_day).over(window) == day, lag(state).over(window)),
            "gone_on": when(~next_day.eqNullSafe(lead(day).over(window)), next_day),
        }
    )
    transitions = stack(lit(2), day, "old", state, "gone_on", state, lit(None)).alias(
        "scrape_day", "old", "new"
    )
    return paired.select(key, transitions).dropna(subset="scrape_day")
