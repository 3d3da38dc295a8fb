"""Date expressions. None depends on the system clock or the session time zone.

`load_dates` lists a feed's crawl dates in order. Loads count as consecutive even if days without a crawl separate them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    date_add,
    get,
    lit,
    next_day,
    weekday,
    when,
)


def to_midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def is_late_arriving() -> Column:
    """Return whether a row's arrival date is later than its crawl date."""
    return col("landed_at").cast("date") > col("scrape_day")


def to_date_array(days: Sequence[date]) -> Column:
    return lit(list(map(str, days))).cast("array<date>")


def scrape_day_filter(days: Sequence[date]) -> Column:
    """Return a scrape_day predicate that can be pushed down to the scan."""
    return col("scrape_day").isin(list(days))


def load_number(load_dates: Sequence[date]) -> Column:
    """Return the 1-based index of a row's scrape_day in `load_dates`."""
    return array_position(to_date_array(load_dates), col("scrape_day")).cast("int")


def next_load_date(load_dates: Sequence[date]) -> Column:
    """Return the load date following a row's scrape_day, or null for the latest load."""
    return get(to_date_array(load_dates), load_number(load_dates))


def service_date(as_of: Column, is_weekday_trip: Column) -> Column:
    """Return the routing request date: a week after `as_of`, rolled forward to a weekday or weekend as required."""
    target_date = date_add(as_of, 7)
    return (
        when(is_weekday_trip == (weekday(target_date) < 5), target_date)
        .when(is_weekday_trip, next_day(target_date, "Monday"))
        .when(~is_weekday_trip, next_day(target_date, "Saturday"))
    )
