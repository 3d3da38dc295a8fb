"""Parsers that convert the sale feed's free-text fields to typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    col,
    format_string,
    lit,
    replace,
    substring,
    substring_index,
    timestamp_add,
    try_add,
    when,
)

from hearthgrid.functions.logic import is_true
from hearthgrid.functions.text import (
    INTEGER,
    NUMBER_PATTERN,
    ParseResult,
    is_full_match,
    parse_number,
)

SQ_FEET_PER_M2 = 10.7639
TICKS_PER_MICROSECOND = 10
MAX_TICKS = 3_155_378_975_999_999_999
AM_PM_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]"


def parse_raw_price() -> ParseResult:
    """Parse the asking price of a raw record."""
    return parse_number(col("property.priceunformattedvalue"))


def parse_raw_coordinate(name: str) -> ParseResult:
    """Parse the 'longitude' or 'latitude' field of a raw record."""
    return parse_number(col(f"property.address.{name}"))


def bedrooms(text: Column) -> tuple[ParseResult, ParseResult, ParseResult]:
    """Parse above-grade, below-grade and total bedrooms. '3 + 1' is above + below, '2' is all above, 'Studio' is 0."""
    is_split = text.contains(" + ")
    is_bad = is_true(is_split & ~is_full_match(text, f"{INTEGER} [+] {INTEGER}"))
    above = (
        when(is_split, substring_index(text, " + ", 1).try_cast("int"))
        .when(is_full_match(text, INTEGER), text.try_cast("int"))
        .when(text.isNotNull(), 0)
    )
    below = when(is_split, substring_index(text, " + ", -1).try_cast("int")).when(
        text.isNotNull(), 0
    )
    return (
        ParseResult(above, is_bad),
        ParseResult(below, is_bad),
        ParseResult(try_add(above, below), is_bad),
    )


def parse_floor_area(text: Column) -> ParseResult:
    """Parse a floor area such as '1200 sqft' or '98.5 m2' into square feet."""
    is_present = text != ""
    is_metric = text.contains("m2")
    amount = replace(text, when(is_metric, " m2").otherwise(" sqft"))
    sq_feet = amount.try_cast("double") * when(is_metric, SQ_FEET_PER_M2).otherwise(1.0)
    return ParseResult(
        when(is_present, sq_feet),
        is_bad=is_true(is_present & ~is_full_match(amount, NUMBER_PATTERN)),
    )


def parse_am_pm_timestamp(text: Column, honour_marker: bool = False) -> ParseResult:
    """Parse a timestamp such as '2024-02-17 03:04:05 PM'.

    The feed also appends AM/PM to 24-hour times, so the marker is ignored unless `honour_marker` is set.
    """
    timestamp = substring(text, 1, 19).try_cast("timestamp_ntz")
    is_bad = text.isNotNull() & (
        ~is_full_match(text, AM_PM_TIMESTAMP_PATTERN) | timestamp.isNull()
    )
    if honour_marker:
        is_pm = text.rlike("(?i)pm$")
        hour = F.hour(timestamp)
        hour_offset = (
            when(is_pm & (hour < 12), 12).when(~is_pm & (hour == 12), -12).otherwise(0)
        )
        timestamp = timestamp_add("HOUR", hour_offset, timestamp)
    return ParseResult(timestamp, is_bad)


def parse_tick_timestamp(text: Column) -> ParseResult:
    """Parse a timestamp given as 100 ns ticks since 0001-01-01."""
    ticks = text.try_cast("bigint")
    in_range = ticks.between(0, MAX_TICKS)
    microseconds = when(
        in_range, call_function("div", ticks, lit(TICKS_PER_MICROSECOND))
    )
    return ParseResult(
        timestamp_add(
            "MICROSECOND", microseconds, lit("0001-01-01").cast("timestamp_ntz")
        ),
        is_bad=text.isNotNull() & ~is_true(is_full_match(text, "[0-9]+") & in_range),
    )


def format_page_price(price: Column) -> Column:
    """Format a page's maximum price for file names: rounded to an integer and zero-padded to at least eight digits."""
    return when(price.isNotNull(), format_string("%08d", bround(price).cast("bigint")))


def next_page_min_price(price: Column) -> Column:
    """Return the next page's minimum price, just below this page's maximum so that pages overlap."""
    return bround(price).cast("bigint") - 1
