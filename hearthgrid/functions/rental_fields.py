"""Parsers that convert the rental feed's free-text fields to typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array_contains,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    try_to_date,
    when,
    year,
)

from hearthgrid.functions.dates import to_midnight
from hearthgrid.functions.logic import is_true
from hearthgrid.functions.text import (
    INTEGER,
    NUMBER_PATTERN,
    ParseResult,
    is_full_match,
    parse_strict_json,
)

# Maps each flag column to the feed's label for that included utility.
UTILITIES = {
    "electricity": "Electricity",
    "water": "Water",
    "heat": "Heat",
    "internet": "Internet",
    "cable": "Cable",
    "util_check_listing": "See Full Description",
}
DEN_SUFFIX = " + Den"
# The feed's dates have no year. They are parsed in a non-leap year, so 'February 29' is always invalid.
NON_LEAP_YEAR = 2001


def parse_unit_id(ad_id: Column, link: Column) -> ParseResult:
    """Parse the unit id. Units in a building share an ad id and are distinguished by the link's '_<n>' suffix."""
    last_segment = substring_index(link, "/", -1)
    is_valid = (
        ad_id.isNotNull()
        & link.contains("/")
        & is_full_match(last_segment, "[0-9]*(?:_[0-9]*)?")
    )
    default_id = concat(ad_id.cast("string"), lit("_0"))
    return ParseResult(
        when(last_segment.contains("_"), last_segment).otherwise(default_id),
        is_bad=~is_true(is_valid),
    )


def parse_available_date(text: Column, as_of: Column) -> Column:
    """Parse the availability date as a midnight timestamp.

    'Immediate' resolves to `as_of`; a date such as 'April 1' resolves to its next occurrence on or after `as_of`.
    """
    parsed_date = try_to_date(
        concat(lit(f"{NON_LEAP_YEAR} "), regexp_replace(text, " +", " ")), "yyyy MMMM d"
    )
    has_passed = add_months(parsed_date, 12 * (year(as_of) - NON_LEAP_YEAR)) < as_of
    next_date = add_months(
        parsed_date, 12 * (year(as_of) - NON_LEAP_YEAR + has_passed.cast("int"))
    )
    return to_midnight(
        when(text == "Immediate", as_of).when(
            is_full_match(text, "[A-Za-z]+ +[0-9]{1,2}"), next_date
        )
    )


def floor_area(text: Column) -> Column:
    """Square feet, from text such as '~1,200 sq. ft.'. Open-ended areas and a bare 0 mean unknown."""
    digits = regexp_replace(text, "[A-Za-z ,.~<>]", "")
    is_known = ~text.rlike("(?i)plus") & is_full_match(digits, rf"(?!0\z){INTEGER}")
    return when(is_known, digits.try_cast("int").cast("double"))


def bedrooms(text: Column) -> ParseResult:
    """Parse the bedroom count, excluding any den. A bachelor suite counts as 0."""
    count_text = replace(text, lit(DEN_SUFFIX))
    return ParseResult(
        when(count_text.isin("bachelor", "none"), 0).when(
            count_text != "", count_text.try_cast("int")
        ),
        is_bad=~is_true(is_full_match(count_text, f"|bachelor|none|{INTEGER}")),
    )


def parse_den(text: Column, bedroom_text: Column) -> ParseResult:
    """Parse the den flag, which landlords enter in either the den field or the bedrooms field."""
    has_den = is_true(bedroom_text.contains(DEN_SUFFIX) | (text == "Yes"))
    return ParseResult(
        when(has_den | text.isNotNull(), has_den),
        is_bad=is_true(~has_den & ~text.isin("No", "")),
    )


def parse_baths(text: Column) -> ParseResult:
    """Parse the bathroom count, including half baths."""
    return ParseResult(
        when(~text.isin("none", ""), text.try_cast("double")),
        is_bad=is_true(~is_full_match(text, f"|none|{NUMBER_PATTERN}")),
    )


def utility_list(text: Column) -> Column:
    """Parse the included utilities into an array, or return null if the text is not a JSON array."""
    # Fast path: nearly every list is a few plain words, and regex extraction is much faster than JSON parser startup.
    item_pattern = '"[A-Za-z ]*"'
    is_simple_list = is_full_match(
        text, rf"\[(?:{item_pattern}(?:, ?{item_pattern}){{0,20}})?\]"
    )
    items = regexp_extract_all(text, lit('"([^"]*)"'))
    return when(is_simple_list, items).when(
        text.rlike(r"^\s*\["), parse_strict_json(text, "array<string>")
    )


def parse_utility_flags(text: Column, parsed_list: Column) -> dict[str, Column]:
    """Return a non-null flag per utility: an exact match in `parsed_list` or, if that is null, a substring match."""
    is_list = parsed_list.isNotNull()
    return {
        flag: is_true(
            when(is_list, array_contains(parsed_list, label)).otherwise(
                text.contains(label)
            )
        )
        for flag, label in UTILITIES.items()
    }
