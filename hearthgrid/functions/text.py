"""Helpers for parsing numbers, codes and JSON from feed text."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

from hearthgrid.functions.logic import is_true

# Accepted numeric formats: no thousands separators, exponents or NaN.
INTEGER = " *[+-]?[0-9]{1,9} *"
NUMBER_PATTERN = " *[+-]?[0-9]{1,9}(?:[.][0-9]+)? *"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
HTML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\r": " ",
    "\n": " ",
}


@dataclass(frozen=True, eq=False)
class ParseResult:
    """A parsed value and its non-null error flag. `value` is only valid where `is_bad` is false.

    Keeping them separate lets a job filter on `is_bad` and then cast without repeating the regex match. Spark may
    still evaluate `value` on malformed text when it reorders filters, so it must never raise.
    """

    value: Column
    is_bad: Column

    @property
    def or_null(self) -> Column:
        return when(~self.is_bad, self.value)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"^(?:{pattern})\z")


def parse_number(text: Column) -> ParseResult:
    """Parse a decimal number. Null and empty strings yield null; other unparseable text sets `is_bad`."""
    return _parse_numeric(text, NUMBER_PATTERN, "double")


def parse_integer(text: Column) -> ParseResult:
    """Parse an integer. Null and empty strings yield null; other unparseable text sets `is_bad`."""
    return _parse_numeric(text, INTEGER, "int")


def _parse_numeric(text: Column, pattern: str, data_type: str) -> ParseResult:
    return ParseResult(
        when(text != "", text.try_cast(data_type)),
        is_bad=is_true(~is_full_match(text, f"|{pattern}")),
    )


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, so that a code's length never changes."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def district(postal_code: Column | str) -> Column:
    """Extract the district from the first three characters of a postal code."""
    return coalesce(ascii_upper(substring(postal_code, 1, 3)), lit("unknown"))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def normalize_name(text: Column | str, blanks: str = " ") -> Column:
    """Collapse each run of `blanks` to one space, then trim and uppercase. Return null if the result is empty."""
    return null_if_empty(upper(trim(regexp_replace(text, f"[{blanks}]+", " "))))


def html_escaped(text: Column) -> Column:
    """Escape text for use in a single line of HTML. Null becomes an empty string."""
    for character, replacement in HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(replacement))
    return coalesce(text, lit(""))


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse JSON as `data_type`, returning null unless the entire string is a single valid value.

    from_json ignores trailing content, so the text is wrapped in a two-element array to force a full parse.
    """
    parsed = from_json(
        concat(lit("["), text, lit(",null]")),
        f"array<{data_type}>",
        STRICT_JSON_OPTIONS,
    )
    # Bind the result to a lambda variable via a one-element array so that the text is parsed only once.
    return transform(
        array(parsed), lambda elements: when(size(elements) == 2, elements[0])
    )[0]


def normalize_json_object(text: Column) -> Column:
    """Normalize a JSON object to a single line. Return null for any other input."""
    return when(text.rlike(r"^\s*[{]"), parse_strict_json(text, "string"))
