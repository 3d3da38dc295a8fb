"""Generate candidate PII spans and the features used to score them.

Four strict generators produce the base spans: a match that passes validation is PII regardless of the model's score.
The other generators favour recall and may overlap, so they also match order numbers, times and checksums.

The patterns use possessive quantifiers and only match from the start of a run of their leading characters. This does
not change the matches, but keeps run time linear and stack depth bounded on inputs such as a million consecutive
letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    flatten,
    forall,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from hearthgrid.llm.arrays import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "account", "secret")
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12

# Context keywords suggesting that the following span is or is not PII, and unit suffixes that indicate a quantity.
PERSONAL_CUES = (
    "account|address|call|card|cell|contact|fax|host|iban|ip|mail|mobile|phone|reach|ssn|social|tel|text|visa|whatsapp"
    "|write|correo|tarjeta|teléfono|carte|courriel|téléphone|handy|karte|konto|telefon"
)
PASSWORD_CUES = "passwd|password|pwd|contraseña|passe|passwort"
SECRET_CUES = f"auth|bearer|credential|key|secret|token|{PASSWORD_CUES}"
IMPERSONAL_CUES = (
    "build|checksum|commit|digest|hash|invoice|isbn|item|md5|order|part|price|ref|serial|sha1|sha256|sku|ticket"
    "|timestamp|total|tracking|version"
)
UNITS = "%|bytes|dollars|eur|kg|km|miles|ms|people|rows|seconds|units|usd|views"
# Access key prefixes of widely used services.
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|sk_live_|sk-|xox[abp]-"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum used by payment cards."""
    digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    weighted_digits = transform(
        digits,
        lambda digit, i: when(i % 2 == 0, digit).otherwise(
            translate(digit, "123456789", "246813579")
        ),
    )
    return (
        aggregate(
            weighted_digits, lit(0), lambda acc, digit: (acc + digit.cast("int")) % 10
        )
        == 0
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of `pattern` in texts that match `trigger`.

    A generator with a `check` produces base spans and drops matches that fail the check.
    """

    kind: str
    pattern: str
    trigger: str = "[0-9]"
    check: Callable[[Column], Column] | None = None


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        check=lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check=lambda value: forall(
            split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        check=lambda value: F.length(_extract_digits(value)).between(14, 19)
        & passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    # Obfuscated email addresses (spelled-out "at" and "dot"), and IPv6 addresses.
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at | @ )"
        r"[a-z0-9-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z0-9-]++)++",
        trigger=r"[\[(@]| (?:dot|DOT) ",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?!\w)"
    ),
    # Card numbers next to other digits or separated by dots, and phone numbers in common formats.
    CandidateGenerator(
        "card",
        r"(?<!\w)[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w.+-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})"
        r"[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![.-]?\w)",
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?!-?\w)"
    ),
    CandidateGenerator(
        "account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    # Long tokens with a digit or many uppercase letters, and the values of key-value assignments.
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=[\w-]{16})(?=[A-Za-z_-]*+[0-9]|[A-Z]{16})[\w-]++",
        trigger="[0-9]|[A-Z]{16}",
    ),
    CandidateGenerator(
        "secret", r"""(?<=[=:] ?["']?)[^\s"'=:/][^\s"',;&]{5,}+""", trigger="[=:]"
    ),
)


def _matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's matches as spans, with offsets from the cumulative lengths of matches and gaps."""

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                lit(generator.kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                lit(generator.check is not None).alias("is_base"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_BEFORE)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_AFTER)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        spans = transform(
            prefix_scan(segment_lengths, lambda acc, length: acc + length), build_span
        )
        return (
            F.filter(spans, lambda span: generator.check(span["value"]))
            if generator.check
            else spans
        )

    def locate_matches(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, generator.pattern), lambda gaps: build_spans(values, gaps)),
        )

    return let(regexp_extract_all(text, lit(generator.pattern), 0), locate_matches)


def candidate_spans(text: Column) -> Column:
    """Return candidates from all generators: kind, start, end, is_base, value, and the context before and after."""

    def concat_non_null(arrays: list[Column]) -> Column:
        return flatten(array_compact(array(*arrays)))

    def match_if_triggered(trigger: str) -> Column:
        matches = [
            _matches(text, generator)
            for generator in CANDIDATE_GENERATORS
            if generator.trigger == trigger
        ]
        return when(text.rlike(trigger), concat_non_null(matches))

    return concat_non_null(
        [
            match_if_triggered(trigger)
            for trigger in dict.fromkeys(
                generator.trigger for generator in CANDIDATE_GENERATORS
            )
        ]
    )


def span_features(span: Column) -> Column:
    """Build a numeric feature array describing a candidate's format and context."""
    value = span["value"]
    left_context = span["before"]
    count_patterns = (
        "[0-9]",
        "[a-z]",
        "[A-Z]",
        "[g-zG-Z]",
        " ",
        r"\.",
        "-",
        ":",
        "_",
        r"[^\w .:-]",
        "[a-z]{3,}",
    )
    format_patterns = (
        r"^\+",
        r"^\(",
        "^0",
        "^[3-6]",
        "::",
        f"^({KEY_PREFIXES})",
        r"(?i)\bdot\b|[\[(]at",
        r"\b(com|net|org)$",
    )
    cues = (PERSONAL_CUES, PASSWORD_CUES, SECRET_CUES, IMPERSONAL_CUES)
    features = (
        *(span["kind"] == kind for kind in PII_KINDS),
        F.length(value),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        *(value.rlike(pattern) for pattern in format_patterns),
        (span["kind"] == "card") & passes_luhn(value),
        *(
            left_context.rlike(rf"(?iu)(?<!\p{{L}})({words})(?!\p{{L}})")
            for words in cues
        ),
        left_context.rlike("[=:] ?[\"']?$"),
        span["after"].rlike(rf"(?i)^ ?(?:{UNITS})(?!\w)"),
    )
    return array(*(feature.cast("double") for feature in features))
