"""Judging captured URLs by block and allow lists as they stood when each was fetched, with built-in functions only.

An entry is a host, which covers its subdomains, optionally with a path, which covers what lies below it. A capture
looks up each host and path that could cover it, so matching is an equi-join however long the lists are.

Lists that are measured to be small are broadcast, and the captures are then judged in one scan without a shuffle.
Larger lists meet the captures in salted joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_min,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    date_from_unix_date,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
    unix_seconds,
    url_decode,
    when,
)

from hearthgrid.llm.arrays import let, index_range
from hearthgrid.operators.joins import Lookup
from hearthgrid.scratch import StagedResult, stage

# Any scheme and user, then the host, any port, and the path up to a query or fragment.
URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)"
LIST_KEY_COLUMNS = ["list_name", "verdict", "entry"]
ADDED_COLUMNS = ("blocked", "list_name", "entry", "valid_from", "valid_to")
# An entry's depth is its number of labels and of segments. One scan takes a join for each, up to so many.
MAX_DEPTHS = 32


def _host_labels(url: Column) -> Column:
    """The labels of a URL's host in lower case, without empty ones and wildcards."""
    return F.filter(
        split(lower(regexp_extract(url, URL_PATTERN, 1)), r"\."),
        lambda label: ~label.isin("", "*"),
    )


def _path_segments(url: Column) -> Column:
    """The segments of a URL's path, with escapes and dot segments undone so that they cannot hide a listed path."""

    def follow(so_far: Column, segment: Column) -> Column:
        parent = F.slice(so_far, 1, greatest(size(so_far) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(so_far, segment))

    def resolved(segments: Column) -> Column:
        followed = aggregate(segments, array().cast("array<string>"), follow)
        return when(array_contains(segments, ".."), followed).otherwise(segments)

    path = regexp_replace(
        trim(regexp_extract(url, URL_PATTERN, 2)), r"%(?!\p{XDigit}{2})", "%25"
    )
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return let(
        F.filter(split(decoded, "/"), lambda segment: ~segment.isin("", ".")), resolved
    )


def _format_entry(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Each `list_name`, `verdict` and normalised `entry` with the days from `valid_from` until before `valid_to`.

    A change has those three, an `action` of add or remove, the day it is `dated`, and optionally the day on which
    an added entry `expires`. An addition holds until it expires or the entry's next change; periods that touch are
    merged, and one that has not ended has a null `valid_to`. On one day, a removal beats an addition, and the latest
    expiry counts. Changes without a host or day, or with an unknown action or a verdict other than block or allow,
    are ignored.
    """
    entry = col("entry")
    day = col("dated")
    never = lit("9999-12-31").cast("date")
    known = changes.filter(
        col("action").isin("add", "remove") & col("verdict").isin("block", "allow")
    )
    normal = known.filter(size(_host_labels(entry)) > 0).withColumns(
        {
            "entry": _format_entry(_host_labels(entry), _path_segments(entry)),
            "dated": day.cast("date"),
        }
    )
    # From here on an entry has at most one row a day, however often the lists repeat it.
    daily = (
        normal.filter(day.isNotNull())
        .groupBy(*LIST_KEY_COLUMNS, "dated")
        .agg(
            bool_and(col("action") == "add").alias("is_added"),
            F.max(coalesce(col("expires").cast("date"), never)).alias("expires"),
        )
    )
    history = Window.partitionBy(*LIST_KEY_COLUMNS).orderBy("dated")
    periods = daily.withColumn("until", least("expires", lead(day).over(history)))
    held = periods.filter(col("is_added") & (day < col("until")))
    after_gap = when(~lag("until").over(history).eqNullSafe(day), day)
    merged = held.withColumn("valid_from", F.max(after_gap).over(history)).groupBy(
        *LIST_KEY_COLUMNS, "valid_from"
    )
    return merged.agg(nullif(F.max("until"), never).alias("valid_to"))


def _candidate_entries(url: Column, most_labels: int, most_segments: int) -> Column:
    """All entries that would cover a URL. Those deeper than any on the lists cannot match, and are not made."""

    def entries(parts: Column) -> Column:
        labels = parts["labels"]
        segments = parts["segments"]

        def below(extra_labels: Column) -> Column:
            host = F.slice(labels, -1 - extra_labels, 1 + extra_labels)
            depths = index_range(least(size(segments), lit(most_segments)))
            return transform(
                depths, lambda depth: _format_entry(host, F.slice(segments, 1, depth))
            )

        return flatten(
            transform(index_range(least(size(labels), lit(most_labels)) - 1), below)
        )

    return let(
        struct(
            _host_labels(url).alias("labels"), _path_segments(url).alias("segments")
        ),
        entries,
    )


def _list_verdict(listing: Column) -> Column:
    """What one list says about an entry on a capture's `day`, or null. Of several rulings, the least prevails."""

    def if_valid(period: Column) -> Column:
        ruling = struct(
            (-listing["labels"]).alias("host_rank"),
            (-listing["segments"]).alias("path_rank"),
            (listing["verdict"] != "block").alias("allows"),
            *(listing[name].alias(name) for name in ("list_name", "entry")),
            *(period[name].alias(name) for name in ("valid_from", "valid_to")),
        )
        return when(
            period.isNotNull() & coalesce(col("day") < period["valid_to"], lit(True)),
            ruling,
        )

    # The as-of step: of an entry's periods, only the last that began by the day of the fetch can hold it.
    begun = F.filter(
        listing["timeline"], lambda period: period["valid_from"] <= col("day")
    )
    return let(try_element_at(begun, lit(-1)), if_valid)


def _match_by_broadcast_join(
    captures: DataFrame, listings: DataFrame, depths: list[tuple[int, int]]
) -> DataFrame:
    """Add each capture's `ruling` by one broadcast join per depth, so that no capture is repeated or moved."""
    ruled = captures.withColumns(
        {"host": _host_labels(col("url")), "path": _path_segments(col("url"))}
    )
    for number, (labels, segments) in enumerate(depths):
        of_depth = listings.filter(
            (col("labels") == labels) & (col("segments") == segments)
        )
        by_entry = of_depth.groupBy("entry").agg(
            collect_list(struct(*listings.columns)).alias(f"found_{number}")
        )
        covering = _format_entry(
            F.slice("host", -labels, labels), F.slice("path", 1, segments)
        )
        ruled = ruled.withColumn("entry", covering).join(
            broadcast(by_entry), "entry", "left"
        )
    found = flatten(
        array_compact(array(*(f"found_{number}" for number in range(len(depths)))))
    )
    return ruled.withColumn("ruling", array_min(transform(found, _list_verdict)))


def _match_by_url_join(captures: DataFrame, listings: StagedResult) -> DataFrame:
    """Add each capture's `ruling` from lists of any size, by ruling on each URL and day and joining that back."""
    covering = _candidate_entries(
        col("url"), listings.metrics["labels"] or 0, listings.metrics["segments"] or 0
    )
    lookups = (
        captures.select("url", "day").dropna().withColumn("entry", explode(covering))
    )
    matched = Lookup.staged(listings).join(lookups, ["entry"])
    rulings = matched.groupBy("url", "day").agg(
        F.min(_list_verdict(struct(*listings.rows.columns))).alias("ruling")
    )
    return Lookup.of(rulings.filter(isnotnull("ruling"))).join(
        captures, ["url", "day"], "left"
    )


def _with_block_decisions(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    depth = {
        "labels": regexp_count(substring_index("entry", "/", 1), lit(r"\.")) + 1,
        "segments": regexp_count("entry", lit("/")),
    }
    timeline = sort_array(collect_set(struct("valid_from", "valid_to"))).alias(
        "timeline"
    )
    timelines = (
        intervals.dropna(subset="entry")
        .groupBy(*LIST_KEY_COLUMNS)
        .agg(timeline)
        .withColumns(depth)
    )
    listings = stage(timelines, labels=F.max("labels"), segments=F.max("segments"))
    if Lookup.staged(listings).is_small:
        depths = listings.rows.select(*depth).distinct().take(MAX_DEPTHS + 1)
        if 0 < len(depths) <= MAX_DEPTHS:
            return _match_by_broadcast_join(captures, listings.rows, sorted(depths))
    return _match_by_url_join(captures, listings)


def flag_blocked_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """All captures with `blocked`, and the `list_name`, `entry`, `valid_from` and `valid_to` that decided it.

    Of the entries that cover a capture's `url` and were valid on the day of `fetched_at`, that with the longest host
    decides, then that with the longest path; on a tie blocking wins, then the least list name. A capture without
    such an entry, or without a URL or time, is not blocked and has nulls. URLs of any length are taken whole,
    repeated rows stay, and columns with the names above are replaced. A timestamp with a zone counts by its UTC day.
    Empty lists block nothing, and no captures give no rows.
    """
    time = col("fetched_at")
    if dict(captures.select(time).dtypes).popitem()[1] == "timestamp":
        time = date_from_unix_date(floor(unix_seconds(time) / 86_400))
    keyed = captures.select(
        struct("*").alias("row"), "url", time.cast("date").alias("day")
    )

    kept = (
        col("row")[name].alias(name)
        for name in captures.columns
        if name.lower() not in ADDED_COLUMNS
    )
    blocked = coalesce(~col("ruling.allows"), lit(False)).alias("blocked")
    return _with_block_decisions(keyed, intervals).select(
        *kept, blocked, *(f"ruling.{name}" for name in ADDED_COLUMNS[1:])
    )
