"""The hosts, blocklists and allowlists in these tests are synthetic."""

import random
from datetime import UTC, date, datetime

from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from hearthgrid.llm.url_filters import (
    MAX_DEPTHS,
    flag_blocked_captures,
    validity_intervals,
)
from tests.llm.corpus import table, with_colliding_columns
from tests.made_up import march

CHANGES_SCHEMA = "list_name string, verdict string, entry string, action string, dated date, expires date"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def make_change(
    entry: str | None,
    action: str,
    day: int | None,
    expires: int | None = None,
    verdict="block",
) -> tuple:
    return (
        f"{verdict} list",
        verdict,
        entry,
        action,
        day and march(day),
        expires and march(expires),
    )


def test_merges_changes_into_validity_intervals(spark):
    changes = [
        *(
            make_change(entry, "add", day)
            for day, entry in enumerate(["A.org", "http://a.org/", "*.a.org."], 1)
        ),
        *(
            make_change("a.org", *event)
            for event in [("remove", 5), ("remove", 6), ("add", 8, 10), ("add", 10, 12)]
        ),
        *(
            make_change("a.org", *event)
            for event in [("add", 14), ("remove", 14), ("add", 20, 21), ("add", 20)]
        ),
        *(make_change("b.org", "add", *days) for days in [(None,), (9, 9)]),
        *(
            make_change(None, "add", 1),
            make_change("/x", "add", 1),
            make_change("c.org", "?", 1),
        ),
        make_change("c.org", "add", 1, verdict=None),
    ]

    intervals = validity_intervals(
        with_colliding_columns(
            table(spark, CHANGES_SCHEMA, changes * 2), "until", "valid_from"
        )
    )

    periods = [(march(1), march(5)), (march(8), march(12)), (march(20), None)]
    assert sorted(intervals.collect()) == [
        ("block list", "block", "a.org", *period) for period in periods
    ]


def test_verdicts_match_changelog_replay(spark, either_join):
    rng = random.Random(1)
    hosts = ("a.org", "x.a.org", "y.x.a.org", "xa.org")
    paths = ("", "/p", "/p/q", "/pq")
    entries = {host + path: (host, path) for host in hosts for path in paths}
    changes = [
        make_change(
            entry,
            rng.choice(["add", "remove"]),
            day,
            rng.choice([None, day + 2]),
            verdict,
        )
        for entry in entries
        for verdict in ("block", "allow")
        for day in rng.sample(range(1, 28), 3)
    ]
    captures = [
        (entry, datetime(2024, 3, day, 23 * (day % 2)))
        for entry in entries
        for day in range(1, 31)
    ]

    def reference_verdict(url: str, day: date) -> tuple:
        latest_changes = {
            row[1:3]: row
            for row in sorted(changes, key=lambda row: row[4])
            if row[4] <= day
        }
        matches = [(0, 0, False, None)]
        for _, verdict, entry, action, _, expires in latest_changes.values():
            (url_host, url_path), (host, path) = entries[url], entries[entry]
            if f".{url_host}".endswith(f".{host}") and f"{url_path}/".startswith(
                f"{path}/"
            ):
                if action == "add" and day < (expires or date.max):
                    matches.append((len(host), len(path), verdict == "block", entry))
        return max(matches)[2:]

    flagged = flag_blocked_captures(
        table(spark, CAPTURES_SCHEMA, captures),
        validity_intervals(table(spark, CHANGES_SCHEMA, changes)),
    )

    actual = sorted(flagged.select("url", "fetched_at", "blocked", "entry").collect())
    assert actual == sorted(
        (url, fetched_at, *reference_verdict(url, fetched_at.date()))
        for url, fetched_at in captures
    )


def test_small_lists_preserve_capture_partitioning(spark):
    changes = [
        make_change("a.org", "add", 1),
        make_change("x.a.org/p", "add", 1, verdict="allow"),
        make_change("b.org/p/1", "add", 1),
    ]
    url = format_string(
        "http://x.%s.org/p/%d",
        when(col("id") % 3 == 0, "a").otherwise("b"),
        col("id") % 2,
    )
    captures = spark.range(600, numPartitions=5).select(
        url.alias("url"), lit(march(2)).alias("fetched_at")
    )

    flagged = flag_blocked_captures(
        captures, validity_intervals(table(spark, CHANGES_SCHEMA, changes))
    )

    partition_counts = flagged.groupBy(spark_partition_id()).agg(
        count("*"), count_if("blocked"), count("entry")
    )
    assert sorted(partition_counts.collect()) == [
        (partition, 120, 40, 80) for partition in range(5)
    ]
    assert len({path.rpartition("/")[0] for path in flagged.inputFiles()}) == 1


def test_matches_all_entries_when_max_depths_is_exceeded(spark):
    entries = ["a.org" + "/p" * depth for depth in range(MAX_DEPTHS + 2)]
    intervals = validity_intervals(
        table(
            spark, CHANGES_SCHEMA, [make_change(entry, "add", 1) for entry in entries]
        )
    )

    flagged = flag_blocked_captures(
        table(
            spark, CAPTURES_SCHEMA, [(entry, datetime(2024, 3, 2)) for entry in entries]
        ),
        intervals,
    )

    assert dict(flagged.select("url", "entry").collect()) == dict(zip(entries, entries))


def test_handles_edge_case_urls_and_timestamps(spark, plan, either_join):
    changes = [
        make_change("bad.org", "add", 2, 4),
        make_change("mixed.org/ads", "add", 1),
        make_change("[::1]", "add", 1),
    ]
    intervals = validity_intervals(table(spark, CHANGES_SCHEMA, changes))
    blocked = [
        "HTTP://user:pw@WWW.Bad.org.:8080",
        " //bad.org?q",
        "mixed.org//x/../%61ds/%zz",
        "http://[::1]:80/",
    ]
    blocked += ["http://" + "a." * 50_000 + "bad.org" + "/b" * 50_000]
    allowed = [
        None,
        "",
        "http://bad.org@good.org/bad.org",
        "notbad.org",
        "mixed.org/adsense",
        "mixed.org/?/ads",
    ]
    rows = [(url, datetime(2024, 3, 2)) for url in blocked + allowed] + [
        ("bad.org", None)
    ]
    captures = with_colliding_columns(
        table(spark, CAPTURES_SCHEMA, rows * 2), "entry", "day", "row"
    )

    flagged = flag_blocked_captures(captures, intervals)

    assert "Python" not in plan(flagged) and flagged.filter(
        "day = 'decoy' AND row = 'decoy'"
    ).count() == 2 * len(rows)
    assert sorted(row.url for row in flagged.filter("blocked").collect()) == sorted(
        blocked * 2
    )
    assert flag_blocked_captures(captures, intervals.limit(0)).filter(
        "NOT blocked"
    ).count() == 2 * len(rows)
    assert flag_blocked_captures(captures.limit(0), intervals).isEmpty()
    tz_aware_captures = table(
        spark,
        "url string, fetched_at timestamp",
        [("bad.org", datetime(2024, 3, 2, tzinfo=UTC))],
    )
    assert flag_blocked_captures(tz_aware_captures, intervals).first().blocked
