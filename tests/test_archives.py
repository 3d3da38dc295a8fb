"""Tests for the zipped page archive. The corrupt files and records are synthetic."""

import io
import json
import zipfile

import pytest

from hearthgrid.feeds import RENTAL, SALE
from hearthgrid.operators import cleaning
from hearthgrid.plans.archive.backfill import (
    UNREADABLE_FILES,
    backfill_snapshots,
    rental_archive_backfill,
    sale_archive_backfill,
)
from hearthgrid.plans.archive.inspection import archive_key_drift, archive_page_scan
from hearthgrid.plans.archive.packing import archive_rental_pages, archive_sale_pages
from hearthgrid.plans.feeds.snapshots import REJECTED, SNAPSHOTS
from hearthgrid.plans.serving.daily import archive_daily_run, run_archive_day
from hearthgrid.plans.surroundings.inputs import read_surroundings
from hearthgrid.sources.archives import read_files
from hearthgrid.sources.tables import read_table
from hearthgrid.sources.warehouse import Warehouse
from hearthgrid.sources.zipped import new_member
from tests.comparing import assert_same_frames, assert_same_rows
from tests.made_up import (
    make_archived_page,
    make_dataframe,
    march,
    rental,
    default_surroundings,
    zipped,
)


def test_page_scan_reports_status_for_every_file(spark, tables):
    valid_page = make_archived_page(0, b'[{"id": 1}, {"note": "}{"}]')
    member_name = "rental_2024-03-01_page_{}.json".format
    corrupt_zip = bytearray(zipped(member_name(4), b"[" + b"{}," * 500 + b"{}]"))
    corrupt_zip[75] ^= 0xFF
    expected = [
        (valid_page, "ok", 2),
        (make_archived_page(1, b" [] "), "ok", 0),
        (
            make_archived_page(2, b"")
            | {"content": zipped(member_name(2), b"[{}]", zipfile.ZIP_DEFLATED)},
            "ok",
            1,
        ),
        (make_archived_page(3, b"") | {"content": b""}, "bad_zip", None),
        (make_archived_page(4, b"") | {"content": bytes(corrupt_zip)}, "bad_zip", None),
        (
            make_archived_page(5, b"") | {"content": valid_page["content"][:-9]},
            "bad_zip",
            None,
        ),
        (
            make_archived_page(6, b"") | {"content": valid_page["content"]},
            "no_member",
            None,
        ),
    ]
    invalid_payloads = [
        b"",
        b"[{}",
        b"[{}] x",
        b'{"error": 1}',
        b"[{}, 1]",
        b'[{"a": NaN}]',
        b'[{"\xff": 1}]',
    ]
    invalid_payloads += [
        b"[" * 10**5,
        b'[{"a":' + b"[" * 10**5,
        b"[{},]",
        b"[{} {}]",
        b'["{}"]',
        b"[[{}]]",
        b"]",
    ]
    expected += [
        (make_archived_page(10 + i, payload), "bad_json", None)
        for i, payload in enumerate(invalid_payloads)
    ]
    invalid_paths = [
        "notes.txt",
        "area_1/rental/2024-02-30/rental_x_page_1.zip",
        "area_1/sale/2024-03-01/rental_x_page_1.zip",
    ]
    expected += [
        (valid_page | {"file_path": path}, "ignored", None)
        for path in [*invalid_paths, valid_page["file_path"] + "\n"]
    ]

    scan_df = archive_page_scan(
        spark, tables(feed_archives=[file for file, _, _ in expected])
    )

    partition_values = {True: (None, None), False: ("rental", march(1))}
    rows = [
        (file["file_path"], *partition_values[status == "ignored"], status, count)
        for file, status, count in expected
    ]
    assert_same_rows(scan_df.collect(), rows)


def test_key_drift_counts_paths_once_per_record(spark, tables):
    payload = b'[{"a": {"b": null, "c": {"d": [{"e": 1}]}}, "a.b": null}, {"A": null}]'
    files = [
        make_archived_page(0, payload),
        make_archived_page(0, b'[{"a": 1}, {}]', day=3),
        make_archived_page(1, b"[1]", day=4),
    ]

    drift_df = archive_key_drift(spark, tables(feed_archives=files)).drop("feed")

    paths_seen_once = [("a.b", 1), ("a.c", 0), ("a.c.d", 0), ("A", 1)]
    expected = [
        (path, 1, null_count, march(1), march(1), 0.25)
        for path, null_count in paths_seen_once
    ]
    assert_same_rows(
        drift_df.collect(), [("a", 2, 0, march(1), march(3), 0.5), *expected]
    )


@pytest.mark.parametrize(
    ("feed", "archive"),
    [(SALE, archive_sale_pages), (RENTAL, archive_rental_pages)],
    ids=["sale", "rental"],
)
def test_archive_and_backfill_round_trip_preserves_snapshots(
    spark, awkward_dir, warehouse, tmp_path, feed, archive
):
    raw_df = read_table(spark, awkward_dir, feed.table)
    root = tmp_path / "page archive"
    for _ in range(2):
        archive(raw_df, str(root))
    files = [path for path in root.rglob("*") if path.is_file()]
    with zipfile.ZipFile(files[0]) as page:
        (member,) = page.infolist()
    assert (member.filename, member.compress_type) == (
        f"{files[0].stem}.json",
        zipfile.ZIP_LZMA,
    )
    assert (
        sum(
            len(json.loads(zipfile.Path(path, f"{path.stem}.json").read_bytes()))
            for path in files
        )
        == raw_df.count()
    )
    failed_download = files[0].with_stem(f"{files[0].stem}_empty")
    failed_download.touch()

    assert backfill_snapshots(warehouse, feed, str(root))
    assert not backfill_snapshots(warehouse, feed, str(root))

    assert_same_frames(
        warehouse.read(SNAPSHOTS).drop("raw_json", "extra_keys"),
        cleaning.snapshot(feed, raw_df),
    )
    assert warehouse.read(REJECTED).count() == cleaning.rejected(feed, raw_df).count()
    unreadable = (
        warehouse.read(UNREADABLE_FILES).select("file_path", "reasons").collect()
    )
    assert_same_rows(unreadable, [(str(failed_download.relative_to(root)), "bad_zip")])


def as_table_row(pairs: list[tuple]) -> dict:
    """Convert a JSON object's key-value pairs to a row with the raw tables' column names and types."""
    row = {
        key.lower(): json.dumps(value) if isinstance(value, list) else value
        for key, value in pairs
    }
    return row | ({"id": int(row["id"])} if row.get("id") else {})


def test_rental_backfill_keeps_unknown_keys_and_rejects_type_mismatches(
    spark, warehouse
):
    base = '"link": "/a/", "bedrooms": 2'
    valid_record = f'{{"id": 1,  {base}, "price": 1500.50, "zeta": {{"x": 1}}, "Alpha": null, "utilities_included": ["Heat"]}}'
    invalid_records = [
        f'{{"id": 2, {base}, {value}}}'
        for value in ('"userId": 1.5', '"dogs": 1', '"latitude": "north"')
    ]
    files_df = make_dataframe(
        spark,
        "feed_archives",
        [
            make_archived_page(
                0,
                f"[{', '.join([valid_record, valid_record, *invalid_records])}]".encode(),
            )
        ],
    )

    backfill_snapshots(warehouse, RENTAL, files_df)

    (row,) = warehouse.read(SNAPSHOTS).collect()
    assert (row.raw_json, row.extra_keys, row.price, row.bedrooms, row.heat) == (
        valid_record,
        "Alpha,zeta",
        1500.5,
        2,
        True,
    )
    assert sorted(
        record.raw_json for record in warehouse.read(REJECTED).collect()
    ) == sorted(invalid_records)


def test_sale_backfill_accepts_only_bigint_or_null_ids(spark, tables):
    ids = ["7", 8, None, "9223372036854775807", "9223372036854775808", "1.0", "x", ""]
    records = [
        {"Id": listing_id, "Building": {"Bedrooms": 2}, "Land": None, "New": 1}
        for listing_id in ids
    ]
    files = [make_archived_page(0, json.dumps(records).encode(), feed="sale")]

    rows = (
        sale_archive_backfill(spark, tables(feed_archives=files))
        .select("mls_id", "bedrooms")
        .collect()
    )

    assert_same_rows(rows, [(7, 2), (8, 2), (None, 2), (2**63 - 1, 2)])


def test_daily_run_reports_match_for_directory_and_table_sources(
    spark, tables, tmp_path
):
    def make_page(page_no: int, day: int, *ad_ids: int, **unknown_keys) -> dict:
        records = [
            {
                key: value
                for key, value in rental(ad_id).items()
                if f"{key} " in RENTAL.record
            }
            for ad_id in ad_ids
        ]
        return make_archived_page(
            page_no,
            json.dumps([record | unknown_keys for record in records]).encode(),
            day,
        )

    # March 2 and 4 have no readable records, so they neither create a listing gap nor replace the current rentals.
    files = [
        make_page(0, 1, 1),
        make_page(0, 2),
        make_page(0, 3, 1, 2),
        make_page(1, 3, 1, view="park"),
        make_archived_page(0, b"{", day=4),
    ]
    data_dir = tables(feed_archives=files, **default_surroundings())
    archive_dir = tmp_path / "pages"
    output_dir = str(tmp_path / "out")
    for file in files:
        (archive_dir / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / file["file_path"]).write_bytes(file["content"])
    (archive_dir / "notes.txt").write_text("no page")

    first_run_rows = run_archive_day(
        spark,
        str(archive_dir),
        read_surroundings(spark, data_dir),
        output_dir,
        march(2),
    ).collect()
    committed_days = Warehouse(spark, f"{output_dir}/rental").days(SNAPSHOTS)
    reports_df = run_archive_day(
        spark, str(archive_dir), read_surroundings(spark, data_dir), output_dir
    )

    assert {(row.listing_id, row.scrape_dt.day) for row in first_run_rows} == {
        ("1_0", 1)
    }
    report_rows = reports_df.selectExpr(
        "report", "position", "listing_id", "day(recency)", "day(scrape_dt)"
    ).collect()
    assert sorted(report_rows) == [
        ("full", 1, "2_0", 3, 3),
        ("full", 2, "1_0", 1, 3),
        ("new", 1, "2_0", 3, 3),
    ]
    assert (
        committed_days.items()
        < Warehouse(spark, f"{output_dir}/rental").days(SNAPSHOTS).items()
    )
    assert len(list(tmp_path.glob("out/reports/*/*.html"))) == 8
    assert_same_frames(archive_daily_run(spark, data_dir), reports_df)


@pytest.mark.parametrize("records", [0, 40_000])
def test_page_is_standard_lzma_zip_with_small_dictionary(records):
    payload = json.dumps([{"id": i} for i in range(records)]).encode()
    buffer = io.BytesIO()
    with new_member(buffer, "day/café.zip") as member:
        member.write(payload[:1])
        member.write(payload[1:])

    with zipfile.ZipFile(buffer) as archive:
        (entry,) = archive.infolist()
        assert (entry.filename, entry.compress_type, entry.file_size) == (
            "café.json",
            zipfile.ZIP_LZMA,
            len(payload),
        )
        assert archive.read(entry) == payload
    _, _, lzma_properties = buffer.getvalue().partition(bytes([9, 4, 5, 0]))
    assert 0 < int.from_bytes(lzma_properties[1:5], "little") <= 1 << 20


def test_many_small_files_are_read_into_few_partitions(spark, tmp_path):
    expected = {
        f"area_{i % 3}/{'day/' * (i % 4)}{i}.zip": b"%d" % i for i in range(400)
    } | {"top.zip": b"top"}
    for file_path, content in (
        expected | {".drafts/half": b"x", "area_0/_SUCCESS": b"x", "area_0/empty": b""}
    ).items():
        (tmp_path / file_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file_path).write_bytes(content)

    files_df = read_files(spark, str(tmp_path))

    assert sorted(files_df.select("file_path", "content").collect()) == sorted(
        expected.items()
    )
    assert files_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
