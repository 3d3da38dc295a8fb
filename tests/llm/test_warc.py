"""The pages and corrupt records in these tests are synthetic."""

import base64
import hashlib
import io
import random
import struct

import pytest
import zstandard
from pyspark.sql.functions import spark_partition_id

from hearthgrid.llm import warc, warc_format
from hearthgrid.llm.tables import read_table
from hearthgrid.llm.warc_format import (
    CorruptRecordError,
    compute_splits,
    parse_record,
    read_frames,
)
from tests.llm.corpus import (
    random_text,
    read_rows,
    run_reference_sql,
    table,
    with_colliding_columns,
    write_corpus,
)

# Hand-written record with a folded header and a hex-encoded digest.
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:1>\r\nWARC-Date: 2024-03-01T12:00:00Z\r\n"
    b"WARC-Target-URI: https://example.org/\r\nX-Note: one\r\n two\r\n"
    b"WARC-Block-Digest: sha1:aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_skippable_frame(content: bytes, magic: int = 0x184D2A5D) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.0", b"WARC/9", "unknown version"),
        (b"X-Note: one", b"no colon", "malformed header"),
        (b"X-Note: one", b"Content-Length: 5", "repeated content-length"),
        (b"WARC-Date", b"Date", "missing warc-date"),
        (b"WARC-Target-URI", b"URI", "missing warc-target-uri"),
        (b"2024-03-01T", b"March ", "malformed warc-date"),
        (b"Length: 5", b"Length: 4", "wrong content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "wrong content-length"),
        (b"hello\r\n\r\n", b"hello", "missing record end"),
        (b"hello", b"jello", "wrong warc-block-digest"),
        (
            b"X-Note: one",
            b"WARC-Payload-Digest: sha1:AAAA",
            "wrong warc-payload-digest",
        ),
    ],
)
def test_corrupt_record_raises_descriptive_error(old, new, error):
    assert (
        parse_record(RECORD).payload == b"hello"
        and parse_record(RECORD).headers["x-note"] == "one two"
    )
    with pytest.raises(CorruptRecordError, match=error):
        parse_record(RECORD.replace(old, new))


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_leading_dictionary_is_required_and_may_be_compressed(pack):
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + random_text(i, 30).encode() for i in range(100)]
    )
    frames = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD) * 2

    def read_contents_or_errors(data: bytes, max_bytes: int = 10**6) -> list:
        return [
            frame.content or frame.error
            for frame in read_frames(io.BytesIO(data), len(data), max_bytes)
        ]

    assert (
        read_contents_or_errors(
            make_skippable_frame(pack(dictionary.as_bytes()))
            + frames
            + make_skippable_frame(b"index", 0x184D2A5E)
        )
        == [RECORD] * 2
    )
    assert read_contents_or_errors(frames) == ["corrupt frame"] * 2
    assert read_contents_or_errors(
        zstandard.compress(bytes(10**7)) + zstandard.compress(RECORD)
    ) == ["oversized frame", RECORD]


def test_reader_recovers_after_corrupt_frames(spark, tmp_path):
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    parts = [
        valid_frame,
        valid_frame[:-1] + b"?",
        valid_frame,
        b"stray bytes",
        zstandard.compress(b"no record"),
        valid_frame,
        valid_frame[:30],
    ]
    archive_dir = tmp_path / "crawl 100%" / "day"
    archive_dir.mkdir(parents=True)
    (archive_dir / "damaged.warc.zst").write_bytes(b"".join(parts))
    (archive_dir / "empty.warc.zst").touch()
    (archive_dir / "notes.txt").write_text("not an archive")

    records = warc.read_warc(spark, str(archive_dir.parent)).orderBy("offset").collect()

    errors = [
        None,
        "corrupt frame",
        None,
        "corrupt frame",
        "unknown version",
        None,
        "truncated frame",
    ]
    assert [(row.frame_bytes, row.error) for row in records] == list(
        zip(map(len, parts), errors)
    )
    with pytest.raises(Exception, match=f"corrupt frame at byte {len(valid_frame)}"):
        warc.read_warc(spark, str(archive_dir), strict=True).collect()


def make_archive_frames(seed: int, contents: list[bytes]) -> list[bytes]:
    """Return a seed-specific dictionary frame followed by one compressed frame per item in `contents`."""
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + random_text((seed, i), 30).encode() for i in range(100)]
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return [
        warc_format.build_dictionary_frame(dictionary),
        *map(compressor.compress, contents),
    ]


def read_in_splits(data: bytes, split_bytes: int) -> list[list[warc_format.Frame]]:
    splits = compute_splits(io.BytesIO(data), len(data), split_bytes)
    return [
        list(read_frames(io.BytesIO(data), len(data), 10**7, split)) for split in splits
    ]


def test_splits_align_to_frame_boundaries_with_nested_archive():
    rng = random.Random(2)
    nested = rng.randbytes(9000) + zstandard.compress(RECORD) + rng.randbytes(9000)
    contents = [RECORD, nested, bytes(500_000), rng.randbytes(300_000), b"", RECORD]
    data = b"".join(
        [
            *make_archive_frames(1, contents),
            make_skippable_frame(b"index", 0x184D2A5E),
            *make_archive_frames(2, contents),
        ]
    )
    assert zstandard.compress(RECORD) in data

    splits = read_in_splits(data, split_bytes=1)

    assert [[frame.content for frame in split] for split in splits if split] == [
        [content] for content in contents * 2
    ]


def test_split_read_matches_full_read_for_corrupt_file():
    rng = random.Random(3)
    valid_frames = make_archive_frames(
        1, [RECORD + random_text(i, 10 * i).encode() for i in range(20)]
    )
    for _ in range(1000):
        parts = list(valid_frames)
        for index in rng.sample(range(len(parts)), rng.randint(1, 3)):
            part = parts[index]
            offset = rng.randrange(len(parts[index]))
            parts[index] = rng.choice(
                [
                    part[:offset],
                    part[offset:],
                    part + b"stray",
                    part[:offset] + b"?" + part[offset + 1 :],
                ]
            )
        data = b"".join(parts)

        splits = read_in_splits(data, rng.choice([1, 500]))

        assert [frame for split in splits for frame in split] == list(
            read_frames(io.BytesIO(data), len(data), 10**7)
        )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    large_archive = b"".join(make_archive_frames(1, [RECORD] * 3000))
    (tmp_path / "large.warc.zst").write_bytes(large_archive)
    (tmp_path / "small.warc.zst").write_bytes(zstandard.compress(RECORD))

    records = warc.read_warc(
        spark, str(tmp_path), strict=True, split_bytes=len(large_archive) // 10
    )

    partition_counts = [
        count for _, count in records.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 3001 and max(partition_counts) < 400
    unsplit_records = warc.read_warc(spark, str(tmp_path))
    assert (
        records.orderBy("file_path", "offset").collect()
        == unsplit_records.orderBy("file_path", "offset").collect()
    )


def test_edge_case_pages_round_trip_losslessly(spark, tmp_path, either_join):
    large_html = random.Random(1).randbytes(5_000_000).hex()
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://é.org/a b\r\nX: y", "😀\r\n\r\nWARC/1.1\0"),
        (4, "u", large_html),
    ]
    rows += [
        (5, "u", large_html),
        (5, "u", large_html),
        (None, "u", "own"),
        (6, "u", "ab"),
        (7, "u", "ab"),
    ]
    pages = with_colliding_columns(table(spark, "pages", rows), "payload", "original")
    archive_dir = str(tmp_path / "archive")

    warc.write_warc(pages, archive_dir, least_revisit_bytes=3)
    records = warc.read_warc(spark, archive_dir, strict=True)

    records_by_id = {row.headers["warc-record-id"]: row for row in records.collect()}
    for page_id, _, html in rows:
        assert records_by_id[f"<urn:crawl:page:{page_id or ''}>"].payload == (
            b"" if page_id == 5 else (html or "").encode()
        )
    assert (
        records_by_id["<urn:crawl:page:3>"].headers["warc-target-uri"]
        == "http://%C3%A9.org/a%20b%0D%0AX:%20y"
    )
    revisits = (
        warc.summarize_archived_pages(records)
        .filter("record_type = 'revisit'")
        .drop("payload_digest")
    )
    assert revisits.collect() == [(5, len(large_html), "revisit", 4)] * 2
    with pytest.raises(FileExistsError):
        warc.write_warc(pages, archive_dir)


def test_written_files_conform_to_warc_zstd_spec(spark, sample_dir, tmp_path):
    warc.write_warc(read_table(spark, sample_dir, "pages"), str(tmp_path))

    (file,) = tmp_path.iterdir()
    magic, length = struct.unpack_from("<II", data := file.read_bytes())
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + length])
    )
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(data, read_across_frames=True)
        .read()
    )
    assert magic == warc_format.DICTIONARY_MAGIC and decompressed.count(
        b"WARC/1.1\r\n"
    ) == len(read_rows(sample_dir, "pages"))


def reference_report(pages: list[tuple]) -> list[tuple]:
    report, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        record = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        report.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record,
            )
        )
    return report


def test_round_trip_matches_python_and_sql_references(spark, small_dir, tmp_path):
    pages = read_rows(small_dir, "pages")
    pages += [
        (-1, None, pages[3][2]),
        (900, "u", pages[3][2]),
        (901, "u", None),
        (902, "u", ""),
    ]
    for name, rows in {"some": pages, "none": []}.items():
        data_dir = write_corpus(tmp_path / name, pages=rows)
        actual = sorted(warc.page_archive_round_trip(spark, data_dir).collect())
        assert (
            actual
            == reference_report(rows)
            == sorted(run_reference_sql(data_dir, warc.ARCHIVED_PAGES_SQL))
        )
