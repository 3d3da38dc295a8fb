"""Read and write directories of Zstandard-compressed WARC files.

Tasks stream files from and to shared storage, so a file can be much larger than memory, and large files are decoded
in parallel. Each file is written atomically, and a retried task overwrites its own output.
"""

import io
import math
import re
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    regexp_extract,
    sha1,
    substring_index,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthgrid.llm import warc_format
from hearthgrid.llm.tables import read_table
from hearthgrid.operators.joins import Lookup
from hearthgrid.scratch import new_scratch_path
from hearthgrid.sources.folders import Folder
from hearthgrid.sources.named_files import resolve_file_system, publishing

RECORD_COLUMNS = {
    "file_path": pa.string(),
    "offset": pa.int64(),
    "frame_bytes": pa.int64(),
    "error": pa.string(),
    "headers": pa.map_(pa.string(), pa.string()),
    "http_head": pa.binary(),
    "payload": pa.binary(),
}
SPLIT_COLUMNS = {
    "path": pa.string(),
    "length": pa.int64(),
    **dict.fromkeys(warc_format.Split._fields, pa.int64()),
}
BATCH_BYTES = 8 * 1024 * 1024
SPLIT_BYTES = 128 * 1024 * 1024
# Size of each file's compression dictionary, and how many bytes of leading records to buffer for training it.
DICTIONARY_BYTES = 32 * 1024
TRAINING_BYTES = 2 * 1024 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that do not need percent-encoding in a URI.
URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def _open(path: str) -> BinaryIO:
    fs, fs_path = resolve_file_system(path)
    return io.BufferedReader(fs.open_input_file(fs_path), 1 << 20)


def _plan_splits(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Compute input splits for each `path` and `length`. Only large files are opened and their splits repartitioned."""
    schema = pa.schema(SPLIT_COLUMNS)

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open(file_info["path"]) as file:
                splits = warc_format.compute_splits(
                    file, file_info["length"], split_bytes
                )
                yield pa.RecordBatch.from_pylist(
                    [file_info | split._asdict() for split in splits], schema
                )

    is_large = col("length") > split_bytes
    single_split = {
        "start": lit(0),
        "stop": col("length"),
        "dictionary": lit(None).cast("bigint"),
    }
    small_df = files_df.where(~is_large).withColumns(single_split)
    large_df = files_df.where(is_large)
    (large_bytes,) = large_df.agg(F.sum("length")).first()
    if not large_bytes:
        return small_df
    num_tasks = math.ceil(large_bytes / split_bytes)
    return small_df.unionByName(
        large_df.mapInArrow(split_files, from_arrow_schema(schema)).repartition(
            num_tasks
        )
    )


def _read_split_records(
    path: str, size: int, split: warc_format.Split, max_record_bytes: int
) -> Iterator[tuple[dict, int]]:
    """Yield a row and its approximate size in bytes for each frame in a split."""
    with _open(path) as file:
        for frame in warc_format.read_frames(file, size, max_record_bytes, split):
            row = {
                "file_path": path,
                "offset": frame.offset,
                "frame_bytes": frame.length,
                "error": frame.error,
            }
            try:
                row |= (
                    {}
                    if frame.error
                    else warc_format.parse_record(frame.content)._asdict()
                )
            except warc_format.CorruptRecordError as error:
                row["error"] = str(error)
            yield row, len(path) + len(frame.content or b"")


def read_warc(
    spark: SparkSession,
    folder: str,
    strict: bool = False,
    max_record_bytes: int = 1 << 30,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all .warc.zst files under `folder` into one row per record, with `headers`, `http_head` and `payload`.

    `offset` and `frame_bytes` locate the record in its file. A record that is corrupt or decompresses to more than
    `max_record_bytes` gets only its location and an `error`, and reading resumes after it. If `strict` is set, the
    job fails instead. Empty files and directories produce no rows. Files larger than `split_bytes` are decoded by
    multiple tasks, each reading the file's dictionary and roughly `split_bytes` of complete frames.
    """
    schema = pa.schema(RECORD_COLUMNS)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            split = warc_format.Split(
                split_info["start"], split_info["stop"], split_info["dictionary"]
            )
            for row, size in _read_split_records(
                split_info["path"], split_info["length"], split, max_record_bytes
            ):
                if strict and row["error"]:
                    raise ValueError(
                        f"{row['error']} at byte {row['offset']} of {row['file_path']}"
                    )
                rows.append(row)
                buffered_bytes += size
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return _plan_splits(df.select("path", "length"), split_bytes).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _build_page_record(page: dict, crawl: str, date: str) -> bytes:
    """Build a response record, or a revisit record with only the HTTP headers if the page has an `original`."""
    payload = page["payload"]
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:{crawl}:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", URI_SAFE_CHARS),
        "WARC-Payload-Digest": warc_format.format_sha1_digest(page["digest"]),
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:{crawl}:page:{page['original']}>",
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.serialize_record(
        headers, http_head.encode() + (b"" if is_revisit else payload)
    )


def _write_file(file: BinaryIO, records: Iterator[bytes]) -> None:
    """Compress and write all records, preceded by a dictionary trained on the leading ones if there are enough."""
    training_records, buffered_bytes = [], 0
    for record in records:
        training_records.append(record)
        if (buffered_bytes := buffered_bytes + len(record)) >= TRAINING_BYTES:
            break
    try:
        samples = [record[:DICTIONARY_BYTES] for record in training_records]
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
        file.write(warc_format.build_dictionary_frame(dictionary))
    except zstandard.ZstdError:
        dictionary = None
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for record in chain(training_records, records):
        file.write(compressor.compress(record))


def _with_originals(pages_df: DataFrame, least_revisit_bytes: int) -> DataFrame:
    """Add the payload `digest` and `original`, the lowest page id with the same payload (null for that page itself)."""
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    payloads_df = pages_df.select("page_id", col("url").cast("binary"), payload)
    # The format uses SHA-1, which is vulnerable to collisions, so add a second hash to the deduplication key.
    hashed_df = payloads_df.withColumns(
        {"digest": unhex(sha1("payload")), "check": xxhash64("payload")}
    )
    grouped = hashed_df.where(length("payload") >= least_revisit_bytes).groupBy(
        "digest", "check"
    )
    dupes_df = grouped.agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    ).where(col("pages") > 1)
    joined_df = Lookup.of(dupes_df.drop("pages")).join(
        hashed_df, ["digest", "check"], "left"
    )
    return joined_df.withColumn("original", nullif("original", "page_id")).drop("check")


def write_warc(
    pages_df: DataFrame,
    folder: str,
    crawl: str = "crawl",
    date: str = "1970-01-01T00:00:00Z",
    least_revisit_bytes: int = 0,
) -> None:
    """Write each page's `page_id`, `url` and `html` to a new or empty directory, one WARC file per partition.

    Payloads of at least `least_revisit_bytes` are deduplicated: the page with the lowest id is stored in full and
    the rest become revisit records. Record ids have the form urn:<crawl>:page:<id>. Null html becomes an empty payload,
    a null or empty URL becomes about:blank, and a null id is omitted from the record id. Duplicate rows each get a
    record, pages are never truncated, and other columns are ignored. An empty DataFrame produces no files.
    """
    if not re.fullmatch(r"[A-Za-z0-9-]+", crawl) or not warc_format.DATE.fullmatch(
        date
    ):
        raise ValueError(
            "a crawl is named by letters, digits and hyphens, and dated like 2024-03-01T12:00:00Z"
        )
    if Folder(pages_df.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")

    with publishing(pages_df.sparkSession, folder) as publisher:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            records = (_build_page_record(page, crawl, date) for page in rows)
            if first_record := next(records, None):
                with publisher.open(
                    f"{crawl}-{TaskContext.get().partitionId():05}.warc.zst"
                ) as file:
                    _write_file(file, chain([first_record], records))
            yield from ()

        write_df = _with_originals(pages_df, least_revisit_bytes).mapInArrow(
            write_partition, "file_path string"
        )
        write_df.write.format("noop").mode("append").save()


def summarize_archived_pages(records_df: DataFrame) -> DataFrame:
    """Return the payload size, digest, record type and revisit target of each page archived by `write_warc`."""

    def extract_page_id(header: str) -> Column:
        return regexp_extract(
            col("headers")[header], r":page:(-?[0-9]+)>$", 1
        ).try_cast("bigint")

    record_type = col("headers")["warc-type"]
    content_length = regexp_extract(
        col("http_head").cast("string"), r"(?im)^content-length: *([0-9]+)", 1
    )
    payload_bytes = when(
        record_type == "revisit", content_length.try_cast("bigint")
    ).otherwise(length("payload"))
    return records_df.select(
        extract_page_id("warc-record-id").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        substring_index(col("headers")["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        record_type.alias("record_type"),
        extract_page_id("warc-refers-to").alias("refers_to"),
    )


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back in strict mode, and summarize each page's record."""
    folder = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return summarize_archived_pages(read_warc(spark, folder, strict=True))


# Equivalent DuckDB query that skips the archive. Every five hex digits map to four base32 digits.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           sha1(coalesce(html, '')) AS digest
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           ((('0x' || substr(digest, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31) + 1, 1
       )), '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""
