"""Read an archive of zipped JSON pages: one small file per crawled page, partitioned by area, feed and day.

Python is used only to open the zip files, which Spark cannot read natively. Path filtering (before) and record
type conversion (after) both run in the JVM.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    inline,
    length,
    lit,
    posexplode_outer,
    split,
    substr,
    timestamp_add,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from hearthgrid.functions.text import is_full_match
from hearthgrid.operators.partitioning import (
    on_all_cores,
    repartition_by_keys,
    task_count,
)
from hearthgrid.scratch import materialize, stage
from hearthgrid.sources.folders import Folder
from hearthgrid.sources.named_files import resolve_file_system
from hearthgrid.sources.tables import SCHEMAS
from hearthgrid.sources.zipped import Record, UnreadablePageError, read_page

RecordExtractor = Callable[[Iterator[Record]], Any]

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
PAGES_PER_BATCH = 64
FOLDERS_PER_TASK = 64

_DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PAGE_PATH_PATTERN = f"area_[0-9]+/(?:sale/{_DAY_PATTERN}/sale_[^/]*_maxprice_|rental/{_DAY_PATTERN}/rental_[^/]*_page_)[^/]*[.]zip"


def _to_archive_schema(files: DataFrame, root_uri: str) -> DataFrame:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return files.select(
        substr("path", lit(len(root_uri) + 2)).alias("file_path"),
        timestamp_add("MICROSECOND", unix_micros("modificationTime"), epoch).alias(
            "landed_at"
        ),
        "content",
    )


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the non-empty files under `root` as file_path (relative to `root`), landed_at and content.

    Executors list and read the files. Spark's built-in reader would collect every path on the driver and launch
    a task for every few files.
    """
    uri = Folder(spark, root).uri
    is_visible = ~col("file_path").rlike("(?:^|/)[._]")
    folders = current_level = _root_folder_df(spark)
    while (
        subfolders := stage(
            _list_folder_entries(current_level, uri, want_files=False).where(is_visible)
        )
    ).count:
        current_level = subfolders.rows.repartition(
            min(task_count(spark), math.ceil(subfolders.count / FOLDERS_PER_TASK))
        )
        folders = folders.union(current_level.select("file_path"))
    file_listing = _list_folder_entries(folders, uri, want_files=True).where(is_visible)
    return _with_file_contents(file_listing, uri).where(length("content") > 0)


def stream_files(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the same files as `read_files`, processing each one once as it arrives."""
    uri = Folder(spark, root).uri
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _to_archive_schema(reader.load(uri), uri)


def _root_folder_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select(lit("").alias("file_path"))


def _list_folder_entries(
    folders: DataFrame, root_uri: str, want_files: bool
) -> DataFrame:
    """List the direct children of each `file_path` on the executors: files if `want_files`, otherwise subfolders."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(root_uri)
        for folder in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            entries = file_system.get_file_info(
                fs.FileSelector(f"{root}/{folder}".rstrip("/"))
            )
            if matches := [entry for entry in entries if entry.is_file == want_files]:
                paths = [entry.path[len(root) + 1 :] for entry in matches]
                modified_times = pa.array(
                    [(entry.mtime_ns or 0) // 1000 for entry in matches],
                    pa.timestamp("us"),
                )
                yield pa.record_batch({"file_path": paths, "landed_at": modified_times})

    return folders.mapInArrow(list_entries, "file_path string, landed_at timestamp_ntz")


def read_archive_folder(
    spark: SparkSession, root: str, partition_filter: Column | str = "true"
) -> DataFrame:
    """Read the files in the daily partitions under `root`, including empty files, with the feed_archives schema.

    `partition_filter` is a predicate on feed and scrape_day. Partitions are pruned before their files are listed.
    """
    root_uri = Folder(spark, root).uri
    path_parts = split("file_path", "/")
    areas = _list_folder_entries(_root_folder_df(spark), root_uri, False)
    days = _list_folder_entries(
        _list_folder_entries(repartition_by_keys(areas, "file_path"), root_uri, False),
        root_uri,
        False,
    )
    selected = days.withColumns(
        {"feed": path_parts[1], "scrape_day": path_parts[2].try_cast("date")}
    ).where(partition_filter)
    return _with_file_contents(
        _list_folder_entries(
            repartition_by_keys(selected, "file_path"), root_uri, want_files=True
        ),
        root_uri,
    )


def _with_file_contents(file_listing: DataFrame, root_uri: str) -> DataFrame:
    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(root_uri)

        def read_content(file_path: str) -> bytes:
            with file_system.open_input_file(f"{root}/{file_path}") as file:
                return file.read()

        for batch in _split_batches(batches):
            yield batch.append_column(
                "content",
                pa.array(
                    map(read_content, batch["file_path"].to_pylist()), pa.binary()
                ),
            )

    return repartition_by_keys(materialize(file_listing), "file_path").mapInArrow(
        read_batches, SCHEMAS["feed_archives"]
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, PAGES_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), PAGES_PER_BATCH)
    )


def with_page_columns(files: DataFrame) -> DataFrame:
    """Add feed and scrape_day, parsed from the file path. Both are null for non-page files."""
    path_parts = split("file_path", "/")
    day = when(
        is_full_match(col("file_path"), _PAGE_PATH_PATTERN),
        get(path_parts, 2).try_cast("date"),
    )
    return files.withColumns(
        {"feed": when(day.isNotNull(), get(path_parts, 1)), "scrape_day": day}
    )


def filter_page_files(files: DataFrame) -> DataFrame:
    """Keep only page files, adding their feed and scrape_day."""
    return with_page_columns(files).where(col("scrape_day").isNotNull())


def _open(file_path: str, content: bytes, extract: RecordExtractor) -> tuple[str, Any]:
    try:
        return "ok", extract(read_page(file_path, content))
    except UnreadablePageError as error:
        return error.status, None


def parse_pages(
    pages: DataFrame, name: str, dtype: pa.DataType, extract: RecordExtractor
) -> DataFrame:
    """Replace each page's content with a parse `status` and one column extracted from all of its records.

    The status is ok, bad_zip, no_member or bad_json. The extracted column is null unless the status is ok.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            files = zip(batch["file_path"].to_pylist(), batch["content"].to_pylist())
            statuses, values = zip(
                *[_open(file_path, content, extract) for file_path, content in files]
            )
            parsed = batch.drop_columns("content").append_column(
                "status", pa.array(statuses)
            )
            yield parsed.append_column(name, pa.array(values, dtype))

    schema = StructType([field for field in pages.schema if field.name != "content"])
    return on_all_cores(pages).mapInArrow(
        parse_batches, schema.add("status", "string").add(name, from_arrow_type(dtype))
    )


def count_records(pages: DataFrame) -> DataFrame:
    """Return each page with its parse status and record count (`records`)."""
    return parse_pages(
        pages, "records", pa.int64(), lambda records: sum(1 for _ in records)
    )


def unpack_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with the page status, record_no and unmodified `raw_json`.

    An empty or unreadable page produces a single row with null record_no and `raw_json`.
    """
    parsed = parse_pages(
        pages,
        "texts",
        pa.list_(pa.string()),
        lambda records: [record.text for record in records],
    )
    return parsed.select(
        "*", posexplode_outer("texts").alias("record_no", "raw_json")
    ).drop("texts")


def _key_paths(record: dict) -> Iterator[tuple[str, bool]]:
    stack = [("", record)]
    while stack:
        prefix, members = stack.pop()
        for key, value in members.items():
            yield prefix + key, value is None
            if isinstance(value, dict):
                stack.append((f"{prefix}{key}.", value))


def _key_counts(records: Iterator[Record]) -> list[tuple]:
    record_counts, null_counts = Counter(), Counter()
    for record in records:
        paths = list(_key_paths(record.fields))
        record_counts.update({None, *(path for path, _ in paths)})
        null_counts.update({path for path, is_null in paths if is_null})
    # JSON keys can contain unpaired surrogates, which cannot be encoded as UTF-8.
    return [
        (path and path.encode(errors="replace"), count, null_counts[path])
        for path, count in record_counts.items()
    ]


def count_keys(pages: DataFrame) -> DataFrame:
    """For each page and dotted key_path, count the `records` that contain the key and its `null_values`.

    The row with a null key_path holds the page's total record count.
    """
    entry_type = pa.struct(
        {"key_path": pa.string(), "records": pa.int64(), "null_values": pa.int64()}
    )
    return (
        parse_pages(pages, "keys", pa.list_(entry_type), _key_counts)
        .select("*", inline("keys"))
        .drop("keys")
    )
