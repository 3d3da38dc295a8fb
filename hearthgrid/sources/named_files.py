"""A sink for files with exact names and custom framing, which Spark's built-in writers cannot produce.

Executors stream the rows of each file to shared storage, so a file may be larger than memory. Each file is written
to a staging path and then moved into place, which makes task retries and reruns idempotent.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthgrid.operators.partitioning import repartition_by_keys
from hearthgrid.sources.folders import Folder, TemporaryFolder
from hearthgrid.sources.zipped import new_member


@dataclass(frozen=True)
class FileLayout:
    """A file's header, row separator and footer. `zipped` stores the content as one LZMA-compressed JSON member."""

    head: str
    separator: str
    tail: str
    zipped: bool = False


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use in Python tasks."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class AtomicFilePublisher:
    """A handle that tasks use to create files atomically under `root`."""

    root: str
    drafts: str

    @contextmanager
    def open(self, file_path: str) -> Iterator[BinaryIO]:
        file_system, target_path = resolve_file_system(f"{self.root}/{file_path}")
        _, staging_path = resolve_file_system(f"{self.drafts}/{uuid.uuid4().hex}")
        with file_system.open_output_stream(
            staging_path, buffer_size=1 << 16
        ) as stream:
            yield stream
        file_system.create_dir(posixpath.dirname(target_path))
        file_system.move(staging_path, target_path)


@contextmanager
def publishing(spark: SparkSession, root: str) -> Iterator[AtomicFilePublisher]:
    """Yield a publisher for one job. On exit, delete staging files left by failed tasks and lost executors."""
    staging_folder = TemporaryFolder(spark, root, ".drafts")
    try:
        yield AtomicFilePublisher(Folder(spark, root).uri, staging_folder.uri)
    finally:
        staging_folder.remove()


def _write_file(
    publisher: AtomicFilePublisher,
    file_path: str,
    layout: FileLayout,
    rows: Iterator[bytes],
) -> None:
    separator = layout.separator.encode()
    with publisher.open(file_path) as file, (
        new_member(file, file_path) if layout.zipped else nullcontext(file)
    ) as out:
        out.write(layout.head.encode())
        for index, row in enumerate(rows):
            out.write(separator + row if index else row)
        out.write(layout.tail.encode())


def write_named_files(
    df: DataFrame, root: str, layout: FileLayout, order: Sequence[str] = ()
) -> None:
    """Write each row's `text` to its `file_path` under `root`.

    A row with null text adds no content, but ensures that its file is created.
    """
    sorted_df = repartition_by_keys(df, "file_path").sortWithinPartitions(
        "file_path", *order
    )
    binary_df = sorted_df.select("file_path", col("text").cast("binary"))
    with publishing(df.sparkSession, root) as publisher:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for file_path, group in groupby(rows, itemgetter(0)):
                _write_file(
                    publisher,
                    file_path,
                    layout,
                    (text for _, text in group if text is not None),
                )
            yield from ()

        binary_df.mapInArrow(write_partition, "file_path string").write.format(
            "noop"
        ).mode("append").save()
