"""An output folder of Parquet tables with atomic commits.

Every write goes to a new folder, and a small JSON manifest then lists the folders that make up each table. Readers
see the previous snapshot until that manifest is published, so a partially written table or partition is never
visible. Files are never overwritten.

Each folder gets an ownership marker before any data is written to it. From these markers and the manifest, any later
run can determine exactly which paths have `expired`, including orphaned files from interrupted runs.
"""

import copy
import json
import logging
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hearthgrid.scratch import new_scratch_path
from hearthgrid.sources.folders import Folder, own_files

Partitions = Iterable[date | int]

OWNER_MARKER = "_OWNER"
_DATA_FOLDER_PATTERN = re.compile(r"_write=v([0-9]+)-[0-9a-f]{12}")
_DATA_FILE_PATTERN = re.compile(
    r"part-[0-9]+-[0-9a-f-]{36}.*[.]parquet|_SUCCESS|_temporary"
)
_MANIFEST_PATTERN = re.compile(r"[0-9]{9}[.]json")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


class Warehouse:
    """The tables of one job. Each root supports a single writer at a time; a concurrent writer fails on commit.

    The latest `kept_copies` superseded snapshots of each table are retained so that in-flight reads can finish.
    """

    def __init__(self, spark: SparkSession, root: str, kept_copies: int = 1):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._in_transaction = False
        self._exposed: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {}
        self._kept_copies = kept_copies
        self._manifest = {"version": 0, "tables": {}, "notes": {}, "replaced": {}}
        if manifest_names := self._committed():
            self._manifest |= json.loads(self._manifests.read_text(manifest_names[-1]))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def notes(self) -> dict:
        """The job's progress metadata. Changes made in a transaction are committed with its tables."""
        return self._manifest["notes"]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically. Inside it, this instance reads its own uncommitted writes.

        Within a transaction, different tables may be written from different threads.
        """
        if self._in_transaction:
            yield
            return
        previous_manifest = copy.deepcopy(self._manifest)
        self._in_transaction = True
        self._manifest["version"] += 1
        try:
            yield
            self._publish(previous_manifest)
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._in_transaction = False
        for view, (table, transform) in self._exposed.items():
            if self._manifest["tables"][table] != previous_manifest["tables"].get(
                table
            ):
                transform(self.read(table)).createOrReplaceTempView(view)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a whole table, and return it as stored."""
        with self.transaction():
            folder = self._fresh_folder(table)
            rows.write.mode("append").parquet(f"{self.root}/{table}/{folder}")
            self._manifest["tables"][table] = {
                "schema": rows.schema.jsonValue(),
                "folders": [folder],
            }
        return self.read(table)

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partitions: Partitions,
        by: str = "scrape_day",
    ) -> None:
        """Replace only the given partitions of a table. Empty partitions are also recorded as complete."""
        self._write_partitions(table, rows, partitions, by, append=False)

    @contextmanager
    def replacing_partitions(
        self,
        table: str,
        rows: DataFrame,
        partitions: Partitions,
        aside: str,
        by: str = "scrape_day",
    ) -> Iterator[DataFrame]:
        """Replace the given partitions, quarantining rows with a null partition key and yielding their `aside` column.

        That column is excluded from the table schema. This lets one pass populate a table and its small quarantine.
        """
        with self.transaction():
            folder = self._write_partitions(
                table, rows, partitions, by, append=False, aside=aside
            )
            subfolder = f"{by}={_NULL_PARTITION}"
            schema = rows.select(aside).schema
            has_nulls = subfolder in Folder(self.spark, folder).names()
            yield (
                self.spark.read.schema(schema).parquet(f"{folder}/{subfolder}")
                if has_nulls
                else self._empty(schema)
            )
            own_files.remove(self.spark, folder, subfolder)

    def append_partitions(
        self,
        table: str,
        rows: DataFrame,
        partitions: Partitions,
        by: str = "scrape_day",
    ) -> None:
        """Append rows to the given partitions without rewriting existing files."""
        self._write_partitions(table, rows, partitions, by, append=True)

    def forget(self, table: str) -> None:
        """Drop a table from the manifest if it exists, without deleting its files."""
        with self.transaction():
            self._manifest["tables"].pop(table, None)

    def days(self, table: str) -> dict[date, int]:
        """Map each completed daily partition to the version that last wrote it, in date order."""
        metadata = self._partitions(table)
        return {
            date.fromisoformat(day): metadata[day]["version"]
            for day in sorted(metadata)
        }

    def read(self, table: str, partitions: Partitions | None = None) -> DataFrame:
        """Read a table with its recorded schema. With `partitions`, all others are pruned before file listing."""
        if table not in self:
            raise LookupError(f"{self.root} has no table {table}")
        schema = StructType.fromJson(self._manifest["tables"][table]["schema"])
        paths = [
            f"{self.root}/{table}/{folder}"
            for folder in self._folders(table, partitions)
        ]
        if not paths:
            return self._empty(schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*paths).select(*schema.names)

    def read_or_empty(
        self, table: str, schema: StructType, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet, as on a job's first run."""
        return self.read(table, partitions) if table in self else self._empty(schema)

    def expose(
        self,
        table: str,
        view: str,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Register a table as a temp view, applying `transform`. Commits through this instance refresh the view."""
        transform(self.read(table)).createOrReplaceTempView(view)
        self._exposed[view] = (table, transform)

    def withdraw(self, view: str) -> None:
        """Drop a temp view if it exists."""
        self._exposed.pop(view, None)
        self.spark.catalog.dropTempView(view)

    def superseded(self) -> list[str]:
        """List warehouse folders that no table references: superseded snapshots and orphans from failed writes."""
        return [f"{self.root}/{path}" for path in self._unused(through=math.inf)]

    def expired(self) -> list[str]:
        """List the paths that are safe to delete, regardless of which run wrote them.

        These are old manifests and superseded folders, excluding retained snapshots. If such a folder also contains
        externally added files, only the files owned by the warehouse are listed.
        """
        return [f"{uri}/{subpath}".rstrip("/") for uri, subpath in self._expired()]

    def expire(self) -> None:
        """Delete the expired paths that were written by the current run.

        The library never deletes files from other runs. To clean those up, pass `expired` to the storage's own tools.
        """
        skipped_count = 0
        for uri, subpath in self._expired():
            if uri in own_files:
                own_files.remove(self.spark, uri, subpath)
            else:
                skipped_count += 1
        if skipped_count:
            log.warning(
                "earlier runs have left %d expired paths in %s",
                skipped_count,
                self.root,
            )

    def _expired(self) -> list[tuple[str, str]]:
        if self._in_transaction:
            raise RuntimeError("a copy expires only after its replacement is published")
        retained = {
            path
            for snapshots in self._manifest["replaced"].values()
            for paths in snapshots
            for path in paths
        }
        folders = [
            f"{self.root}/{path}"
            for path in self._unused(self._manifest["version"])
            if path not in retained
        ]
        manifests = [
            (f"{self._manifests.uri}/{name}", "")
            for name in self._committed()[: -1 - self._kept_copies]
        ]
        return [
            (uri, subpath) for uri in folders for subpath in self._own_parts(uri)
        ] + manifests

    def _unused(self, through: float) -> Iterator[str]:
        """Yield owned, unreferenced folders up to version `through`. Later versions may belong to a running job."""
        for table in Folder(self.spark, self.root).names():
            referenced = _referenced_folders(self._manifest, table)
            for name in Folder(self.spark, f"{self.root}/{table}").names():
                path = f"{table}/{name}"
                version_match = _DATA_FOLDER_PATTERN.fullmatch(name)
                if (
                    version_match
                    and int(version_match[1]) <= through
                    and path not in referenced
                ):
                    folder = Folder(self.spark, f"{self.root}/{path}")
                    if (
                        OWNER_MARKER in folder.names()
                        and folder.read_text(OWNER_MARKER) == path
                    ):
                        yield path

    def _own_parts(self, uri: str) -> list[str]:
        """Return the relative paths that the warehouse wrote in a folder, or `[""]` if it contains nothing else."""
        names = [
            name for name in Folder(self.spark, uri).names() if name != OWNER_MARKER
        ]
        owned_paths = []
        for name in names:
            if _DATA_FILE_PATTERN.fullmatch(name):
                owned_paths.append(name)
            elif "=" in name and Folder(self.spark, f"{uri}/{name}").exists():
                owned_paths += [
                    f"{name}/{subpath}".rstrip("/")
                    for subpath in self._own_parts(f"{uri}/{name}")
                ]
        return [""] if owned_paths == names else owned_paths

    def _committed(self) -> list[str]:
        return [
            name
            for name in self._manifests.names()
            if _MANIFEST_PATTERN.fullmatch(name)
        ]

    def _publish(self, previous_manifest: dict) -> None:
        replaced = self._manifest["replaced"]
        for table in previous_manifest["tables"]:
            if superseded := sorted(
                _referenced_folders(previous_manifest, table)
                - _referenced_folders(self._manifest, table)
            ):
                replaced[table] = [superseded, *replaced.get(table, [])][
                    : self._kept_copies
                ]
        name = f"{self._manifest['version']:09d}.json"
        # A name collision is not enough to detect a concurrent commit, as the other job may have expired that manifest.
        if max(self._committed(), default="") > name:
            raise FileExistsError(f"{self.root} was written by another job")
        self._manifests.publish_text(name, json.dumps(self._manifest))
        own_files.add(f"{self._manifests.uri}/{name}")

    def _empty(self, schema: StructType) -> DataFrame:
        return (
            self.spark.range(0)
            .select(lit(None).cast(schema).alias("row"))
            .select("row.*")
        )

    def _partitions(self, table: str) -> dict[str, dict]:
        return self._manifest["tables"].get(table, {}).get("partitions", {})

    def _folders(self, table: str, partitions: Partitions | None) -> list[str]:
        metadata = self._partitions(table)
        selected = (
            metadata.keys()
            if partitions is None
            else metadata.keys() & map(str, partitions)
        )
        unpartitioned = self._manifest["tables"][table].get("folders", [])
        return unpartitioned + [
            folder
            for value in sorted(selected)
            for folder in metadata[value]["folders"]
        ]

    def _fresh_folder(self, table: str) -> str:
        name = f"_write=v{self._manifest['version']}-{uuid.uuid4().hex[:12]}"
        folder = Folder(self.spark, f"{self.root}/{table}/{name}")
        folder.publish_text(OWNER_MARKER, f"{table}/{name}")
        own_files.add(folder.uri)
        return name

    def _write_partitions(
        self,
        table: str,
        rows: DataFrame,
        partitions: Partitions,
        by: str,
        append: bool,
        aside: str | None = None,
    ) -> str:
        subfolders = {str(value): f"{by}={value}" for value in partitions}
        with self.transaction():
            folder = self._fresh_folder(table)
            uri = f"{self.root}/{table}/{folder}"
            rows.write.mode("append").partitionBy(by).parquet(uri)
            written = {name for name in Folder(self.spark, uri).names() if "=" in name}
            if unexpected := written.difference(
                subfolders.values(), [f"{by}={_NULL_PARTITION}"] if aside else []
            ):
                raise ValueError(
                    f"rows for {table} lie outside the partitions being written: {sorted(unexpected)}"
                )

            metadata = self._partitions(table)
            for value, subfolder in subfolders.items():
                existing_folders = (
                    metadata[value]["folders"] if append and value in metadata else []
                )
                new_folders = [f"{folder}/{subfolder}"] if subfolder in written else []
                metadata[value] = {
                    "version": self._manifest["version"],
                    "folders": existing_folders + new_folders,
                }
            schema = StructType([field for field in rows.schema if field.name != aside])
            self._manifest["tables"][table] = {
                "schema": schema.jsonValue(),
                "partitions": metadata,
            }
        return uri


def _referenced_folders(manifest: dict, table: str) -> set[str]:
    table_metadata = manifest["tables"].get(table, {})
    entries = [table_metadata, *table_metadata.get("partitions", {}).values()]
    return {
        f"{table}/{folder.split('/')[0]}"
        for entry in entries
        for folder in entry.get("folders", [])
    }
