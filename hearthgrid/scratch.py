"""Materialize intermediate results in the cluster's shared checkpoint folder, where they survive executor loss.

A result is written as Parquet when it is read more than once, or when its size determines how a later step
runs. Unlike a cached or checkpointed DataFrame, it then provides size statistics and supports column pruning.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthgrid.sources.folders import TemporaryFolder

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_cleanup_before: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_cleanup_lock = Lock()


@dataclass(frozen=True)
class StagedResult:
    """A DataFrame materialized to scratch storage, with the row count and metrics observed during the write."""

    rows: DataFrame
    path: str
    count: int
    metrics: dict[str, Any]


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(
            spark, get_scratch_root(spark), "hearthgrid"
        ).uri
    return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root, cleaned up when the enclosing scope or the application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate in streaming jobs."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), "hearthgrid")
    token = _scope_folder.set(folder.uri)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def small_batches(spark: SparkSession, most_bytes: str) -> Iterator[None]:
    """Limit the size of Arrow batches sent to Python workers in this block, unless the session sets its own limit.

    The limit is thread-local: it applies only to jobs submitted by this thread and its `run_concurrently` actions.
    """
    context = spark.sparkContext
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = context.getLocalProperty(config_key)
    context.setLocalProperty(config_key, most_bytes)
    try:
        yield
    finally:
        context.setLocalProperty(config_key, previous_value)


@contextmanager
def shuffles_discarded(spark: SparkSession) -> Iterator[None]:
    """Delete each step's shuffle files as soon as its result is written, instead of waiting for JVM garbage collection.

    The setting is session-wide but does not affect results. Blocks in concurrent threads may exit
    in any order; the last to exit restores the original value.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with _cleanup_lock:
        _cleanup_before.setdefault(spark, []).append(spark.conf.get(config_key))
        spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(config_key, _cleanup_before[spark].pop())


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, truncating their lineage."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate results."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        return _write_and_read(compute(), path)


def stage(rows: DataFrame, **metrics: Column) -> StagedResult:
    """Materialize rows, counting them and computing the aggregates in `metrics` in the same pass."""
    path = new_scratch_path(rows.sparkSession, "step")
    observation = Observation()
    aggregates = [value.alias(name) for name, value in metrics.items()]
    materialized = _write_and_read(
        rows.observe(observation, F.count("*").alias("_count"), *aggregates), path
    )
    observed_metrics = observation.get
    return StagedResult(
        materialized, path, observed_metrics.pop("_count"), observed_metrics
    )


class ScratchTable:
    """A materialized result that persists across scratch scopes. Its storage is freed when it is replaced or dropped."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def replace(
        self, spark: SparkSession, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        folder = TemporaryFolder(spark, _get_application_folder(spark), "table")
        with scratch_scope(spark):
            materialized = _write_and_read(compute(), f"{folder.uri}/rows")
        self.drop()
        self._folder = folder
        return materialized

    def drop(self) -> None:
        if self._folder:
            self._folder.remove()
        self._folder = None


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
