import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hearthgrid.operators import joins
from hearthgrid.session import build_session
from hearthgrid.sources.warehouse import Warehouse
from tests.awkward import build_edge_case_rows
from tests.made_up import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # On small test data, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        # Results must not depend on the time zone, so use one with a DST transition in the sample's date range.
        "spark.sql.session.timeZone": "America/Denver",
    }
    # Retry failed tasks once, to mirror task retries on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables with enough listings for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, small_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory containing the small sample plus edge-case rows for every rule."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), base=small_dir, **build_edge_case_rows()
    )


@pytest.fixture
def tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes rows as input tables to a new directory. Unspecified tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def set_for_test(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, str], None]:
    """Return a function that overrides a Spark config value for the duration of the test."""

    def set_conf(key: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, key, spark.conf.get(key)))
        spark.conf.set(key, value)

    return set_conf


@pytest.fixture(params=["broadcast", "salted"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with broadcast joins, then with salted joins (broadcast disabled, most keys treated as hot)."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SHARD", 10)
