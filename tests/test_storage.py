import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from hearthgrid import scratch
from hearthgrid.plans.flood.loading import FLOOD_MAP, UNUSABLE_FEATURES, load_scenario
from hearthgrid.plans.surroundings.bands import INVALID_BANDS_TABLE, load_bands
from hearthgrid.sources import exchange
from hearthgrid.sources.folders import Folder
from hearthgrid.sources.named_files import FileLayout, publishing, write_named_files
from hearthgrid.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.made_up import flood, make_dataframe, march, polygon, rectangle


def make_daily_df(spark, *days: int):
    return spark.createDataFrame(
        [(day, march(day)) for day in days], "value int, scrape_day date"
    )


def test_failed_transaction_rolls_back(spark, warehouse):
    warehouse.replace("one", spark.range(1))
    with pytest.raises(Exception, match="halfway"), warehouse.transaction():
        warehouse.replace("one", spark.range(5))
        warehouse.notes["progress"] = 1
        warehouse.replace(
            "other", spark.range(1).selectExpr("string(raise_error('halfway')) AS id")
        )

    for reader in (warehouse, Warehouse(spark, warehouse.root)):
        assert reader.read("one").count() == 1
        assert "other" not in reader and not reader.notes
    assert [Path(folder).parent.name for folder in warehouse.superseded()] == [
        "one",
        "other",
    ]


def test_date_partitions_are_overwritten_independently(spark, warehouse):
    warehouse.replace_partitions(
        "table", make_daily_df(spark, 1, 2), [march(1), march(2)]
    )
    first_day_files = warehouse.read("table", [march(1)]).inputFiles()
    warehouse.replace_partitions("table", make_daily_df(spark, 3), [march(2), march(3)])
    warehouse.append_partitions("table", make_daily_df(spark, 3), [march(3)])

    reopened = Warehouse(spark, warehouse.root)
    assert list(reopened.days("table")) == [march(1), march(2), march(3)]
    assert sorted(row.value for row in reopened.read("table").collect()) == [1, 3, 3]
    assert reopened.read("table", [march(1)]).inputFiles() == first_day_files
    assert reopened.read("table", [march(2)]).dtypes == make_daily_df(spark).dtypes


def test_rows_outside_target_partitions_raise(spark, warehouse):
    with pytest.raises(ValueError, match="2024-03-02"):
        warehouse.replace_partitions("table", make_daily_df(spark, 1, 2), [march(1)])
    assert "table" not in warehouse


def test_second_writer_fails_on_commit_conflict(spark, warehouse):
    second_writer = Warehouse(spark, warehouse.root)
    warehouse.replace("table", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace("table", spark.range(2))
    assert Warehouse(spark, warehouse.root).read("table").count() == 1


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    unscoped = scratch.stage(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped,) = scratch.run_concurrently(
            spark, lambda: scratch.stage(spark.range(4), top=F.max("id"))
        )
        assert (scoped.count, scoped.metrics) == (4, {"top": 3})

    assert not Folder(spark, scoped.path).names()
    assert unscoped.rows.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_preserves_existing_file(spark, tmp_path):
    layout = FileLayout("[", ",", "]")
    numbers = spark.range(3).selectExpr(
        "'in/numbers.json' AS file_path", "id", "string(id) AS text"
    )
    write_named_files(numbers, str(tmp_path), layout, ["id"])
    with pytest.raises(Exception, match="encode"):
        write_named_files(
            numbers.limit(1), str(tmp_path), FileLayout("[", ",", tail=None)
        )

    assert sorted(path.name for path in tmp_path.rglob("*")) == ["in", "numbers.json"]
    assert (tmp_path / "in/numbers.json").read_text() == "[0,1,2]"


def test_worker_crash_during_write_leaves_no_partial_files(spark, tmp_path):
    with publishing(spark, str(tmp_path)) as publisher:

        def write_report(_) -> None:
            with publisher.open("report.txt") as out:
                out.write(b"first half, ")
                out.flush()
                if TaskContext.get().attemptNumber() == 0:
                    os._exit(1)
                out.write(b"second half")

        spark.range(0, 1, numPartitions=1).foreach(write_report)

    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "report.txt": "first half, second half"
    }


SPECIAL_CHARACTERS = st.sampled_from(list('a,"\\\r\n\t #\x00\ufeff🏡'))
NAMES = st.none() | st.text(
    SPECIAL_CHARACTERS | st.characters(codec="utf-8"), max_size=6
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(NAMES, st.none() | st.floats(), st.floats(-180, 180)),
        min_size=60,
        max_size=60,
    )
)
def test_store_csv_round_trip(spark, stores):
    path = scratch.new_scratch_path(spark, "csv")
    exchange.write_store_csv(
        spark.createDataFrame(stores, exchange.STORE_CSV_SCHEMA), path
    )
    expected = [(name or None, *point) for name, *point in stores]
    assert sorted(
        map(repr, map(tuple, exchange.read_store_csv(spark, path).collect()))
    ) == sorted(map(repr, expected))


def test_bands_load_from_json_array(spark, warehouse, tmp_path):
    shapes = [
        json.loads(polygon(rectangle(0, 0, 0.1 + 0.2, 1))),
        {"type": "Point", "coordinates": [0, 0]},
        None,
    ]
    records = [
        {"place_name": "work", "mode": "CAR", "cutoff_time": 10, "shape": shape}
        for shape in shapes
    ]
    Path(tmp_path, "bands.json").write_text(json.dumps(records, indent=2))

    for _ in range(2):
        bands = load_bands(warehouse, str(tmp_path / "bands.json"), is_array=True)

    assert [(row.commute_mode, row.rings) for row in bands.collect()] == [
        ("CAR", shapes[0]["coordinates"])
    ]
    assert {row.reasons for row in warehouse.read(INVALID_BANDS_TABLE).collect()} == {
        "not_a_polygon",
        "no_geometry",
    }


def test_load_scenario_supports_append_and_full_refresh(spark, warehouse, tmp_path):
    features = make_dataframe(
        spark, "flood_features", flood(polygon(rectangle(0, 0, 1, 1)), "{cut off")
    )
    (collection_path,) = Path(
        exchange.write_feature_collections(features, str(tmp_path))[100]
    ).iterdir()
    assert len(json.loads(collection_path.read_text())["features"]) == 2

    load_scenario(warehouse, 500, str(collection_path))
    load_scenario(warehouse, 100, str(collection_path), start_afresh=True)
    initial_files = set(warehouse.read(FLOOD_MAP).inputFiles())
    for _ in range(2):
        load_scenario(warehouse, 20, str(collection_path))

    assert initial_files < set(warehouse.read(FLOOD_MAP).inputFiles())
    assert_same_rows(
        warehouse.read(FLOOD_MAP).select("return_period").collect(), [(20,), (100,)]
    )
    invalid_df = warehouse.read(UNUSABLE_FEATURES).select("feature_id", "reasons")
    assert_same_rows(invalid_df.collect(), [("2", "no_geometry")] * 2)
