"""Tests for warehouse retention: which files expire and which run may delete them."""

import shutil
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest

from hearthgrid.cli import main
from hearthgrid.feeds import SALE
from hearthgrid.plans.serving.retention import daily_storage_retention, rows_on_disk
from hearthgrid.sources import warehouse as warehouses
from hearthgrid.sources.folders import OwnedFileRegistry
from hearthgrid.sources.tables import stream_table
from hearthgrid.sources.warehouse import Warehouse
from hearthgrid.streaming.runner import start_transactional_stream
from tests.made_up import append_table_file, march, rental, sale, default_surroundings


@pytest.fixture
def new_run(spark, tmp_path, monkeypatch) -> Callable[..., Warehouse]:
    """Return a factory that reopens the warehouse with an empty owned-file registry, simulating a new process."""

    def open_warehouse(**options) -> Warehouse:
        monkeypatch.setattr(warehouses, "own_files", OwnedFileRegistry())
        return Warehouse(spark, f"{tmp_path}/sale", **options)

    return open_warehouse


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def delete_paths_externally(uris: list[str]) -> None:
    for path in map(local, uris):
        shutil.rmtree(path) if path.is_dir() else path.unlink()


def test_run_deletes_only_its_own_versions_and_stale_writer_still_fails(
    spark, new_run, tmp_path, capsys
):
    earlier_run = new_run()
    first_df = earlier_run.replace("table", spark.range(1))
    later_run = new_run()
    for row_count in (20, 300, 4000):
        later_run.replace("table", spark.range(row_count))
        later_run.expire()

    assert (
        first_df.count(),
        later_run.read("table").count(),
        rows_on_disk(later_run, "table"),
    ) == (1, 4000, 4301)
    main(f"expired sale --output {tmp_path}".split())
    folder, manifest = capsys.readouterr().out.splitlines()
    assert "/table/_write=v1-" in folder and manifest.endswith(
        "/_manifests/000000001.json"
    )
    with pytest.raises(FileExistsError):
        earlier_run.replace("table", spark.range(9))


def test_deleting_expired_paths_after_each_run_retains_at_most_two_versions(
    spark, tables, new_run
):
    data_dir = tables()
    for listing_id in range(30):
        append_table_file(data_dir, SALE.table, [sale(listing_id)])
        run = new_run()
        start_transactional_stream(
            stream_table(spark, data_dir, SALE.table, schema="id bigint"),
            run,
            partial(run.replace, "ids"),
        )
        delete_paths_externally(run.expired())

        assert (
            len(list(local(run.root).glob("ids/*")))
            == len(list(local(run.root).glob("_manifests/*.json")))
            <= 2
        )
    assert new_run().read("ids").collect() == [(29,)]


def test_aborted_writes_expire_but_unmanaged_files_and_active_writes_do_not(
    spark, new_run
):
    new_run().replace_partitions(
        "days", spark.range(2).selectExpr("id", "id AS day"), [0, 1], by="day"
    )
    aborted_run = new_run()
    with pytest.raises(KeyboardInterrupt), aborted_run.transaction():
        aborted_run.replace("never_published", spark.range(5))
        assert new_run().expired() == []
        raise KeyboardInterrupt

    root = local(aborted_run.root)
    (old_dir,) = root.glob("days/*")
    backup = shutil.copytree(old_dir, root / "days/_write=v1-0123456789ab")
    notes = [
        root / "notes.txt",
        root / "days/notes.txt",
        old_dir / "day=0/notes.txt",
        root / "_manifests/notes.json",
    ]
    for note in notes:
        note.write_text("kept by hand")
    unmanaged_paths = [*notes, *backup.rglob("*")]

    run = new_run(kept_copies=0)
    run.replace_partitions(
        "days", spark.range(1).selectExpr("7 AS id", "id AS day"), [0, 1], by="day"
    )
    delete_paths_externally(run.expired())

    assert all(path.exists() for path in unmanaged_paths) and run.expired() == []
    assert not list(old_dir.rglob("*.parquet")) and not list(
        root.glob("never_published/*")
    )
    assert new_run().read("days").collect() == [(7, 0)]


def test_expire_raises_before_replacement_is_committed(spark, warehouse):
    warehouse.replace("table", spark.range(1))
    with pytest.raises(RuntimeError, match="published"), warehouse.transaction():
        warehouse.replace("table", spark.range(2))
        warehouse.expire()
    assert warehouse.read("table").count() == 1


def test_daily_runs_retain_only_one_previous_version(spark, tables):
    sales = [sale(i, day) for day in (1, 2, 4) for i in range(day)] + [
        sale(9, 4, longitude="-114.015")
    ]
    rentals = [
        rental(1, 1),
        rental(2, 1),
        rental(1, 2),
        rental(3, 2),
        rental(4, 3, type="Storage"),
    ]

    report = daily_storage_retention(
        spark,
        tables(sale_listings=sales, rental_listings=rentals, **default_surroundings()),
    )

    assert sorted(report.collect()) == [
        ("rental", march(1), 2, 0, 0, 2, 2),
        ("rental", march(2), 2, 0, 1, 4, 4),
        ("rental", march(3), 0, 0, 0, 2, 2),
        ("sale", march(1), 1, 0, None, 1, 1),
        ("sale", march(2), 2, 0, None, 3, 3),
        ("sale", march(4), 5, 1, None, 7, 7),
    ]
