import json

import pytest

from hearthgrid.cli import main
from hearthgrid.streaming.unpacking import read_unpacked_records
from tests.made_up import append_table_file, rental, sale, default_surroundings


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert (
        "nearest_store: The closest grocery store" in help_text
        and ": \n" not in help_text
    )


def test_daily_run_uses_surroundings_loaded_from_files(spark, tables, tmp_path, capsys):
    surroundings = default_surroundings()
    bands = [
        band | {"mode": band["commute_mode"], "shape": json.loads(band["shape"])}
        for band in surroundings["isochrones"]
    ]
    files = {
        "bands.json": json.dumps(bands),
        "stores.csv": 'name,latitude,longitude\r\n"Shop, The",51.0,-114.0\r\n',
    }
    for feature in surroundings["flood_features"]:
        files[f"{feature['return_period']}.geojson"] = (
            f'{{"features": [{{"geometry": {feature["shape"]}}}]}}'
        )
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    data_dir = tables(sale_listings=[sale(1, longitude="-114.015")])

    main(
        f"""surroundings --output {tmp_path}/around --bands {tmp_path}/bands.json --bands-are-array
            --stores {tmp_path}/stores.csv
            --flood 20 {tmp_path}/20.geojson --flood 100 {tmp_path}/100.geojson""".split()
    )
    main(
        f"daily sale --input {data_dir} --output {tmp_path}/out --surroundings {tmp_path}/around".split()
    )

    report = (tmp_path / "out/reports/commuter/new.html").read_text()
    assert "Shop, The" in report and "1 in 20 flood risk" in report
    assert (
        "data-listing" not in (tmp_path / "out/reports/premium/full.html").read_text()
    )

    main(
        [
            "sql",
            "--output",
            f"{tmp_path}/out",
            "SELECT link FROM commuter_candidates JOIN sale_flood USING (mls_id)",
        ]
    )
    assert "https://sale.example/homes/1" in capsys.readouterr().out


def test_archive_backfill_unpack_and_query_commands(spark, tables, tmp_path, capsys):
    data_dir = tables(
        sale_listings=[sale(1, 1), sale(1, 2)], rental_listings=[rental(1)]
    )

    main(f"archive --input {data_dir} --output {tmp_path}/zips".split())
    main(f"backfill sale --input {tmp_path}/zips --output {tmp_path}/out".split())
    main(
        f"unpack --input {tmp_path}/zips --output {tmp_path}/raw --files-per-batch 3".split()
    )
    main(
        f"query sale_building_fields --input {data_dir} --output {tmp_path}/fields".split()
    )

    assert "wrote 2 days" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/fields").count() == 2
    unpacked_df = read_unpacked_records(spark, f"{tmp_path}/raw")
    assert sorted(row.feed for row in unpacked_df.collect()) == [
        "rental",
        "sale",
        "sale",
    ]


def test_follow_retains_superseded_directories_for_later_cleanup(
    spark, tables, tmp_path, capsys
):
    data_dir = tables(sale_listings=[sale(1, 1)])
    append_table_file(data_dir, "sale_listings", [sale(1, 2)])

    main(
        f"follow sale --input {data_dir} --output {tmp_path} --files-per-batch 1".split()
    )
    main(f"superseded sale --output {tmp_path}".split())

    assert (
        sum("/sale/current/" in path for path in capsys.readouterr().out.splitlines())
        == 1
    )


def test_find_and_graph_commands(spark, tables, tmp_path, capsys):
    nodes = [
        {"node_id": i, "lon": i / 100, "lat": 0.0, "way_id": 1, "seq": i}
        for i in range(3)
    ]
    map_tables = {
        "map_nodes": nodes,
        "map_way_nodes": nodes,
        "map_ways": [{"way_id": 1, "highway": "primary"}],
    }
    data_dir = tables(
        sale_listings=[sale(4711, publicremarks="Has a yard."), sale(4712)],
        **map_tables,
    )

    main(f"find yard --input {data_dir}".split())
    main(f"graph --input {data_dir} --output {tmp_path}".split())

    stdout = capsys.readouterr().out
    assert (
        "4711" in stdout and "4712" not in stdout and "2 junctions, 1 edges" in stdout
    )


def test_archive_writes_only_requested_day(spark, tables, tmp_path):
    data_dir = tables(
        sale_listings=[sale(1, 1), sale(1, 2)], rental_listings=[rental(1, 2, page=4)]
    )

    main(f"archive --input {data_dir} --output {tmp_path} --day 2024-03-02".split())

    assert sorted(path.name for path in tmp_path.rglob("*.zip")) == [
        "rental_2024-03-02_page_4.zip",
        "rental_2024-03-02_page_5.zip",
        "sale_2024-03-02_maxprice_00400000.zip",
    ]
