"""Tests for reading large GeoJSON files in byte ranges."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from hearthgrid.plans.flood.staging import PUBLISHED_FEATURES, stage_published_maps
from hearthgrid.sources import json_arrays
from hearthgrid.sources.exchange import write_feature_collections
from hearthgrid.sources.json_arrays import MalformedJsonError, read_array_elements
from hearthgrid.sources.warehouse import Warehouse
from tests.made_up import make_dataframe, polygon, rectangle

# String contents that a parser could mistake for JSON syntax.
ADVERSARIAL_STRINGS = [
    '"',
    "\\",
    '\\"',
    "\\" * 40,
    '"features":[',
    "},{",
    "]}",
    ",",
    "é🏡",
    "\n",
    "",
]
JSON_FORMAT_OPTIONS = [
    {"separators": (",", ":")},
    {"indent": "\t", "separators": (" \r\n,", " " * 9 + ":\n")},
]


@pytest.fixture
def ranges_of(monkeypatch):
    def set_range_size(size: int) -> None:
        monkeypatch.setattr(json_arrays, "MOST_RANGE_BYTES", size)
        monkeypatch.setattr(json_arrays, "PEEK_BYTES", 5)

    return set_range_size


def random_value(rng: random.Random, depth: int) -> object:
    kind = rng.randrange(4 if depth else 2)
    if kind < 2:
        return (
            "".join(rng.choices(ADVERSARIAL_STRINGS, k=3))
            if kind
            else rng.choice([None, True, -1.5e-7, 12])
        )
    values = [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return (
        values if kind == 2 else dict(zip(["features", *ADVERSARIAL_STRINGS], values))
    )


@pytest.mark.parametrize("size", [1, 7, 64, 100_000])
def test_read_array_elements_matches_json_parser_for_any_range_size(
    spark, tmp_path, ranges_of, size
):
    ranges_of(size)
    rng, expected = random.Random(size), []
    for i in range(12):
        members = [
            (key, [random_value(rng, 2)] * 2)
            for key in ("bbox", 'x"features', "features ")
        ]
        members += [
            ("features", [random_value(rng, 3) for _ in range(i)]),
            ("crs", {"features": [1, 2]}),
        ]
        collection = dict(rng.sample(members, 5))
        text = json.dumps(
            collection, ensure_ascii=i % 2, **rng.choice(JSON_FORMAT_OPTIONS)
        )
        text = (
            f"\ufeff {text}\n"
            if i == 3
            else text.replace('"features"', '"feat\\u0075res"', i % 3 - 1)
        )
        Path(tmp_path, f"{i:02d}.json").write_text(text, encoding="utf-8")
        expected += enumerate(collection["features"])
    Path(tmp_path, "_SUCCESS").touch()

    actual = sorted(read_array_elements(spark, str(tmp_path), "features").collect())

    assert [(row.element_no, json.loads(row.json)) for row in actual] == expected


def test_minified_file_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_arrays, "MOST_RANGE_BYTES", json_arrays.LEAST_RANGE_BYTES)
    features = [
        {"id": i, "geometry": json.loads(polygon(rectangle(i / 7, 0, i, 1)))}
        for i in range(20_000)
    ]
    file = tmp_path / "the map.geojson"
    file.write_text(
        json.dumps(
            {"type": "FeatureCollection", "features": features}, separators=(",", ":")
        )
    )

    actual = (
        read_array_elements(spark, str(file), "features")
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert [json.loads(row.json) for row in sorted(actual)] == json.loads(
        file.read_text()
    )["features"]
    assert len({row.task for row in actual}) >= 8


# Each entry is the content of a deliberately malformed file.
MALFORMED_JSON = [
    "",
    '{"features":[{},{}',
    '{"features":[{}]',
    '{"features":[],"a":"}',
    '{"features":[]}x',
]
MALFORMED_JSON += [
    '{"features":[]}{}',
    '{"features":{"a":[1]}}',
    '[{"features":[]}]',
    '{"features":[],"features":[]}',
]


def test_malformed_file_raises_before_reading_elements(spark, tmp_path, ranges_of):
    ranges_of(4)
    for i, text in enumerate(MALFORMED_JSON):
        Path(tmp_path, f"{i}.json").write_text(text)
        with pytest.raises(MalformedJsonError, match=f"{i}.json"):
            read_array_elements(spark, f"{tmp_path}/{i}.json", "features")


def test_scenario_is_written_as_single_line_sorted_by_feature_id(spark, tmp_path):
    shape = {
        "type": "Polygon",
        "coordinates": [rectangle(0.1 + 0.2, -5e-324, 1e21, 51.00000000000001)],
    }
    features = [
        {
            "feature_id": 2**63 - 1,
            "shape": json.dumps(shape, indent=1),
            "attributes": '{\n"note": "two\\nlines"}',
        },
        {"feature_id": 10, "shape": "[1]", "attributes": "{} {}"},
        {"feature_id": 9, "shape": '{"cut', "attributes": None},
    ]
    scenario_df = make_dataframe(
        spark, "flood_features", [row | {"return_period": 20} for row in features]
    )

    output_dirs = write_feature_collections(scenario_df, str(tmp_path))

    (file,) = Path(output_dirs[20]).iterdir()
    (line,) = file.read_text().splitlines()
    assert [
        (feature["id"], feature["geometry"], feature["properties"])
        for feature in json.loads(line)["features"]
    ] == [
        (9, None, None),
        (10, None, None),
        (2**63 - 1, shape, {"note": "two\nlines"}),
    ]


def test_malformed_file_fails_load_and_leaves_table_unchanged(
    spark, warehouse, tmp_path
):
    texts = {
        "whole": '{"features": [{"id": "a", "geometry": {"type": "Point"}}, null]}',
        "cut": '{"features": [{"id"',
    }
    texts |= {"garbled": '{"features": [{"id": 1 2}]}', "gap": '{"features": [{},]}'}
    for name, text in texts.items():
        Path(tmp_path, name).write_text(text)
    stage_published_maps(warehouse, {100: f"{tmp_path}/whole"})

    for name, reason in {
        "cut": "cut off",
        "garbled": "no JSON object",
        "gap": "lacks a value",
    }.items():
        with pytest.raises(Exception, match=reason):
            stage_published_maps(
                warehouse, {20: f"{tmp_path}/whole", 100: f"{tmp_path}/{name}"}
            )

    stored_df = Warehouse(spark, warehouse.root).read(PUBLISHED_FEATURES)
    assert sorted(stored_df.collect()) == [
        (0, "a", '{"type":"Point"}', 100),
        (1, None, None, 100),
    ]
