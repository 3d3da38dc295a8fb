import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from hearthgrid.llm import mixing
from hearthgrid.llm.mixing import Mixture, even_mixture, mix_sources, source_mixture
from hearthgrid.operators import joins
from tests.llm.corpus import table, with_colliding_columns, write_corpus


def reference_source_order(weights: dict[str, Fraction], num_slots: int) -> list[str]:
    block_counts, order = Counter(), []
    for slot in range(num_slots):
        released = [
            source
            for source, weight in weights.items()
            if math.floor(block_counts[source] / weight) <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source: math.ceil(
                    (block_counts[source] + 1) / weights[source]
                ),
            )
        )
        block_counts[order[-1]] += 1
    return order


def make_documents(spark, sizes: dict[str | None, int]):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        list(enumerate(sources)), "doc_id bigint, source string"
    )


def normalize_targets(targets: dict[str | None, float]) -> dict[str | None, Fraction]:
    total = sum(Fraction(str(target)) for target in targets.values())
    return {source: Fraction(str(target)) / total for source, target in targets.items()}


# Ordering by deadlines alone would let the first source of the second case run five blocks ahead.
@pytest.mark.parametrize(
    "targets", [(0.5, 0.3, 0.2), (10, *[1] * 10), (0.137, 0.611, 0.002, 0.25)]
)
def test_schedule_is_earliest_deadline_first_and_within_one_block_of_target(
    spark, plan, targets
):
    source_targets = {f"s{i}": target for i, target in enumerate(targets)}
    weights = {
        source: Fraction(str(target)) / round(sum(targets))
        for source, target in source_targets.items()
    }
    source = concat(lit("s"), col("id") % len(targets)).alias("source")
    documents = spark.range(2100 * len(targets)).select(
        col("id").alias("doc_id"), source
    )

    mixed = mix_sources(documents, Mixture(source_targets, block_size=3))
    rows = sorted(mixed.collect(), key=lambda row: row.position)

    in_mix = [row for row in rows if row.in_mix]
    order = [row.source for row in in_mix[::3]]
    *expected, exhausted_source = reference_source_order(weights, len(order) + 1)
    assert (
        order == expected
        and order.count(exhausted_source) == 700
        and "Python" not in plan(mixed)
    )
    assert [row.position for row in in_mix] == list(range(len(in_mix)))
    assert (
        len({row.doc_id for row in rows})
        == len({row.position for row in rows})
        == documents.count()
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    block_counts = Counter()
    for elapsed, source in enumerate(order, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[source] - weight * elapsed) < 1
            for source, weight in weights.items()
        )


def test_long_period_schedule_stays_within_one_block_of_target(spark):
    sizes = {
        "a": 12_007,
        "b": 9001,
        "c": 5003,
        "d": 4001,
        "e": 37,
        "f": 3,
        "g": 1,
        "h": 1,
    }
    weights = normalize_targets(sizes)

    rows = (
        mix_sources(make_documents(spark, sizes), Mixture(sizes, block_size=1))
        .orderBy("slot")
        .collect()
    )

    block_counts = Counter()
    for elapsed, row in enumerate(rows, 1):
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - weight * elapsed) < 1
            for source, weight in weights.items()
        )
        assert row.release == math.floor(row.block / weights[row.source])
        assert row.deadline == math.ceil((row.block + 1) / weights[row.source])
    assert [row.slot for row in rows if row.in_mix] == list(range(sum(sizes.values())))
    assert [row.source for row in rows] == reference_source_order(weights, len(rows))


@pytest.mark.parametrize(
    "targets",
    [(1, 1, 1, 97, 2, 2, 41, 41, 5, 3, *[1] * 20), (math.pi, 1, 1 / 3, 1 / 70, 1 / 90)],
)
def test_chunked_schedule_matches_sequential_reference(spark, monkeypatch, targets):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", 7)
    source_targets = {f"s{i}": target for i, target in enumerate(targets)}
    documents = make_documents(
        spark,
        {
            source: math.ceil(3 * target) + 2
            for source, target in source_targets.items()
        },
    )

    rows = mix_sources(documents, Mixture(source_targets, block_size=1)).collect()

    order = reference_source_order(
        normalize_targets(source_targets), max(row.slot for row in rows) + 1
    )
    assert len(rows) == documents.count()
    assert all(
        order[row.slot] == row.source
        and order[: row.slot].count(row.source) == row.block
        for row in rows
    )


def test_slot_assignment_handles_edge_case_rows(spark, either_join):
    sources = ["a"] * 6 + [None, None, "unnamed", "muted"]
    rows = [
        (i // 2 or None, "x" * 10**6 if i == 3 else None, None, source)
        for i, source in enumerate(sources)
    ]
    documents = with_colliding_columns(
        table(spark, "documents", rows), "row", "stream", "Slot", "count"
    )

    mixed = mix_sources(
        documents, Mixture({"a": 1, None: 1, "muted": 0, "absent": 0}, block_size=1)
    ).collect()

    slots = {
        source: sorted(row.slot for row in mixed if row.source == source)
        for source in ("a", "muted")
    }
    assert slots == {"a": [0, 2, 4, 6, 8, 10], "muted": [None]}
    assert sorted(row.slot for row in mixed if row.in_mix) == list(range(7))
    assert {(row.row, row.stream, row["count"]) for row in mixed} == {("decoy",) * 3}


def test_only_oversized_source_is_downsampled(spark, tmp_path):
    sizes = {"hot": 1500, "a": 199, "b": 200, "c": 97, "tiny": 1, None: 3, "d": 0}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(doc_id, None, None, source) for doc_id, source in enumerate(sources)]

    mixed = sorted(
        source_mixture(spark, write_corpus(tmp_path / "one", documents=rows)).collect()
    )

    assert Counter(row.source for row in mixed if row.in_mix) == Counter(
        sizes | {"hot": 1300}
    )
    assert mixed == sorted(
        source_mixture(
            spark, write_corpus(tmp_path / "other", documents=rows[::-1])
        ).collect()
    )
    assert source_mixture(spark, write_corpus(tmp_path / "empty")).isEmpty()


def test_many_equal_sized_sources_retain_all_rows(spark, tmp_path):
    sizes = {f"s{i}": 8 for i in range(2000)}
    documents = make_documents(spark, sizes)

    capped = corpus_pipeline.mix_to_target_weights(
        spark, documents, str(tmp_path)
    ).collect()

    assert [row.position for row in capped] == list(range(16_000))
    assert Counter(row.source for row in capped[:8000]) == dict.fromkeys(sizes, 4)
    assert mix_sources(documents, Mixture(sizes)).filter("in_mix").count() == 16_000


def test_long_tail_does_not_starve_large_sources(spark, either_join):
    # 90% of 7,510 documents is 6,759. The long tail has 4,510, leaving 1,124.5 (282 blocks) for each large source.
    sizes = {f"s{i}": 1 + i % 5 for i in range(1500)} | {
        "hot": 1800,
        "warm": 1200,
        None: 10,
    }
    documents = make_documents(spark, sizes)

    mixed = mix_sources(documents, even_mixture(documents)).collect()

    assert Counter(row.source for row in mixed if row.in_mix) == sizes | {
        "hot": 1128,
        "warm": 1128,
    }
    assert len({row.position for row in mixed}) == len(mixed) == 7510
    assert all(row.release <= row.slot < row.deadline for row in mixed)


@pytest.mark.parametrize(
    ("weights", "expected"),
    [
        ({"a": 0.5, "b": 0.3, None: 0.2}, {"a": 200, "b": 120, "s": 80}),
        (None, {"a": 100, "b": 100, "s": 200}),
    ],
)
def test_respects_configured_weights_and_length(spark, weights, expected):
    documents = make_documents(
        spark, {"a": 300, "b": 900} | {f"s{i}": 1 for i in range(200)}
    )
    mixed = corpus_pipeline.mix_to_target_weights(
        spark, documents, "", weights, length=400
    )
    assert Counter(row.source[0] for row in mixed.collect()) == expected


def test_rows_with_duplicate_or_null_ids_are_ordered_deterministically(spark):
    rows = [(doc_id, f"text {i}", None, "a") for i in range(30) for doc_id in (None, 7)]
    baseline, reordered = (
        mix_sources(table(spark, "documents", data), Mixture({"a": 1}))
        for data in (rows, rows[::-1])
    )
    assert (
        baseline.orderBy("position").collect()
        == reordered.orderBy("position").collect()
    )


@pytest.mark.parametrize(("hot_rows", "copies"), [(1000, 0), (10, 1)])
def test_documents_are_staged_only_when_join_key_is_skewed(
    spark, monkeypatch, hot_rows, copies
):
    stage, staged_columns = joins.stage, []
    monkeypatch.setattr(
        joins,
        "stage",
        lambda df, **kwargs: staged_columns.extend(df.columns) or stage(df, **kwargs),
    )
    monkeypatch.setattr(joins, "materialize", lambda df: joins.stage(df).rows)
    # The three sources fit within the broadcast threshold, but the seven slots of a schedule period do not.
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
    for module in (joins, mixing):
        monkeypatch.setattr(module, "ROWS_PER_SHARD", hot_rows)
    documents = make_documents(spark, {"a": 80, "b": 60, "muted": 70})
    weights = {"a": 4, "b": 3}

    rows = (
        mix_sources(documents, Mixture(weights | {"muted": 0}, block_size=1))
        .orderBy("slot")
        .collect()
    )

    assert [row.source for row in rows] == ["muted"] * 70 + reference_source_order(
        normalize_targets(weights), 140
    )
    assert staged_columns.count("row") == copies


def test_weights_are_validated_and_never_rounded(spark):
    assert Mixture({"a": 0.75, "b": 0.25}).shares() == [3, 1]
    assert Mixture({"a": math.pi, "b": 1, "c": 1e-9}).shares() == [
        3_141_592_653_589_793,
        10**15,
        10**6,
    ]
    with pytest.raises(ValueError, match="too many digits"):
        mix_sources(make_documents(spark, {"a": 1}), Mixture({"a": 1, "b": 1e-40}))
    for weight in (-1, math.nan, math.inf):
        with pytest.raises(ValueError):
            Mixture({"a": weight})
