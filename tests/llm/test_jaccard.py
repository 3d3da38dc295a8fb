import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthgrid.llm import jaccard
from hearthgrid.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_components,
    near_duplicate_groups,
)
from hearthgrid.llm.parity_sketch import SimilarityRule, parity_sketch
from tests.brute_force import label_connected_components
from tests.llm.corpus import (
    random_text,
    run_reference_sql,
    table,
    with_colliding_columns,
    random_words,
    write_corpus,
)


def brute_force_clusters(texts: list[str | None], rule: SimilarityRule) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - rule.shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + rule.shingle_words]) for start in starts}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and 100 * len(a & b) >= rule.percent * len(a | b)
    ]
    labels = label_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), labels[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    """Return a copy of `words` with random insertions, deletions and substitutions.

    Edits use a small vocabulary so that unrelated copies often share them.
    """
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = rng.sample(
            ["x", "y"], rng.randint(0, 1)
        )
    return edited


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.integers(1, 700), st.integers(30, 100), st.floats(0, 1))
def test_sets_at_threshold_share_keys_and_sketch_distance_is_lower_bound(
    num_shared, percent, split_ratio
):
    rule = SimilarityRule(percent=percent)
    num_differing = num_shared * (100 - percent) // percent
    hashes = np.random.default_rng(num_shared).integers(
        2**64, size=num_shared + num_differing, dtype=np.uint64
    )
    num_left_only = round(split_ratio * num_differing)
    left = hashes[: num_shared + num_left_only]
    right = hashes[num_left_only:]
    band = min(len(left), len(right)).bit_length()

    assert band in rule.bands(len(left)) and band in rule.bands(len(right))
    assert len(
        np.intersect1d(rule.keys(left, band), rule.keys(right, band))
    ) >= rule.spare_keys(band)
    assert (
        np.bitwise_count(parity_sketch(left, 9) ^ parity_sketch(right, 9)).sum()
        <= num_differing
    )


@pytest.mark.parametrize(
    ("rule", "pack_sets", "either_join"),
    [
        (SimilarityRule(), 400, "broadcast"),
        (SimilarityRule(4, 85), 7, "salted"),
        (SimilarityRule(1, 70), 3, "broadcast"),
    ],
    indirect=["either_join"],
)
def test_clusters_match_brute_force(spark, monkeypatch, rule, pack_sets, either_join):
    monkeypatch.setattr(jaccard, "PACK_SETS", pack_sets)
    rng, passage, chain = (
        random.Random(pack_sets),
        random_words("passage", 60),
        [random_words("chain", 100)],
    )
    variants = [
        apply_random_edits(random_words(size, size), rng.randint(0, 6), rng)
        for size in (12, 68, 131, 260) * 50
    ]
    variants += [passage + random_words(f"own {i}", i) for i in range(40)]
    chain += [
        chain[0][shift:] + random_words("more", shift) for shift in range(5, 100, 5)
    ]
    texts = [" ".join(words) for words in variants + chain] + [
        None,
        "",
        " \n",
        " \n",
        "A b",
        "a\tB",
        "É",
        "é",
        "a\xa0b",
    ]
    rng.shuffle(texts)

    clusters = near_duplicate_groups(table(spark, "documents", enumerate(texts)), rule)

    assert sorted(clusters.collect()) == brute_force_clusters(texts, rule)


def test_near_duplicates_and_shared_passages_need_no_cross_batch_comparisons(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "PACK_SETS", 50)
    compare, tile_counts = jaccard._compare, []
    monkeypatch.setattr(
        jaccard,
        "_compare",
        lambda tiles, rule: tile_counts.append(tiles.count()) or compare(tiles, rule),
    )
    text = random_text("hot", 100)
    passage = random_text("passage", 80)
    text_factories = (
        lambda i: f"{text} {i}",
        lambda i: text,
        lambda i: f"{passage} {i} {random_text(i, 12 + i % 70)}",
    )
    documents = table(
        spark, "documents", [(i, text_factories[i % 3](i)) for i in range(6000)]
    )

    cluster_sizes = near_duplicate_groups(documents).groupBy("component_id").count()

    assert dict(cluster_sizes.collect()) == {0: 4000} | dict.fromkeys(
        range(2, 6000, 3), 1
    )
    *within_batch_counts, cross_batch_count = tile_counts
    assert sum(within_batch_counts) < 6000 and cross_batch_count == 0


@pytest.mark.parametrize("templates", [2, 10])
def test_clusters_just_below_similarity_threshold_are_compared_in_linear_time(
    spark, monkeypatch, templates
):
    monkeypatch.setattr(jaccard, "PACK_SETS", 100)
    compare, tile_counts = jaccard._compare, []
    monkeypatch.setattr(
        jaccard,
        "_compare",
        lambda tiles, rule: tile_counts.append(tiles.count()) or compare(tiles, rule),
    )
    # Templates are 183-word sliding windows with a stride of 18, so adjacent ones have a Jaccard similarity of 0.82.
    vocab = [f"w{i}" for i in range(400)]
    rng = random.Random(1)
    num_copies = 6000
    texts = [vocab[18 * (i % templates) :][:183] for i in range(num_copies)]
    for i, words in enumerate(texts):
        words[rng.randrange(183)] = f"own{i}"
    # This outlier matches no document, but contains shingles otherwise unique to the first cluster.
    texts.append(vocab[:150] + random_words("stray", 33))

    clusters = near_duplicate_groups(
        table(spark, "documents", enumerate(map(" ".join, texts))),
        SimilarityRule(4, 85),
    )

    assert [row.component_id for row in sorted(clusters.collect())] == [
        *(i % templates for i in range(num_copies)),
        num_copies,
    ]
    assert sum(tile_counts) < 1.3 * num_copies


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    words = random_words("long", 100_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[5:])),
        (3, " ".join(words[:70_000]) + random_text("tail", 30_000)),
    ]
    rows += [
        (4, None),
        (5, None),
        (6, ""),
        (7, "b"),
        (7, "a"),
        (8, "A"),
        (9, "c"),
        (9, "c"),
        (None, "no id"),
    ]
    documents = with_colliding_columns(
        table(spark, "documents", rows), "row", "count", "component_id", "position"
    )

    deduplicated = drop_near_duplicates(documents)

    assert deduplicated.columns == documents.columns
    assert [row[:2] for row in deduplicated.orderBy("doc_id").collect()] == [
        rows[i] for i in (11, 0, 2, 3, 4, 5, 7, 9)
    ]


def test_matches_reference_sql_on_sample_and_empty_corpus(spark, sample_dir, tmp_path):
    for data_dir in (sample_dir, write_corpus(tmp_path)):
        expected = run_reference_sql(data_dir, jaccard.NEAR_DUPLICATE_COMPONENTS_SQL)
        assert sorted(near_duplicate_components(spark, data_dir).collect()) == sorted(
            expected
        )
