import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from hearthgrid.llm import decontamination, simhash
from hearthgrid.llm.decontamination import (
    MatchRule,
    benchmark_contamination,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import (
    random_text,
    read_rows,
    table,
    with_colliding_columns,
    random_words,
    write_corpus,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def to_document_rows(words_by_id: dict[int, list[str]]) -> list[tuple[int, str]]:
    return [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]


def test_fingerprint_is_bitwise_majority_of_window(spark):
    rng = random.Random(1)
    features = [
        *(to_signed_int64(rng.getrandbits(64)) for _ in range(150)),
        *[-1] * 130,
        *[0] * 130,
    ]
    features_df = table(spark, "features array<bigint>", [(features,), ([],), (None,)])

    actual = simhash.window_fingerprints(
        features_df, range(len(simhash.WINDOW_SHAPES))
    ).collect()

    expected = []
    for shape_id, shape in enumerate(simhash.WINDOW_SHAPES):
        size = shape.tile * shape.tiles
        for start in range(0, len(features) - size + 1, shape.stride):
            bit_counts = [
                sum(feature >> bit & 1 for feature in features[start : start + size])
                for bit in range(64)
            ]
            expected.append(
                (
                    shape_id,
                    start,
                    to_signed_int64(
                        sum(
                            (2 * count > size) << bit
                            for bit, count in enumerate(bit_counts)
                        )
                    ),
                )
            )
    assert sorted(actual) == expected


@pytest.mark.parametrize(("radius", "blocks"), [(11, 6), (9, 4), (2, 5)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, radius, blocks):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(5)]
    # Evenly spaced bit flips are the worst case because they affect every block.
    flip_positions = [
        [(64 * bit // count + shift) % 64 for bit in range(count)]
        for count in range(14)
        for shift in range(64)
    ]
    flip_positions += [rng.sample(range(64), rng.randint(0, 13)) for _ in range(1000)]
    probes = {
        rng.choice(indexed) ^ sum(1 << bit for bit in bits) for bits in flip_positions
    }
    join_sides = [
        [(3, to_signed_int64(bits)) for bits in side] for side in (probes, indexed)
    ]
    input_dfs = [
        table(spark, "shape int, fingerprint bigint", side) for side in join_sides
    ]

    matches = (
        simhash.hamming_join(*input_dfs, radius, blocks)
        .select("fingerprint", "near")
        .collect()
    )

    assert set(matches) == {
        (to_signed_int64(a), to_signed_int64(b))
        for a in probes
        for b in indexed
        if (a ^ b).bit_count() <= radius
    }


@pytest.mark.parametrize(("radius", "blocks"), [(11, 6), (9, 4), (3, 2)])
def test_index_at_capacity_fits_memory_budget(radius, blocks):
    rng = random.Random(5)
    probe_masks = simhash.multi_probe_masks(radius, blocks)
    max_bytes = 2_000_000
    capacity = simhash.index_capacity(max_bytes, 1, radius, blocks)
    fingerprints = [
        [rng.getrandbits((64 + block) // blocks) for block in range(blocks)]
        for _ in range(capacity)
    ]

    keys = {
        (block, fingerprint[block] ^ mask)
        for fingerprint in fingerprints
        for block, mask in probe_masks
    }

    assert (
        max_bytes / 2
        < capacity * len(probe_masks) * simhash.ENTRY_BYTES
        + len(keys) * simhash.KEY_BYTES
        <= max_bytes
    )


def test_detects_items_of_any_length_at_any_offset(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "INDEX_BYTES",
        20_000 * (simhash.ENTRY_BYTES + simhash.KEY_BYTES),
    )
    items = {
        length: random_words(length, length)
        for length in [*range(3, 41), 47, 48, 71, 72, 96, 144, 300]
    }
    rows, expected = [], set()
    for length, item in items.items():
        for start in (
            0,
            length % 7 + 1,
            13,
            *[decontamination.SEGMENT_WORDS - length // 2] * (length % 12 == 0),
        ):
            item_text = ",\n".join(item).upper() if start == 13 else " ".join(item)
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            *random_words("start", start),
                            item_text,
                            *random_words("end", start % 2 * 9),
                        ]
                    ),
                )
            )
            expected |= {(len(rows) - 1, length, 1.0, start)}

    matches_df = find_contamination(
        table(spark, "documents", rows),
        table(spark, "benchmark", to_document_rows(items)),
    )

    assert set(matches_df.collect()) == expected


def test_detects_short_items_and_cjk_text(spark):
    items = [
        "Who wrote Paradise Lost?",
        "哪座山是世界上最高的山？",
        "Xylophone!",
        "two words",
    ]
    texts = [
        "Quiz: who wrote Paradise Lost, and when?",
        "请问哪座山是世界上最高的山呢",
        "a xylophone, a XYLOPHONE",
    ]
    texts += [
        "two words",
        "who wrote Paradise Regained? words, two xylophones, 世界上最高",
    ]

    matches_df = find_contamination(
        table(spark, "documents", enumerate(texts)),
        table(spark, "benchmark", enumerate(items)),
    )

    assert sorted(matches_df.collect()) == [
        (0, 0, 1, 1),
        (1, 1, 1, 2),
        (2, 2, 1, 1),
        (3, 3, 1, 0),
    ]


def test_shared_instruction_does_not_inflate_candidate_pairs(spark, monkeypatch):
    prefix = random_words("instruction", 30)
    suffix = random_words("closing", 12)
    unique_words = [
        [f"q{i}w{position}" for position in range(14 + i % 9)] for i in range(400)
    ]
    items = {
        i: prefix + unique_words[i][6:] + suffix + unique_words[i][:6]
        for i in range(1, 200)
    }
    texts = {i: prefix + unique_words[i] + suffix for i in range(200, 400)}
    texts |= {i: random_words("start", i) + items[i] for i in range(1, 20)}
    original_candidates = decontamination._candidates
    candidate_dfs = []
    monkeypatch.setattr(
        decontamination,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[0],
    )

    matches_df = find_contamination(
        table(spark, "documents", to_document_rows(texts)),
        table(spark, "benchmark", to_document_rows(items)),
    )

    assert sorted(matches_df.collect()) == [(i, i, 1, i) for i in range(1, 20)]
    # All texts and items share the instruction, but false candidates come only from chance short-window collisions.
    assert candidate_dfs[0].select("text_key", "item").distinct().count() < 0.002 * len(
        texts
    ) * len(items)


def shingles(words: list[str]) -> Counter:
    return Counter(zip(*(words[offset:] for offset in range(5))))


def similarity(window: list[str], item: list[str], item_frequencies: Counter) -> float:
    item_shingles = shingles(item)
    window_shingles = shingles(window)
    weights = {shingle: 1 / item_frequencies[shingle] for shingle in item_shingles}
    intersection, union = (
        sum(weights.get(key, 1) * n for key, n in counts.items())
        for counts in (item_shingles & window_shingles, item_shingles | window_shingles)
    )
    return intersection / union


def test_near_duplicate_scores_match_brute_force(spark, either_join):
    instruction = random_words("instruction", 30)
    items = {
        0: random_words(0, 60),
        1: random_words(1, 120),
        2: instruction + random_words(2, 12),
        3: instruction + random_words(3, 12),
    }
    rng = random.Random(4)
    texts = [instruction + random_words("no item", 40)]
    for i in range(80):
        edited = list(items[i % 4])
        for _ in range(1 + i // 60):
            edited[rng.randrange(len(edited))] = "edited"
        texts.append(
            random_words(f"before {i}", i % 17) + edited + random_words("after", 5)
        )

    documents_df = table(spark, "documents", to_document_rows(dict(enumerate(texts))))
    matches_df = find_contamination(
        documents_df, table(spark, "benchmark", to_document_rows(items))
    )
    actual_scores = {row[:2]: row.similarity for row in matches_df.collect()}

    expected_scores = {}
    item_frequencies = Counter(
        shingle for item in items.values() for shingle in shingles(item)
    )
    for doc_id, text in list(enumerate(texts))[1:]:
        item = items[(doc_id - 1) % 4]
        windows = [
            text[start : start + len(item)]
            for start in range(len(text) - len(item) + 1)
        ]
        expected_scores[doc_id, (doc_id - 1) % 4] = max(
            similarity(window, item, item_frequencies) for window in windows
        )
    expected_pairs = {
        pair
        for pair, score in expected_scores.items()
        if score >= MatchRule().threshold
    }
    assert actual_scores == pytest.approx(
        {pair: expected_scores[pair] for pair in actual_scores}
    )
    assert (
        actual_scores.keys() <= expected_pairs
        and len(actual_scores) >= 0.95 * len(expected_pairs) > 30
    )


def test_decontaminate_filters_edge_case_rows_by_text(spark, plan):
    item = random_text("item", 20)
    clean_text = random_text("clean", 50)
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, item),
        (4, clean_text),
        (None, item),
        (None, clean_text),
        (5, clean_text),
    ] * 2
    rows += [(6, f"{random_text('long', 100_000)} {item}")]
    documents_df = with_colliding_columns(
        table(spark, "documents", rows), "row", "text_key", "item", "start"
    )
    benchmark_df = table(
        spark,
        "benchmark",
        [(1, item), (None, item), (2, None), (3, "too short, yes"), (4, "?")] * 2,
    )

    clean_df = decontaminate(
        documents_df, with_colliding_columns(benchmark_df, "words")
    )

    assert clean_df.columns == documents_df.columns and "Python" not in plan(clean_df)
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        row for row in rows if item not in (row[1] or "")
    )


def test_benchmark_contamination_on_sample_and_empty_corpus(
    spark, sample_dir, tmp_path
):
    def normalize_text(text: str) -> str:
        return f" {' '.join(''.join(char if char.isalnum() else ' ' for char in text.lower()).split())} "

    items = [
        (item_id, normalize_text(text))
        for item_id, text in read_rows(sample_dir, "benchmark")
    ]
    texts = [
        (row[0], normalize_text(row[1])) for row in read_rows(sample_dir, "documents")
    ]

    exact_matches_df = (
        benchmark_contamination(spark, sample_dir)
        .filter(col("similarity") == 1)
        .select("doc_id", "item_id")
    )

    assert set(exact_matches_df.collect()) == {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    assert benchmark_contamination(spark, write_corpus(tmp_path)).isEmpty()
