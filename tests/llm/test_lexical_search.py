import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearthgrid.llm import lexical_search, norm_buckets
from hearthgrid.llm.lexical_search import BENCHMARK_SEARCH_SQL, benchmark_search, search
from hearthgrid.llm.norm_buckets import Bucket, QueryVector
from tests.llm.corpus import (
    random_text,
    run_reference_sql,
    table,
    with_colliding_columns,
)


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_search(
    documents: list[tuple], queries: list[tuple], top_k: int
) -> Counter:
    """Return the top-k BM25 results by scoring every query against every document."""
    term_freqs = [
        (doc_id, Counter(reference_tokenize(text)))
        for doc_id, text in documents
        if reference_tokenize(text)
    ]
    num_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def score(terms: list[str], tf: Counter) -> int:
        length_norm = 75 + 25 * tf.total() * num_docs // total_terms
        idfs = (
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            for term in terms
        )
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
            for idf, term in zip(idfs, terms)
        )

    results = Counter()
    for query_id, text in set(queries):
        terms = reference_tokenize(text)
        ranked = sorted(
            (-score(terms, tf), doc_id)
            for doc_id, tf in term_freqs
            if doc_id is not None
        )[:top_k]
        results.update(
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        )
    return results


@pytest.mark.parametrize("in_small_steps", [False, True])
def test_results_match_brute_force(spark, monkeypatch, in_small_steps):
    if in_small_steps:
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 1500)
        monkeypatch.setattr(norm_buckets, "BUCKET_VECTORS", 16)
    edge_cases = [
        None,
        "",
        " ,.\t",
        "ÉCOLE école École",
        "a_b\x00c\x7fd e",
        "東京 🏡",
        "rare " * 30_000,
        random_text(0, 50_000),
    ]
    texts = [
        *edge_cases,
        *(f"The {random_text(i, 1 + i % 150)}" for i in range(400)),
        *[random_text("copy", 30)] * 200,
    ]
    documents = [
        *zip(range(900, 0, -1), texts),
        (None, "rare gem"),
        (5, "gem"),
        (5, "gem"),
    ]
    query_texts = [
        *edge_cases[:6],
        "the",
        "THE the rare gem",
        "unheard",
        random_text("copy", 9),
        *(random_text(i, i) for i in range(30)),
    ]
    queries = [
        *enumerate(query_texts),
        (3, query_texts[3]),
        (None, "gem"),
        (77, "the"),
        (77, "rare"),
    ]

    documents_df = with_colliding_columns(
        table(spark, "documents", documents), "size", "terms", "id", "score", "rank"
    )
    results = search(
        documents_df,
        with_colliding_columns(table(spark, "benchmark", queries), "digest", "doc_id"),
        "item_id",
        results=7,
    )

    assert Counter(map(tuple, results.collect())) == reference_search(
        documents, queries, 7
    )


def test_score_matches_hand_computed_value(spark):
    documents = table(spark, "documents", [(1, "Fox, fox; dog"), (2, "dog"), (3, None)])
    # The IDF is floor(1000 ln 2). The document is 1.5x the average length, so its length normalization factor is 112.
    (result,) = search(
        documents, table(spark, "benchmark", [(9, "FOX")]), "item_id"
    ).collect()
    assert result == (9, 1, 1, 693 * (2 * 10**9 // (2000 + 12 * 112)))


def test_term_in_every_document_of_large_corpus_returns_no_results(spark):
    documents = table(spark, "documents", [(i, "the") for i in range(600)])
    assert (
        search(documents, table(spark, "benchmark", [(1, "the")]), "item_id").collect()
        == []
    )


def test_empty_input_returns_no_results(spark):
    for documents, queries in (([], [(1, "word")]), ([(1, "word")], [])):
        results = search(
            table(spark, "documents", documents),
            table(spark, "benchmark", queries),
            "item_id",
        )
        assert results.collect() == []
        assert results.dtypes == [
            ("item_id", "bigint"),
            ("rank", "int"),
            ("doc_id", "bigint"),
            ("score", "bigint"),
        ]


def test_score_bounds_prune_most_vectors_and_preserve_top_k():
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 1000, (2000, 300)) * (
        rng.random((2000, 300)) < 1 / np.arange(1, 301) ** 0.7
    )
    vectors = {
        "id": np.arange(len(dense)),
        "coordinates": [np.flatnonzero(row) for row in dense],
        "values": [row[row > 0] for row in dense],
        "length": np.linalg.norm(dense, axis=1),
    }
    bucket = Bucket(pa.record_batch(vectors))
    num_candidates = 0
    for seed in range(100):
        coordinates = np.array(sorted(random.Random(seed).sample(range(300), 12)))
        query = QueryVector(coordinates, coordinates + 1)
        scores = dense[:, coordinates] @ query.weights
        kth_score = np.sort(scores)[-10]
        for threshold in (1, kth_score // 2, kth_score):
            candidates = bucket.survivors(query, threshold, 10)
            assert set(np.flatnonzero(scores >= kth_score)) <= set(candidates)
            assert (bucket.scores(query, candidates) == scores[candidates]).all()
            num_candidates += len(candidates)
        assert not len(
            bucket.survivors(
                query, int(np.linalg.norm(query.weights) * bucket.longest) + 2, 10
            )
        )
    assert num_candidates < 0.02 * 300 * len(dense)


def test_benchmark_search_matches_reference_sql(spark, sample_dir):
    assert sorted(benchmark_search(spark, sample_dir).collect()) == sorted(
        run_reference_sql(sample_dir, BENCHMARK_SEARCH_SQL)
    )
