import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hearthgrid.llm import byte_network, quality
from hearthgrid.llm.byte_network import (
    CHUNK_BYTES,
    ECHO,
    PADDING,
    ByteNetwork,
    cut_chunks,
    encode_chunks,
)
from tests.llm.corpus import (
    random_text,
    read_rows,
    table,
    with_colliding_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return quality.fit_corpus_quality_model(spark, sample_dir)


@settings(deadline=None, database=None, derandomize=True)
@given(st.integers(0, 2000))
def test_every_filter_window_is_contained_in_a_chunk(length):
    text = np.random.default_rng(length).bytes(length)
    width = byte_network.FILTER_WIDTH
    chunks = [chunk.tobytes() for chunk in cut_chunks(text)]
    assert all(
        any(text[start : start + width] in chunk for chunk in chunks)
        for start in range(length)
    )


def test_encodes_padding_and_repeats_as_special_tokens():
    (tokens,) = encode_chunks(cut_chunks(b"made up! made up! x"))
    assert tokens.tolist() == [
        *b"made up! ",
        ECHO,
        ECHO,
        *b"de up! x",
        *[PADDING] * (CHUNK_BYTES - 19),
    ]


def reference_probability(network: ByteNetwork, text: bytes) -> float:
    """Compute the network's forward pass with scalar Python arithmetic."""
    filters, hidden, hidden_bias, output, (bias,) = (
        weight.tolist() for weight in network.weights()
    )
    logits = []
    for start in sorted(
        {min(start, max(len(text) - 256, 0)) for start in range(0, len(text), 240)}
    ):
        chunk = text[start : start + 256]
        repeat_mask = [
            pos + 8 <= len(chunk)
            and chunk[pos : pos + 8] in chunk[max(pos - 24, 0) : pos + 7]
            for pos in range(256)
        ]
        tokens = [
            ECHO if is_repeat else byte for byte, is_repeat in zip(chunk, repeat_mask)
        ] + [PADDING] * 4
        positions = range(min(len(chunk), 252))
        pooled = [
            max(
                sum(filters[k][tokens[pos + k]][channel] for k in range(5))
                for pos in positions
            )
            for channel in range(32)
        ]
        units = [
            sum(value * row[unit] for value, row in zip(pooled, hidden))
            + hidden_bias[unit]
            for unit in range(16)
        ]
        logits.append(
            sum(math.tanh(unit) * weight for unit, weight in zip(units, output))
        )
    return 1 / (1 + math.exp(-sum(logits) / len(logits) - bias))


def test_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(2)
    network = ByteNetwork(
        *(
            rng.normal(0, 0.2, weight.shape)
            for weight in ByteNetwork.untrained(rng).weights()
        )
    )
    texts = [
        "x",
        "again and again and again",
        "a" * 256,
        "é" * 129,
        random_text(1, 1200),
    ]

    scored = table(spark, "documents", enumerate(texts)).select(
        "text", quality.quality_score(col("text"), network)
    )

    assert dict(scored.collect()) == pytest.approx(
        {text: reference_probability(network, text.encode()) for text in texts}
    )


def test_training_samples_chunks_across_entire_long_text(spark, monkeypatch):
    sampled_chunks = []
    numbers = [f"{number:05d}" for number in range(10_000)]
    monkeypatch.setattr(
        quality,
        "cut_chunks",
        lambda chunk: sampled_chunks.append(chunk.decode()) or cut_chunks(chunk),
    )

    documents = table(spark, "documents", [(1, " ".join(numbers))])
    quality.fit_quality_model(documents, table(spark, "labels", [(1, 1)]), steps=50)

    assert len(set(numbers) - set(" ".join(sampled_chunks).split())) < 20


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(
            rng.normal(0, 0.1, weight.shape)
            for weight in ByteNetwork.untrained(rng).weights()
        )
    )
    text = rng.bytes(400)
    gradients = network.gradients(encode_chunks(cut_chunks(text))[None], np.array([1]))

    for weight, gradient in zip(network.weights(), gradients):
        loss_before = -np.log(network.probability(text))
        delta = rng.normal(0, 1e-7, weight.shape)
        weight += delta
        assert -np.log(network.probability(text)) - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    documents = read_rows(sample_dir, "documents")
    labels = read_rows(sample_dir, "labels")
    held_out = {
        row[0] for row in documents if zlib.crc32(str(row[0]).encode()) % 5 == 0
    }
    flipped = [(doc_id, label ^ (doc_id in held_out)) for doc_id, label, _ in labels]
    flipped_dir = write_corpus(
        tmp_path, documents=[row[:2] for row in reversed(documents)], labels=flipped
    )

    scored = {
        row.doc_id: row for row in quality.document_quality(spark, sample_dir).collect()
    }

    assert scored == {
        row.doc_id: row
        for row in quality.document_quality(spark, flipped_dir).collect()
    }
    assert {
        doc_id for doc_id, row in scored.items() if row.held_out
    } == held_out and len(scored) == len(documents)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    for target in (0, 1):
        predictions = [
            scored[doc_id].predicted
            for doc_id, label, _ in labels
            if doc_id in held_out and label == target
        ]
        assert predictions.count(target) >= 0.9 * len(predictions)


def test_scoring_uses_full_text_and_handles_edge_cases(spark, sample_dir, model):
    texts = {row[0]: row[1] for row in read_rows(sample_dir, "documents")}
    labels = read_rows(sample_dir, "labels")
    good, bad = (
        " ".join(texts[doc_id] for doc_id, label, _ in labels if label == target)
        for target in (1, 0)
    )
    rows = [
        (1, good[:20_000] + bad * 5),
        (2, bad[:20_000] + good),
        (3, None),
        (4, ""),
        (None, "x"),
        (None, "x"),
    ]
    rows += [(5, " \n"), (6, "@@@@")]
    documents = with_colliding_columns(
        table(spark, "documents", rows), "score", "label"
    )

    scores = dict(
        documents.select("doc_id", quality.quality_score(col("text"), model)).collect()
    )
    filtered = quality.filter_by_quality(documents, model)

    assert (
        scores[1] < 0.3 < scores[2]
        and scores[3] == scores[4] == scores[5] == scores[6] == 0
    )
    assert filtered.columns == documents.columns and filtered.count() == sum(
        scores[row[0]] >= 0.3 for row in rows
    )


def test_accepts_all_documents_when_no_labels_are_valid(spark, tmp_path):
    unlabelled_dir = write_corpus(
        tmp_path / "some",
        documents=[(1, "a"), (2, "b")],
        labels=[(1, None), (9, 1), (None, 0)],
    )
    assert {
        (row.score, row.predicted)
        for row in quality.document_quality(spark, unlabelled_dir).collect()
    } == {(0.5, 1)}
    assert quality.document_quality(spark, write_corpus(tmp_path / "none")).isEmpty()
