"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from hearthgrid.llm import pii
from hearthgrid.llm.boosting import fit_boosted_trees
from hearthgrid.llm.pii_examples import generate_synthetic_examples
from hearthgrid.llm.tables import read_table
from tests.llm.corpus import (
    random_text,
    read_rows,
    table,
    with_colliding_columns,
    write_corpus,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return pii.default_span_model(spark)


def test_base_spans_match_reference_regexes(spark, small_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a@@..--++  (1😀\né_",
        "b.c",
        "0.0",
        "255",
        "256",
        "00000000007",
        "4111 1111 1111 1111",
        "+44 20 7946 0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(2000)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1.2.3.4@b.c",
        "+30569309025904",
    ]
    texts += [row[1] for row in read_rows(small_dir, "documents")]

    report = pii.personal_data_report(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    ).collect()

    assert len(report) == len(texts) and all(
        sum(row[1 + kind] for row in report) > 10 for kind in range(4)
    )
    for doc_id, *counts, digest, spans in report:
        expected = reference_spans(texts[doc_id] or "")
        assert [
            span for span in spans.split(",") if span in expected
        ] == expected, texts[doc_id]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()


def test_redaction_depends_on_format_and_context(spark, model):
    redactions = {
        "😀 please call 212-555-0187 today": "😀 please call <PHONE> today",
        "Tel: 2125550187": "Tel: <PHONE>",
        "write to jo [at] example [dot] org!": "write to <EMAIL>!",
        "paid with 4111 1111 1111 1111 12 27": "paid with <CARD> 12 27",
        "my ssn is 078-05-1120.": "my ssn is <NATIONAL_ID>.",
        "password=0a1b2c3d4e5f6a7b8c then": "password=<SECRET> then",
        "seen from 2001:db8::8a2e:7334": "seen from <IP>",
        "overlap 10.0.0.1@example.org and 10.0.0.2": "overlap <EMAIL> and <IP>",
    }
    unchanged = [
        "order 2125550187 has left",
        "about 2125550187 people",
        "commit 0a1b2c3d4e5f6a7b8c fixed it",
        "we met at 12:30:45 in 1999, version 1.2.3",
        "the figure 4111111111111112 appears",
        "The key: understanding comes first",
        "a::b",
        "we use My_Long_Function_Name2 and a::b there",
        random_text(1, 500),
        "",
        None,
    ]
    expected = [*redactions.items(), *zip(unchanged, unchanged)]
    documents = with_colliding_columns(
        table(spark, "documents", [(None, text, text) for text, _ in expected] * 2),
        "spans",
    )

    redacted = pii.redact_documents(documents, model)

    assert (
        redacted.columns == documents.columns
        and pii.redact_documents(documents.limit(0), model).isEmpty()
    )
    assert sorted(
        ((row.lang, row.text) for row in redacted.collect()), key=str
    ) == sorted(expected * 2, key=str)


def test_redacts_long_runs_and_many_spans_in_linear_time(spark, model):
    texts = [
        "a" * 300_000 + " @ x@y.zz",
        "1" * 300_000 + " x@y.zz",
        "1 " * 100_000 + "x@y.zz",
        "é x@y.zz " * 20_000,
    ]
    redacted = pii.redact_documents(table(spark, "documents", enumerate(texts)), model)
    assert [row.text for row in sorted(redacted.collect())] == [
        text.replace("x@y.zz", "<EMAIL>") for text in texts
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out = generate_synthetic_examples(spark, 5000).offset(4000)
    confusion_matrix = held_out.groupBy(
        size("spans") > 0, size(pii.detect_pii_spans(col("text"), model)) > 0
    ).count()
    counts = {
        (has_pii, detected): count
        for has_pii, detected, count in confusion_matrix.collect()
    }
    assert counts[True, True] >= 0.95 * (
        counts[True, True] + counts.get((False, True), 0)
    )
    assert counts[True, True] >= 0.95 * (
        counts[True, True] + counts.get((True, False), 0)
    )


def test_boosted_trees_learn_interactions_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(10, size=(900, 3)).astype(float)
    labels = (features[:, 0] > 4) ^ (features[:, 1] > 6)
    trees = fit_boosted_trees(features[:300], labels[:300]).calibrated(
        features[300:600], labels[300:600]
    )

    df = table(
        spark, "id int, features array<double>", enumerate(features[600:].tolist())
    )
    scores = [
        score
        for _, score in sorted(
            df.select("id", trees.probability(col("features"))).collect()
        )
    ]

    assert scores == pytest.approx(trees.probabilities(features[600:]))
    assert ((np.array(scores) > 0.5) == labels[600:]).mean() > 0.98


def test_threshold_increases_until_target_precision_is_met():
    assert (
        0.7
        < pii._threshold_for_precision(
            np.array([0.6, 0.705, 0.8, 0.9]), np.array([True, False, True, True]), 0.95
        )
        < 0.72
    )


def test_untrained_model_redacts_only_base_spans(spark):
    untrained = pii.fit_span_model(generate_synthetic_examples(spark, 0))
    documents = table(spark, "documents", [(1, "call 212-555-0187 or a@b.cc")])
    assert (
        pii.redact_documents(documents, untrained).first().text
        == "call 212-555-0187 or <EMAIL>"
    )


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, small_dir, model, plan):
    query_plan = plan(
        pii.redact_documents(read_table(spark, small_dir, "documents"), model)
    )
    assert not re.search("Python|Arrow|Exchange", query_plan)
