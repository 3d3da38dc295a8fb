"""The insults and their obfuscated spellings are synthetic test data."""

import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hearthgrid.llm import toxicity
from hearthgrid.llm.lexicon import Lexicon, LexiconMatcher, normalize_text
from hearthgrid.llm.training import sigmoid
from tests.llm.corpus import (
    random_text,
    read_rows,
    table,
    with_colliding_columns,
    write_corpus,
)


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("You LOSER!", 1),
        ("l0s3r, 1oser, lo$er", 3),
        ("lоsеr lοser", 2),
        ("ｌｏｓｅｒ 𝐥𝐨𝐬𝐞𝐫", 2),
        ("lo​ser l̶o̶ser", 2),
        ("@loser loser$$$ loser", 3),
        ("closer losers", 0),
        ("a55 but not 455", 1),
    ],
)
def test_normalizes_obfuscated_spellings(text, hits):
    assert (
        LexiconMatcher(["loser", "ass"], []).hits(normalize_text(text)).total() == hits
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(["a", "b", "c", "bc", "bcd"]), max_size=30))
def test_automaton_hits_match_brute_force_search(words):
    entries = ["a", "a b", "bc*", "c c"]
    exceptions = ["a b c", "c a", "bcd a"]

    def find_spans(phrase: str) -> list[range]:
        spans = [
            range(start, start + len(phrase.split())) for start in range(len(words))
        ]
        texts = [" ".join(words[span.start : span.stop]) for span in spans]
        return [
            span
            for span, text in zip(spans, texts)
            if text == phrase or phrase == f"{text[:2]}*"
        ]

    exception_spans = [
        set(span) for phrase in exceptions for span in find_spans(phrase)
    ]
    matches = [
        (entry_id, set(span))
        for entry_id, entry in enumerate(entries)
        for span in find_spans(entry)
    ]
    expected = Counter(
        entry_id
        for entry_id, span in matches
        if not any(span <= other for other in exception_spans)
    )
    assert LexiconMatcher(entries, exceptions).hits(" ".join(words)) == expected


def test_only_ambiguous_digit_matches_both_i_and_l():
    matcher = LexiconMatcher(["balls", "fail", "fall"], [])
    assert matcher.hits(normalize_text("he bails out, and will fail")) == {1: 1}
    assert matcher.hits(normalize_text("ba11s fa1l")) == {0: 1, 1: 1, 2: 1}


def test_scores_match_regex_reference(spark):
    lexicon = Lexicon(
        {"fail": 1.5, "fall": 0.5, "ill*": 2.0, "lil fool": 3.0, "fool": 1.0},
        -2,
        ("fall in", "no fool"),
    )
    rng = random.Random(1)
    spellings = "fail FALL fa1l f4il ill illy lll 1ll lil iil f00l fооl in no".split()
    texts = [", ".join(rng.choices(spellings, k=rng.randrange(12))) for _ in range(300)]

    def reference_score(text: str) -> float:
        normalized = (
            text.lower().replace(",", "").translate(str.maketrans("40о", "aoo"))
        )

        def find_spans(entry: str) -> list[tuple[int, int]]:
            pattern = re.sub("[il]", r"[\g<0>1]", entry).replace("*", r"\w*")
            return [
                match.span(1)
                for match in re.finditer(rf"\b(?=({pattern})\b)", normalized)
            ]

        exception_spans = [
            span for phrase in lexicon.exceptions for span in find_spans(phrase)
        ]
        matches = [
            (weight, *span)
            for entry, weight in lexicon.weights.items()
            for span in find_spans(entry)
        ]
        total = sum(
            weight
            for weight, start, end in matches
            if not any(a <= start and end <= b for a, b in exception_spans)
        )
        return sigmoid(lexicon.bias + total * 100 / (100 + len(normalized.split())))

    scored = table(spark, "documents", enumerate(texts)).select(
        "text", toxicity.toxicity_score(col("text"), lexicon)
    )

    assert dict(scored.collect()) == pytest.approx(
        {text: reference_score(text) for text in texts}
    )


def test_fitted_lexicon_size_is_not_capped(spark):
    insults = [
        "".join(random.Random(seed).choices("bcdfghjkmnpqrstvwxzéñüø", k=9))
        for seed in range(2100)
    ]
    insults.append("z" * 150)
    texts = [f"{word} {filler}" for word in insults for filler in ("you", "so")] + [
        f"you so {n}x" for n in range(9000)
    ]
    labels = table(
        spark,
        "labels",
        [
            (doc_id, None, int(doc_id < 2 * len(insults)))
            for doc_id in range(len(texts))
        ],
    )

    matcher = LexiconMatcher(
        toxicity.fit_lexicon(
            table(spark, "documents", enumerate(texts)), labels
        ).weights,
        [],
    )

    assert all(map(matcher.hits, insults))


def test_scores_are_weighted_and_length_normalized_over_full_text(spark):
    lexicon = Lexicon({"trash": 8.0, "moron*": 3.0}, bias=-4)
    logits = {
        "utter trash": -4 + 8 * 100 / 102,
        "morons, trash, trash": -4 + 19 * 100 / 103,
        "the trash-can is full": -4,
        random_text(1, 199_899) + " trash": -4 + 8 * 100 / 200_000,
        "": -4,
        None: -4,
    }
    documents = table(spark, "documents", [(None, text) for text in logits] * 2)

    scores = documents.select(
        "text", toxicity.toxicity_score(col("text"), lexicon)
    ).collect()

    assert len(scores) == 12 and all(
        score == pytest.approx(sigmoid(logits[text])) for text, score in scores
    )


def test_learned_stem_matches_unseen_word_forms(spark):
    insults = {
        doc_id: f" zork{'abcde'[doc_id % 5]} zork{'xyz'[doc_id % 3]}"
        for doc_id in range(0, 120, 4)
    }
    rows = [
        (doc_id, random_text(doc_id, 60) + insults.get(doc_id, ""))
        for doc_id in range(120)
    ] + [(120, None), (None, "x")]
    documents = with_colliding_columns(
        table(spark, "documents", rows * 2), "label", "folded"
    )
    labels = table(
        spark,
        "labels",
        [(doc_id, None, int(doc_id in insults)) for doc_id in range(121)] * 2
        + [(None,)],
    )

    lexicon = toxicity.fit_lexicon(documents, labels)

    unseen = table(
        spark,
        "documents",
        [
            (1, random_text("new", 60) + " Z0RKish zorkery"),
            (0, random_text("other", 60)),
        ],
    )
    flagged = unseen.filter(toxicity.toxicity_score(col("text"), lexicon) > 0.3)
    assert [row.doc_id for row in flagged.collect()] == [1]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    documents = read_rows(sample_dir, "documents")
    labels = read_rows(sample_dir, "labels")
    held_out = {
        row[0] for row in documents if zlib.crc32(str(row[0]).encode()) % 4 == 2
    }
    flipped = [
        (doc_id, None, label ^ (doc_id in held_out)) for doc_id, _, label in labels
    ]
    flipped_dir = write_corpus(
        tmp_path, documents=[row[:2] for row in reversed(documents)], labels=flipped
    )

    scored = {
        row.doc_id: row
        for row in toxicity.document_toxicity(spark, sample_dir).collect()
    }

    assert scored == {
        row.doc_id: row
        for row in toxicity.document_toxicity(spark, flipped_dir).collect()
    }
    assert {
        doc_id for doc_id, row in scored.items() if row.held_out
    } == held_out and len(scored) == len(documents)
    for target, min_recall in ((0, 0.95), (1, 0.85)):
        predictions = [
            scored[doc_id].predicted
            for doc_id, _, label in labels
            if doc_id in held_out and label == target
        ]
        assert predictions.count(target) >= min_recall * len(predictions)


@pytest.mark.parametrize(
    ("documents", "labels"),
    [([], []), ([(1, "a b"), (3, None)], [(1, 1, 0), (3, 1, 0)])],
)
def test_predicts_non_toxic_without_positive_examples(
    spark, tmp_path, documents, labels
):
    scored = toxicity.document_toxicity(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    )
    assert [row.predicted for row in scored.collect()] == [0] * len(documents)
