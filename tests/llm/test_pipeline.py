"""The injected email address and low-quality text are synthetic."""

import corpus_pipeline
from hearthgrid.llm.tables import read_table
from hearthgrid.scratch import materialize
from tests.llm.corpus import read_rows, table, with_colliding_columns, write_corpus


def test_each_stage_removes_only_expected_documents(spark, sample_dir):
    texts = {row[0]: row[1] for row in read_rows(sample_dir, "documents")}
    benchmark_texts = [text for _, text in read_rows(sample_dir, "benchmark")]
    high_quality = [
        texts[doc_id] for doc_id, label, _ in read_rows(sample_dir, "labels") if label
    ]
    excluded_substrings = [*benchmark_texts, *"0123456789=", "AKIA"]
    clean = [
        text
        for text in high_quality
        if len(text) > 2000 and not any(part in text for part in excluded_substrings)
    ]
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(clean[:6])
    ]
    rows += [
        (10, "*** ".join(clean[6].split())),
        (11, clean[0] + " end"),
        (12, f"{clean[7]} {benchmark_texts[0]}"),
    ]
    rows += [
        (13, f"{clean[8]} jo@example.org"),
        (14, None),
        (15, ""),
        (16, clean[9] * 100),
        rows[1],
        (None, clean[10]),
    ]
    docs, input_dtypes = (
        with_colliding_columns(table(spark, "documents", rows), "row", "score", "slot"),
        None,
    )

    removed = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        ids_before = {row.doc_id for row in docs.select("doc_id").collect()}
        input_dtypes = input_dtypes or docs.dtypes
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        removed[name] = ids_before - {
            row.doc_id for row in docs.select("doc_id").collect()
        }

    assert list(removed.values()) == [{10, 14, 15}, {11}, {12}, set(), set()]
    result = {row.doc_id: row for row in docs.collect()}
    expected = {row[0]: row[1] for row in rows if row[0] in result} | {
        13: f"{clean[8]} <EMAIL>"
    }
    assert {
        doc_id: row.text for doc_id, row in result.items()
    } == expected and docs.count() == len(expected)
    assert result[13].n_chars == len(expected[13]) and len(
        {row.position for row in result.values()}
    ) == len(result)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    mixture = corpus_pipeline.run(spark, data_dir)
    assert (
        mixture.isEmpty()
        and mixture.dtypes[:5] == read_table(spark, data_dir, "documents").dtypes
    )
