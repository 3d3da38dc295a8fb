"""Toxicity scoring based on the density of weighted lexicon hits in a text.

A lexicon can be written by hand or learned from labelled documents in any language. Scoring is a single pass with no
shuffle, and its runtime is independent of the lexicon size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    split,
)

from hearthgrid.llm.lexicon import (
    HARMLESS_PHRASES,
    Lexicon,
    LexiconMatcher,
    normalize_text,
)
from hearthgrid.llm.tables import read_table_parallel, read_table
from hearthgrid.llm.training import (
    Adam,
    in_fold,
    sample_labelled_documents,
    predict_labels,
    sigmoid,
)
from hearthgrid.operators.partitioning import repartition_by_keys
from hearthgrid.scratch import materialize, scratch_scope

HELD_OUT_FOLD, FOLDS = 2, 4
# Added to every word count so that a single hit does not dominate the score of a short text.
LENGTH_SMOOTHING = 100
# Prefixes of these lengths become candidate stems if enough distinct words share them. Stems cover unseen word forms.
STEM_LENGTHS = range(3, 9)
MIN_WORD_FORMS = 3
# A candidate must appear in at least this many more toxic texts than clean ones.
MIN_TOXIC_EXCESS = 2
# L1 penalty, in nats per unit of weight. It excludes words that merely co-occur with toxic terms.
WEIGHT_PENALTY = 0.1


def _hit_densities(matcher: LexiconMatcher, normalized_text: str) -> dict[int, float]:
    """Return length-normalized hit counts per entry. A hit counts about 1 in a very short text and 0.1 in 900 words."""
    scale = LENGTH_SMOOTHING / (normalized_text.count(" ") + 1 + LENGTH_SMOOTHING)
    return {
        entry_index: count * scale
        for entry_index, count in matcher.hits(normalized_text).items()
    }


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Return the probability that a text is toxic, scoring it in full regardless of length.

    Null and empty texts score the same as texts with no hits. Only `text` is read, so duplicate rows get the same
    score, other columns cannot conflict, and empty input produces no scores.
    """
    entries = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(entries, lexicon.exceptions)
        for texts in batches:
            hits_per_text = (
                _hit_densities(matcher, normalize_text(value.as_py() or ""))
                for value in texts
            )
            logits = [
                sum(
                    weights[entry_index] * density
                    for entry_index, density in hits.items()
                )
                for hits in hits_per_text
            ]
            yield pa.array(sigmoid(np.array(logits, float) + lexicon.bias))

    return score(text)


def _candidate_entries(sample: DataFrame) -> list[str]:
    """Return the words and stems that occur sufficiently more often in toxic texts than in clean ones."""
    is_toxic = col("label") == 1
    vocabulary = (
        sample.select(
            "label", explode(array_distinct(split("folded", " "))).alias("word")
        )
        .filter(col("word") != "")
        .groupBy("word")
        .agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
    )
    stems = [concat(left("word", lit(length)), lit("*")) for length in STEM_LENGTHS]
    candidates = (
        vocabulary.withColumn("entry", explode(array_distinct(array("word", *stems))))
        .groupBy("entry")
        .agg(
            (F.sum("toxic") - F.sum("clean")).alias("excess"),
            count_if(col("toxic") > 0).alias("forms"),
        )
        .filter(
            (col("excess") >= MIN_TOXIC_EXCESS)
            & (~col("entry").endswith("*") | (col("forms") >= MIN_WORD_FORMS))
        )
    )
    return sorted(row.entry for row in candidates.select("entry").collect())


def _build_hit_table(
    sample: DataFrame, entries: list[str], exceptions: tuple[str, ...]
) -> pa.Table:
    """Collect each sampled text's label, matched entry indices and hit densities into an Arrow table."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(entries, exceptions)
        for batch in batches:
            hits_per_text = [
                _hit_densities(matcher, text.as_py()) for text in batch["folded"]
            ]
            entry_indices = pa.array(
                [list(hits) for hits in hits_per_text], pa.list_(pa.int32())
            )
            densities = pa.array(
                [list(hits.values()) for hits in hits_per_text], pa.list_(pa.float32())
            )
            yield batch.drop_columns("folded").append_column(
                "numbers", entry_indices
            ).append_column("densities", densities)

    schema = "doc_id bigint, label int, numbers array<int>, densities array<float>"
    return (
        sample.select("doc_id", "label", "folded")
        .mapInArrow(match_batches, schema)
        .toArrow()
        .sort_by("doc_id")
    )


def _fit_weights(
    hits: pa.Table, num_entries: int, num_steps: int = 1500
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative, L1-regularized weights, so most weights end up at zero."""
    labels = hits["label"].to_numpy()
    entry_lists = hits["numbers"].combine_chunks()
    doc_indices = entry_lists.value_parent_indices().to_numpy()
    entry_indices = entry_lists.flatten().to_numpy()
    densities = hits["densities"].combine_chunks().flatten().to_numpy()
    weights, bias = np.zeros(num_entries), np.zeros(1)
    optimizer = Adam([weights, bias])
    for step in range(num_steps):
        errors = (
            sigmoid(
                bias
                + np.bincount(
                    doc_indices, weights[entry_indices] * densities, len(labels)
                )
            )
            - labels
        )
        weight_gradients = (
            np.bincount(entry_indices, errors[doc_indices] * densities, num_entries)
            + WEIGHT_PENALTY
        )
        optimizer.step(
            [weight_gradients, errors.sum()], rate=0.5 * (1 - step / num_steps)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    exceptions: tuple[str, ...] = HARMLESS_PHRASES,
) -> Lexicon:
    """Fit a weighted lexicon that predicts `labels.toxic`, using at most `max_documents` texts.

    Texts are deduplicated after normalization. If there are no labelled documents, the lexicon is empty and
    classifies no text as toxic.
    """

    @arrow_udf("string")
    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array([normalize_text(text.as_py()) for text in texts], pa.string())

    with scratch_scope(documents.sparkSession):
        labelled = sample_labelled_documents(
            documents, labels, "toxic", max_documents
        ).withColumn("folded", normalize_texts("text"))
        dedup_aggs = [
            F.min(col("doc_id").cast("bigint")).alias("doc_id"),
            F.max(col("label").cast("int")).alias("label"),
        ]
        sample = materialize(
            repartition_by_keys(labelled.groupBy("folded").agg(*dedup_aggs), "doc_id")
        )
        entries = _candidate_entries(sample)
        hits = _build_hit_table(sample, entries, exceptions)
    if not len(hits):
        return Lexicon({}, exceptions=exceptions)
    weights, bias = _fit_weights(hits, len(entries))
    return Lexicon(
        {entry: float(weight) for entry, weight in zip(entries, weights) if weight > 0},
        bias,
        exceptions,
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out of training."""
    documents = read_table_parallel(spark, data_dir, "documents")
    is_held_out = in_fold(HELD_OUT_FOLD, FOLDS)
    lexicon = fit_lexicon(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return predict_labels(documents, toxicity_score(col("text"), lexicon), is_held_out)
