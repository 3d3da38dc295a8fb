"""Score document quality with a byte-level convolutional network.

The network is fitted on a bounded sample of labelled documents. It has about 42,000 weights regardless of corpus size,
is serialized in the task closure, and scores every byte of every text in one pass without a shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from hearthgrid.llm.byte_network import (
    CHUNK_BYTES,
    CHUNKS_PER_VISIT,
    VISITS_PER_STEP,
    ByteNetwork,
    cut_chunks,
    encode_chunks,
    train,
)
from hearthgrid.llm.tables import read_table_parallel, read_table
from hearthgrid.llm.training import (
    DECISION_THRESHOLD,
    in_fold,
    sample_labelled_documents,
    predict_labels,
)
from hearthgrid.scratch import scratch_scope, stage

HELD_OUT_FOLD, FOLDS = 0, 5


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Fit a model that predicts `labels.quality`, using at most `max_documents` labelled texts.

    Training runs for at least `steps` steps and samples each document equally often. Each sample draws new chunks at
    random offsets, and only those chunks are collected to the driver (under 10 MB by default). The result does not
    depend on row order. With no labelled documents, the model predicts a probability of 0.5 for every text.
    """
    labelled = sample_labelled_documents(documents, labels, "quality", max_documents)
    with scratch_scope(documents.sparkSession):
        sample = stage(
            labelled.groupBy("doc_id", "label").agg(
                F.min(col("text").cast("binary")).alias("text")
            )
        )
        samples_per_doc = math.ceil(steps * VISITS_PER_STEP / max(sample.count, 1))
        draws = sample.rows.withColumn(
            "draw", explode(sequence(lit(1), lit(samples_per_doc * CHUNKS_PER_VISIT)))
        )
        num_offsets = greatest(length("text") - CHUNK_BYTES, lit(0)) + 1
        start = pmod(xxhash64("doc_id", "draw", lit(seed)), num_offsets).cast("int")
        chunks = draws.select(
            "doc_id",
            "draw",
            "label",
            substring("text", start + 1, CHUNK_BYTES).alias("chunk"),
        )
        chunk_table = chunks.toArrow().sort_by(
            [("doc_id", "ascending"), ("draw", "ascending")]
        )
    encoded = np.array(
        [
            encode_chunks(cut_chunks(chunk))
            for chunk in chunk_table["chunk"].to_pylist()
        ],
        np.uint16,
    )
    examples = encoded.reshape(-1, CHUNKS_PER_VISIT, CHUNK_BYTES)
    return train(examples, chunk_table["label"].to_numpy()[::CHUNKS_PER_VISIT], seed)


def quality_score(text: Column, model: ByteNetwork) -> Column:
    """Return the probability that a text is high quality, scoring the full text regardless of length.

    Texts with no letters or digits, including null, empty and blank ones, have no content and score 0.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                model.probability(value.as_py()) if value.is_valid else 0.0
                for value in texts
            ],
            pa.float64(),
        )

    return score(when(text.rlike(r"[\p{L}\p{N}]"), text.cast("binary")))


def filter_by_quality(
    documents: DataFrame, model: ByteNetwork, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the rows whose `text` scores at least `threshold`, preserving all columns regardless of their names.

    Each row is scored on its text alone, so duplicates are kept or dropped together and nulls in other columns have no
    effect. Empty input returns no rows.
    """
    return documents.filter(quality_score(col("text"), model) >= threshold)


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Fit a quality model on the corpus in `data_dir`, excluding labels in the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(HELD_OUT_FOLD, FOLDS)
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out of training."""
    score = quality_score(col("text"), fit_corpus_quality_model(spark, data_dir))
    return predict_labels(
        read_table_parallel(spark, data_dir, "documents"),
        score,
        in_fold(HELD_OUT_FOLD, FOLDS),
    )
