"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the previous stage's output, and the corpus table directory. Its result is checkpointed
as Parquet in the shared checkpoint directory and read back, so losing an executor only recomputes the current stage.
Every stage processes text without truncation, passes other columns through regardless of their names, and returns
an empty DataFrame for empty input. Only the second stage removes duplicate rows.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from hearthgrid.llm import decontamination, jaccard, mixing, pii, quality
from hearthgrid.llm.tables import read_table_parallel, read_table
from hearthgrid.scratch import materialize_and_cleanup

Weights = Mapping[str | None, float]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, including all rows with null, empty or blank text."""
    return quality.filter_by_quality(
        docs, quality.fit_corpus_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a 0.8 Jaccard threshold on five-word shingles.

    Rows with null or blank text, or without an id, are not near-duplicates and are kept. A duplicate id is kept once.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or empty text are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`. No rows are dropped, and null text is left unchanged."""
    redacted_df = pii.redact_documents(docs, pii.default_span_model(spark))
    return redacted_df.withColumn(
        "n_chars", coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_to_target_weights(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Weights | None = None,
    length: int | None = None,
) -> DataFrame:
    """Return a mixture of `length` documents in training order, with sources in proportion to `weights`.

    The default weights are as uniform as possible while retaining 90% of the rows. Rows with a null source are treated
    as one source. The schedule columns are added, overwriting existing columns of the same name.
    """
    scheduled_df = mixing.mix_sources(
        docs, mixing.target_mixture(docs, weights, length)
    )
    return scheduled_df.filter("in_mix").drop("in_mix").orderBy("position")


PIPELINE_STAGES: list[
    tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
] = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    weights: Weights | None = None,
    length: int | None = None,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. `weights` and `length` configure the mixing stage."""
    docs = read_table_parallel(spark, sf_dir, "documents")
    options = {"mixing": {"weights": weights, "length": length}}
    for name, apply_stage in PIPELINE_STAGES:
        docs = materialize_and_cleanup(
            spark, partial(apply_stage, spark, docs, sf_dir, **options.get(name, {}))
        )
    return docs
