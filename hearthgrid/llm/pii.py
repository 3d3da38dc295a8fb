"""Detect and redact PII using only built-in Spark functions.

Generators produce overlapping candidate spans, boosted trees score each by its format and context, and a calibrated
threshold per PII kind selects the spans to redact. All of this is a single column expression over the text, so there
is no shuffle and no risk of key skew.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    exists,
    explode,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from hearthgrid.llm.arrays import let, prefix_scan
from hearthgrid.llm.boosting import BoostedTrees, fit_boosted_trees
from hearthgrid.llm.pii_candidates import PII_KINDS, candidate_spans, span_features
from hearthgrid.llm.pii_examples import generate_synthetic_examples
from hearthgrid.llm.tables import read_table_parallel

BASE_KINDS = PII_KINDS[:4]
# Contexts are hashed into folds. One is held out of the initial fit to calibrate probabilities and thresholds.
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class SpanModel:
    """Calibrated boosted trees and the minimum probability required to redact a span of each PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, starting from 0.5, that achieves the target precision, or 1.0 if none does."""
    for threshold in np.arange(0.5, 1, 0.01):
        selected = labels[probabilities >= threshold]
        if selected.sum() >= precision * len(selected):
            return float(threshold)
    return 1.0


def fit_span_model(
    examples: DataFrame, precision: float = 0.95, max_candidates: int = 50_000
) -> SpanModel:
    """Fit a span model on texts annotated with PII `spans`, an array of start and end offsets.

    A candidate is labelled positive if more than half of it lies within an annotated span. At most `max_candidates`
    are sampled by hash. Calibration uses held-out contexts, after which the trees are refitted on the full sample.
    With no training candidates, the model detects only base spans.
    """
    span = col("span")

    def covers_candidate(annotation: Column) -> Column:
        overlap = least(annotation["end"], span["end"]) - greatest(
            annotation["start"], span["start"]
        )
        return 2 * overlap > span["end"] - span["start"]

    candidates = examples.select(
        "text", "spans", explode(candidate_spans(col("text"))).alias("span")
    )
    labelled = candidates.filter(~span["is_base"]).select(
        xxhash64("text", "span").alias("draw"),
        (pmod(xxhash64(span["before"], span["after"]), CALIBRATION_FOLDS) == 0).alias(
            "held_out"
        ),
        span["kind"],
        span_features(span),
        coalesce(exists("spans", covers_candidate), lit(False)),
    )
    sample = labelled.orderBy("draw").limit(max_candidates).collect()
    if all(row.held_out for row in sample):
        return SpanModel(BoostedTrees([]), dict.fromkeys(PII_KINDS, 1.0))

    _, held_out, kinds, features, labels = map(np.array, zip(*sample))
    trees = fit_boosted_trees(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probabilities = trees.probabilities(features)
    masks = {kind: held_out & (kinds == kind) for kind in PII_KINDS}
    thresholds = {
        kind: _threshold_for_precision(probabilities[mask], labels[mask], precision)
        for kind, mask in masks.items()
    }
    return SpanModel(
        replace(trees, trees=fit_boosted_trees(features, labels).trees), thresholds
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _sort_spans(spans: Column, *keys: str) -> Column:
    """Sort spans by the given keys, chosen from start, kind, longest and base."""

    def with_sort_keys(span: Column) -> Column:
        sort_columns = {
            "start": span["start"],
            "kind": array_position(lit(list(PII_KINDS)), span["kind"]),
            "longest": -span["end"],
            "base": ~span["is_base"],
        }
        return struct(
            *(sort_columns[key].alias(key) for key in keys), span.alias("span")
        )

    return sort_array(transform(spans, with_sort_keys))["span"]


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return all PII spans in a text (kind, start, end, is_base, probability), sorted by start and kind.

    Offsets are in code points, and the end is exclusive. Base spans are always kept, with a probability of 1, even if
    they overlap. Any other span is kept if it meets its kind's threshold and is not contained in another. A null or
    empty text has no spans.
    """
    thresholds = create_map(
        *(lit(item) for pair in model.thresholds.items() for item in pair)
    )

    def score_span(span: Column) -> Column:
        probability = when(span["is_base"], 1.0).otherwise(
            model.trees.probability(span_features(span))
        )
        fields = (
            span[field].alias(field) for field in ("kind", "start", "end", "is_base")
        )
        return struct(*fields, probability.alias("probability"))

    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["is_base"] | (span["end"] > max_ends[i])
            )

        return let(_running_max_end(spans), filter_by_end)

    candidates = transform(candidate_spans(text), score_span)
    selected = F.filter(
        candidates, lambda span: span["probability"] >= thresholds[span["kind"]]
    )
    return _sort_spans(
        let(_sort_spans(selected, "start", "longest", "base"), drop_nested_spans),
        "start",
        "kind",
    )


def redact_text(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a tag such as <EMAIL>. Overlapping spans share the tag of the first.

    `spans` must be sorted by start offset. A text with no spans, including a null text, is returned unchanged.
    """

    def build_redacted_text(
        pii_spans: Column, characters: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            tag = format_string("<%s>", upper(span["kind"]))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), tag),
            )

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(pii_spans, build_segment), ""), suffix)

    def replace_spans(pii_spans: Column) -> Column:
        # Slice a character array, because substring would rescan the string from the start on every call.
        inputs = struct(
            split(text, "").alias("characters"),
            _running_max_end(pii_spans).alias("reach"),
        )
        redacted = let(
            inputs,
            lambda args: build_redacted_text(
                pii_spans, args["characters"], args["reach"]
            ),
        )
        return when(size(pii_spans) > 0, redacted).otherwise(text)

    return let(spans, replace_spans)


def redact_documents(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Redact PII from the full `text` of each document, preserving all rows and columns.

    Rows are processed independently, so duplicates are preserved and empty input returns no rows. Null and empty
    texts are unchanged, as are all other columns regardless of their names.
    """
    return documents.withColumn(
        "text", redact_text(col("text"), detect_pii_spans(col("text"), model))
    )


def default_span_model(spark: SparkSession) -> SpanModel:
    """Fit a span model on synthetic examples. Annotated texts from the target corpus will give a better model."""
    return fit_span_model(generate_synthetic_examples(spark))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and all spans as kind:start:end."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pii_spans = detect_pii_spans(col("text"), default_span_model(spark))
    base_spans = F.filter("found", lambda span: span["is_base"])
    digest = sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    detections = read_table_parallel(spark, data_dir, "documents").select(
        "doc_id", pii_spans.alias("found")
    )
    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        serialize_spans(col("found")).alias("spans"),
    )
