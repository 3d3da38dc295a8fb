"""Detect benchmark contamination in documents using only built-in Spark functions.

Each item is assigned a window size based on its length. Windows of those sizes slide over documents in short strides
and over items one word at a time, so a verbatim copy always has an identical window and an edited copy a similar one.
Windows are fingerprinted with SimHash over word bigrams, and a multi-index join finds all fingerprint pairs within a
Hamming radius. Each pair gives a candidate start position for the item in the document. The item-length span at that
position is then verified by computing its exact similarity to the item.

If an item shares a passage with many others, such as an instruction, only its distinctive parts are indexed. A
document that quotes only the instruction is therefore not a candidate for any of them.

The corpus is fingerprinted once and never shuffled: the scan stage outputs only matching windows.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hearthgrid.llm import simhash
from hearthgrid.llm.arrays import let, index_range
from hearthgrid.llm.tables import read_table_parallel, read_table
from hearthgrid.operators.joins import Lookup
from hearthgrid.scratch import materialize, stage

WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Unicode blocks of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_CHARS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD_PATTERN = (
    f"(?:[a-z0-9]++|[[{WORD_CHARS}]&&[^{UNSPACED_SCRIPT_CHARS}]])++|[{WORD_CHARS}]"
)
# A shingle is common if it occurs in more than this many items.
COMMON_SHINGLE_THRESHOLD = 4
# Long texts are fingerprinted in overlapping segments of this many words, a multiple of every stride.
SEGMENT_WORDS = 4800
# Size limit per broadcast index. Larger benchmarks are sharded, and each shard joins the stored corpus fingerprints.
INDEX_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class MatchRule:
    """Parameters for candidate generation and match verification.

    `threshold` is the minimum weighted Jaccard similarity over shingles of `shingle_words` words. All fingerprints
    within Hamming distance `radius` are found for any `blocks` >= 2; fewer blocks give a larger, more selective index.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    blocks: int = 6


def _words(text: str) -> Column:
    """Tokenize text into lowercase alphanumeric words, so that matching ignores case, spacing and punctuation.

    In scripts written without spaces, each character is treated as a word.
    """
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def _bigram_hashes(words: Column) -> Column:
    return transform(
        index_range(size(words) - 2), lambda i: xxhash64(words[i], words[i + 1])
    )


def _shingles(words: Column, max_words: int) -> Column:
    """Build word shingles, capping their size at the row's item length so that a short item is a single shingle."""
    length = least("length", lit(max_words))
    return transform(
        index_range(size(words) - length),
        lambda i: array_join(F.slice(words, i + 1, length), " "),
    )


def _text_key() -> Column:
    """Build a join key that distinguishes rows with different texts, even if their ids are duplicated or null."""
    return xxhash64("doc_id", "text")


def _own_parts(items: DataFrame, shingles: DataFrame, shingle_words: int) -> DataFrame:
    """Extract the longest spans between each item's common shingles, with their `words` and start offset `first`.

    An item is kept whole if it has no such span, or if common shingles make up at least half of its weight.
    """
    is_common = col("holders") > COMMON_SHINGLE_THRESHOLD
    weight = 1 / col("holders")
    split_points = shingles.groupBy("item").agg(
        sort_array(collect_list(when(is_common, col("at")))).alias("cuts"),
        (F.sum(when(is_common, weight)) / F.sum(weight)).alias("common_share"),
    )
    span_starts = array_prepend(
        transform("cuts", lambda position: position + shingle_words - 1), 0
    )
    spans = zip_with(
        span_starts,
        array_append("cuts", col("length") - 1),
        lambda first, last: struct(
            (last - first + 1).alias("size"), first.alias("first")
        ),
    )
    max_size = col("longest")
    full_span = array(struct(col("length").alias("size"), lit(0).alias("first")))
    parts = when(
        max_size > 1, F.filter("between", lambda span: 2 * span["size"] > max_size)
    ).otherwise(full_span)
    return (
        items.join(split_points.filter("common_share < 0.5"), "item", "left")
        .withColumn("between", spans)
        .withColumn("longest", array_max("between.size"))
        .select("item", "length", "words", inline(parts))
        .withColumn("words", F.slice("words", col("first") + 1, col("size")))
        .withColumn("own_shape", simhash.select_window_shape(col("size") - 1))
    )


def _item_windows(parts: DataFrame, shapes: list[int]) -> DataFrame:
    """Fingerprint every window of each part's assigned shape, recording its `offset` in the item."""
    stride = lit([shape.stride for shape in simhash.WINDOW_SHAPES])[col("own_shape")]
    shifted = parts.withColumn("shift", explode(index_range(stride - 1)))
    features = F.slice(_bigram_hashes(col("words")), col("shift") + 1, col("length"))
    windows = simhash.window_fingerprints(
        shifted.withColumn("features", features).drop("words"), shapes
    )
    selected_windows = windows.filter(col("shape") == col("own_shape"))
    return selected_windows.selectExpr(
        "item", "length", "shape", "fingerprint", "first + shift + start AS offset"
    )


def _document_windows(documents: DataFrame, shapes: list[int]) -> DataFrame:
    bigrams = col("pairs")
    segment_start = col("segment")
    texts = documents.select(
        _text_key().alias("text_key"),
        let(_words("text"), _bigram_hashes).alias("pairs"),
    )
    segments = texts.withColumn(
        "segment", explode(index_range(size(bigrams) - 1, SEGMENT_WORDS))
    )
    features = F.slice(
        bigrams, segment_start + 1, SEGMENT_WORDS + simhash.WINDOW_SHAPES[-1].span
    )
    windows = simhash.window_fingerprints(
        segments.withColumn("features", features).drop("pairs"), shapes
    )
    return windows.select(
        "text_key",
        "shape",
        "fingerprint",
        (segment_start + col("start")).alias("start"),
    )


def _candidates(
    documents: DataFrame, own_parts: DataFrame, shapes: list[int], rule: MatchRule
) -> DataFrame:
    """Find (`text_key`, `item`, `first_word`) candidates whose window fingerprints are within the Hamming radius."""
    item_windows = stage(_item_windows(own_parts, shapes))
    fingerprints = item_windows.rows.select("shape", "fingerprint").distinct()
    capacity = simhash.index_capacity(
        INDEX_BYTES, len(shapes), rule.radius, rule.blocks
    )
    num_shards = max(math.ceil(item_windows.count / capacity), 1)
    probes = _document_windows(documents, shapes)
    if num_shards > 1:
        probes = materialize(probes)

    def match_shard(shard: int) -> DataFrame:
        indexed = fingerprints.filter(
            pmod(xxhash64("fingerprint"), num_shards) == shard
        )
        joined = simhash.hamming_join(probes, indexed, rule.radius, rule.blocks)
        return materialize(
            joined.select(
                "text_key", "start", "shape", col("near").alias("fingerprint")
            ).distinct()
        )

    matches = reduce(DataFrame.unionByName, map(match_shard, range(num_shards)))
    aligned = Lookup.staged(item_windows).join(matches, ["shape", "fingerprint"])
    return aligned.select(
        "text_key", "item", "length", (col("start") - col("offset")).alias("first_word")
    )


def _single_word_candidates(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Find candidates for single-word items. They have no bigrams, so the word's hash is used as the fingerprint."""
    lookup = Lookup.of(
        items.filter("length = 1").selectExpr(
            "item", "length", "xxhash64(words[0]) AS fingerprint"
        )
    )
    words = documents.select(
        _text_key().alias("text_key"), posexplode(_words("text")).alias("at", "word")
    )
    matches = lookup.join(
        words.select("text_key", "at", xxhash64("word").alias("fingerprint")),
        ["fingerprint"],
    )
    return matches.groupBy("text_key", "item", "length").agg(
        F.min("at").alias("first_word")
    )


def _item_shingles(items: DataFrame, length: int) -> DataFrame:
    """Explode items into shingles, each with its position (`at`) and the number of items containing it (`holders`)."""
    shingles = items.select(
        "item", posexplode(_shingles(col("words"), length)).alias("at", "shingle")
    )
    item_counts = Lookup.of(
        shingles.groupBy("shingle").agg(count_distinct("item").alias("holders"))
    )
    return item_counts.join(shingles, ["shingle"])


def _score_candidates(
    documents: DataFrame, item_shingles: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Score candidates by weighted Jaccard similarity: the ratio of weighted minimum to maximum shingle counts."""
    by_text = candidates.groupBy("text_key").agg(
        collect_set(struct("item", "length", "first_word")).alias("own")
    )
    candidate_docs = Lookup.of(by_text).join_even(
        documents.withColumn("text_key", _text_key()), ["text_key"]
    )
    # Tokenize each text once, regardless of how many candidates it has.
    candidate_docs = candidate_docs.withColumn("words", _words("text")).select(
        "doc_id", "text_key", "words", inline("own")
    )
    start = greatest(least("first_word", size("words") - col("length")), lit(0))
    sliced = candidate_docs.withColumns(
        {"first_word": start, "stretch": F.slice("words", start + 1, col("length"))}
    )
    key_columns = ["doc_id", "text_key", "item", "first_word"]
    spans = sliced.select(*key_columns, "length", "stretch").dropDuplicates(key_columns)
    shingles = spans.select(
        *key_columns, explode(_shingles(col("stretch"), length)).alias("shingle")
    )
    shingle_counts = shingles.groupBy(*key_columns, "shingle").agg(
        count("*").alias("found")
    )

    by_shingle = item_shingles.groupBy(
        "item", "shingle", (1 / col("holders")).alias("weight")
    )
    weight_lookup = Lookup.of(by_shingle.agg(count("*").alias("has")))
    weight = coalesce("weight", lit(1.0))
    shared = least("found", coalesce("has", lit(0)))
    overlaps = (
        weight_lookup.join(shingle_counts, ["item", "shingle"], "left")
        .groupBy(*key_columns)
        .agg(
            F.sum(weight * shared).alias("shared"),
            F.sum(weight * (col("found") - shared)).alias("foreign"),
        )
    )
    totals = Lookup.of(
        weight_lookup.rows.groupBy("item").agg(
            F.sum(col("weight") * col("has")).alias("total")
        )
    )
    # Round so that floating-point summation order cannot change the outcome at the threshold.
    similarity = F.round(col("shared") / (col("total") + col("foreign")), 9)
    return totals.join(overlaps, ["item"]).select(
        *key_columns, similarity.alias("similarity")
    )


def _find_verified_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return one row per text, position and `item_id` that meets the similarity threshold."""
    texts = documents.select("doc_id", "text")
    tokenized = benchmark.select("item_id", _words("text").alias("words")).filter(
        size("words") > 0
    )
    keyed_items = tokenized.withColumn("item", xxhash64("words"))
    distinct_items = keyed_items.select(
        "item", "words", size("words").alias("length")
    ).distinct()
    items = stage(distinct_items, shortest=F.min("length"))
    shingles = _item_shingles(items.rows, rule.shingle_words)
    parts = stage(
        _own_parts(items.rows, shingles, rule.shingle_words),
        shapes=collect_set("own_shape"),
    )
    candidates = _candidates(
        texts, parts.rows, sorted(parts.metrics["shapes"]) or [0], rule
    )
    if items.metrics["shortest"] == 1:
        candidates = candidates.unionByName(_single_word_candidates(texts, items.rows))
    similarities = _score_candidates(texts, shingles, candidates, rule.shingle_words)
    verified = similarities.filter(col("similarity") >= rule.threshold)
    return Lookup.of(keyed_items.select("item", "item_id").distinct()).join(
        verified, ["item"]
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per matching (`doc_id`, `item_id`), with the highest `similarity` and its 0-based `first_word`.

    Shingles shared by many items, such as a common instruction, are down-weighted; those not in the item have weight 1.
    Verbatim copies are always found, in texts of any length. Items shorter than a shingle must match in full. Items
    with no words never match, nor do null or empty texts. Ties resolve to the earliest position, duplicate rows count
    once, and other columns are ignored. Null ids are reported as null. The result is empty if either input table is
    empty.
    """
    best_match = F.min(struct((-col("similarity")).alias("rank"), "first_word"))
    by_pair = _find_verified_matches(documents, benchmark, rule).groupBy(
        "doc_id", "item_id"
    )
    return by_pair.agg(
        F.max("similarity").alias("similarity"),
        best_match["first_word"].alias("first_word"),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows flagged by `find_contamination`, preserving all columns. Each row is evaluated on its own text."""
    contaminated_keys = Lookup.of(
        _find_verified_matches(documents, benchmark, rule).select("text_key").distinct()
    )
    keyed_docs = documents.select(
        struct("*").alias("row"), _text_key().alias("text_key")
    )
    return contaminated_keys.join_even(keyed_docs, ["text_key"], "left_anti").select(
        "row.*"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every document containing a benchmark item, with the item id, similarity and start position."""
    documents = read_table_parallel(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"))
