"""Full-text search ranked by BM25 (Robertson and Zaragoza, 2009), using integer scores for reproducible rankings.

Each document is a vector of term impacts, which increase with term frequency and decrease with document length. Each
query is a vector of term weights, and the score is their inner product. Queries are processed in blocks of bounded
size. For each block, one scan reduces the corpus to the block's vocabulary, and `norm_buckets` finds the exact top-k
documents. Only term counts and results are shuffled, so frequent terms and duplicates do not cause skew.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    ln,
    sha2,
    sqrt,
)

from hearthgrid.llm.norm_buckets import QueryVector, top_k_inner_products
from hearthgrid.llm.tables import read_table_parallel, read_table
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.ranking import with_preceding_sum
from hearthgrid.scratch import (
    StagedResult,
    materialize,
    materialize_and_cleanup,
    run_concurrently,
    small_batches,
    stage,
)

# Target bytes of query text per block. Queries are assigned to blocks by their starting offset.
BLOCK_BYTES = 2 * 1024 * 1024
# BM25's k1 = 1.2 (in tenths) and b = 0.25 (in percent). Weights are in thousandths, and impacts in millionths.
SATURATION, LENGTH_PERCENT = 12, 25

# Non-alphanumeric ASCII characters are delimiters. Non-ASCII characters are part of terms and keep their case.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else 32
    for byte in range(256)
).lower()


def tokenize(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMALIZATION_TABLE).split()


def _term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> StagedResult:
    """Stage each text's `size` in tokens and the `counts` of its in-vocabulary `terms`. Drop texts with no tokens."""
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_lengths, doc_term_freqs = [], []
            for text in batch["text"]:
                term_freqs = Counter(
                    map(broadcast_vocab.value.get, tokenize(text.as_py()))
                )
                doc_lengths.append(term_freqs.total())
                del term_freqs[None]
                doc_term_freqs.append(term_freqs)
            terms = pa.array(
                [list(term_freqs) for term_freqs in doc_term_freqs],
                pa.list_(pa.int32()),
            )
            counts = pa.array(
                [list(term_freqs.values()) for term_freqs in doc_term_freqs],
                pa.list_(pa.int32()),
            )
            columns = [
                batch["doc_id"],
                pa.array(doc_lengths, pa.int64()),
                terms,
                counts,
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "terms", "counts"])

    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    term_counts = texts.mapInArrow(
        count_terms, "doc_id bigint, size bigint, terms array<int>, counts array<int>"
    )
    staged = stage(term_counts.filter("size > 0"), terms=F.sum("size"))
    broadcast_vocab.destroy()
    return staged


def _term_weights(term_counts: StagedResult, terms: int) -> np.ndarray:
    """Return IDF weights by term ID for a vocabulary of size `terms`, with 0 for terms absent from the corpus."""
    idf = floor(1000 * ln((2 * term_counts.count + 2) / (2 * count("*") + 1)))
    idf_table = (
        term_counts.rows.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(idf.alias("weight"))
        .toArrow()
    )
    weights = np.zeros(terms, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _impact_vectors(term_counts: StagedResult) -> DataFrame:
    relative_length = f"{LENGTH_PERCENT} * size * {term_counts.count}BD div {term_counts.metrics['terms'] or 1}"
    impact = f"int(1000000000L * count div (1000L * count + {SATURATION} * damping))"
    vectors = (
        term_counts.rows.filter("doc_id IS NOT NULL AND size(terms) > 0")
        .withColumn("damping", expr(f"100 - {LENGTH_PERCENT} + {relative_length}"))
        .selectExpr(
            "doc_id AS id",
            "terms AS coordinates",
            f"transform(counts, count -> {impact}) AS values",
        )
    )
    squared_norm = aggregate(
        "values", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return materialize(vectors.withColumn("length", sqrt(squared_norm)))


def _build_query_vector(
    term_freqs: Counter, vocabulary: dict[bytes, int], term_weights: np.ndarray
) -> QueryVector:
    term_ids = np.array([vocabulary[term] for term in term_freqs], np.int64)
    weights = term_weights[term_ids] * np.array(list(term_freqs.values()), np.int64)
    order = np.argsort(weights)[np.count_nonzero(weights == 0) :]
    return QueryVector(term_ids[order], weights[order])


def _search_block(documents: DataFrame, block: DataFrame, results: int) -> DataFrame:
    """Return the `rank`, `doc_id` and `score` of the top results for each query `digest` in the block."""
    spark = documents.sparkSession
    queries = block.select("digest", "text").toArrow()
    query_freqs = [Counter(tokenize(text)) for text in queries["text"].to_pylist()]
    vocabulary = {
        term: term_id
        for term_id, term in enumerate(dict.fromkeys(chain.from_iterable(query_freqs)))
    }

    term_counts = _term_counts(documents, vocabulary)
    weights, vectors = run_concurrently(
        spark,
        lambda: _term_weights(term_counts, len(vocabulary)),
        lambda: _impact_vectors(term_counts),
    )
    top_k = top_k_inner_products(
        vectors,
        [_build_query_vector(freqs, vocabulary, weights) for freqs in query_freqs],
        results,
    )
    digests = spark.createDataFrame(
        pa.table({"query": np.arange(len(queries)), "digest": queries["digest"]})
    )
    return top_k.join(digests, "query").selectExpr(
        "digest", "position AS rank", "id AS doc_id", "score"
    )


def _blocks(texts: StagedResult) -> list[DataFrame]:
    if (texts.metrics["bytes"] or 0) <= BLOCK_BYTES:
        return [texts.rows] if texts.count else []
    with_offsets = with_preceding_sum(texts.rows, ["digest"], "bytes")
    staged = stage(
        with_offsets.withColumn("block", expr(f"before div {BLOCK_BYTES}")),
        blocks=collect_set("block"),
    )
    return [
        staged.rows.filter(col("block") == block) for block in staged.metrics["blocks"]
    ]


def search(
    documents: DataFrame,
    queries: DataFrame,
    query_id: str = "query_id",
    results: int = 20,
) -> DataFrame:
    """Return the top documents with a positive score for each query ID and `text`: 1-based `rank`, `doc_id`, `score`.

    Ties are broken by ascending ID, and query terms are weighted by their frequency in the query. Texts are never
    truncated. Null and empty texts have no terms: such documents are excluded from the corpus statistics, and such
    queries return no rows. `documents` is not deduplicated. Documents with a null ID count towards the statistics but
    are never returned. Duplicate queries are evaluated once, and a null query ID is treated like any other. Other
    columns are ignored. The result is empty if either input is empty.
    """
    spark = documents.sparkSession
    text = col("text").cast("binary")
    digest = sha2(text, 256).alias("digest")
    valid_queries = materialize(
        queries.filter(length(text) > 0).select(
            col(query_id).alias("asker"), text, digest
        )
    )
    distinct_queries = valid_queries.select(
        "digest", "text", length("text").alias("bytes")
    ).distinct()
    with small_batches(spark, "8m"):
        blocks = _blocks(stage(distinct_queries, bytes=F.sum("bytes")))
        block_results = [
            materialize_and_cleanup(
                spark, partial(_search_block, documents, block, results)
            )
            for block in blocks
        ]

    empty_df = spark.createDataFrame(
        [], "digest string, rank int, doc_id bigint, score bigint"
    )
    results_lookup = Lookup.of(
        reduce(DataFrame.unionByName, block_results or [empty_df])
    )
    query_results = results_lookup.join(
        valid_queries.select("asker", "digest").distinct(), ["digest"]
    )
    return query_results.select(col("asker").alias(query_id), "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, for reviewing possible training data contamination."""
    return search(
        read_table_parallel(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        "item_id",
    )


BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT * FROM benchmark)
    UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS size,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS all_documents, sum(tf) AS all_terms FROM postings
), scores AS (
    SELECT id AS item_id, doc_id, sum(floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * size * all_documents // all_terms))))::BIGINT AS score
    FROM terms JOIN postings USING (term), corpus WHERE is_item GROUP BY ALL HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 20
"""
