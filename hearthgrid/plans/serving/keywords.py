"""Full-text search over listing descriptions for features that have no column, such as a yard or a balcony."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    size,
    transform,
)

from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.ranking import with_positions
from hearthgrid.plans.feeds.listings import LISTING, read_current_listings
from hearthgrid.scratch import materialize

KEYWORD_QUERIES = (
    "yard fruit trees",
    "quiet sunny balcony",
    "CAFÉ, transit",
    "first month free",
)
# BM25 parameters: k1 (term frequency saturation) and b (document length normalisation).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Scores that are equal when rounded to this many decimal places are treated as ties.
RANKING_DECIMALS = 6


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens. Null yields an empty array."""
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(r"[\p{L}\p{Nd}]+"), 0)
    return transform(tokens, lambda token: lower(token))


def search_descriptions(listings: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return the listings matching any term of each query in `keywords`, with their BM25 `score` and `position`.

    Each feed is a separate corpus. Descriptions are scanned once for all queries, keeping only their lengths and the
    matching terms.
    """
    spark, word = listings.sparkSession, col("word")
    queries = spark.range(1).select(
        explode(lit(sorted(set(keywords))).cast("array<string>")).alias("keywords")
    )
    query_terms = queries.withColumn(
        "word", explode(array_distinct(tokenize("keywords")))
    )
    terms = [row.word for row in query_terms.collect()]

    tokenized = listings.select(
        *LISTING, tokenize("listing_description").alias("words")
    )
    hits = F.filter("words", lambda token: token.isin(terms)).alias("hits")
    documents = materialize(
        tokenized.select(*LISTING, size("words").alias("length"), hits)
    )
    corpus_stats = documents.groupBy("feed").agg(
        count("*").alias("listings"), avg("length").alias("mean_length")
    )
    doc_freqs = (
        documents.select("feed", explode(array_distinct("hits")).alias("word"))
        .groupBy("feed", word)
        .count()
    )
    idf = log1p((col("listings") - col("count") + 0.5) / (col("count") + 0.5)).alias(
        "rarity"
    )
    weights = (
        doc_freqs.join(corpus_stats, "feed")
        .join(query_terms, "word")
        .select("keywords", "feed", word, idf, "mean_length")
    )

    term_freqs = (
        documents.withColumn("word", explode("hits"))
        .groupBy(*LISTING, "length", word)
        .count()
    )
    length_norm = SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * col("length") / col("mean_length")
    )
    score = F.sum(
        col("rarity") * (SATURATION + 1) * col("count") / (col("count") + length_norm)
    )
    matches = (
        Lookup.of(weights)
        .join(term_freqs, ["feed", "word"])
        .groupBy("keywords", *LISTING)
    )
    scored = matches.agg(
        count("*").cast("int").alias("matched_words"), score.alias("score")
    )
    sort_order = [F.round("score", RANKING_DECIMALS).desc(), col("listing_id")]
    ranked = with_positions(scored, sort_order, by=["keywords", "feed"])
    return ranked.select("keywords", *LISTING, "position", "matched_words", "score")


def description_keyword_search(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORD_QUERIES
) -> DataFrame:
    """Rank current sales and rentals by the relevance of their descriptions to each keyword query.

    Matching ignores case and word order, but words are not stemmed. Ties are broken by listing id, compared as a string.
    """
    return search_descriptions(
        read_current_listings(spark, data_dir, "listing_description"), keywords
    )
