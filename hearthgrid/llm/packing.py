"""Pack documents into training sequences so that similar documents share a context window.

Documents are concatenated in space-filling curve order, and the token stream is split into sequences, so all but the
last are full. Texts are tokenized once. Only keys and token counts are range-sorted to compute each document's offset
in the stream; its token ids are shuffled once, in the join with those offsets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from hearthgrid.llm.hilbert import hilbert_keys
from hearthgrid.llm.tables import read_table_parallel
from hearthgrid.llm.tokens import TOKEN_ID_DTYPE, Encoder
from hearthgrid.operators.ranking import with_preceding_sum
from hearthgrid.scratch import materialize, small_batches

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def _tokenized(documents: DataFrame, encoder: Encoder, seed: int) -> DataFrame:
    """Materialize each document's token `ids`, token count (`doc_tokens`), `curve_key` and unique `row` id."""
    spark = documents.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = broadcast_encoder.value.encode(batch["text"])
            ids = pa.array([token_ids.tobytes() for token_ids in encoded], pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": hilbert_keys(encoded, seed),
                    "ids": ids,
                }
            )

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    metadata_columns = {
        "doc_tokens": expr(f"length(ids) div {TOKEN_ID_DTYPE.itemsize}"),
        "content": xxhash64("ids"),
        "row": monotonically_increasing_id(),
    }
    tokenized = texts.mapInArrow(
        tokenize, "doc_id bigint, curve_key bigint, ids binary"
    ).withColumns(metadata_columns)
    with small_batches(spark, "8m"):
        materialized = materialize(tokenized)
    broadcast_encoder.destroy()
    return materialized


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    sequence_tokens: int = SEQUENCE_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each `text` and split it into pieces at sequence boundaries, packing documents in `curve_key` order.

    Each piece has its `doc_id` and `doc_tokens`, its `start` and `length` within the document, its token `ids`, and
    its `sequence_id` and `offset` within that sequence. A null or empty text yields only the end token; a long one
    spans as many sequences as needed. All rows are packed, including duplicates and rows with a null id. Ties on the
    key are broken by id, so duplicate texts spread across tasks and packing is deterministic. Other columns are
    ignored, and empty input returns no pieces.
    """
    tokenized = _tokenized(documents, encoder, seed)
    offsets = with_preceding_sum(
        tokenized.drop("ids"), ["curve_key", "doc_id", "content", "row"], "doc_tokens"
    )
    with_offsets = tokenized.drop("content").join(
        offsets.select("row", "before").hint("shuffle_hash"), "row"
    )

    doc_start = col("before")
    sequence_start = col("sequence_id") * sequence_tokens
    sequence_ids = expr(
        f"sequence(before div {sequence_tokens}, (before + doc_tokens - 1) div {sequence_tokens})"
    )
    start = greatest(sequence_start - doc_start, lit(0))
    length = least(sequence_start + sequence_tokens - doc_start, "doc_tokens") - start
    ids = substring(
        "ids",
        (start * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (length * TOKEN_ID_DTYPE.itemsize).cast("int"),
    )
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        "doc_tokens",
        "curve_key",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "sequence_id",
        (doc_start + start - sequence_start).alias("offset"),
    )


def _pad_token_ids(
    ids: Column, token_count: Column, sequence_tokens: int, padding_id: int
) -> Column:
    num_bytes = (
        when(bit_count(token_count) == 1, token_count).otherwise(sequence_tokens)
        * TOKEN_ID_DTYPE.itemsize
    )
    return rpad(
        ids,
        num_bytes.cast("int"),
        lit(np.array([padding_id], TOKEN_ID_DTYPE).tobytes()),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id`, with `ids`, unpadded length (`tokens`), `doc_ids` and `offsets`.

    The offsets mark document boundaries for attention masking. A short sequence is padded unless its length is a power
    of two. Every piece has at least one token, so the sequence length bounds the number of pieces collected per group.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return grouped.select(
        "sequence_id",
        _pad_token_ids(ids, col("tokens"), sequence_tokens, padding_id).alias("ids"),
        "tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    encoder = Encoder.from_file(
        TOKENIZER_FILE, END_ID, drops_spacing=True, folder=tokenizer_dir
    )
    pieces = pack_documents(read_table_parallel(spark, data_dir, "documents"), encoder)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )
