import os
import random
import struct
import zlib
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthgrid.llm import tokens
from hearthgrid.llm.hilbert import hilbert_index
from hearthgrid.llm.packing import (
    END_ID,
    TOKENIZER_FILE,
    assemble_sequences,
    pack_documents,
    packed_pieces,
)
from hearthgrid.llm.tokens import Encoder
from tests.llm.corpus import (
    random_text,
    read_rows,
    table,
    with_colliding_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def word_encoder() -> Encoder:
    return Encoder.from_file(TOKENIZER_FILE, END_ID, drops_spacing=True)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    indices = hilbert_index(cells, bits)

    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_word_cache_matches_full_text_tokenization(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 3000)
    monkeypatch.setattr(tokens, "WORDS_PER_CALL", 3)
    encoder = word_encoder()
    edge_cases = st.sampled_from(
        [*" \t\n\v\f\r\x1c\x85\xa0\u2003\u0301ΣİAe7'.", "'s", "<|endoftext|>", "🏡"]
    )
    text_strategy = st.lists(
        edge_cases | st.characters(codec="utf-8"), max_size=30
    ).map("".join)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(text_strategy, max_size=5))
    def check(texts: list[str]) -> None:
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert [ids.tolist() for ids in encoded] == [
            reference_token_ids(tokenizer, text) for text in texts
        ]

    check()


@pytest.mark.parametrize(
    "text",
    [
        "Wait... what?! e.g. a.b,c;d:e it's.'s 3.14, x.\u0301 <|endoftext|>. end.<|endoftext|>",
        # Lowercasing a dotted capital I adds a combining mark, which splits the word in three
        # and merges with a following full stop.
        "from DİYARBAKIR to İzmir and Kİ.",
        "",
    ],
)
def test_punctuation_and_combining_marks_match_reference_tokenizer(tokenizer, text):
    encoder = word_encoder()
    uncached, cached = (
        encoder.encode(pa.array(["skipped", text])[1:])[0].tolist() for _ in range(2)
    )

    assert uncached == cached == reference_token_ids(tokenizer, text)


def test_invalid_utf8_is_tokenized_as_replacement_characters(tokenizer):
    # Synthetic input with a truncated multibyte character and an invalid byte.
    invalid_utf8 = b"caf\xc3. and \xffword, too"

    (ids,) = word_encoder().encode(pa.array([invalid_utf8]).view(pa.string()))

    assert ids.tolist() == reference_token_ids(
        tokenizer, invalid_utf8.decode(errors="replace")
    )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    filename = "byte_bpe_50k.json"
    text = "two  spaces\nand a line"
    byte_bpe = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))
    assert Encoder.from_file(filename, END_ID).encode(pa.array([text]))[
        0
    ].tolist() == reference_token_ids(byte_bpe, text)


def test_segments_cover_every_token_once_and_fill_sequences(
    spark, small_dir, tmp_path, tokenizer
):
    edge_cases = [
        None,
        "",
        " \n",
        "<|endoftext|>",
        random_text(1, 20_000),
        *[random_text(2, 40)] * 100,
    ]
    documents = [*read_rows(small_dir, "documents"), *enumerate(edge_cases, 10**12)]

    segments = packed_pieces(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()

    tokens_by_doc = {
        row[0]: reference_token_ids(tokenizer, row[1]) for row in documents
    }
    position = 0
    consumed = defaultdict(int)
    sorted_segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    for segment in sorted_segments:
        ids = tokens_by_doc[segment.doc_id]
        assert (segment.sequence_id, segment.offset) == divmod(
            position, 4096
        ) and 0 < segment.length <= 4096 - segment.offset
        assert (segment.start, segment.doc_tokens) == (
            consumed[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            as_bytes(ids[segment.start : segment.start + segment.length])
        )
        position += segment.length
        consumed[segment.doc_id] += segment.length
    assert consumed == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert all(
        (prev.curve_key, prev.doc_id) <= (curr.curve_key, curr.doc_id)
        for prev, curr in pairwise(sorted_segments)
    )


def test_packing_round_trips_regardless_of_row_order_and_partitioning(spark, tokenizer):
    documents = [(i, random_text(i, i)) for i in range(40)] + [
        (3, random_text(3, 3)),
        (3, "another"),
        (None, "no id"),
    ]
    documents_df = with_colliding_columns(
        table(spark, "documents", documents),
        "ids",
        "row",
        "before",
        "start",
        "sequence_id",
    )

    sequences, reordered = (
        sorted(
            assemble_sequences(
                pack_documents(df, word_encoder(), 100), 100, padding_id=70_000
            ).collect()
        )
        for df in (documents_df, documents_df.orderBy("text").coalesce(1))
    )

    assert sequences == reordered and {len(sequence.ids) for sequence in sequences} == {
        400
    }
    stream = np.frombuffer(b"".join(sequence.ids for sequence in sequences), "<u4")
    *unpacked, padding = np.split(stream, np.flatnonzero(stream == END_ID) + 1)
    assert sorted(ids.tolist() for ids in unpacked) == sorted(
        reference_token_ids(tokenizer, text) for _, text in documents
    )
    assert padding.tolist() == [70_000] * (100 - sequences[-1].tokens)
    starts = {
        100 * sequence.sequence_id + offset
        for sequence in sequences
        for offset in sequence.offsets
    }
    assert starts == {
        *range(0, len(stream), 100),
        *(np.flatnonzero(stream == END_ID)[:-1] + 1),
    }


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_sequences(spark):
    def collect_sequences(*documents: tuple) -> list:
        return assemble_sequences(
            pack_documents(table(spark, "documents", documents), word_encoder())
        ).collect()

    assert [
        (len(row.ids), row.doc_ids) for row in collect_sequences((5, "one two three"))
    ] == [(16, [5])]
    assert collect_sequences() == []


def test_same_topic_documents_are_packed_together(spark, tokenizer):
    rng = random.Random(5)
    words = sorted(
        word.removesuffix("</w>")
        for word in tokenizer.get_vocab()
        if word.endswith("</w>")
    )
    topics = [rng.sample(words, 60) for _ in range(10)]
    documents = [(i, " ".join(rng.choices(topics[i % 10], k=300))) for i in range(400)]

    first_segments = pack_documents(
        table(spark, "documents", documents), word_encoder()
    ).filter("start = 0")

    order = [
        row.doc_id for row in first_segments.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(prev % 10 == curr % 10 for prev, curr in pairwise(order)) > 0.8 * len(
        order
    )
