"""Token ids of whole texts, as little-endian unsigned 32-bit integers."""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from string import ascii_letters
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKEN_ID_DTYPE = np.dtype("<u4")
# A worker remembers words and their ids up to this size.
MEMORY_BYTES = 64 * 1024 * 1024
# New words go through the tokenizer so many at a time, as the lines of one page.
WORDS_PER_CALL, LINE_BREAK = 200, "\n"

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def _split_before_punctuation(words: pa.Array) -> pa.ListArray:
    """Each word as a list of parts, cut wherever punctuation follows an ASCII letter."""
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_buffer()
    codes = np.frombuffer(text, np.uint8)
    bounds = np.append(0, np.cumsum(pc.binary_length(words)))
    is_cut = np.zeros(len(codes) + 1, bool)
    is_cut[1:-1] = _IS_LETTER[codes[:-1]] & _IS_PUNCTUATION[codes[1:]]
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    parts = pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), text
    )
    return pa.ListArray.from_arrays(np.searchsorted(cuts, bounds), parts)


def _encode_parts(
    wholes: pa.ListArray, ids_of: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """The ids of each list of parts, one part's after another. Only distinct parts are asked for."""
    numbered = wholes.values.dictionary_encode()
    spelled = ids_of(numbered.dictionary).take(numbered.indices)
    return pa.ListArray.from_arrays(
        spelled.offsets.take(wholes.offsets), spelled.values
    )


class Encoder:
    """A tokenizer of the `tokenizers` library that ends every text with `end_id`.

    One that `drops_spacing` gives the same ids however words, and the punctuation after them, are spaced. Each distinct
    word then goes through the tokenizer only once, which is several times faster. Broadcast an encoder, so that a
    worker keeps what it has learned from task to task and needs no copy of the file.
    """

    def __init__(self, definition: str, end_id: int, drops_spacing: bool = False):
        self._definition = definition
        self._end = np.array([end_id], TOKEN_ID_DTYPE)
        self._drops_spacing = drops_spacing
        self._known = pa.record_batch(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.uint32())),
            }
        )

    @classmethod
    def from_file(
        cls,
        name: str,
        end_id: int,
        drops_spacing: bool = False,
        folder: str | None = None,
    ) -> Self:
        """Read a tokenizer's JSON file from a folder, by default the one that TOKENIZER_DIR names."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        return cls(definition, end_id, drops_spacing)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text. Null counts as empty, and bytes that are no UTF-8 as the replacement character."""
        texts = texts.fill_null("").cast(pa.string())
        if self._drops_spacing:
            encoded = self._word_by_word(texts)
        else:
            encoded = (self._tokenized(text.as_buffer().to_pybytes()) for text in texts)
        return [
            np.concatenate([ids, self._end], dtype=TOKEN_ID_DTYPE) for ids in encoded
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, however many its machine has.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._drops_spacing:
            tokenizer.add_tokens([AddedToken(LINE_BREAK, normalized=False)])
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray | None:
        """Whether each id ends a word. None, unless the vocabulary marks the end of every possible word."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        if not suffix or any(
            byte + suffix not in vocabulary for byte in ByteLevel.alphabet()
        ):
            return None
        endings = [
            number for token, number in vocabulary.items() if token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), endings)

    def _tokenized(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _word_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        def with_punctuation(words: pa.Array) -> pa.ListArray:
            return _encode_parts(_split_before_punctuation(words), self._remembered)

        encoded = _encode_parts(pc.ascii_split_whitespace(texts), with_punctuation)
        return np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:])[:-1]

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        """The ids of some distinct words, after learning those that are new."""
        # Frequent words are met early, so it is the later half of a full memory that goes.
        while len(self._known) and self._known.nbytes > MEMORY_BYTES:
            self._known = self._known[: len(self._known) // 2]
        # Hashing the few words asked for, and probing with all known ones, is far cheaper than the reverse.
        asked_at = pc.index_in(self._known["word"], words)
        rows = np.full(len(words), -1)
        rows[asked_at.drop_null().to_numpy()] = np.flatnonzero(asked_at.is_valid())

        new = np.flatnonzero(rows < 0)
        is_letters = np.asarray(pc.match_substring_regex(words.take(new), r"^\pL+$"))
        learned = [self._known]
        for places, only_letters in (
            (new[is_letters], True),
            (new[~is_letters], False),
        ):
            rows[places] = sum(map(len, learned)) + np.arange(len(places))
            for first in range(0, len(places), WORDS_PER_CALL):
                page = words.take(places[first : first + WORDS_PER_CALL])
                learned.append(
                    pa.record_batch(
                        [page, self._ids_of_page(page, only_letters)],
                        self._known.schema,
                    )
                )
        self._known = pa.concat_batches(learned)
        return self._known["ids"].take(rows)

    def _ids_of_page(self, words: pa.Array, only_letters: bool) -> pa.ListArray:
        """Tokenize some words at once. A token for each line break tells them apart, unless their own ends can.

        Every run of letters has at least one end. So if a page of them has as many ends as words, each has just one.
        """
        lines = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        if only_letters and self._ends_word is not None:
            ids = self._tokenized(b" ".join(lines))
            if len(ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return pa.ListArray.from_arrays(np.append(0, ends + 1), ids)
        ids = self._tokenized(LINE_BREAK.encode().join([b"", *lines, b""]))
        breaks = np.flatnonzero(ids == self._tokenizer.token_to_id(LINE_BREAK))
        return pa.ListArray.from_arrays(
            breaks - np.arange(len(breaks)), np.delete(ids, breaks)
        )
