"""Parity sketches of shingle sets, and exact similarity checks on the small batch of sets within a task.

Each shingle flips one bit of a sketch, so shared shingles cancel and the Hamming distance of two sketches is at most
the size of the sets' symmetric difference. A sketch is split into blocks. Sets that differ in at most d shingles
differ in at most d blocks, so by the pigeonhole principle they match in all the others. A block's join key is the XOR
of its shingles' full hashes, which makes collisions negligible even among billions of sets.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from xxhash import xxh3_64_intdigest

BLOCK_BITS = 32
# The constants of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * MIX_1
    values = (values ^ values >> 27) * MIX_2
    return values ^ values >> 31


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of `percent` or more."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles. A text with too few words is one shingle."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingle_size = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - shingle_size + 1]
        for offset in range(1, shingle_size):
            hashes = hashes * GOLDEN + word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(_mix_hash(hashes))
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def most_differences(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match in the given band."""
        max_match_size = size * 100 // self.percent if size < 1 << band else 1 << band
        return (size + max_match_size) * (100 - self.percent) // (100 + self.percent)

    def slack(self, distance: Any, total_size: Any) -> Any:
        """Return the scaled margin between a distance and the maximum the set sizes allow. Slack is additive."""
        return total_size * (100 - self.percent) - distance * (100 + self.percent)

    def allows(self, distance: Any, total_size: Any) -> Any:
        """Check whether two sets match, given their symmetric difference size. Accepts scalars, arrays or columns."""
        return self.slack(distance, total_size) >= 0

    def bands(self, size: int) -> range:
        """Return the size bands to sketch a set in. A pair's band is the bit length of the smaller set's size."""
        min_match_size = -(-size * self.percent // 100)
        return range(max(min_match_size.bit_length(), 1), size.bit_length() + 1)

    def spare_keys(self, band: int) -> int:
        """Return how many keys a set emits beyond its maximum difference. Any match shares at least this many."""
        return 2 + self.most_differences((1 << band) - 1, band) // 4

    def blocks(self, band: int) -> int:
        """Return a block count that lets even the largest set in a band skip its sparsest blocks."""
        return self.most_differences((1 << band) - 1, band) + 2 * self.spare_keys(band)

    def keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the join keys of a set's densest blocks. Ranking is consistent across sets, so no match is missed."""
        num_blocks = self.blocks(band)
        block_ids = _bit_positions(shingles, num_blocks) // BLOCK_BITS
        keys = _mix_hash(np.arange(num_blocks, dtype=np.uint64) + np.uint64(band << 48))
        np.bitwise_xor.at(keys, block_ids, shingles)
        ranked_blocks = np.argsort(
            -np.bincount(block_ids, minlength=num_blocks), kind="stable"
        )
        return keys[
            ranked_blocks[
                : self.most_differences(len(shingles), band) + self.spare_keys(band)
            ]
        ].view(np.int64)


def _bit_positions(shingles: np.ndarray, num_blocks: int) -> np.ndarray:
    return (shingles % np.uint64(num_blocks * BLOCK_BITS)).astype(np.intp)


def parity_sketch(shingles: np.ndarray, num_blocks: int) -> np.ndarray:
    """Return one integer per block, with each bit set if an odd number of shingles hash to it."""
    parities = (
        np.bincount(
            _bit_positions(shingles, num_blocks), minlength=num_blocks * BLOCK_BITS
        )
        & 1
    )
    return np.packbits(parities).view(np.uint32)


@dataclass(frozen=True)
class Pack:
    """A bounded batch of shingle sets from one band, with their current connected component labels in `groups`."""

    rule: SimilarityRule
    sets: list[np.ndarray]
    sizes: np.ndarray
    sketches: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(
        cls, sets: list[np.ndarray], band: int, rule: SimilarityRule, groups: np.ndarray
    ) -> Self:
        sketches = np.stack(
            [parity_sketch(shingles, rule.blocks(band)) for shingles in sets]
        )
        return cls(
            rule,
            sets,
            np.array([len(shingles) for shingles in sets]),
            sketches,
            groups.copy(),
        )

    def _link(self, index: int, candidates: np.ndarray) -> None:
        """Merge a set's component with those of matching candidates, skipping any that are already connected."""
        candidates = candidates[self.groups[candidates] != self.groups[index]]
        distances = np.bitwise_count(
            self.sketches[candidates] ^ self.sketches[index]
        ).sum(axis=1, dtype=np.int64)
        for candidate in candidates[
            self.rule.allows(distances, self.sizes[candidates] + self.sizes[index])
        ]:
            min_label, max_label = sorted((self.groups[index], self.groups[candidate]))
            if min_label != max_label:
                exact_distance = len(
                    np.setxor1d(
                        self.sets[index], self.sets[candidate], assume_unique=True
                    )
                )
                if self.rule.allows(
                    exact_distance, self.sizes[index] + self.sizes[candidate]
                ):
                    self.groups[self.groups == max_label] = min_label

    def link_by_keys(self, keys: list[list[int]]) -> np.ndarray:
        """Connect similar sets that share a join key, and return the minimum label in each set's component."""
        bitmaps_by_key: dict[int, int] = defaultdict(int)
        for index, set_keys in enumerate(keys):
            candidate_bitmap = 0
            for key in set_keys:
                candidate_bitmap |= bitmaps_by_key[key]
                bitmaps_by_key[key] |= 1 << index
            if candidate_bitmap:
                bitmap_bytes = np.frombuffer(
                    candidate_bitmap.to_bytes(len(keys) // 8 + 1, "little"), np.uint8
                )
                self._link(
                    index,
                    np.flatnonzero(np.unpackbits(bitmap_bytes, bitorder="little")),
                )
        return self.groups
