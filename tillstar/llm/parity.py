"""Parity sketches of shingle sets, and pairwise similarity checks within a single task.

Each shingle is hashed to one bucket of a sketch and XORed into it. Shingles common to two sets
cancel out, so the number of differing buckets is a lower bound on the size of their symmetric
difference. Two sketch types rely on this: bit sketches prune pairs by Hamming distance, and block
sketches generate candidate pairs from matching 64-bit blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillstar.llm.batches import (
    build_word_byte_mask,
    distinct,
    hash_words,
    offsets_to_row_indices,
    mix64,
)

WORD_BYTE_MASK = build_word_byte_mask(b" \t\n\v\f\r")

# Shorter keys reduce shuffle size. A collision only adds a candidate that verification rejects.
_KEY_BITS = 48
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class ParityScheme:
    """Sketching scheme for sets of shingles of `shingle_words` words each.

    Two sets are linked if their Jaccard similarity is at least `threshold`. Size band `b` covers
    set sizes with bit length `b`. A pair is detected in the band of its smaller set, so each set is
    assigned to every band that could contain a smaller match.
    """

    shingle_words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        word_hashes, offsets = hash_words(texts, WORD_BYTE_MASK)
        row_indices = offsets_to_row_indices(offsets)
        remaining_words = offsets[row_indices + 1] - np.arange(len(word_hashes))
        shingles = np.zeros_like(word_hashes)
        for shift in range(self.shingle_words):
            shingles = mix64(
                shingles + np.roll(word_hashes, -shift) * (remaining_words > shift)
            )
        return [
            distinct(
                shingles[start : min(end, max(start + 1, end - self.shingle_words + 1))]
            )
            for start, end in zip(
                offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
            )
        ]

    def max_difference(self, smaller_size: int) -> int:
        """Return a linked pair's maximum symmetric difference, given its smaller set's size."""
        numer, denom = self.threshold.as_integer_ratio()
        return smaller_size * (denom - numer) // numer

    def block_keys(self, shingles: np.ndarray) -> Iterator[dict]:
        """Yield block `keys` for each `band`, such that linked sets share more than `spare` keys.

        Linked sets differ in at most `d` blocks. By the pigeonhole principle, their first
        `d + spare + 1` blocks under any common ordering include `spare + 1` matches. Blocks are
        sorted by descending shingle count, since unrelated sets rarely match on a dense block.
        """
        size = len(shingles)
        for band in range(
            math.ceil(size * self.threshold).bit_length(), size.bit_length() + 1
        ):
            max_size = (1 << band) - 1
            max_diff = self.max_difference(min(size, max_size))
            if max_diff == 0:
                continue
            n_spare = self.max_difference(max_size) // 4 + 1
            n_blocks = (self.max_difference(max_size) + n_spare) * 5 // 4 + 4
            keys, shingle_counts = _compute_parity_blocks(shingles, n_blocks, band)
            prefix_indices = np.lexsort((keys, -shingle_counts))[
                : max_diff + n_spare + 1
            ]
            yield {"band": band, "spare": n_spare, "keys": keys[prefix_indices]}

    def is_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        numer, denom = self.threshold.as_integer_ratio()
        return overlap * denom >= (len(left) + len(right) - overlap) * numer

    def links(
        self, sets: list[np.ndarray], groups: np.ndarray, sides: np.ndarray, merge: bool
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of linked sets that are in different `groups` and on different `sides`.

        If `merge` is true, each link merges its two groups, so there are fewer links than sets.
        """
        numer, denom = self.threshold.as_integer_ratio()
        order = np.argsort([len(shingles) for shingles in sets], kind="stable")
        sets, groups, sides = [sets[idx] for idx in order], groups[order], sides[order]
        sizes = np.array([len(shingles) for shingles in sets])
        window_ends = np.searchsorted(sizes, sizes * denom // numer, "right")
        for band in sorted({size.bit_length() for size in sizes.tolist()}):
            start, end = np.searchsorted(sizes, [1 << band - 1, 1 << band])
            sketches = _compute_bit_sketches(
                sets[start : window_ends[end - 1]], _BITS_PER_SHINGLE << band
            )
            for left in range(start, end):
                window = slice(left + 1, window_ends[left])
                is_eligible = (groups[window] != groups[left]) & (
                    sides[window] != sides[left]
                )
                candidates = left + 1 + np.flatnonzero(is_eligible)
                diff_bits = sketches[candidates - start] ^ sketches[left - start]
                distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
                is_close = distances * (denom + numer) <= (
                    sizes[candidates] + sizes[left]
                ) * (denom - numer)
                candidates = candidates[is_close][
                    np.argsort(distances[is_close], kind="stable")
                ]
                while len(candidates):
                    right, candidates = candidates[0], candidates[1:]
                    if self.is_linked(sets[left], sets[right]):
                        yield order[left], order[right]
                        if merge:
                            groups[groups == groups[right]] = groups[left]
                            candidates = candidates[groups[candidates] != groups[left]]


def _compute_parity_blocks(
    shingles: np.ndarray, n_blocks: int, band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's key (a hash of its band, index and XOR value) and shingle count."""
    shift = np.uint64(32)
    block_indices = ((shingles >> shift) * np.uint64(n_blocks) >> shift).view(np.int64)
    offsets = np.searchsorted(block_indices, np.arange(n_blocks + 1))
    prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
    np.bitwise_xor.accumulate(shingles, out=prefix_xor[1:])
    block_ids = np.arange(band << 32, (band << 32) + n_blocks, dtype=np.uint64)
    keys = mix64(prefix_xor[offsets[1:]] ^ prefix_xor[offsets[:-1]] ^ block_ids)
    return (keys >> np.uint64(64 - _KEY_BITS)).view(np.int64), offsets[1:] - offsets[
        :-1
    ]


def _compute_bit_sketches(sets: list[np.ndarray], n_bits: int) -> np.ndarray:
    n_bits = max(n_bits, 64)
    parities = (
        np.bincount(s.view(np.int64) & n_bits - 1, minlength=n_bits) & 1 for s in sets
    )
    return np.array([np.packbits(parity) for parity in parities]).view(np.uint64)
