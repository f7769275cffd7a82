"""Whitespace tokenisation of a batch of texts, with 64-bit hashes of words and word n-grams."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillhouse.llm.text.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    group_sums,
    members,
    mix64,
)
from tillhouse.llm.text.batches import to_utf8_buffer


class TokenisedTexts:
    """Texts split into words on ASCII whitespace, with words indexed across the whole batch.

    ``counts`` holds the word count of each text, and ``bounds`` the word offsets of the texts.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = to_utf8_buffer(texts, after=" ")
        self.in_word = (self.data != ord(" ")) & (
            self.data - ord("\t") > ord("\r") - ord("\t")
        )
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self._starts = edges[::2].copy()
        self._lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self._starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return group_sums(mask, self.byte_bounds)

    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's text index, position, and remaining word count (including itself)."""
        text_idx, position = members(self.counts)
        return text_idx, position, self.counts[text_idx] - position

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, reading its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return mix64(
                chunks[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
            )

        hashes = (
            hash_chunks(self._starts, self._lengths)
            + self._lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self._lengths > 8)
        extra_chunk_counts = (self._lengths[long_words] - 1) // 8
        word_idx, chunk_idx = members(extra_chunk_counts)
        word_idx = long_words[word_idx]
        offset = 8 * (chunk_idx + 1)
        chunk_hashes = hash_chunks(
            self._starts[word_idx] + offset, self._lengths[word_idx] - offset
        )
        chunk_hashes = mix64(chunk_hashes + offset.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_words] += group_sums(
            chunk_hashes, sizes_to_offsets(extra_chunk_counts), np.uint64
        )
        return mix64(hashes)

    def windows(self, fingerprints: np.ndarray, width: int) -> np.ndarray:
        """Hash the ``width``-word window starting at each word, truncated at its text's end."""
        shifts = np.repeat(np.arange(len(self.counts)) * (width - 1), self.counts)
        padded_idx = np.arange(len(fingerprints)) + shifts
        padded = np.zeros(len(fingerprints) + len(self.counts) * (width - 1), np.uint64)
        padded[padded_idx] = fingerprints
        return rolling_reduce(padded, width, lambda left, right: mix64(left) + right)[
            padded_idx
        ]


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Combined halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
