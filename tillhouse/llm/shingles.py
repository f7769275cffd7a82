"""Word shingle sets, sorted in a global order that puts frequent shingles last.

Prefix filtering is exact under any order that all sets share; the order only affects the number of
candidates. Frequencies are estimated by hashing every shingle in the corpus into a fixed-size table
of counters. A shingle's token is its fingerprint with its counter's frequency class in the high bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.corpus import DOC_KEY_TYPE
from tillhouse.llm.text.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    sizes_to_offsets,
    group_sums,
    members,
    find_run_starts,
    mix64,
)
from tillhouse.llm.text.batches import make_batch_builder, map_slices, slice_batches
from tillhouse.llm.text.words import TokenisedTexts

NUM_COUNTERS = 1 << 20
PARITY_WORDS = 16

# A prefix may be extended by EXTRA_TOKENS tokens plus 1 / EXTRA_SHARE of the required overlap.
# Both the extension and the remaining suffix are then non-decreasing in the set size, so the longest
# prefixes of two similar sets share at least as many tokens as either one was extended by.
EXTRA_TOKENS = 4
EXTRA_SHARE = 20

_NUM_BLOCKS = 64
_FREQUENCY_CLASS_SHIFT = 58


def summarise_shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Summarise the shingle set of each ``key`` and ``text`` row.

    ``n`` is the set size and ``set_id`` is a 128-bit digest, or null for an empty set. ``prefix`` is
    the longest prefix the join may use. ``parity`` is a bitmap in which each shingle flips one bit,
    so the Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference.
    """
    frequency_classes = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_classes(texts, width)
    )

    def summarise_batch(batch: pa.RecordBatch) -> dict:
        tokens, offsets = _build_ordered_sets(
            *_hash_shingles(batch["text"], width), frequency_classes.value
        )
        sizes = np.diff(offsets)
        set_index, position = members(sizes)
        max_missing = sizes * (100 - percent) // 100
        prefix_lengths = np.minimum(
            sizes, max_missing + EXTRA_TOKENS + (sizes - max_missing) // EXTRA_SHARE
        )
        hashes = mix64(tokens.view(np.uint64))
        digest_halves = [
            group_sums(half, offsets, np.uint64)
            for half in (hashes, mix64(hashes + GOLDEN_GAMMA))
        ]
        parity_bits = 64 * PARITY_WORDS
        flip_counts = np.bincount(
            set_index * parity_bits + tokens % parity_bits,
            minlength=len(sizes) * parity_bits,
        )
        parity = np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)
        return {
            "key": batch["key"],
            "n": sizes,
            "set_id": [
                digest.tobytes() if n else None
                for digest, n in zip(np.stack(digest_halves, 1), sizes)
            ],
            "prefix": to_list_array(
                tokens[position < prefix_lengths[set_index]],
                sizes_to_offsets(prefix_lengths),
            ),
            "parity": to_list_array(parity, np.arange(len(offsets)) * PARITY_WORDS),
        }

    ddl = f"key {DOC_KEY_TYPE}, n bigint, set_id binary, prefix array<bigint>, parity array<bigint>"
    return map_slices(texts, summarise_batch, ddl)


def exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingle set of a text, for exact verification of candidate pairs."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all shingles, including duplicates, and the per-text offsets."""
    words = TokenisedTexts(pc.ascii_lower(texts))
    _, position, remaining = words.places()
    is_shingle_start = (remaining >= width) | (position == 0)
    shingles = words.windows(words.fingerprints(), width)[is_shingle_start] >> (
        64 - _FREQUENCY_CLASS_SHIFT
    )
    return shingles.view(np.int64), sizes_to_offsets(
        group_sums(is_shingle_start, words.bounds)
    )


def _build_ordered_sets(
    shingles: np.ndarray, offsets: np.ndarray, frequency_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    tokens = (
        shingles
        | frequency_classes.take(shingles & (NUM_COUNTERS - 1)).astype(np.int64)
        << _FREQUENCY_CLASS_SHIFT
    )
    for start, stop in pairwise(offsets.tolist()):
        tokens[start:stop].sort()
    unique_indices = find_run_starts(
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), tokens
    )
    return tokens[unique_indices], np.searchsorted(unique_indices, offsets)


def _estimate_frequency_classes(texts: DataFrame, width: int) -> np.ndarray:
    """Return each counter's frequency class: the log of its normalised excess over the median."""
    ddl = "block int, counts array<bigint>"
    to_batch = make_batch_builder(ddl)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch_slice in slice_batches(batches):
            np.add.at(
                counts,
                _hash_shingles(batch_slice["text"], width)[0] & (NUM_COUNTERS - 1),
                1,
            )
        if counts.any():
            blocks = to_list_array(
                counts, np.arange(_NUM_BLOCKS + 1) * (NUM_COUNTERS // _NUM_BLOCKS)
            )
            yield to_batch({"block": np.arange(_NUM_BLOCKS), "counts": blocks})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                totals[block] = totals.get(block, 0) + counts.values.to_numpy()
        yield to_batch({"block": list(totals), "counts": list(totals.values())})

    partial_counts = texts.select("text").mapInArrow(count_shingles, ddl)
    merged_counts = (
        partial_counts.repartition("block").mapInArrow(merge_counts, ddl).toArrow()
    )
    counts = np.zeros((_NUM_BLOCKS, NUM_COUNTERS // _NUM_BLOCKS), np.int64)
    for block, block_counts in zip(
        merged_counts["block"].to_pylist(), merged_counts["counts"]
    ):
        counts[block] = block_counts.values.to_numpy()
    median = np.median(counts)
    excess = np.maximum(counts.ravel() - median, 0) / (1 + 3 * np.sqrt(median))
    return np.minimum(
        np.log2(1 + excess), (1 << (63 - _FREQUENCY_CLASS_SHIFT)) - 1
    ).astype(np.uint8)
