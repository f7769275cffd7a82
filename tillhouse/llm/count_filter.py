"""A log-frequency Bloom filter (Talbot and Osborne 2007), partitioned into fixed-size pages.

Each count is quantised to a logarithmic level, and its key is inserted once per level up to that
one. A lookup probes successive levels until the first miss. It never underestimates the level, and
overestimates it by one about 1% of the time. All levels of a key are stored in the same page, so
tasks can build pages independently and the filter scales with the size of its input.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillhouse.llm.text.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    sizes_to_offsets,
    members,
    find_run_starts,
    mix64,
)

PAGE_WORDS = 1 << 14
PAGE_BYTES = 8 * PAGE_WORDS
BITS_PER_INSERT = 12

# Pages that are not broadcast are probed in groups (the "shelf" column). A task handles one page
# group at a time, with about as many keys as _BLOCKS_PER_BATCH full text blocks look up.
PAGES_PER_GROUP = 8
_BLOCKS_PER_BATCH = 2

# Number of bits set per insert, all within a single 64-bit word.
_BITS_PER_KEY = 5

# Level n covers counts from 2 ** (n - 1) to 2 ** n - 1 and decodes to the bounds' geometric mean.
_QUANTISED_COUNTS = np.sqrt(2.0 ** np.arange(-1, 63) * (2.0 ** np.arange(64) - 1))


@dataclass(frozen=True)
class CountFilter:
    """A filter of ``n_pages`` pages. ``pages`` has a (``page``, ``bits``) row per non-empty page."""

    pages: DataFrame
    n_pages: int

    def first_pages(self, count: int) -> np.ndarray:
        """Collect the first ``count`` pages to the driver as a 2D array of 64-bit words."""
        words = np.zeros((min(count, self.n_pages), PAGE_WORDS), np.uint64)
        for page, bits in self.pages.where(col("page") < count).toLocalIterator():
            words[page] = np.frombuffer(bits, np.uint64)
        return words

    def answer(self, requests_df: DataFrame, n_blocks: int) -> DataFrame:
        """Return the matching ``grams`` and their ``counts`` for each ``block``'s lookup requests.

        Requests come from :func:`build_lookup_requests`. They are salted by block (the ``lane``
        column) and each page group is replicated once per salt, which keeps the cogroups small
        regardless of the number of blocks.
        """
        n_pages = self.n_pages
        n_salts = max(
            math.ceil(n_blocks * min(PAGES_PER_GROUP / n_pages, 1) / _BLOCKS_PER_BATCH),
            1,
        )

        def probe_page_group(requests: pa.Table, page_group: pa.Table) -> pa.Table:
            words = np.zeros((PAGES_PER_GROUP, PAGE_WORDS), np.uint64)
            for page, bits in zip(
                page_group["page"].to_pylist(), page_group["bits"].to_pylist()
            ):
                words[page % PAGES_PER_GROUP] = np.frombuffer(bits, np.uint64)
            gram_lists = requests["grams"].combine_chunks()
            grams = gram_lists.flatten().to_numpy()
            counts = probe_counts(words, grams % n_pages % PAGES_PER_GROUP, grams)
            hits = np.flatnonzero(counts)
            offsets = np.searchsorted(
                hits, sizes_to_offsets(gram_lists.value_lengths().to_numpy())
            )
            hit_columns = (
                to_list_array(values[hits], offsets) for values in (grams, counts)
            )
            return pa.table(
                [requests["block"], *hit_columns], ["block", "grams", "counts"]
            )

        requests_df = requests_df.withColumn(
            "lane", pmod(xxhash64("block"), lit(n_salts))
        )
        salted_pages_df = self.pages.selectExpr(
            "*",
            f"page DIV {PAGES_PER_GROUP} AS shelf",
            f"explode(sequence(0L, {n_salts - 1})) AS lane",
        )
        cogrouped = requests_df.groupBy("shelf", "lane").cogroup(
            salted_pages_df.groupBy("shelf", "lane")
        )
        output_schema = "block bigint, grams array<bigint>, counts array<double>"
        return cogrouped.applyInArrow(probe_page_group, output_schema)


def build_lookup_requests(block_id: int, keys: np.ndarray, n_pages: int) -> dict:
    """Split a text block's keys into one array of ``grams`` per page group (``shelf``)."""
    group_ids = keys % n_pages // PAGES_PER_GROUP
    order = np.argsort(group_ids)
    group_starts = find_run_starts(group_ids[order])
    return {
        "block": np.full(len(group_starts), block_id),
        "shelf": group_ids[order[group_starts]],
        "grams": to_list_array(keys[order], np.append(group_starts, len(keys))),
    }


def build_count_filter(counts_df: DataFrame) -> CountFilter:
    """Build a filter from rows of ``gram`` and positive ``count``. The input is scanned twice."""
    levels_df = counts_df.selectExpr("gram", "length(bin(count)) AS level")
    n_inserts = levels_df.agg(F.sum("level")).first()[0] or 0
    # Use an odd page count so that every bit of a key affects its page assignment.
    n_pages = math.ceil(n_inserts * BITS_PER_INSERT / (8 * PAGE_BYTES)) | 1

    def build_page(rows: pa.Table) -> pa.Table:
        row_idx, level_idx = members(rows["level"].to_numpy())
        word_idx, mask = _bit_positions(rows["gram"].to_numpy()[row_idx], level_idx + 1)
        words = np.zeros(PAGE_WORDS, np.uint64)
        np.bitwise_or.at(words, word_idx, mask)
        return pa.table({"page": rows["page"][:1], "bits": [words.tobytes()]})

    assigned_df = levels_df.withColumn("page", pmod("gram", lit(n_pages)))
    pages_df = assigned_df.groupBy("page").applyInArrow(
        build_page, "page bigint, bits binary"
    )
    return CountFilter(pages_df, n_pages)


def probe_counts(
    words: np.ndarray, page_idx: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Estimate each key's count (0 if absent). ``page_idx`` gives each key's row in ``words``."""
    levels = np.zeros(len(keys), np.int64)
    active_idx = np.arange(len(keys))
    for level in range(1, len(_QUANTISED_COUNTS)):
        word_idx, mask = _bit_positions(keys[active_idx], np.array([level]))
        active_idx = active_idx[
            words.take(page_idx[active_idx] * PAGE_WORDS + word_idx) & mask == mask
        ]
        if not len(active_idx):
            break
        levels[active_idx] = level
    return _QUANTISED_COUNTS[levels]


def _bit_positions(
    keys: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each (key, level) pair to a word index within its page and a bitmask for that word."""
    digest = mix64(keys.view(np.uint64) + levels.view(np.uint64) * GOLDEN_GAMMA)
    mask = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_KEY):
        mask |= np.uint64(1) << (digest >> 6 * bit & 63)
    return (digest >> 6 * _BITS_PER_KEY & PAGE_WORDS - 1).view(np.int64), mask
