"""Detect benchmark contamination by approximate string matching (Rasmussen, Stoye and Myers 2006).

By the q-gram lemma, a passage of ``m`` characters that is within ``k`` edits of a substring shares
at least ``m + 1 - q * (k + 1)`` q-grams with it, all on ``k + 1`` adjacent diagonals. Shared
q-grams are therefore counted in overlapping diagonal bands, then per passage within each band, and
only candidates that reach this threshold are aligned. No match within the edit budget is missed.

Case, punctuation and whitespace are ignored. Every window of 13 words or 128 characters in an item
is a passage, at any offset, and a shorter item is a passage in its entirety. Null items, items
shorter than ``q`` characters, and null or empty texts never match. Duplicate rows and rows with a
null id each produce a result. With an empty benchmark, no document is contaminated. Empty input
produces empty output. Texts are never truncated, and extra columns are ignored regardless of their
names.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, sort_array

from tillhouse.llm.corpus import DOC_KEY_TYPE, doc_key, sanitised_text, exclude_doc_keys
from tillhouse.llm.text.arrays import (
    sizes_to_offsets,
    members,
    find_run_starts,
    sum_by_key,
)
from tillhouse.llm.text.batches import map_slices
from tillhouse.llm.text.characters import NormalisedTexts, iter_ngram_hashes
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.runtime.scratch import frees_scratch, materialize

# Maximum sections per block of passages sent to the tasks. Each block takes one pass over the docs.
PASSAGES_PER_BLOCK = 20_000

# Per-task batch sizes for q-gram hits and for bands.
_HITS_AT_ONCE = 1 << 19
_BANDS_PER_BATCH = 1 << 12

# Two common words can be enough to meet a short passage's q-gram threshold. Grams of this length
# give a much tighter bound, but are too frequent to look up, so they are only compared per band.
_SHORT_QGRAM_LENGTH = 4

_LEAKS_SCHEMA = f"key {DOC_KEY_TYPE}, item_id bigint, item_start int, length int, edits int, text_end bigint"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search settings. A passage matches with up to ``edit_percent`` of its characters edited.

    A passage is any ``passage_chars`` characters of an item, or any shorter span of
    ``passage_words`` words.
    """

    passage_chars: int = 128
    edit_percent: int = 10
    q: int = 8
    passage_words: int = 13

    def __post_init__(self):
        if not 1 < self.q <= self.passage_chars or self.edit_percent < 0:
            raise ValueError(
                "q must lie between 2 and passage_chars, and edits cannot be negative"
            )
        if self.passage_words < 1:
            raise ValueError("passage_words must be at least 1")

    def passages(self, item: str) -> list[tuple[int, int]]:
        """Return the sorted ``(start, length)`` spans of all passages in a normalised item."""
        max_length = min(self.passage_chars, len(item))
        word_spans = [word.span() for word in re.finditer("[^ ]+", item)]
        word_windows = zip(word_spans, word_spans[self.passage_words - 1 :])
        spans = {(start, end - start) for (start, _), (_, end) in word_windows}
        spans.update((start, max_length) for start in range(len(item) - max_length + 1))
        return sorted(span for span in spans if self.q <= span[1] <= max_length)

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edit budget per passage length, capped so that one q-gram stays intact."""
        return np.minimum(lengths * self.edit_percent // 100, lengths // self.q - 1)


@frees_scratch
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    block_passages: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Return the best match for each matching pair of document and benchmark section.

    A section groups the passages that start in the same ``passage_chars`` characters of an item.
    The best match has the fewest edits, with ties broken by the earliest passage.

    Each row has the document's ``key``, the passage's ``item_id``, ``item_start`` and ``length``,
    the number of ``edits``, and ``text_end``, the offset in the text at which the match ends.
    """
    sections = with_row_numbers(
        _split_into_sections(benchmark, search), ["item_id", "item_start"], "place", 0
    )
    texts = docs.select(doc_key(), sanitised_text())
    block_leaks = []
    for block in range(max(math.ceil(sections.count() / block_passages), 1)):
        block_sections = sections.where(expr(f"place DIV {block_passages} = {block}"))
        index = _PassageIndex(block_sections.toArrow(), search)
        block_leaks.append(
            materialize(map_slices(texts, index.find, _LEAKS_SCHEMA), "leaks")
        )
    return union_all(block_leaks)


def summarise_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``contaminated`` flag, matched ``items`` and fewest edits."""
    summary = leaks.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("items"),
        F.min("edits").alias("fewest_edits"),
    )
    joined = join_lookup(
        materialize(docs.select(doc_key()), "keys"), summary, ["key"], "left"
    )
    return joined.selectExpr(
        "key.doc_id",
        "fewest_edits IS NOT NULL AS contaminated",
        "coalesce(array_size(items), 0) AS n_items",
        "coalesce(array_join(CAST(items AS array<string>), ','), '') AS items",
        "fewest_edits",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents for which :func:`find_leaks` found no match."""
    return exclude_doc_keys(docs, leaks.select("key"))


def _split_into_sections(benchmark: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Split each normalised item into sections, with their passage ``starts`` and ``lengths``."""
    stride = search.passage_chars

    def split_batch(batch: pa.RecordBatch) -> dict:
        columns = {
            name: [] for name in ("item_id", "item_start", "text", "starts", "lengths")
        }
        for item_id, item in zip(
            batch["item_id"].tolist(), NormalisedTexts(batch["text"]).strings()
        ):
            sections = defaultdict(list)
            for start, length in search.passages(item):
                sections[start - start % stride].append((start % stride, length))
            for offset, spans in sections.items():
                row = (
                    item_id,
                    offset,
                    item[offset : offset + max(map(sum, spans))],
                    *zip(*spans),
                )
                for column, value in zip(columns.values(), row):
                    column.append(value)
        return columns

    items = benchmark.select(col("item_id").cast("bigint"), sanitised_text()).distinct()
    schema = "item_id bigint, item_start int, text string, starts array<int>, lengths array<int>"
    return materialize(map_slices(items, split_batch, schema), "sections")


class _PassageIndex:
    """Hash index of the q-grams in a block of sections. Collisions only inflate band hit counts."""

    def __init__(self, sections: pa.Table, search: LeakSearchConfig):
        texts = sections["text"].to_pylist()
        self._item_ids = sections["item_id"].combine_chunks()
        self._item_starts = sections["item_start"].to_numpy()
        self._q = search.q
        self._short_q = min(search.q, _SHORT_QGRAM_LENGTH)
        self._points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        section_lengths = np.array([len(text) for text in texts], np.int64)
        self._bounds = sizes_to_offsets(section_lengths)
        self._longest = int(section_lengths.max(initial=1))

        starts, lengths = (
            sections[name].combine_chunks() for name in ("starts", "lengths")
        )
        self._starts = starts.flatten().to_numpy()
        self._lengths = lengths.flatten().to_numpy()
        self._n_passages = starts.value_lengths().to_numpy()
        self._first_passage = sizes_to_offsets(self._n_passages)[:-1]
        self._budgets = search.budgets(self._lengths)
        # A section's shared-gram threshold is the minimum over its passages.
        self._needed, self._short_needed = (
            np.minimum.reduceat(
                self._lengths + 1 - q * (self._budgets + 1), self._first_passage
            )
            for q in (self._q, self._short_q)
        )
        # Diagonals are grouped into bins of this width. A band spans two bins, so any alignment
        # within the edit budget fits entirely in one band.
        self._step = int(self._budgets.max(initial=1))

        self._slot_bits = min(max(len(self._points).bit_length() + 5, 8), 22)
        section_idx, offsets = members(section_lengths)
        qgram_starts = np.flatnonzero(
            offsets + search.q <= section_lengths[section_idx]
        )
        slots = self._slots(self._points)[qgram_starts]
        order = qgram_starts[np.argsort(slots)]
        self._section, self._offset = np.array(
            [section_idx[order], offsets[order]], np.int32
        )
        slot_sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._filled = slot_sizes > 0
        self._slot_bounds = sizes_to_offsets(slot_sizes).astype(np.int32)
        self._short = np.zeros((len(texts), self._longest), np.uint16)
        self._short[section_idx, offsets] = self._short_grams(self._points)

    def find(self, batch: pa.RecordBatch) -> dict:
        texts = NormalisedTexts(batch["text"])
        bands = np.array(self._dense_bands(texts))
        window_size = self._longest + 2 * self._step
        windows = sliding_window_view(
            np.pad(self._short_grams(texts.points), window_size), window_size
        )
        matches = [np.zeros((5, 0), np.int64)]
        for start in range(0, bands.shape[1], _BANDS_PER_BATCH):
            band_batch = bands[:, start : start + _BANDS_PER_BATCH]
            _, section_idx, diagonals = band_batch
            band_idx, passage_idx, min_edits = self._dense_passages(
                section_idx, windows[diagonals + window_size]
            )
            matches.append(
                self._best_matches(
                    texts, *band_batch[:, band_idx], passage_idx, min_edits
                )
            )
        matches = np.concatenate(matches, axis=1)
        matches = matches[:, np.lexsort(matches[::-1])]
        text_idx, section_idx, edits, passage_idx, ends = matches[
            :, find_run_starts(*matches[:2])
        ]
        return {
            "key": batch["key"].take(text_idx),
            "item_id": self._item_ids.take(section_idx),
            "item_start": self._item_starts[section_idx] + self._starts[passage_idx],
            "length": self._lengths[passage_idx],
            "edits": edits,
            "text_end": texts.offsets_as_given(ends - 1) + 1,
        }

    def _short_grams(self, code_points: np.ndarray) -> np.ndarray:
        *_, hashes = iter_ngram_hashes(code_points, self._short_q)
        return (hashes >> 16).astype(np.uint16)

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        *_, hashes = iter_ngram_hashes(code_points, self._q)
        return hashes >> (32 - self._slot_bits)

    def _dense_bands(
        self, texts: NormalisedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text, section and first diagonal of each band with enough q-gram hits."""
        slots = self._slots(texts.points)
        positions = np.flatnonzero(self._filled.take(slots))
        slot_starts = self._slot_bounds[slots[positions]]
        slot_sizes = self._slot_bounds[slots[positions] + 1] - slot_starts

        # Lay the texts out on one axis with a margin between them, so no band spans two texts.
        margin = self._longest + 2 * self._step
        shifts = margin * np.arange(1, len(texts.bounds))
        shifted_positions = positions + np.repeat(
            shifts, np.diff(np.searchsorted(positions, texts.bounds))
        )
        n_bins = (len(texts.points) + shifts[-1]) // self._step + 1

        band_keys = [np.zeros(0, np.int64)]
        for start, stop in pairwise(
            [*find_run_starts(np.cumsum(slot_sizes) // _HITS_AT_ONCE), len(positions)]
        ):
            # Extend the chunk by one margin so that every band with a hit in it is fully counted.
            chunk = slice(
                start,
                np.searchsorted(positions, positions[stop - 1] + margin, side="right"),
            )
            position_idx, slot_offsets = members(slot_sizes[chunk])
            gram_idx = slot_starts[chunk][position_idx] + slot_offsets
            bin_idx = (
                shifted_positions[chunk][position_idx] - self._offset[gram_idx]
            ) // self._step
            keys, counts = np.unique(
                self._section[gram_idx] * n_bins + bin_idx, return_counts=True
            )
            band_keys.append(self._bands_reaching_bound(keys, counts, n_bins))
        section_idx, band_idx = np.divmod(np.unique(np.concatenate(band_keys)), n_bins)
        text_idx = np.searchsorted(
            texts.bounds[1:] + shifts, band_idx * self._step, side="right"
        )
        return text_idx, section_idx, band_idx * self._step - shifts[text_idx]

    def _bands_reaching_bound(
        self, keys: np.ndarray, counts: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Given hit counts per diagonal bin, return the first bin's key for each band to align."""
        # A band can only reach the threshold if one of its two bins has at least half of it.
        reaches_half = 2 * counts >= self._needed[keys // n_bins]
        is_candidate = (
            reaches_half | np.roll(reaches_half, 1) | np.roll(reaches_half, -1)
        )
        keys = keys[is_candidate]
        counts = counts[is_candidate]
        band_keys, totals = sum_by_key(
            np.concatenate([keys, keys - 1]), np.tile(counts, 2)
        )
        return band_keys[totals >= self._needed[band_keys // n_bins]]

    def _dense_passages(
        self, section_idx: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return band-passage pairs sharing enough short grams, with a lower bound on the edits."""
        section_grams = self._short[section_idx]
        is_shared = np.zeros(section_grams.shape, bool)
        for band_offset in range(2 * self._step):
            is_shared |= (
                windows[:, band_offset : band_offset + self._longest] == section_grams
            )
        band_idx = np.flatnonzero(
            is_shared.sum(axis=1, dtype=np.int32) >= self._short_needed[section_idx]
        )
        cumulative_misses = np.pad(
            np.cumsum(~is_shared[band_idx], axis=1, dtype=np.int32), ((0, 0), (1, 0))
        )

        row, passage_offsets = members(self._n_passages[section_idx[band_idx]])
        passage_idx = self._first_passage[section_idx[band_idx]][row] + passage_offsets
        start = self._starts[passage_idx]
        stop = start + self._lengths[passage_idx] + 1 - self._short_q
        min_edits = -(
            (cumulative_misses[row, start] - cumulative_misses[row, stop])
            // self._short_q
        )
        within_budget = min_edits <= self._budgets[passage_idx]
        return (
            band_idx[row[within_budget]],
            passage_idx[within_budget],
            min_edits[within_budget],
        )

    def _best_matches(
        self,
        texts: NormalisedTexts,
        text_idx: np.ndarray,
        section_idx: np.ndarray,
        diagonals: np.ndarray,
        passage_idx: np.ndarray,
        min_edits: np.ndarray,
    ) -> np.ndarray:
        """Return the text, section, edits, passage and end of each section's potential best matches.

        The candidate with the smallest lower bound is aligned first. The others are aligned only
        if they could match at least as well.
        """
        no_match = self._step + 1
        edits = np.full(len(text_idx), no_match)
        ends = np.zeros(len(text_idx), np.int64)

        def align_candidates(candidates: np.ndarray) -> None:
            for start in range(0, len(candidates), _BANDS_PER_BATCH):
                idx = candidates[start : start + _BANDS_PER_BATCH]
                distances, ends[idx] = self._align(
                    texts,
                    text_idx[idx],
                    section_idx[idx],
                    passage_idx[idx],
                    diagonals[idx],
                )
                edits[idx] = np.where(
                    distances <= self._budgets[passage_idx[idx]], distances, no_match
                )

        order = np.lexsort((passage_idx, min_edits, section_idx, text_idx))
        group_starts = find_run_starts(text_idx[order], section_idx[order])
        align_candidates(order[group_starts])
        top_candidate = np.repeat(
            order[group_starts], np.diff(group_starts, append=len(order))
        )
        may_be_best = (
            min_edits[order] + (passage_idx[order] > passage_idx[top_candidate])
            <= edits[top_candidate]
        )
        align_candidates(order[may_be_best & (order != top_candidate)])
        return np.array([text_idx, section_idx, edits, passage_idx, ends])[
            :, edits < no_match
        ]

    def _align(
        self,
        texts: NormalisedTexts,
        text_idx: np.ndarray,
        section_idx: np.ndarray,
        passage_idx: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's banded edit distance to its closest substring, and the match end."""
        band_offsets = np.arange(2 * self._step, dtype=np.int32)
        lengths = self._lengths[passage_idx]
        starts = self._bounds[section_idx] + self._starts[passage_idx]
        diagonals = diagonals + self._starts[passage_idx]
        text_starts = texts.bounds[text_idx] + 1
        text_stops = texts.bounds[text_idx + 1] - 1
        positions = diagonals[:, None] + np.arange(lengths.max() + len(band_offsets))
        in_text = (positions >= text_starts[:, None]) & (
            positions < text_stops[:, None]
        )
        region = np.where(in_text, texts.points.take(positions, mode="clip"), 0)

        costs = np.zeros((len(passage_idx), len(band_offsets)), np.int32)
        final_costs = costs.copy()
        for row in range(lengths.max()):
            passage_points = self._points.take(starts + row, mode="clip")
            row_costs = costs + (
                region[:, row : row + len(band_offsets)] != passage_points[:, None]
            )
            row_costs[:, :-1] = np.minimum(row_costs[:, :-1], costs[:, 1:] + 1)
            costs = (
                np.minimum.accumulate(row_costs - band_offsets, axis=1) + band_offsets
            )
            final_costs[lengths == row + 1] = costs[lengths == row + 1]
        return final_costs.min(axis=1), np.minimum(
            diagonals + lengths + final_costs.argmin(axis=1), text_stops
        )
