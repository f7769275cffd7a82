"""Removing the passages that an earlier document already holds, with Aho-Corasick automata.

1. Every window of words has an anchor, the smallest fingerprint among the shorter runs inside it.
   Equal windows have equal anchors and neighbours mostly share theirs, so comparing the few anchors
   of all documents rules out most of the corpus and loses nothing.
2. The windows under recurring anchors are compared by their own fingerprints. Consecutive ones that
   an earlier document holds make a passage, whose words are cut from that document.
3. The passages go to the shards of the corpus that need them. A task compiles its shard's passages
   into automata and streams all of the shard's documents through them. Only what they find there,
   word for word, is removed.

Words are runs of characters between ASCII white space, compared as they are. A null text has none.
A text shorter than a window stays, and so do repeats inside one document. Rows that share an id
take nothing from each other. A row without an id neither loses words nor causes any loss. An empty
table gives an empty result. Texts of any length are read whole, and extra columns play no part,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    first,
    floor,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import doc_id, sanitised_text
from tillhouse.llm.text.arrays import GOLDEN_GAMMA, lookup_sorted, find_run_starts
from tillhouse.llm.text.batches import map_slices
from tillhouse.llm.text.words import TokenisedTexts, rolling_reduce
from tillhouse.operators.bloom import split_by_keys
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime.scratch import frees_scratch, materialize
from tillhouse.runtime.sizing import get_shuffle_partitions

# Documents sharing a frequent anchor are salted into buckets of about this size to limit skew.
SALT_BUCKET_SIZE = 1024

# A window occurring more often than this in one text is emitted once and forms its own passage.
MAX_LISTINGS = 8

# Longer passages are split into overlapping chunks; passages over the byte limit start a new automaton.
MAX_PASSAGE_WINDOWS = 512
MAX_AUTOMATON_BYTES = 500_000

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    lane_size: int = SALT_BUCKET_SIZE,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans of word positions
    (zero-based, end-exclusive) and ``kept_text``, the remaining words joined by single spaces.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(doc_id(), sanitised_text())
    texts_with_id = texts.where("doc_id IS NOT NULL")
    anchors = _recurring_anchors(texts_with_id, window, lane_size)

    # Repartition once so that the three joins below reuse the same shuffle of the texts.
    partitioned = texts_with_id.repartition("doc_id")
    duplicates = _find_duplicate_windows(
        _extract_anchored_windows(partitioned.join(anchors, "doc_id"), window)
    )
    passages = _collect_passages(duplicates, partitioned, window)
    shards = texts.where("doc_id IS NULL").unionByName(
        partitioned.join(passages, "doc_id", "left"), allowMissingColumns=True
    )
    return map_slices(
        shards,
        lambda shard: _remove_shard_passages(shard, automaton_bytes),
        _RESULT_SCHEMA,
    )


def _compute_anchors(
    words: TokenisedTexts, fingerprints: np.ndarray, window: int
) -> np.ndarray:
    """Return the anchor of the window starting at each word; valid only where a full window fits."""
    ngram_size = max(window * 2 // 5, 1)
    return rolling_reduce(
        words.windows(fingerprints, ngram_size).view(np.int64),
        window - ngram_size + 1,
        np.minimum,
    )


@frees_scratch
def _recurring_anchors(texts: DataFrame, window: int, lane_size: int) -> DataFrame:
    """Return each document's ``anchors`` that occur in other documents, with salt bucket counts."""

    def extract_anchors(batch: pa.RecordBatch) -> dict:
        words = TokenisedTexts(batch["text"])
        text_idx, _, words_remaining = words.places()
        window_starts = np.flatnonzero(words_remaining >= window)
        text_idx = text_idx[window_starts]
        anchors = _compute_anchors(words, words.fingerprints(), window)[window_starts]
        run_starts = find_run_starts(text_idx, anchors)
        return {
            "doc_id": batch["doc_id"].take(text_idx[run_starts]),
            "anchor": anchors[run_starts],
        }

    doc_anchors = materialize(
        map_slices(texts, extract_anchors, "doc_id bigint, anchor bigint"), "anchors"
    )
    shared_anchors = (
        doc_anchors.groupBy("anchor")
        .agg(
            F.expr("min(doc_id) < max(doc_id) AS shared"), F.count("*").alias("holders")
        )
        .where("shared")
        .select("anchor", ceil(col("holders") / lane_size).alias("lanes"))
    )
    shared_anchors = materialize(shared_anchors, "recurring")
    candidates = split_by_keys(doc_anchors, shared_anchors.select("anchor")).possible
    return (
        join_lookup(candidates, shared_anchors, ["anchor"])
        .groupBy("doc_id")
        .agg(collect_list(struct("anchor", "lanes")).alias("anchors"))
    )


def _extract_anchored_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return windows with a shared anchor. The salt, ``lane``, is null unless the anchor is frequent."""

    def extract_windows(batch: pa.RecordBatch) -> dict:
        shared_anchors, bucket_counts = (
            field.to_numpy() for field in batch["anchors"].flatten().flatten()
        )
        shared_anchors, first_idx = np.unique(shared_anchors, return_index=True)
        words = TokenisedTexts(batch["text"])
        fingerprints = words.fingerprints()
        text_idx, position, words_remaining = words.places()
        window_starts = np.flatnonzero(words_remaining >= window)
        bucket_counts = lookup_sorted(
            shared_anchors,
            bucket_counts[first_idx],
            _compute_anchors(words, fingerprints, window)[window_starts],
        )
        anchored_starts = window_starts[bucket_counts > 0]
        bucket_counts = bucket_counts[bucket_counts > 0]
        text_idx = text_idx[anchored_starts]
        window_hashes = words.windows(fingerprints, window)[anchored_starts]
        unique_per_text = np.unique_all(
            window_hashes + text_idx.view(np.uint64) * GOLDEN_GAMMA
        )
        is_standalone = (
            unique_per_text.counts[unique_per_text.inverse_indices] > MAX_LISTINGS
        )
        emit_mask = ~is_standalone
        emit_mask[unique_per_text.indices] = True
        return {
            "doc_id": batch["doc_id"].take(text_idx[emit_mask]),
            "position": position[anchored_starts][emit_mask],
            "words": window_hashes.view(np.int64)[emit_mask],
            "alone": is_standalone[emit_mask],
            "lanes": bucket_counts[emit_mask],
        }

    schema = "doc_id bigint, position int, words bigint, alone boolean, lanes bigint"
    salt = when(col("lanes") > 1, pmod(xxhash64("doc_id"), "lanes"))
    return (
        map_slices(texts, extract_windows, schema)
        .withColumn("lane", salt)
        .drop("lanes")
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return windows that occur in an earlier document, with that ``source`` and the position in it.

    Any earlier document is a valid source, so duplicates are first resolved within each salt bucket.
    Only the first document of each bucket is then compared across buckets.
    """

    def with_first_occurrence(df: DataFrame, *partition_cols: str) -> DataFrame:
        window_spec = Window.partitionBy(*partition_cols).orderBy("doc_id", "position")
        window_spec = window_spec.rowsBetween(Window.unboundedPreceding, 0)
        first_exprs = {"source": first("doc_id"), "source_position": first("position")}
        return df.withColumns(
            {name: expr.over(window_spec) for name, expr in first_exprs.items()}
        )

    per_bucket = with_first_occurrence(windows, "words", "lane")
    # A single comparison is not pushed below the window, so both union branches reuse its shuffle.
    unresolved = per_bucket.where("source = IF(lane IS NULL, NULL, doc_id)")
    return per_bucket.unionByName(with_first_occurrence(unresolved, "words")).where(
        "source < doc_id"
    )


def _collect_passages(
    duplicates: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return the ``passages`` to search for in each document, with their words and ``source``.

    Ranges are grouped so that a source is tokenised once per group, and hash-bucketed so that they
    are not all collected into a single row.
    """
    offset = col("source_position") - col("position")
    chunk_id = floor(col("source_position") / MAX_PASSAGE_WINDOWS)
    run_starts_sql = (
        "filter(starts, (start, i) -> NOT get(starts, i - 1) <=> start - 1)"
    )
    run_ends_sql = "filter(starts, (start, i) -> NOT get(starts, i + 1) <=> start + 1)"
    ranges = (
        duplicates.groupBy(
            "source", "doc_id", offset, chunk_id, F.expr("IF(alone, position, NULL)")
        )
        .agg(sort_array(collect_set("source_position")).alias("starts"))
        .selectExpr(
            "source",
            "doc_id",
            f"inline(arrays_zip({run_starts_sql}, {run_ends_sql})) AS (first, last)",
        )
        .groupBy(
            "source",
            pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(texts.sparkSession))),
        )
        .agg(
            F.expr(
                f"collect_list(struct(doc_id, first, last - first + {window} AS n)) AS ranges"
            )
        )
    )
    passage_sql = (
        "struct(r.doc_id, array_join(slice(words, r.first + 1, r.n), ' ') AS words)"
    )
    return (
        texts.withColumnRenamed("doc_id", "source")
        .join(ranges, "source")
        .select(
            "source",
            "ranges",
            regexp_extract_all("text", lit(r"\S+"), 0).alias("words"),
        )
        .selectExpr(
            "source",
            f"inline(transform(filter(ranges, r -> r.first + r.n <= size(words)), r -> {passage_sql}))",
        )
        .groupBy("doc_id")
        .agg(
            collect_set(struct("source", col("words").cast("binary"))).alias("passages")
        )
    )


def _remove_shard_passages(shard: pa.RecordBatch, automaton_bytes: int) -> dict:
    """Scan a shard's documents with automata built from its passages and remove the matches."""
    sources, passages = (
        field.to_pylist() for field in shard["passages"].flatten().flatten()
    )
    earliest_sources = {
        words: source for source, words in sorted(zip(sources, passages), reverse=True)
    }
    doc_ids = shard["doc_id"].to_pylist()
    doc_words = [
        text.split() for text in shard["text"].cast(pa.large_binary()).to_pylist()
    ]
    haystacks = [_to_space_delimited(b" ".join(words)) for words in doc_words]

    matches: list[dict[int, int]] = [{} for _ in doc_ids]
    for automaton in _build_automata(earliest_sources, automaton_bytes):
        for current_id, haystack, longest_by_end in zip(doc_ids, haystacks, matches):
            for end, (source, length) in automaton.iter(haystack):
                if current_id is not None and source < current_id:
                    longest_by_end[end] = max(longest_by_end.get(end, 0), length)

    removed_spans = [
        _matches_to_word_spans(haystack, longest_by_end)
        for haystack, longest_by_end in zip(haystacks, matches)
    ]
    n_words = [len(words) for words in doc_words]
    for words, spans in zip(doc_words, removed_spans):
        for start, end in reversed(spans):
            del words[start:end]
    return {
        "doc_id": shard["doc_id"],
        "n_words": n_words,
        "n_removed": [
            original_count - len(words)
            for original_count, words in zip(n_words, doc_words)
        ],
        "removed": removed_spans,
        "kept_text": [b" ".join(words) for words in doc_words],
    }


def _to_space_delimited(words: bytes) -> str:
    """Decode one character per byte and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _build_automata(
    source_by_passage: Mapping[bytes, int], max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield size-limited automata that map each passage to its source and word count."""
    automaton, n_bytes = ahocorasick.Automaton(), 0
    for count, (words, source) in enumerate(source_by_passage.items(), 1):
        automaton.add_word(_to_space_delimited(words), (source, words.count(b" ") + 1))
        n_bytes += len(words)
        if n_bytes >= max_bytes or count == len(source_by_passage):
            automaton.make_automaton()
            yield automaton
            automaton, n_bytes = ahocorasick.Automaton(), 0


def _matches_to_word_spans(
    haystack: str, longest_by_end: Mapping[int, int]
) -> list[tuple[int, int]]:
    """Convert matches (offset of the trailing space to length in words) into merged word spans."""
    spans, word_end, prev_offset = [], 0, 0
    for end_offset, length in sorted(longest_by_end.items()):
        word_end = word_end + haystack.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        spans.append((word_end - length, word_end))
    return _merge_spans(sorted(spans))


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
