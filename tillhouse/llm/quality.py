"""Document quality rules, stored as a metrics table with a bitmask of failed rules.

The texts are scanned once. The metrics table stores each document's metrics and one bit per failed
rule. A policy is a versioned mask over those bits, so applying a different policy or running a rule
ablation only reads the metrics table.

Null text is treated as empty, has no words and fails ``too_short``. Rows are evaluated
independently, so duplicate rows and rows with a null id each get their own output row. Empty input
produces an empty table. Texts are never truncated, and extra columns are ignored whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, struct

from tillhouse.llm.corpus import doc_id, doc_key, sanitised_text, exclude_doc_keys
from tillhouse.llm.text.arrays import GOLDEN_GAMMA, group_sums
from tillhouse.llm.text.batches import map_slices
from tillhouse.llm.text.words import TokenisedTexts, rolling_reduce
from tillhouse.runtime.scratch import new_scratch_path, write_and_read_back

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

QUALITY_METRICS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_lines",  # non-blank lines
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by an n-gram that occurs more than once in the text
    "n_echo_words",  # words equal to the previous word
    "n_capitals",  # A to Z
    "n_digits",
)

# Failure condition per rule. A rule's position is its bit in stored tables, so only append new rules.
QUALITY_RULES = {
    "too_short": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "echoed_words": "100 * n_echo_words > 30 * n_words",
    "shouting": "100 * n_capitals > 30 * word_chars",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. Published versions must not be modified."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(rule_bit(rule) for rule in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return col("failed").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "echoed_words",
        "shouting",
        "mostly_digits",
        "odd_word_length",
    ),
)


def rule_bit(rule: str) -> int:
    return 1 << list(QUALITY_RULES).index(rule)


def write_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return ``doc_id``, ``text_hash``, the quality metrics and the ``failed`` bitmask.

    ``path`` is a new directory for the metrics table. If omitted, a scratch path is used.
    """
    texts = docs.select(
        doc_id(), doc_key()["text_hash"].alias("text_hash"), sanitised_text()
    )
    ddl = ", ".join(
        f"{name} bigint" for name in ("doc_id", "text_hash", *QUALITY_METRICS)
    )
    bitmask_sql = " | ".join(
        f"IF({condition}, {rule_bit(rule)}L, 0L)"
        for rule, condition in QUALITY_RULES.items()
    )
    metrics_df = map_slices(texts, _compute_metrics, ddl).withColumn(
        "failed", expr(bitmask_sql)
    )
    return write_and_read_back(
        metrics_df, path or new_scratch_path(docs.sparkSession, "ledger")
    )


def apply_policy(
    docs: DataFrame, metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Filter out the documents that fail the policy according to ``metrics_df``."""
    rejected_keys = metrics_df.where(~policy.keeps()).select(
        struct("doc_id", "text_hash").alias("key")
    )
    return exclude_doc_keys(docs, rejected_keys)


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Compute the marginal effect of each rule on a policy's result.

    ``n_failed`` counts the documents that fail the rule. ``n_decided`` counts those that also pass
    every other rule in the policy, and ``words_decided`` is their total word count. Removing the
    rule from the policy would keep these documents, and adding it would reject them.
    """
    bitmask_counts = metrics_df.groupBy("failed").agg(
        count("*").alias("n"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        expr(f"struct('{rule}' AS rule, {rule_bit(rule)}L AS bit)")
        for rule in QUALITY_RULES
    ]
    fails_rule = "(failed & bit) != 0"
    fails_only_rule = f"{fails_rule} AND (failed & {policy.mask} & ~bit) = 0"
    return (
        bitmask_counts.select("*", inline(array(*rule_structs)))
        .groupBy("rule", expr(f"(bit & {policy.mask}) != 0 AS in_policy"))
        .agg(
            expr(f"sum(IF({fails_rule}, n, 0)) AS n_failed"),
            expr(f"sum(IF({fails_only_rule}, n, 0)) AS n_decided"),
            expr(f"sum(IF({fails_only_rule}, words, 0)) AS words_decided"),
        )
    )


def _compute_metrics(batch: pa.RecordBatch) -> dict:
    words = TokenisedTexts(batch["text"])
    data = words.data
    fingerprints = words.fingerprints()
    text_index, position, remaining = words.places()
    is_char_start = (data & 0xC0) != 0x80
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    equals_previous = (fingerprints == np.roll(fingerprints, 1)) & (position > 0)
    window_hashes = (
        words.windows(fingerprints, REPEAT_WINDOW)
        + text_index.view(np.uint64) * GOLDEN_GAMMA
    )
    in_repeated_window = _window_coverage_mask(
        _duplicate_mask(window_hashes) & (remaining >= REPEAT_WINDOW)
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_words": words.counts,
        "word_chars": words.count_bytes(words.in_word & is_char_start),
        "n_symbols": words.count_bytes(is_symbol),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": group_sums(in_repeated_window, words.bounds),
        "n_echo_words": group_sums(equals_previous, words.bounds),
        "n_capitals": words.count_bytes(data - ord("A") < 26),
        "n_digits": words.count_bytes(data - ord("0") < 10),
    }


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    tie_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[tie_indices]] = is_duplicate[order[tie_indices + 1]] = True
    return is_duplicate


def _window_coverage_mask(start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by any window whose start is set in ``start_mask``."""
    return rolling_reduce(
        np.pad(start_mask, (REPEAT_WINDOW - 1, 0)), REPEAT_WINDOW, np.logical_or
    )
