"""Train the span model, and use it to detect and redact PII.

Null or empty text has no spans, and null text stays null after redaction. Duplicate rows and rows
with a null id each produce an output row. Empty input produces empty output. Text is never
truncated, and extra columns are ignored regardless of their names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import doc_key, row_struct, sanitised_text
from tillhouse.llm.pii import boosting
from tillhouse.llm.pii.candidates import PII_KINDS, generate_candidates
from tillhouse.operators.bloom import split_by_keys
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime.scratch import materialize

# Labelled documents are hashed into this many folds; one is held out for calibration.
CALIBRATION_FOLDS = 4

_KIND_RANK_SQL = f"array_position(array({', '.join(map(repr, PII_KINDS))}), kind)"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a decision threshold for each PII kind."""

    trees: Sequence[boosting.TreeNode]
    slope: float
    offset: float
    thresholds: Mapping[str, float]

    def probability(self) -> Column:
        margin = " + ".join(tree.sql("features") for tree in self.trees)
        return expr(
            f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.offset!r}D)))"
        )

    def threshold(self) -> Column:
        return create_map(
            *(lit(item) for pair in self.thresholds.items() for item in pair)
        )[col("kind")]


def fit_span_model(
    labelled_docs: DataFrame,
    *,
    trees: int = 30,
    depth: int = 4,
    learning_rate: float = 0.5,
    precision: float = 0.95,
    max_patterns: int = 100_000,
) -> SpanModel:
    """Train a model on documents whose ``spans`` give the ``kind``, ``start`` and ``end`` of their PII.

    Candidates are aggregated by feature pattern, and only the ``max_patterns`` most frequent
    patterns are used. Each kind's threshold is tuned to reach ``precision`` on held-out documents.
    """
    ground_truth = labelled_docs.select(doc_key(), inline("spans")).select(
        "key", "kind", "start", "end"
    )
    pattern_counts = (
        generate_candidates(labelled_docs.select(doc_key(), sanitised_text()))
        .join(
            ground_truth.distinct().withColumn("true", lit(1)),
            ground_truth.columns,
            "left",
        )
        .groupBy(
            "features",
            expr(f"{_KIND_RANK_SQL} - 1 AS kind"),
            pmod(xxhash64("key"), lit(CALIBRATION_FOLDS)).alias("fold"),
        )
        .agg(expr("count_if(certain OR `true` = 1)"), count("*").alias("total"))
        .orderBy(desc("total"), "features", "fold")
        .take(max_patterns)
    )
    if not pattern_counts:
        raise ValueError("the labelled documents hold no candidate span")
    masks, kinds, folds, positives, totals = np.array(pattern_counts, np.int64).T
    patterns = boosting.FeaturePatterns(masks, positives, totals)
    held_out = folds == 0

    fitted_trees = boosting.fit_boosted_trees(
        patterns.where(~held_out), trees, depth, learning_rate
    )
    margin = boosting.predict_margins(fitted_trees, masks)
    slope, offset = boosting.fit_platt_scaling(
        margin[held_out], patterns.where(held_out)
    )
    probabilities = boosting.sigmoid(slope * margin + offset)
    thresholds = {}
    for index, kind in enumerate(PII_KINDS):
        kind_held_out = held_out & (kinds == index)
        thresholds[kind] = boosting.find_precision_threshold(
            probabilities[kind_held_out], patterns.where(kind_held_out), precision
        )
    return SpanModel(fitted_trees, slope, offset, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans``, sorted by start offset and then by kind.

    Each span has ``start`` and ``end`` in code points, ``kind``, ``certain`` and ``probability``.
    Spans flagged ``certain`` are always reported. Others are reported if they meet their kind's
    threshold and are not nested inside another span.
    """
    span = struct("start", "rank", "end", "kind", "certain", "probability")
    spans_by_key = (
        _select_spans(docs, model).groupBy("key").agg(collect_list(span).alias("spans"))
    )
    keys = materialize(docs.select(doc_key()), "keys")
    sorted_spans = sort_array(coalesce("spans", array()))
    spans = transform(sorted_spans, lambda span: span.dropFields("rank"))
    return join_lookup(keys, spans_by_key, ["key"], "left").select(
        "key.doc_id", spans.alias("spans")
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    A Bloom filter lets almost all documents without PII skip the shuffle.
    """
    redaction_sql = "IF(start >= reached, struct(reached, start, kind), NULL)"
    redactions = (
        _select_spans(docs, model)
        .withColumn("reached", _max_preceding_end("rank", "end"))
        .groupBy("key")
        .agg(
            expr(f"sort_array(collect_list({redaction_sql})) AS cuts"),
            F.max("end").alias("last_end"),
        )
    )
    redactions = materialize(redactions, "cuts")
    clean_docs, candidate_docs = split_by_keys(
        docs.select(doc_key(), row_struct()), redactions.select("key")
    )
    text = when(col("cuts").isNull(), col("row.text")).otherwise(_build_redacted_text())
    updated_row = col("row").withField("text", text).alias("row")
    redacted_docs = join_lookup(candidate_docs, redactions, ["key"], "left").select(
        updated_row
    )
    return clean_docs.select("row").union(redacted_docs).select("row.*")


def _build_redacted_text() -> Column:
    """Build the redacted text in linear time from the segments between its ``cuts``.

    Slicing UTF-8 would rescan the text from the start for every offset, so segments are sliced from
    UTF-32 instead. Each is prefixed with a byte order mark (BOM) so that the decoder does not strip
    a BOM that belongs to the text.
    """

    def segment_sql(start: str, end: str) -> str:
        bytes_sql = f"substr(wide, int(4 * {start} + 1), int(4 * ({end} - {start})))"
        return f"decode(X'0000FEFF' || {bytes_sql}, 'UTF-32')"

    replace_sql = f"cut -> {segment_sql('cut.reached', 'cut.start')} || '[' || upper(cut.kind) || ']'"
    tail_sql = segment_sql("last_end", "length(wide) DIV 4")
    concat_sql = f"wide -> array_join(transform(cuts, {replace_sql}), '') || {tail_sql}"
    return expr(
        f"transform(array(encode(make_valid_utf8(row.text), 'UTF-32')), {concat_sql})[0]"
    )


def _select_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return one row per span to report, with its document's ``key``."""
    candidates = generate_candidates(docs.select(doc_key(), sanitised_text()))
    scored = candidates.withColumns(
        {"probability": model.probability(), "rank": expr(_KIND_RANK_SQL)}
    )
    longest_first = desc("end"), desc("certain"), desc("probability"), "rank"
    return (
        materialize(scored, "candidates")
        .where(col("certain") | (col("probability") >= model.threshold()))
        .withColumn("nested", _max_preceding_end(*longest_first) >= col("end"))
        .where("certain OR NOT nested")
    )


def _max_preceding_end(*tie_breakers: Column | str) -> Column:
    """Return the maximum ``end`` of a document's preceding spans, ordered by start and ``tie_breakers``."""
    window_spec = Window.partitionBy("key").orderBy("start", *tie_breakers)
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.max("end").over(preceding_rows), lit(0))
