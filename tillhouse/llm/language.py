"""Language identification using PPM compression (Cleary and Witten 1984, Moffat 1990).

Each language has a prediction by partial matching (PPM) tree of the byte contexts in its training
texts. A byte is encoded in the longest context in which it was observed, after an escape from each
longer context. The statistics are static, so a text's code length is exact and independent of other
texts. The predicted language is the one with the shortest code length.

Texts are lowercased. Null texts, texts without letters, and all texts under an empty model are
labelled ``und`` with score 0. Ties are broken by language name in code point order. Rows are
classified independently, so duplicate rows and rows with a null id each produce a result. Empty
input produces empty output. Texts are never truncated, and extra columns are ignored regardless of
their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from tillhouse.llm.corpus import doc_id, sanitised_text
from tillhouse.llm.text.arrays import (
    distinct,
    group_sums,
    lookup_sorted,
    find_run_starts,
    sum_by_key,
)
from tillhouse.llm.text.batches import make_batch_builder, map_slices, to_utf8_buffer
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime.scratch import frees_scratch, materialize

UNDETERMINED_LANG = "und"

# An n-gram (a context plus the next byte) must fit in a signed 64-bit integer.
MAX_ORDER = 6

# Each distinct n-gram is encoded once per slice, so larger slices than usual are more efficient.
_SLICE_BYTES = 1 << 21

_PREDICTION_SCHEMA = "doc_id bigint, lang_pred string, score double, code_bits double"


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for all contexts of one length. ``grams`` and ``contexts`` are sorted ascending."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray  # number of distinct bytes that follow the context
    excluded: np.ndarray  # total count of those bytes in the next shorter context


class ContextTree:
    """Static PPM model for one language, using escape method C and full exclusion."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            level_grams, level_counts = sum_by_key(
                _last_bytes(grams, length + 1), counts
            )
            context_starts = find_run_starts(level_grams >> 8)
            lower_counts = np.ones(len(level_grams), np.int64)
            if length:
                lower_level = self._levels[-1]
                lower_counts = lookup_sorted(
                    lower_level.grams,
                    lower_level.counts,
                    _last_bytes(level_grams, length),
                )
            self._levels.append(
                _ContextLevel(
                    grams=level_grams,
                    counts=level_counts,
                    contexts=level_grams[context_starts] >> 8,
                    totals=np.add.reduceat(level_counts, context_starts),
                    escapes=np.diff(context_starts, append=len(level_grams)),
                    excluded=np.add.reduceat(lower_counts, context_starts),
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        excluded = np.zeros(len(grams), np.int64)
        uncoded = np.ones(len(grams), bool)
        for length, level in reversed(list(enumerate(self._levels))):
            idx = np.flatnonzero(uncoded)
            suffixes = _last_bytes(grams[idx], length + 1)
            node = np.minimum(
                np.searchsorted(level.contexts, suffixes >> 8), len(level.contexts) - 1
            )
            has_context = level.contexts[node] == suffixes >> 8
            idx = idx[has_context]
            node = node[has_context]
            count = lookup_sorted(level.grams, level.counts, suffixes[has_context])
            denominator = level.totals[node] - excluded[idx] + level.escapes[node]
            bits[idx] += np.log2(
                denominator / np.where(count > 0, count, level.escapes[node])
            )
            excluded[idx], uncoded[idx] = level.excluded[node], count == 0
        bits[uncoded] += np.log2(256 - excluded[uncoded])
        return bits


class LazyContextTrees(Mapping[str, ContextTree]):
    """Full context tree per language, loaded lazily from a table of ``lang``, ``gram``, ``n``."""

    def __init__(self, counts: DataFrame, order: int):
        self.counts, self._order = counts, order
        self._sizes = dict(sorted(counts.groupBy("lang").count().collect()))

    def __iter__(self) -> Iterator[str]:
        return iter(self._sizes)

    def __len__(self) -> int:
        return len(self._sizes)

    def __getitem__(self, lang: str) -> ContextTree:
        return self._read([lang])[lang]

    def smallest(self, max_grams: int) -> dict[str, ContextTree]:
        """Load as many full trees as fit within ``max_grams`` n-grams in total, smallest first."""
        langs_by_size = sorted(self._sizes, key=self._sizes.get)
        running_totals = accumulate(map(self._sizes.get, langs_by_size))
        return self._read(
            [
                lang
                for lang, total in zip(langs_by_size, running_totals)
                if total <= max_grams
            ]
        )

    def _read(self, languages: list[str]) -> dict[str, ContextTree]:
        rows = self.counts.where(col("lang").isin(languages)).toArrow()
        trees = {}
        for lang in rows["lang"].unique().to_pylist():
            lang_rows = rows.filter(pc.equal(rows["lang"], lang))
            trees[lang] = ContextTree(
                lang_rows["gram"].to_numpy(), lang_rows["n"].to_numpy(), self._order
            )
        return trees


@dataclass(frozen=True)
class LanguageModels:
    """A context tree per language, with contexts of up to ``order`` bytes."""

    order: int
    trees: LazyContextTrees
    max_grams: int


def fit_language_models(
    docs: DataFrame, order: int = 3, max_grams: int = 1_000_000
) -> LanguageModels:
    """Count the byte n-grams in all texts with a non-null ``lang``. No counts are pruned.

    The trees broadcast to the tasks hold at most ``max_grams`` highest-order n-grams in total.
    The remaining languages are scored through joins instead, with identical results.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")

    def count_batch(batch: pa.RecordBatch) -> dict:
        languages = batch["lang"].unique()
        counts_by_lang = [
            pc.value_counts(
                _extract_byte_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )[0]
            )
            for lang in languages
        ]
        grams, counts = pa.concat_arrays(counts_by_lang).flatten()
        lang_idx = np.repeat(
            np.arange(len(counts_by_lang)),
            [len(lang_counts) for lang_counts in counts_by_lang],
        )
        return {"lang": languages.take(lang_idx), "gram": grams, "n": counts}

    labelled = docs.select(col("lang").cast("string"), sanitised_text()).dropna()
    partial_counts = map_slices(
        labelled, count_batch, "lang string, gram bigint, n bigint", _SLICE_BYTES
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams"
    )
    return LanguageModels(order, LazyContextTrees(counts, order), max_grams)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (the posterior probability) and ``code_bits``."""
    if not models.trees:
        default_columns = (lit(UNDETERMINED_LANG), lit(0.0), lit(None).cast("double"))
        return docs.select(doc_id(), *default_columns).toDF(
            "doc_id", "lang_pred", "score", "code_bits"
        )
    order = models.order
    languages = list(models.trees)
    broadcast_trees = models.trees.smallest(models.max_grams)
    join_langs = [lang for lang in languages if lang not in broadcast_trees]
    labels = pa.array([*languages, UNDETERMINED_LANG])
    to_batch = make_batch_builder(_PREDICTION_SCHEMA)

    def predict_batch(
        batch: pa.RecordBatch, joined_lengths: Sequence[np.ndarray] = ()
    ) -> dict:
        grams, bounds = _extract_byte_ngrams(batch["text"], order)
        grams, inverse = distinct(grams)
        joined_by_lang = dict(zip(join_langs, joined_lengths))
        code_lengths = (
            (
                broadcast_trees[lang].code_lengths(grams)
                if lang in broadcast_trees
                else joined_by_lang[lang]
            )
            for lang in languages
        )
        bits = np.array(
            [
                group_sums(lengths.take(inverse), bounds, np.float64)
                for lengths in code_lengths
            ]
        )
        min_bits = bits.min(axis=0)
        has_letter = batch["readable"].to_numpy(zero_copy_only=False)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(
                np.where(has_letter, bits.argmin(axis=0), len(bits))
            ),
            "score": np.where(has_letter, 1 / np.exp2(min_bits - bits).sum(axis=0), 0),
            "code_bits": pa.array(min_bits, mask=~has_letter),
        }

    def predict_block(texts: pa.Table, gram_bits: pa.Table) -> pa.Table:
        code_lengths = (
            pc.list_flatten(gram_bits.sort_by("gram")["bits"])
            .to_numpy()
            .reshape(-1, len(join_langs))
        )
        (batch,) = texts.combine_chunks().to_batches()
        return pa.Table.from_batches([to_batch(predict_batch(batch, code_lengths.T))])

    texts, has_letter = docs.select(doc_id(), sanitised_text()), col("text").rlike(
        r"\p{L}"
    )
    if not join_langs:
        texts = texts.withColumn("readable", has_letter)
        return map_slices(texts, predict_batch, _PREDICTION_SCHEMA, _SLICE_BYTES)
    blocks = _assign_block_ids(texts).withColumn("readable", has_letter)
    cogrouped = blocks.groupBy("block").cogroup(
        _far_lengths(blocks, models, join_langs).groupBy("block")
    )
    return cogrouped.applyInArrow(predict_block, _PREDICTION_SCHEMA)


def _assign_block_ids(texts: DataFrame) -> DataFrame:
    """Assign a ``block`` id to each slice of texts, materializing so that the ids are stable."""

    def add_row_index(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            "place": np.arange(len(batch)),
        }

    indexed = map_slices(
        texts, add_row_index, "doc_id bigint, text string, place bigint", _SLICE_BYTES
    )
    block_id = monotonically_increasing_id() - col("place")
    return materialize(
        indexed.select(block_id.alias("block"), "doc_id", "text"), "blocks"
    )


@frees_scratch
def _far_lengths(
    blocks: DataFrame, models: LanguageModels, far: list[str]
) -> DataFrame:
    """Return each ``block``'s distinct n-grams with their ``bits`` per language.

    ``far`` lists the languages whose trees are not broadcast, and must be sorted ascending.
    """
    order = models.order

    def extract_block_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for start, stop in pairwise([*find_run_starts(block_ids), len(batch)]):
                grams = pc.unique(
                    _extract_byte_ngrams(batch["text"][start:stop], order)[0]
                )
                yield pa.record_batch(
                    {"block": np.full(len(grams), block_ids[start]), "gram": grams}
                )

    block_grams = blocks.select("block", "text").mapInArrow(
        extract_block_grams, "block bigint, gram bigint"
    )
    block_grams = materialize(block_grams.distinct(), "asked")
    lookup_keys = (
        block_grams.select("gram").distinct().withColumn("lang", explode(lit(far)))
    )
    code_lengths = _code_lengths_via_joins(
        lookup_keys, models.trees.counts.where(col("lang").isin(far)), order
    )
    bits_by_lang = sort_array(collect_list(struct("lang", "bits")))["bits"].alias(
        "bits"
    )
    return join_lookup(
        block_grams,
        materialize(code_lengths.groupBy("gram").agg(bits_by_lang), "coded"),
        ["gram"],
    )


def _code_lengths_via_joins(
    lookup_keys: DataFrame, counts: DataFrame, order: int
) -> DataFrame:
    """Compute :meth:`ContextTree.code_lengths` with joins, as ``bits`` per ``gram`` and ``lang``."""
    rows = lookup_keys.selectExpr(
        "*", "0L AS excluded", "true AS uncoded", "array(1D) AS odds"
    )
    denominator = "total - excluded + escapes"
    for length, (grams, contexts) in reversed(
        list(enumerate(_build_level_tables(counts, order)))
    ):
        suffix = _last_bytes_column("gram", length + 1)
        rows = rows.withColumns({"suffix": suffix, "context": shiftright(suffix, 8)})
        rows = join_lookup(
            materialize(rows, "coding"), contexts, ["lang", "context"], "left"
        )
        rows = join_lookup(rows, grams, ["lang", "suffix"], "left").selectExpr(
            "gram",
            "lang",
            "IF(uncoded, coalesce(in_shorter, excluded), excluded) AS excluded",
            "uncoded AND n IS NULL AS uncoded",
            f"array_append(odds, IF(uncoded, nvl(({denominator}) / nvl(n, escapes), 1D), 1D)) AS odds",
        )

    # Sum the logarithms exactly as ContextTree does, so that floating-point rounding cannot break
    # a tie between languages.
    def sum_code_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level_bits = np.log2(batch["odds"].flatten().to_numpy()).reshape(
                len(batch), -1
            )
            yield batch.drop_columns("odds").append_column(
                "bits", pa.array(sum(level_bits.T))
            )

    odds = expr("array_append(odds, double(IF(uncoded, 256 - excluded, 1))) AS odds")
    schema = "gram bigint, lang string, bits double"
    return rows.select("gram", "lang", odds).mapInArrow(sum_code_lengths, schema)


def _build_level_tables(
    counts: DataFrame, order: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the n-gram and context tables of each :class:`_ContextLevel`, starting at length 0."""
    lower_grams = None
    for length in range(order + 1):
        by_suffix = counts.groupBy(
            "lang", _last_bytes_column("gram", length + 1).alias("suffix")
        )
        grams = materialize(by_suffix.agg(F.sum("n").alias("n")), "level")
        if length:
            with_tail = grams.withColumn("tail", _last_bytes_column("suffix", length))
            with_lower_counts = join_lookup(
                with_tail,
                lower_grams.toDF("lang", "tail", "in_shorter"),
                ["lang", "tail"],
            )
        else:
            with_lower_counts = grams.withColumn("in_shorter", lit(1))
        contexts = with_lower_counts.groupBy(
            "lang", shiftright("suffix", 8).alias("context")
        ).agg(
            F.sum("n").alias("total"),
            F.count("*").alias("escapes"),
            F.sum("in_shorter").alias("in_shorter"),
        )
        yield grams, materialize(contexts, "contexts")
        lower_grams = grams


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with the ``order`` preceding bytes, and the offsets of the texts.

    Each text is left-padded with spaces to give its first bytes a context.
    """
    data, bounds = to_utf8_buffer(pc.utf8_lower(texts), before=" " * order)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    is_text = np.ones(len(data), bool)
    is_text[bounds[:-1, None] + np.arange(order)] = False
    return _last_bytes(windows, order + 1)[is_text], bounds - order * np.arange(
        len(bounds)
    )


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & ((1 << 8 * count) - 1)


def _last_bytes_column(column_name: str, count: int) -> Column:
    return col(column_name).bitwiseAND((1 << 8 * count) - 1)
