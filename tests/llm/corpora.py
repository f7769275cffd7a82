"""Small test corpora. All texts in these tests are synthetic, including PII and insults."""

from __future__ import annotations

import random

from pyspark.sql.functions import create_map, lit

from tillhouse.runtime.literals import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "n",
    "count",
    "score",
    "size",
    "shard",
    "spans",
    "failed",
    "_salt",
    "a.b",
)


def random_text(seed, n_words: int) -> str:
    """Generate random lowercase words, so that different seeds share no word sequences."""
    rng = random.Random(seed)
    lengths = rng.choices(range(2, 12), k=n_words)
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=length)) for length in lengths
    )


def documents(spark, rows):
    """Build a DataFrame from ``{doc_id: text}``, or from rows that may omit trailing columns."""
    rows = rows.items() if isinstance(rows, dict) else rows
    padded_rows = [
        (*row, *("en", "web", len(row[1] or ""))[len(row) - 2 :]) for row in rows
    ]
    return create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(docs):
    extra_cols = (
        create_map(lit("made"), lit("up")).alias(name) for name in CONFLICTING_COLUMNS
    )
    return docs.select("*", *extra_cols)


SHARED_TEXT = random_text("shared", 60)
LONG_TEXT = random_text("long", 120_000)

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, SHARED_TEXT),
    (4, SHARED_TEXT),
    (5, SHARED_TEXT, None, None, None),
    (None, SHARED_TEXT),
    (6, LONG_TEXT),
    (7, "x" * 50_000 + " \0 \xa0🌿"),
]
