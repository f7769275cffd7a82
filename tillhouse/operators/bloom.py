"""Pre-filter join inputs with a fixed-size Bloom filter.

The filter is a table of 64-bit words, and each key sets a few bits in one word. There are no false
negatives. Exceeding its capacity only raises the false positive rate, so more rows reach the exact
join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.operators.joins import join_lookup, key_hash_sql
from tillhouse.runtime.literals import sql_name
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import can_broadcast

# Maximum number of rows to broadcast. Gives a 3% false positive rate at four million keys.
FILTER_WORDS = 1 << 19
BITS_PER_KEY = 4


class KeySplit(NamedTuple):
    """Rows whose key is definitely ``absent``, and rows that are ``possible`` matches."""

    absent: DataFrame
    possible: DataFrame


def split_by_keys(
    df: DataFrame, keys: DataFrame, words: int = FILTER_WORDS
) -> KeySplit:
    """Split ``df`` without shuffling it, using a Bloom filter on all columns of ``keys``."""
    key_hash = key_hash_sql(df, keys.columns)
    word_index = f"pmod(shiftright({key_hash}, {6 * BITS_PER_KEY}), {words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * bit}) & 63))"
        for bit in range(BITS_PER_KEY)
    )
    bloom = keys.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    probed = df.join(
        broadcast(materialize(bloom, "filter")), expr(f"_word = {word_index}"), "left"
    )
    is_absent = expr(f"(~coalesce(_bits, 0L) & ({mask})) != 0")
    return KeySplit(
        *(probed.where(cond).drop("_word", "_bits") for cond in (is_absent, ~is_absent))
    )


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on all columns of ``keys``, shuffling only the rows that may match."""
    if not can_broadcast(keys):
        df = materialize(split_by_keys(df, keys).possible, "possible")
    return join_lookup(df, keys, keys.columns, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on all columns of ``keys``, shuffling only the rows that may match."""
    if can_broadcast(keys):
        return df.join(keys, keys.columns, "left_anti").select(
            *map(sql_name, df.columns)
        )
    absent, possible = split_by_keys(df, keys)
    return absent.unionByName(join_lookup(possible, keys, keys.columns, "left_anti"))
