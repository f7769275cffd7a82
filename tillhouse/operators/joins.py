"""Skew-aware join and union helpers that avoid sending a hot key to a single task."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from tillhouse.operators.copies import with_stable_id
from tillhouse.runtime.literals import sql_name
from tillhouse.runtime.sizing import can_broadcast, get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. Affects only partitioning, not the join result.
SKEW_SAMPLE_FRACTION = 0.01

# Keys sampled at most this many times are not worth salting, regardless of their share of rows.
MAX_CHANCE_COLLISIONS = 4

# Salt only the hottest keys. Any other key has under 0.05% of the rows and is left to AQE.
MAX_SALTED_KEYS = 2000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with an inner, left, semi or anti join.

    The lookup is broadcast if it is small enough. Otherwise an extra scan of the join keys detects
    hot keys, so ``rows`` should be cheap to read. Each hot key is salted in proportion to its row
    count, and its lookup rows are replicated for every salt value. Adaptive query execution (AQE)
    alone is not enough: it measures skew in bytes, and duplicate rows compress to almost nothing.

    Set ``nulls_match`` for a null-safe join. The result keeps the key columns from ``rows``.
    """
    if not can_broadcast(lookup) and (salt_counts := _get_salt_counts(rows, keys)):
        rows, lookup = _salt_join_inputs(rows, lookup, keys, salt_counts)
        keys = [*keys, "_salt"]
    if not nulls_match:
        return rows.join(lookup, list(keys), how).drop("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined_df.drop("_salt", *key_aliases.values())


def with_match_flag(rows: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in ``keys_df``.

    ``keys_df`` must contain only the join keys. Null keys never match, and duplicates in
    ``keys_df`` do not cause join fan-out.
    """
    flagged_keys_df = keys_df.distinct().withColumn(flag_col, lit(True))
    return join_lookup(rows, flagged_keys_df, keys_df.columns, "left").fillna(
        False, [flag_col]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def hot_key_sql(rows: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching keys that would skew a shuffle, or None if there are none.

    Triggers a scan of the key columns. The predicate never evaluates to null and gives the same
    result for all rows with the same key.
    """
    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in _get_salt_counts(rows, keys))
    return f"{key_hash_sql(rows, keys)} IN ({hot_hashes})" if hot_hashes else None


def key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys, cast to their types in ``rows`` so both join sides agree."""
    types = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'try_cast({sql_name(key)} AS {types[key]})' for key in keys)})"


def _get_salt_counts(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt bucket count, at a quarter of a partition per bucket."""
    sample_df = rows.selectExpr(f"{key_hash_sql(rows, keys)} AS key").sample(
        SKEW_SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        sample_df.rollup("key").count().orderBy(desc("count")).take(MAX_SALTED_KEYS + 1)
    )
    bucket_size = max(
        counts.pop(None, 0) / get_shuffle_partitions(rows.sparkSession) / 4,
        MAX_CHANCE_COLLISIONS,
    )
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in counts.items()
        if count > bucket_size
    }


def _salt_join_inputs(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_counts: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Assign each row one salt value and replicate each lookup row for all of its key's salts."""
    hash_sql = key_hash_sql(rows, keys)
    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    salt_count_sql = (
        f"IF({hash_sql} IN ({hot_hashes}), map({map_entries})[{hash_sql}], 1)"
    )
    indexed_df = with_stable_id(
        rows.selectExpr("*", f"{salt_count_sql} AS _pieces"), "_id", "_pieces > 1"
    )
    salt = expr("CAST(pmod(xxhash64(_id), _pieces) AS int)")
    return (
        indexed_df.withColumn("_salt", salt).drop("_id", "_pieces"),
        lookup.selectExpr("*", f"explode(sequence(0, {salt_count_sql} - 1)) AS _salt"),
    )
