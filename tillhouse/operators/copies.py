"""Retry-safe row IDs for distributing duplicate rows across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.runtime.literals import sql_name


def with_stable_id(df: DataFrame, id_col: str, condition: str = "true") -> DataFrame:
    """Add a unique ID column that is stable across task retries, without a shuffle.

    A retried task may read its rows in a different order, so shuffling on plain row IDs could drop
    some rows and duplicate others. To prevent this, each partition is first sorted by a row hash.
    IDs are only guaranteed to be stable for rows that match the SQL predicate ``condition``.
    """
    columns = list(map(sql_name, df.columns))
    # Spark cannot hash maps, so cast columns that contain them to strings.
    hash_inputs = ", ".join(
        f"{f'string({column})' if 'map<' in data_type else column}, {column} IS NULL"
        for column, (_, data_type) in zip(columns, df.dtypes)
    )
    return (
        df.selectExpr("*", f"IF({condition}, xxhash64({hash_inputs}), NULL) AS _digest")
        .sortWithinPartitions("_digest")
        .selectExpr(*columns, f"monotonically_increasing_id() AS {id_col}")
    )
