"""Upsert changed rows into a table: delete by key, then insert.

Only partitions with deleted or inserted rows are rewritten. They are committed atomically, so a
row that moves between two partitions is never visible in both. Existing rows that cannot match a
staged key are not shuffled, regardless of the number of keys. Staged rows are read several times
and should come from a materialized table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from tillhouse.operators.bloom import bloom_semi_join, bloom_anti_join
from tillhouse.runtime.parallel import meanwhile
from tillhouse.runtime.scratch import materialize, materialized, scratch_scope
from tillhouse.runtime.tally import RowCountObserver
from tillhouse.warehouse import PART_ID, Table, TableSpec
from tillhouse.warehouse.constraints import any_null_sql, require_unique_keys

logger = logging.getLogger(__name__)


class MergeResult(NamedTuple):
    """Merge statistics. ``partitions`` lists the rewritten partitions, or None if unpartitioned."""

    staged_rows: int
    set_aside_rows: int
    partitions: list[str] | None


def get_latest_per_key(
    changes: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, dropping keys that contain nulls."""
    value_cols = [column for column in changes.columns if column not in key]
    return (
        changes.dropna(subset=list(key))
        .groupBy(*key)
        .agg(max_by(struct(*value_cols), version_col).alias("_newest"))
        .select(*key, "_newest.*")
    )


def merge_changes(
    table: Table, changes: DataFrame, key: Sequence[str], version_col: str = "change_id"
) -> MergeResult:
    """Upsert the latest change per key. Changes with a null in the key are counted and skipped."""
    latest_df = get_latest_per_key(changes, key, version_col).select(*table.spec.names)
    null_key_df = changes.where(any_null_sql(key))
    observer = RowCountObserver({"staged": "true"})
    with (
        meanwhile(table.spark, null_key_df.count) as null_key_count,
        materialized(observer.watch(latest_df), "staged") as staged_df,
    ):
        result = MergeResult(
            observer.counts()["staged"],
            null_key_count.result(),
            upsert(table, staged_df, key),
        )
    logger.info(
        "set aside %d changes to %s for a null key", result.set_aside_rows, table.name
    )
    return result


def upsert(table: Table, staged_df: DataFrame, key: Sequence[str]) -> list[str] | None:
    """Delete existing rows that match a staged key in any partition, then insert the staged rows.

    Returns the rewritten partitions. Null or duplicate staged keys are rejected.
    """
    snapshot = table.release()
    with scratch_scope(table.spark):
        with meanwhile(table.spark, lambda: require_unique_keys(staged_df, key)):
            partitions = _find_affected_partitions(
                snapshot.spec, key, staged_df, table.read_placed()
            )
        return _rewrite_partitions(table, snapshot.number, staged_df, key, partitions)


def upsert_if_newer(
    table: Table, staged_df: DataFrame, key: Sequence[str], version_col: str
) -> list[str] | None:
    """Upsert staged rows with a higher ``version_col`` than any existing row with the same key.

    Staged keys must already be unique. See :func:`upsert`.
    """
    snapshot = table.release()
    existing_df = table.read_placed().select(
        *key, version_col, *snapshot.spec.placement_columns
    )
    with scratch_scope(table.spark):
        matched_df = materialize(
            bloom_semi_join(existing_df, staged_df.select(*key)).distinct(), "held"
        )
        key_conditions = [staged_df[column] == matched_df[column] for column in key]
        newer_df = staged_df.join(
            matched_df,
            [*key_conditions, matched_df[version_col] >= staged_df[version_col]],
            "left_anti",
        )
        partitions = _find_affected_partitions(snapshot.spec, key, newer_df, matched_df)
        return _rewrite_partitions(table, snapshot.number, newer_df, key, partitions)


def _find_affected_partitions(
    spec: TableSpec, key: Sequence[str], incoming_df: DataFrame, existing_df: DataFrame
) -> list[str] | None:
    if not spec.partitioning:
        return None
    insert_partitions = _collect_partition_ids(
        incoming_df.selectExpr(f"{spec.partitioning.route_sql()} AS {PART_ID}")
    )
    if not insert_partitions or spec.partitioning.column in key:
        return insert_partitions
    # A matching row may also exist in any other partition. The lookup scans only the key columns.
    other_keys_df = existing_df.where(~col(PART_ID).isin(insert_partitions)).select(
        *key, PART_ID
    )
    delete_partitions = _collect_partition_ids(
        bloom_semi_join(other_keys_df, incoming_df.select(*key))
    )
    return sorted([*insert_partitions, *delete_partitions])


def _collect_partition_ids(df: DataFrame) -> list[str]:
    return sorted(
        row[PART_ID] for row in df.select(PART_ID).dropna().distinct().collect()
    )


def _rewrite_partitions(
    table: Table,
    base_version: int,
    incoming_df: DataFrame,
    key: Sequence[str],
    partitions: list[str] | None,
) -> list[str] | None:
    if partitions == [] and incoming_df.isEmpty():
        return partitions
    unchanged_df = bloom_anti_join(table.read(partitions), incoming_df.select(*key))
    table.overwrite(
        unchanged_df.unionByName(incoming_df), partitions, based_on=base_version
    )
    return partitions
