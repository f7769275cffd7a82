"""Partition sizing that keeps per-task memory bounded as tables grow.

Spark sizes tasks by compressed bytes. A receipt line takes about six bytes in Parquet and twenty
to fifty times that in a sort or a hash table, so a task of the default size would need gigabytes.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import (
    get_task_size_settings,
    get_shuffle_partitions,
    estimate_source_bytes,
    bypasses_shuffle_sort,
)

# Maximum input size of a small task, for both file scans and shuffle reads.
TASK_BYTES = 8 << 20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Maps (session, config key) to the original value, followed by the active overrides.
_CONF_OVERRIDES: dict[tuple[object, str], list[str | int | None]] = {}
_CONF_LOCK = threading.RLock()


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Return a shuffle partition count that scales with the size of the source files."""
    # Shuffle data compresses at most half as well as Parquet.
    return max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(2 * estimate_source_bytes(rows) / TASK_BYTES),
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Limit scan and shuffle partitions to :data:`TASK_BYTES` for actions inside the block.

    Query plans are unchanged, so hot keys still get partial aggregation before the shuffle. Smaller
    size limits already set on the session are kept, and overlapping blocks use the largest
    partition count that any of them needs.
    """
    spark = rows.sparkSession
    required_partitions = estimate_shuffle_partitions(rows)
    size_limits = {
        key: min(size, TASK_BYTES)
        for key, size in get_task_size_settings(spark).items()
    }
    with ExitStack() as stack:
        # Read and set atomically, or a concurrent block's partition count could be overwritten.
        with _CONF_LOCK:
            num_partitions = max(
                required_partitions,
                int(spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or 0),
            )
            stack.enter_context(
                having_settings(
                    spark, {**size_limits, _INITIAL_PARTITIONS_KEY: num_partitions}
                )
            )
        yield


@contextmanager
def at_least_tasks(rows: DataFrame, count: int) -> Iterator[None]:
    """Apply :func:`small_tasks` with at least ``count`` shuffle partitions.

    The minimum also applies to hot key detection.
    """
    spark = rows.sparkSession
    overrides = {
        "spark.sql.shuffle.partitions": max(count, get_shuffle_partitions(spark))
    }
    with having_settings(spark, overrides), small_tasks(rows):
        yield


def materialize_in_small_tasks(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame under :func:`small_tasks`, unless its input fits in one such task."""
    if estimate_source_bytes(rows) <= TASK_BYTES:
        return rows
    with small_tasks(rows):
        return materialize(rows, label)


def materialize_by_key_in_small_tasks(
    rows: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    label: str,
) -> DataFrame:
    """Apply a ``transform`` that shuffles once, on a non-skewed key, in small tasks.

    When the shuffle skips the map-side sort, scan tasks buffer no rows regardless of their size.
    Repartitioning by ``key`` is then enough, and the result needs no scratch copy. Otherwise, this
    falls back to :func:`materialize_in_small_tasks`.
    """
    num_partitions = estimate_shuffle_partitions(rows)
    if estimate_source_bytes(rows) > TASK_BYTES and bypasses_shuffle_sort(
        rows.sparkSession, num_partitions
    ):
        return transform(rows.repartition(num_partitions, *key))
    return materialize_in_small_tasks(transform(rows), label)


@contextmanager
def having_settings(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override session settings. Blocks in different threads may overlap.

    Overrides are visible to the whole session, so they must not affect query results.
    """
    session = spark._jsparkSession
    with _CONF_LOCK:
        for key, value in settings.items():
            _CONF_OVERRIDES.setdefault(
                (session, key), [spark.conf.get(key, None)]
            ).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key, value in settings.items():
                values = _CONF_OVERRIDES[session, key]
                values.remove(value)
                if values[-1] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, values[-1])
                if len(values) == 1:
                    del _CONF_OVERRIDES[session, key]
