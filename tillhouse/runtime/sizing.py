"""Size estimates and session settings for scans, broadcasts and shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a plain file scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's leaf relations, excluding those of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    unknown_size = _settings(df.sparkSession).defaultSizeInBytes()
    return sum(size for size in sizes if size != unknown_size)


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark will broadcast the rows, under ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= _settings(df.sparkSession).autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bypasses_shuffle_sort(spark: SparkSession, num_partitions: int) -> bool:
    """Return whether a shuffle into ``num_partitions`` partitions skips the map-side sort."""
    return num_partitions <= int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )


def get_task_size_settings(spark: SparkSession) -> dict[str, int]:
    """Return the partition size settings for file scans and shuffle reads, in bytes."""
    keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return {key: to_bytes(spark.conf.get(key)) for key in keys}


def _settings(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
