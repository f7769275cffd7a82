"""SparkSession factory with the settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE sizes shuffle partitions, picks broadcast joins from runtime sizes and handles join skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let each task keep one writer open per monthly partition to avoid a sort before writing.
    MAX_OPEN_FILES_KEY: str(MAX_OPEN_FILES),
    # A run repeats the same small plans, and the default codegen cache cannot hold them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillhouse", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
