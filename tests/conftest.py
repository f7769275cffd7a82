from __future__ import annotations

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_extracts import generate_edge_case_tables, write_extracts
from tillhouse import Table, Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*,2]",  # Retry a failed task once, to mimic a cluster.
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def bounded_loads(spark, configure, monkeypatch):
    """Record whether each partitioned load avoids a large sort under Spark's defaults."""
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure({max_writers_key: "0"})
    bounded_flags = []
    original_parquet = DataFrameWriter.parquet

    def write_and_record(writer, path, **options):
        if "/load_" in path and "part_id" in writer._df.columns:
            conf = writer._df.sparkSession.conf
            scan_bytes = int(conf.get("spark.sql.files.maxPartitionBytes").rstrip("b"))
            bounded_flags.append(
                conf.get(max_writers_key) != "0" or scan_bytes <= 8 << 20
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return bounded_flags


@pytest.fixture
def shuffled_rows(configure, monkeypatch):
    """Record the row count of each post-shuffle file, with one shuffle partition and tiny tasks."""
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    monkeypatch.setattr("tillhouse.runtime.tasks.TASK_BYTES", 16 << 10)
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def write_and_record(writer, path, **options):
        original_parquet(writer, path, **options)
        if (
            "hashpartitioning"
            in writer._df._jdf.queryExecution().executedPlan().toString()
        ):
            files = Path(urlparse(path).path).rglob("*.parquet")
            row_counts.extend(pq.read_metadata(file).num_rows for file in files)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return row_counts


@pytest.fixture
def stopping_after(monkeypatch):
    """Return a context manager that crashes the job once it has published N table versions."""

    @contextmanager
    def crash_after(n_commits):
        original_publish = Table.publish
        commit_counter = count(1)

        def publish_and_crash(table, *args):
            previous_version = table.version
            original_publish(table, *args)
            if table.version != previous_version and next(commit_counter) == n_commits:
                raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(Table, "publish", publish_and_crash)
            yield

    return crash_after


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"), {})
