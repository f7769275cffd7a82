from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path

import pytest

from tillhouse.runtime.files import Folder
from tillhouse.runtime.parallel import meanwhile, run_in_parallel
from tillhouse.runtime.scratch import (
    frees_scratch,
    materialize,
    materialized,
    get_shared_folder,
)
from tillhouse.runtime.tasks import having_settings, small_tasks


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_falls_back_to_local_dir_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(
        "tillhouse.runtime.scratch.SHARED_FOLDER_SETTING", "spark.not.set"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert get_shared_folder(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        get_shared_folder(spark)


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3), "numbers") as numbers_df:
        folder = Path(numbers_df.inputFiles()[0].removeprefix("file://")).parent
        assert folder.exists()
    assert not folder.exists()


def test_frees_scratch_keeps_result_and_deletes_scratch_files_from_all_threads(spark):
    scratch_dfs = []

    @frees_scratch
    def job(df):
        scratch_dfs.extend(
            run_in_parallel(spark, lambda name: materialize(df, name), "ab").values()
        )
        return scratch_dfs[0].union(scratch_dfs[1])

    assert job(spark.range(3)).count() == 6
    files = [
        Path(file.removeprefix("file://"))
        for scratch_df in scratch_dfs
        for file in scratch_df.inputFiles()
    ]
    assert files and not any(file.exists() for file in files)


def test_write_once_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    results = run_in_parallel(
        spark, lambda text: folder.write_once("note.json", text), "абвгде"
    )
    assert [text for text, written in results.items() if written] == [
        folder.read_text("note.json")
    ]
    assert folder.glob("*") == ["note.json"]


def test_parallel_jobs_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda n: results.append(6 // n), [0, 1, 2, 3], at_once=2
        )
    assert sorted(results) == [2, 3, 6]


def test_background_job_returns_result_or_propagates_error(spark):
    with meanwhile(spark, spark.range(3).count) as future:
        pass
    assert future.done() and future.result() == 3
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 // 0):
        pass


def test_overlapping_config_overrides_restore_original_value(spark):
    key = "spark.sql.files.minPartitionNum"
    first = ExitStack()
    second = ExitStack()
    first.enter_context(having_settings(spark, {key: 3}))
    second.enter_context(having_settings(spark, {key: 5}))
    first.close()
    assert spark.conf.get(key) == "5"
    second.close()
    assert spark.conf.get(key, None) is None


def test_small_tasks_keeps_lower_partition_size_and_restores_config_on_error(
    spark, configure
):
    key = "spark.sql.files.maxPartitionBytes"
    configure({key: "1m"})
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), small_tasks(spark.range(3)):
        assert spark.conf.get(key) == str(1 << 20)
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
