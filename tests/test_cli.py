from __future__ import annotations

import json
import os
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from tests.odd_extracts import write_extracts
from tests.shop import (
    MOVE_TO_MARCH_CHANGE,
    ROW_COUNTS,
    SALES,
    TABLES,
    create_df,
    create_mart_inputs,
    populate_warehouse,
    write_csv,
)
from tillhouse import cli, retail
from tillhouse.marts.plan_fact import plan_fact


@pytest.fixture
def config(warehouse, tmp_path):
    """Write a config file for the test warehouse, using the sample dataset as its sources."""
    write_extracts(tmp_path, {**TABLES, "receipt_changes": [MOVE_TO_MARCH_CHANGE]})
    csv_paths = {
        name: write_csv(tmp_path / f"{name}.csv", TABLES[name])
        for name in retail.DIMENSIONS
    }
    config = tmp_path / "warehouse.toml"
    config.write_text(
        f"[warehouse]\nlocation = '{warehouse.location}'\n"
        + f"[remote]\nparquet = '{tmp_path}'\n"
        + "".join(
            f"[facts.{n}]\nparquet = '{tmp_path}/{n}.parquet'\n" for n in retail.FACTS
        )
        + "".join(
            f"[dimensions.{name}]\npath = '{path}'\n"
            for name, path in csv_paths.items()
        )
    )
    return config


@pytest.fixture
def run(config, capsys):
    def run_command(command):
        cli.main([str(config), *command.split()])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_cli_runs_warehouse_commands_from_config_file(spark, run, tmp_path):
    assert run("refresh 202105") == {**ROW_COUNTS, "plan_fact_202105": 3}
    assert run("refresh 202105 --resume") == {}
    assert run("load channels") == {"channels": 2}
    assert run("load receipt_lines --months 202102") == {"receipt_lines": 2}
    assert run("marts 202105") == {"rebuilt": []}
    assert run(f"merge {tmp_path}/receipt_changes.parquet")["partitions"] == [
        "202103",
        "202105",
    ]
    assert run("marts 202105") == {"rebuilt": ["202105"]}
    assert run("trailing 202105") == {"trailing_sales": 2}
    assert run("headers") == {"receipt_headers": 8}
    assert run("report idle_listings --month 202106") == {
        "report_idle_listings_202106": 1
    }
    assert run("serve 202105") == {"serving_plan_fact": 3, "sharded_plan_fact": 3}
    assert "202201" in run("split receipt_lines 202201")["receipt_lines"]
    assert run("compact load_logs")["load_logs"] == run("status")["tables"]["load_logs"]
    assert spark.read.text(run(f"export prices {tmp_path}/out")["prices"]).count() == 4


def test_cli_inspects_samples_and_incrementally_loads_warehouse(
    warehouse, run, tmp_path
):
    populate_warehouse(warehouse)
    partitions = run("partitions prices")["prices"]
    assert {p["part_id"]: p["row_count"] for p in partitions if p["row_count"]} == {
        "m": 3,
        "sp": 1,
    }
    assert run("skew receipt_lines region")["receipt_lines"][0]["top_key_rows"] == 9

    assert run(f"sample {tmp_path}/trial --fraction 1") == ROW_COUNTS
    with pytest.raises(ValueError, match="already holds"):
        run(f"sample {tmp_path}/trial")

    admit_command = f"admit {tmp_path}/receipt_lines.parquet 1"
    assert run(admit_command) == {"appended": 9, "quarantined": 2}
    assert run(admit_command) == {"appended": 0, "quarantined": 0}
    assert run("sync 202104 202105") == {"replaced": ["202105"]}

    csv_path = write_csv(
        tmp_path / "more.csv", [("3", "Kiosk"), ("too", "many", "fields")]
    )
    expected_totals = {"loaded_rows": 1, "rejected_rows": 1, "refused_files": 0}
    assert run(f"append channels {csv_path}") == expected_totals


def test_cli_repairs_and_archives_fact_tables(warehouse, run):
    populate_warehouse(warehouse, "receipt_lines", "plan_lines", "sales_regions")
    assert run("repair") == {"receipt_lines": 0, "plan_lines": 0}
    assert run("archive receipt_lines 202102") == {"moved": 2}


def test_cli_serves_remote_mart(spark, warehouse, run, tmp_path):
    mart_df = plan_fact(*create_mart_inputs(spark), ["202105"]).drop("period")
    mart_df.write.parquet(f"{tmp_path}/plan_fact_202105.parquet")
    assert run("federate 202105") == {"copied": 3}
    assert (
        warehouse.sql("SELECT max(`Цена`) FROM {v_plan_fact_labelled}").first()[0] == 72
    )


def test_rejected_load_reports_reason_and_dedicated_exit_code(run, tmp_path, capsys):
    write_csv(tmp_path / "channels.csv", [("too", "many", "fields")])
    with pytest.raises(SystemExit) as exc_info:
        run("load channels")
    assert exc_info.value.code == cli.REJECTED_EXIT_CODE
    assert json.loads(capsys.readouterr().out) == {"refused": {"field_count": 1}}


def test_roll_adds_monthly_partitions_beyond_initial_year(warehouse, run):
    assert run("init 2020") == {"tables": sorted(TABLES)}
    run("load receipt_lines")
    assert run("roll receipt_lines") == {"receipt_lines": ["202105"]}
    assert run("roll receipt_lines") == {"receipt_lines": []}
    assert_same_rows(
        warehouse.sql("SELECT part_id, count(*) FROM {receipt_lines} GROUP BY part_id"),
        [("202005", 1), ("202105", 6), ("default", 4)],
    )


@pytest.mark.parametrize(
    ("stream", "table", "rows"),
    [
        ("ingest", "receipt_lines", 2 * len(SALES)),
        ("marts", "plan_fact_202105", 3),
        ("changes", "live_receipt_lines", len(SALES)),
        ("late_changes", "late_changes", 1),
        ("error_alerts", "error_alerts", 4),
        ("activity", "activity_slots", 1),
    ],
)
def test_stream_processes_input_exactly_once(
    spark, warehouse, run, tmp_path, stream, table, rows
):
    if stream in ("ingest", "marts"):
        input_df = create_df(spark, SALES)
    elif stream in ("changes", "late_changes"):
        input_df = create_df(spark, [MOVE_TO_MARCH_CHANGE], retail.RECEIPT_CHANGES)
    else:
        calls = [
            (n, datetime(2022, 1, 3, 9, n), "error", "x", "here", "u") for n in range(3)
        ]
        input_df = create_df(spark, calls, retail.LOG_CALLS)
    input_df.coalesce(1).write.parquet(f"{tmp_path}/inbox")
    populate_warehouse(warehouse, "receipt_lines", "plan_lines", "products")
    for _ in range(2):
        assert run(f"stream {stream} {tmp_path}/inbox") == {stream: "drained"}
    assert warehouse.table(table).count() == rows


def test_loaded_table_is_visible_to_other_applications_via_hive_metastore(
    config, tmp_path
):
    config.write_text(
        config.read_text().replace("[warehouse]", "[warehouse]\ndatabase = 'shop'")
    )
    conf_args = (
        "--conf spark.ui.enabled=false --conf spark.sql.catalogImplementation=hive"
    )
    env = {
        **os.environ,
        "PYTHONPATH": str(Path(cli.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": f"{conf_args} pyspark-shell",
    }

    def run_python(*args):
        command = [sys.executable, *args]
        return subprocess.check_output(command, cwd=tmp_path, env=env, timeout=300)

    run_python("-m", "tillhouse", config, "load", "receipt_lines")
    reader_script = (
        "from pyspark.sql import SparkSession\n"
        "sql = SparkSession.builder.getOrCreate().sql\n"
        'print(sql("FROM shop.receipt_lines").where("part_id = \'202105\'").count())\n'
        "sql('USE shop')\n"
        "print(sql(\"FROM receipt_lines(DATE '2021-01-01', DATE '2021-02-01')\").count())"
    )
    assert run_python("-c", reader_script).split()[-2:] == [b"6", b"3"]
