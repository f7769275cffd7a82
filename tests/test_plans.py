from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from inspect import signature

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_same_rows
from tests.odd_extracts import write_extracts
from tests.shop import (
    MOVE_TO_MARCH_CHANGE,
    ROW_COUNTS,
    SALES,
    TABLES,
    create_df,
    line,
    create_mart_inputs,
    populate_warehouse,
    write_csv,
)
from tillhouse import LoadRefused, Month, Warehouse, retail
from tillhouse.functions.periods import month_range
from tillhouse.marts.plan_fact import plan_fact
from tillhouse.marts.stored import read_marts
from tillhouse.plans.backfill import backfill
from tillhouse.plans.incremental import upsert_and_rebuild_marts, rebuild_stale_marts
from tillhouse.plans.refresh import (
    refresh,
    refresh_overlapping,
    summarize_refresh_steps,
    resume_refresh,
)
from tillhouse.plans.reporting import REPORTS, write_report
from tillhouse.plans.steps import TableSources
from tillhouse.reports.attainment import subtotals
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.extracts import extract_as_remote_table


@pytest.fixture
def sources(tmp_path):
    extracts = write_extracts(tmp_path, TABLES)
    return TableSources(
        {name: extract_as_remote_table(extracts, name) for name in retail.FACTS},
        {
            n: CsvFiles(write_csv(tmp_path / f"{n}.csv", TABLES[n]))
            for n in retail.DIMENSIONS
        },
    )


@pytest.fixture
def many_products():
    """Return products with synthetic names that compress poorly; every other name is multiline."""
    names = (
        sha256(str(n).encode()).hexdigest() + "\nboxed" * (n % 2) for n in range(8000)
    )
    return [(material, 1, 11, "A", 1, name) for material, name in enumerate(names)]


def with_products_source(sources, path):
    products = CsvFiles(str(path), multiline=True)
    return TableSources(sources.facts, {**sources.dimensions, "products": products})


def write_products(path, products):
    write_csv(path, [(*codes, f'"{name}"') for *codes, name in products])


def test_refresh_is_idempotent_except_for_load_log(warehouse, sources):
    for run_count in (1, 2):
        assert refresh(warehouse, "202105", sources) == {
            **ROW_COUNTS,
            "plan_fact_202105": 3,
        }
        assert warehouse.read_view("v_plan_fact").count() == 5
        assert warehouse.table("load_logs").count() == run_count * 7 * 3
    for name, rows in TABLES.items():
        assert_same_rows(warehouse.table(name).read(), rows)


@pytest.mark.parametrize("broadcast_bytes", ["8k", "10m"])
def test_refresh_parses_multiline_records_in_small_tasks(
    warehouse,
    sources,
    many_products,
    shuffled_rows,
    configure,
    tmp_path,
    broadcast_bytes,
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    write_products(tmp_path / "many.csv", many_products)
    refresh(warehouse, "202105", with_products_source(sources, tmp_path / "many.csv"))
    assert_same_rows(warehouse.table("products").read(), many_products)
    assert max(shuffled_rows) < len(many_products) / 4


def test_failed_refresh_resumes_from_persisted_state(
    spark, warehouse, sources, tmp_path
):
    broken_sources = TableSources(
        sources.facts, {**sources.dimensions, "prices": CsvFiles(f"{tmp_path}/gone")}
    )
    with pytest.raises(AnalysisException):
        refresh(warehouse, "202105", broken_sources)
    assert warehouse.table("prices").count() == 0
    assert not warehouse.table("plan_fact_202105").exists()
    assert not warehouse.catalog.has("v_plan_fact")

    restarted_warehouse = Warehouse(
        spark.newSession(), warehouse.location, database="after_restart"
    )
    assert resume_refresh(restarted_warehouse, "202105", sources) == {
        "prices": 4,
        "plan_fact_202105": 3,
    }
    assert resume_refresh(restarted_warehouse, "202105", sources) == {}
    assert restarted_warehouse.read_view("v_plan_fact").count() == 5
    log_df = restarted_warehouse.table("load_logs").read()
    assert [
        row.times_published for row in summarize_refresh_steps(log_df).collect()
    ] == [1] * 7
    [error] = log_df.where("is_error").collect()
    assert error.log_msg == "load prices failed: PATH_NOT_FOUND"


def test_resumed_refresh_parses_late_arriving_records_in_small_tasks(
    warehouse, sources, many_products, shuffled_rows, tmp_path
):
    late_sources = with_products_source(sources, tmp_path / "late.csv")
    with pytest.raises(AnalysisException):
        refresh(warehouse, "202105", late_sources)
    write_products(tmp_path / "late.csv", many_products)
    assert resume_refresh(warehouse, "202105", late_sources).keys() == {
        "products",
        "plan_fact_202105",
    }
    assert_same_rows(warehouse.table("products").read(), many_products)
    assert max(shuffled_rows) < len(many_products) / 4


@pytest.mark.parametrize("multiline", [False, True])
def test_resumed_refresh_does_not_shuffle_late_prices_when_broadcast_is_disabled(
    warehouse, sources, shuffled_rows, configure, tmp_path, multiline
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    price_files = CsvFiles(str(tmp_path / "late.csv"), multiline=multiline)
    late_sources = TableSources(
        sources.facts, {**sources.dimensions, "prices": price_files}
    )
    with pytest.raises(AnalysisException):
        refresh(warehouse, "202105", late_sources)
    prices = [(material, "R001", "1", material % 97) for material in range(8000)]
    write_csv(tmp_path / "late.csv", prices)
    assert resume_refresh(warehouse, "202105", late_sources) == {
        "prices": 8000,
        "plan_fact_202105": 3,
    }
    assert_same_rows(warehouse.table("prices").read(), prices)
    assert max(shuffled_rows) <= 3


def test_readers_see_complete_tables_and_valid_view_during_concurrent_refreshes(
    spark, warehouse, sources
):
    refresh(warehouse, "202105", sources)
    warehouse.register_all()
    observed_counts = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            refresh_overlapping, warehouse, ["202104", "202105", "202106"], sources
        )
        while not future.done():
            names = map(
                warehouse.catalog.qualified, ["receipt_lines", "prices", "v_plan_fact"]
            )
            observed_counts.add(tuple(spark.table(name).count() for name in names))
    assert len(future.result()) == 3
    assert observed_counts and observed_counts <= {(11, 4, 5), (11, 4, 0)}
    assert_same_rows(
        warehouse.table("load_logs").read().select("log_id"), zip(range(1, 85))
    )


def test_backfill_overwrites_only_requested_months_and_creates_their_views(
    spark, warehouse, sources
):
    unaffected_row = line("2021-09-01", "kept")
    receipts = warehouse.create_table("receipt_lines", retail.RECEIPTS)
    receipts.append_values(
        [unaffected_row, line("2021-04-01", "stale"), line("2021-05-01", "stale")]
    )
    backfill(warehouse, ["202105", "202104", "202105"], sources)
    assert_same_rows(receipts.read(), [unaffected_row, *SALES[:6]])
    expected_df = plan_fact(*create_mart_inputs(spark), ["202105"])
    assert_same_rows(read_marts(warehouse, ["202104", "202105"]), expected_df)
    assert [
        warehouse.read_view(f"v_plan_fact_{m}").count() for m in ("202104", "202105")
    ] == [0, 5]


def test_backfill_skips_mart_build_after_failed_load(warehouse, sources, tmp_path):
    write_csv(tmp_path / "channels.csv", [("too", "many", "fields")])
    with pytest.raises(LoadRefused):
        backfill(warehouse, ["202105"], sources)
    assert not warehouse.table("plan_fact_202105").exists()


def test_upsert_rebuilds_only_old_and_new_months_of_moved_line(spark, warehouse):
    months = month_range("202102", "202106")
    assert rebuild_stale_marts(populate_warehouse(warehouse), months) == months
    february_release = warehouse.table("plan_fact_202102").release()

    changes_df = create_df(spark, [MOVE_TO_MARCH_CHANGE], retail.RECEIPT_CHANGES)
    assert upsert_and_rebuild_marts(warehouse, changes_df, months) == [
        Month(2021, 3),
        Month(2021, 5),
    ]
    assert warehouse.table("plan_fact_202102").release() == february_release
    assert read_marts(warehouse, months).where("plan_qty = 80").first().fact_qty == 10
    assert rebuild_stale_marts(warehouse, months) == []
    assert (
        rebuild_stale_marts(populate_warehouse(warehouse, "products"), months) == months
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_input_tables_match_builder_signature(name):
    report = REPORTS[name]
    param_by_table = {
        "receipt_lines": "sales",
        "plan_lines": "plan",
        "sales_regions": "regions",
    }
    args = [
        {**param_by_table, "load_logs": "log"}.get(table, table)
        for table in report.tables
    ]
    bound_args = (
        signature(report.build).bind(*args, *filter(None, [report.covers])).arguments
    )
    assert list(bound_args) == list(bound_args.values())


def test_report_table_is_named_by_period_and_overwritten_on_rerun(spark, warehouse):
    populate_warehouse(warehouse, "receipt_lines", "plan_lines", "products")
    for _ in range(2):
        table = write_report(warehouse, "subtotals", "202108")
    assert table.name == "report_subtotals_2021"
    assert_same_rows(table.read(), subtotals(*create_mart_inputs(spark), 2021))
    with pytest.raises(ValueError, match="yyyyMM"):
        write_report(warehouse, "subtotals")
