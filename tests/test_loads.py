from __future__ import annotations

from datetime import datetime

import pytest

from tests.comparing import assert_same_rows
from tests.odd_extracts import generate_edge_case_tables
from tests.shop import SALES, TABLES, day, create_df, line, populate_warehouse
from tillhouse import LoadRefused, Month, retail
from tillhouse.loads.from_files import append_conforming_lines
from tillhouse.loads.from_remote import overwrite_changed_months, overwrite_month_range
from tillhouse.loads.gate import QUARANTINE, validate_and_append
from tillhouse.loads.history import apply_deliveries, build_history_spec
from tillhouse.loads.repair import repair_codes
from tillhouse.loads.upsert import merge_changes, upsert
from tillhouse.sources.federation import Federation
from tillhouse.sources.remote import RemoteTable
from tillhouse.warehouse import BatchId


@pytest.fixture
def receipts(warehouse):
    return populate_warehouse(warehouse, "receipt_lines").table("receipt_lines")


@pytest.fixture
def remote(spark, tmp_path):
    def append_to_source(rows):
        create_df(spark, rows).write.mode("append").parquet(str(tmp_path / "remote"))
        return RemoteTable.parquet(str(tmp_path / "remote"))

    return append_to_source


def test_range_load_clears_months_without_source_rows_and_preserves_other_partitions(
    receipts, remote
):
    source = remote(
        [line("2021-03-31", "new"), line("2021-05-01", "outside"), line(None)]
    )
    untouched_paths = receipts.release().folders_of(["202101", "202105", "default"])
    for _ in range(2):
        result = overwrite_month_range(
            receipts, source, day("2021-02-17"), day("2021-05-09")
        )
        assert (result.staged_rows, result.table_rows) == (1, len(SALES) - 1)
    assert_same_rows(
        receipts.read(["202102", "202103", "202104"]), [line("2021-03-31", "new")]
    )
    assert (
        receipts.release().folders_of(["202101", "202105", "default"])
        == untouched_paths
    )


@pytest.mark.parametrize(
    ("start", "end", "complaint"),
    [
        ("2021-05-01", "2021-05-31", "no month"),
        ("2021-12-01", "2022-02-01", "no partition for 202201"),
    ],
)
def test_range_load_rejects_empty_ranges_and_undeclared_partitions(
    receipts, remote, start, end, complaint
):
    with pytest.raises(ValueError, match=complaint):
        overwrite_month_range(receipts, remote([]), day(start), day(end))


def test_overwrite_rejects_rows_outside_target_partition(spark, receipts):
    with pytest.raises(LoadRefused):
        receipts.overwrite(
            create_df(spark, [line("2021-05-31"), line("2021-06-01")]), ["202105"]
        )
    assert_same_rows(receipts.read(), SALES)


def test_reloads_only_changed_months_even_when_totals_match(receipts, remote):
    swapped_rows = [line("2021-02-01", "c6", "1", 3), line("2021-02-01", "c6", "2", 2)]
    rows = [row for row in SALES if row[5] != "c6"] + swapped_rows
    source = remote(rows)
    months = ["202101", "202102", "202103", "202105"]
    assert overwrite_changed_months(receipts, source, months) == [Month(2021, 2)]
    assert overwrite_changed_months(receipts, source, months) == []
    assert_same_rows(receipts.read(), rows)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_merge_moves_row_to_new_partition_without_rewriting_unaffected_partitions(
    spark, configure, receipts, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    receipts.append_values([line("2021-02-09", "c7")])
    moved_row = line("2021-03-01", "c7", quantity=None)
    arrived_at = datetime(2021, 6, 1)
    changes = [
        (9, moved_row),
        (9, moved_row),
        (2, line("2021-05-01", "c7")),
        (3, line("2021-05-01", None)),
    ]
    change_feed = create_df(
        spark, [(seq, arrived_at, *row) for seq, row in changes], retail.RECEIPT_CHANGES
    )
    may_paths = receipts.release().folders_of(["202105"])

    first_result = merge_changes(receipts, change_feed, retail.RECEIPT_KEY)
    assert first_result == (1, 1, ["202101", "202102", "202103"])
    assert merge_changes(receipts, change_feed, retail.RECEIPT_KEY) == (
        1,
        1,
        ["202103"],
    )
    assert_same_rows(
        receipts.read(), [moved_row, *(row for row in SALES if row[5] != "c7")]
    )
    assert receipts.release().folders_of(["202105"]) == may_paths


def test_upsert_rejects_duplicate_keys(spark, receipts):
    with pytest.raises(LoadRefused, match="repeated: 1"):
        upsert(
            receipts,
            create_df(spark, [line("2021-05-01"), line("2021-05-02")]),
            retail.RECEIPT_KEY,
        )
    assert_same_rows(receipts.read(), SALES)


def test_validation_routes_each_line_to_one_table_and_is_idempotent(spark, warehouse):
    target = warehouse.create_table("receipt_lines", retail.RECEIPTS)
    quarantine = warehouse.create_table("quarantine", QUARANTINE)
    lines = create_df(
        spark,
        [*SALES, line(None, quantity=None, material="x", region=None, channel="")],
    )
    table_names = ("sales_regions", "channels", "products")
    dimensions = [
        create_df(spark, TABLES[name] * 2, retail.TABLES[name]) for name in table_names
    ]
    for expected in [(9, 3), (0, 0)]:
        assert (
            validate_and_append(
                target, quarantine, lines, *dimensions, BatchId("till", 1)
            )
            == expected
        )
    assert_same_rows(target.read().union(quarantine.read().drop("reasons")), lines)
    all_reasons = "no_date,no_quantity,unknown_region,unknown_channel,unknown_product"
    assert_same_rows(
        quarantine.read().select("reasons"),
        zip(["no_date", "unknown_product", all_reasons]),
    )


def test_appends_conforming_lines_and_rejects_oversized_values(spark, warehouse):
    raw_lines = ["header", '" 7";R001;1;', "8;R0011;1;5", "9;R001;1;2147483648"]
    lines = [
        ("a.csv", day("2021-06-01"), *numbered_line)
        for numbered_line in enumerate(raw_lines, 1)
    ]
    prices = warehouse.create_table("prices", retail.DELIVERED_PRICES)
    rejects = append_conforming_lines(
        prices, create_df(spark, lines, retail.DELIVERED_LINES)
    )
    assert_same_rows(prices.read(), [(7, "R001", "1", None)])
    assert_same_rows(
        rejects.select("line_no", "column_name"), [(3, "region"), (4, "price")]
    )


def test_history_is_identical_for_batch_incremental_and_replayed_deliveries(
    spark, warehouse
):
    rows = generate_edge_case_tables()["product_csv"]
    spec = build_history_spec(retail.DELIVERED_PRODUCTS)
    dates = sorted({row[1] for row in rows})
    batch_table, incremental_table = (
        warehouse.create_table(name, spec) for name in ("at_once", "singly")
    )

    def load_deliveries(table, delivery_dates):
        lines = create_df(
            spark,
            [row for row in rows if row[1] in delivery_dates],
            retail.DELIVERED_LINES,
        )
        return apply_deliveries(table, lines, ["material"])

    assert load_deliveries(batch_table, dates) == dates
    assert [load_deliveries(incremental_table, [d]) for d in dates] == [
        [d] for d in dates
    ]
    assert load_deliveries(incremental_table, dates[1:3]) == []
    assert_same_rows(incremental_table.read(), batch_table.read())

    incremental_table.truncate()
    load_deliveries(incremental_table, dates[1:2])
    with pytest.raises(ValueError, match="older"):
        load_deliveries(incremental_table, dates)


def test_federated_parquet_table_picks_up_new_files_on_next_read(spark, remote):
    federation = Federation(spark)
    assert federation.expose(
        "live_files", remote(SALES), retail.RECEIPTS
    ).count() == len(SALES)
    remote([line(None)])
    assert spark.sql("SELECT * FROM live_files").count() == len(SALES) + 1
    assert federation.table("live_files").count() == len(SALES) + 1


def test_repair_rewrites_only_changed_partitions_and_is_idempotent(warehouse, receipts):
    plan = populate_warehouse(warehouse, "plan_lines", "sales_regions").table(
        "plan_lines"
    )
    unchanged_row = line("2021-03-01", material="7.0", region="r009")
    receipts.append_values(
        [line("2021-03-01", material=" +007", region=" r001 "), unchanged_row]
    )
    plan.append_values([(None, None, code, 1, "1") for code in ("1", "-01", "012")])
    may_paths = receipts.release().folders_of(["202105"])

    assert repair_codes(warehouse) == {"receipt_lines": 1, "plan_lines": 3}
    assert_same_rows(
        receipts.read(["202103"]), [line("2021-03-01", material="7"), unchanged_row]
    )
    assert_same_rows(plan.read(["default"]).select("matdirec"), zip(["01", "-1", "12"]))
    repaired_release = receipts.release()
    assert repair_codes(warehouse) == {"receipt_lines": 0, "plan_lines": 0}
    assert (
        receipts.release() == repaired_release
        and repaired_release.folders_of(["202105"]) == may_paths
    )


def test_failed_repair_leaves_both_fact_tables_unchanged(warehouse, receipts):
    populate_warehouse(warehouse, "sales_regions")
    plan = warehouse.create_table(
        "plan_lines", retail.PLAN.having(checks=("matdirec != '01'",))
    )
    plan.append_values([(None, None, "1", 1, "1")])
    receipts.append_values([line(None, material="007")])
    releases_before = receipts.release(), plan.release()
    with pytest.raises(LoadRefused):
        repair_codes(warehouse)
    assert (receipts.release(), plan.release()) == releases_before
