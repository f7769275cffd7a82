from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows, get_executed_plan
from tests.shop import MOVE_TO_MARCH_CHANGE, SALES, create_df, line
from tillhouse import ConcurrentChange, LoadRefused, Warehouse, retail
from tillhouse.marts.headers import (
    HEADERS_TABLE,
    compute_monthly_corrections,
    write_receipt_headers,
)

KEY_COLUMNS = list(retail.RECEIPT_KEY)
BUCKETED_SPEC = retail.RECEIPTS.having(primary_key=retail.RECEIPT_KEY, buckets=4)


@pytest.fixture(autouse=True)
def no_table_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_bucketed_join_avoids_shuffle_after_append_and_reopen(spark, warehouse):
    warehouse.store("whole", BUCKETED_SPEC, create_df(spark, SALES))
    warehouse.store("pieced", BUCKETED_SPEC, create_df(spark, SALES[:4])).append_values(
        SALES[4:]
    )

    reopened = Warehouse(spark, warehouse.location, database="reopened_buckets")
    full_df, appended_df = (
        reopened.table(name).read_bucketed() for name in ("whole", "pieced")
    )
    joined_df = full_df.join(appended_df.select(*KEY_COLUMNS), KEY_COLUMNS).select(
        *full_df.columns
    )
    assert "Exchange" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df, SALES)


def test_rejected_batch_leaves_bucketed_table_unchanged(spark, warehouse):
    table = warehouse.store("receipt_lines", BUCKETED_SPEC, create_df(spark, SALES))
    with pytest.raises(LoadRefused, match="already_stored: 1"):
        table.append_values([SALES[0], line(None, "new")])
    assert_same_rows(table.read_bucketed(), SALES)
    assert warehouse.unpublished_folders() == []


def test_append_detects_concurrently_inserted_keys(spark, warehouse, monkeypatch):
    table = warehouse.create_table("receipt_lines", BUCKETED_SPEC)
    original_publish = table.publish

    def publish_after_concurrent_write(*args):
        warehouse.table(table.name).append_values(SALES[:1])
        original_publish(*args)

    monkeypatch.setattr(table, "publish", publish_after_concurrent_write)
    with pytest.raises(ConcurrentChange):
        table.append(create_df(spark, SALES))
    assert_same_rows(table.read(), SALES[:1])


def test_bucketing_requires_primary_key():
    with pytest.raises(ValueError, match="primary key"):
        retail.RECEIPTS.having(buckets=4)


def test_corrections_join_does_not_shuffle_bucketed_headers(spark, warehouse):
    assert write_receipt_headers(warehouse, create_df(spark, SALES)) == 8
    changes_df = create_df(spark, [MOVE_TO_MARCH_CHANGE] * 2, retail.RECEIPT_CHANGES)
    rates_df = compute_monthly_corrections(
        warehouse.table(HEADERS_TABLE).read_bucketed(), changes_df
    )
    plan = get_executed_plan(rates_df)
    assert "Bucketed: true" in plan
    assert "Exchange" not in plan[plan.index("SortMergeJoin") : plan.index("FileScan")]
    assert_same_rows(rates_df.where("changes > 0"), [("202105", "R001", 3, 1, 1, 31)])
