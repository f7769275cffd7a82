"""Check that task size stays bounded as tables grow, without changing the results."""

from __future__ import annotations

import re
from itertools import combinations
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_rows, get_executed_plan
from tillhouse import retail
from tillhouse.analytics.baskets import pairs_with_lift
from tillhouse.functions.periods import months_in_year
from tillhouse.loads import queries as loads
from tillhouse.marts.plan_fact import plan_fact
from tillhouse.marts.trailing import compute_trailing_sales_by_month
from tillhouse.operators.cooccurrence import ItemGroups
from tillhouse.quality.duplicates import deduplicate_by_key
from tillhouse.reports import attainment
from tillhouse.reports.assortment import monthly_top_products
from tillhouse.reports.sales import write_ordered_extract
from tillhouse.reports.trends import bestseller_spells
from tillhouse.runtime.literals import create_local_df
from tillhouse.runtime.session import MAX_OPEN_FILES, MAX_OPEN_FILES_KEY
from tillhouse.runtime.tasks import small_tasks, estimate_shuffle_partitions
from tillhouse.warehouse import CalendarPartitioning
from tillhouse.warehouse import queries as stored
from tillhouse.warehouse.archive import archive_before, get_archive_table
from tillhouse.warehouse.constraints import find_key_violations, require_new_keys
from tillhouse.warehouse.errors import LoadRefused
from tillhouse.warehouse.maintenance import compact

NUM_LINES = 24_000


@pytest.fixture(scope="module")
def sales(spark):
    return spark.range(0, NUM_LINES, 1, 1).selectExpr(
        "date_add(DATE '2020-11-01', int(id % 400)) AS sale_date",
        "nullif(concat('R', id % 3), 'R0') AS region",
        "string(id % 37) AS material",
        "string(id % 2) AS distr_chan",
        "nullif(int(id % 11), 0) AS quantity",
        "string(id div 500) AS check_nm",
        "string(id % 499) AS check_pos",
    )


@pytest.fixture(scope="module")
def products(spark):
    return spark.range(40).selectExpr("id % 35 AS material", "int(id % 4) AS matdirec")


@pytest.fixture(scope="module")
def padded_file(sales, tmp_path_factory):
    """Write the sales to one 48 MB Parquet file, nearly all of it padding that is never read."""
    path = str(tmp_path_factory.mktemp("padded") / "sales.parquet")
    padded = sales.selectExpr("*", "repeat('x', 2000) AS padding").toArrow()
    pq.write_table(
        padded, path, row_group_size=500, compression="none", use_dictionary=False
    )
    return path


@pytest.fixture
def large_sales(spark, configure, padded_file):
    """Read the padded sales as one partition; any task reading over a quarter of the rows fails."""
    configure(
        {"spark.sql.files.openCostInBytes": "128m", "spark.sql.shuffle.partitions": "1"}
    )
    within_limit = f"monotonically_increasing_id() % {2**33} < {NUM_LINES // 4}"
    df = spark.read.parquet(padded_file).drop("padding")
    return df.where(f"assert_true({within_limit}, 'too many rows in one task') IS NULL")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def find_hash_exchanges(plan):
    """Return the key columns and partition count of each hash exchange in the plan."""
    return re.findall(
        r"Exchange hashpartitioning\((.*?)\)", re.sub(r"#\d+L?", "", plan)
    )


def test_bestseller_spells_bounds_task_size(large_sales, sales, products):
    assert_same_rows(
        bestseller_spells(large_sales, products), bestseller_spells(sales, products)
    )


@pytest.mark.parametrize(
    ("report", "period"),
    [
        (plan_fact, ["202105"]),
        (attainment.year_to_date, 2021),
        (attainment.subtotals, 2021),
        (attainment.planning_errors, 2021),
    ],
)
def test_plan_vs_actual_reports_bound_task_size(
    large_sales, sales, products, report, period
):
    plan = sales.withColumnsRenamed({"sale_date": "plan_date", "material": "matdirec"})
    report_args = (plan, products, period)
    assert_same_rows(report(large_sales, *report_args), report(sales, *report_args))


def test_ordered_extract_bounds_task_size(large_sales, sales, tmp_path):
    extract_df = write_ordered_extract(large_sales, str(tmp_path / "large"))
    assert len(extract_df.inputFiles()) > 8
    assert_same_rows(extract_df, write_ordered_extract(sales, str(tmp_path / "small")))


def test_product_ranking_bounds_task_size(large_sales, sales, products):
    ranked_df = monthly_top_products(large_sales, products, 3)
    assert_same_rows(ranked_df, monthly_top_products(sales, products, 3))


def test_trailing_sales_bounds_task_size(large_sales, sales):
    trailing_df = compute_trailing_sales_by_month(large_sales, months_in_year(2021))
    assert_same_rows(
        trailing_df, compute_trailing_sales_by_month(sales, months_in_year(2021))
    )


def test_pairs_with_lift_bounds_task_size(large_sales, sales):
    assert_same_rows(pairs_with_lift(large_sales), pairs_with_lift(sales))


@pytest.mark.parametrize(("size", "tasks"), [(5, 2), (20, 4), (40, 8)])
def test_pairs_are_generated_after_shuffle_with_partitions_scaled_to_pair_count(
    spark, configure, monkeypatch, written_plans, size, tasks
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(
        "tillhouse.operators.cooccurrence.TASK_PAIRS", 1000, raising=False
    )
    members = spark.range(400).selectExpr(
        f"id div {size} AS group", f"id % {size} AS item"
    )
    counts = ItemGroups(members).frequent_pairs(2).counts
    assert_same_rows(
        counts, [(*pair, 400 // size) for pair in combinations(range(size), 2)]
    )
    assert find_hash_exchanges(written_plans[-1]) == [f"item_a, {tasks}"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_hot_item_pairs_are_pre_aggregated_before_shuffle(spark, written_plans):
    items = "explode(array(0, 1 + id % 500, 501 + id % 500)) AS item"
    counts = (
        ItemGroups(spark.range(5000).selectExpr("id AS group", items))
        .frequent_pairs(5)
        .counts
    )
    groups = [(0, 1 + i, 501 + i) for i in range(500)]
    assert_same_rows(
        counts, [(*pair, 10) for group in groups for pair in combinations(group, 2)]
    )
    assert find_hash_exchanges(written_plans[-1]) == ["item_a, 8", "item_a, item_b, 8"]


def test_pairs_ignore_nulls_returns_and_duplicates(spark):
    purchases = [
        (receipt, code, 1)
        for receipt in ("a", "", None)
        for code in ("1", " 01", "2", "2")
    ]
    ignored = [("a", None, 1), ("a", "x", 1), ("a", "3", -1), ("c", "3", None)]
    schema = "check_nm string, material string, quantity int"
    lines = create_local_df(spark, [*purchases, ("b", "1", 1), *ignored], schema)
    assert_same_rows(pairs_with_lift(lines, 1), [(1, 2, 2, 3, 2, 1.0)])
    assert_same_rows(pairs_with_lift(create_local_df(spark, ignored, schema), 1), [])


def deduplicate_lines(lines):
    return deduplicate_by_key(lines, retail.RECEIPT_KEY, ["sale_date", "quantity"])


def test_deduplication_uses_one_shuffle_sized_to_input(
    spark, configure, padded_file, sales
):
    configure({"spark.sql.shuffle.partitions": "2"})
    lines = spark.read.parquet(padded_file).drop("padding")
    deduplicated_df = deduplicate_lines(lines)
    plan = get_executed_plan(deduplicated_df)
    assert (
        find_hash_exchanges(plan)
        == [f"check_nm, check_pos, {estimate_shuffle_partitions(lines)}"]
        and estimate_shuffle_partitions(lines) > 2
    )
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
    assert_same_rows(deduplicated_df, deduplicate_lines(sales))


def test_deduplication_bounds_scan_tasks_with_many_shuffle_partitions(
    large_sales, sales, configure
):
    configure({"spark.sql.shuffle.partitions": "201"})
    assert_same_rows(deduplicate_lines(large_sales), deduplicate_lines(sales))


@pytest.mark.parametrize("times", [1, 2000])
def test_deduplication_handles_nulls_and_duplicates_with_and_without_skew(spark, times):
    rows = [(None, "b", 1), (None, "a", 2), (None, None, 2), (None, "z", None)]
    rows += [
        ("", None, None),
        ("", None, None),
        ("k", "Z", -1),
        ("k", "a", -1),
        ("k", "Z", -1),
    ]
    schema = "key string, text string, amount int"
    df = create_local_df(spark, rows, schema).crossJoin(spark.range(times)).drop("id")
    df = df.union(create_local_df(spark, [("once", "", 0)], schema))
    deduplicated_df = deduplicate_by_key(df, ["key"], ["amount"])
    expected = [
        (None, "a", 2, 4 * times, 4),
        ("", None, None, 2 * times, 1),
        ("k", "a", -1, 3 * times, 2),
        ("once", "", 0, 1, 1),
    ]
    assert_same_rows(deduplicated_df, expected)
    assert ("partial_count" in get_executed_plan(deduplicated_df)) == (times > 1)


def test_deduplication_handles_key_only_and_empty_input(spark):
    keys = create_local_df(spark, [("a",), ("a",), (None,)], "key string")
    assert_same_rows(deduplicate_by_key(keys, ["key"], []), [("a", 2, 1), (None, 1, 1)])
    assert_same_rows(deduplicate_by_key(keys.limit(0), ["key"], []), [])


def test_overlapping_small_job_does_not_reduce_large_job_partitions(
    large_sales, products, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b"})
    large_context = small_tasks(large_sales)
    small_context = small_tasks(products)
    with large_context, small_context:
        num_partitions = large_sales.repartition(
            *retail.RECEIPT_KEY
        ).rdd.getNumPartitions()
    assert (
        num_partitions
        == estimate_shuffle_partitions(large_sales)
        > estimate_shuffle_partitions(products)
    )


def test_compaction_bounds_rows_per_file(warehouse, sales):
    table = warehouse.store("sales", retail.RECEIPTS, sales)
    compact(table, rows_per_file=500)
    files = table.read().inputFiles()
    row_counts = [
        pq.read_metadata(unquote(urlparse(file).path)).num_rows for file in files
    ]
    assert max(row_counts) < 1.2 * 500
    assert_same_rows(table.read(), sales)


def test_key_validation_bounds_task_size(spark, large_sales):
    key = retail.RECEIPT_KEY
    incoming_keys = [("0", "0"), ("0", None), ("new", "1"), ("new", "1"), ("new", "2")]
    batch = spark.createDataFrame(incoming_keys, key)
    expected = [
        ("0", "0", "already_stored", 1, 2),
        ("0", None, "null_key", 1, 0),
        ("new", "1", "repeated", 2, 0),
    ]
    assert_same_rows(find_key_violations(batch, large_sales, key), expected)
    with pytest.raises(LoadRefused, match="already_stored"):
        require_new_keys(batch, large_sales, key)


def test_load_avoids_partition_sort_in_default_session(warehouse, sales, bounded_loads):
    assert_same_rows(warehouse.store("sales", retail.RECEIPTS, sales).read(), sales)
    assert bounded_loads == [True]
    assert warehouse.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_calendar_partitioned_write_bounds_task_size(warehouse, large_sales, sales):
    spec = retail.RECEIPTS.having(partitioning=CalendarPartitioning("sale_date"))
    assert_same_rows(warehouse.store("sales", spec, large_sales).read(), sales)


@pytest.mark.parametrize("months", [3, 2 * MAX_OPEN_FILES])
def test_archiving_uses_concurrent_file_writers_in_default_session(
    spark, warehouse, sales, configure, monkeypatch, months
):
    configure({MAX_OPEN_FILES_KEY: "0"})
    sale_date_expr = (
        f"add_months(DATE '2020-12-01', -(int(check_pos) % {months})) AS sale_date"
    )
    old_sales = sales.selectExpr(sale_date_expr, *sales.columns[1:])
    live_table = warehouse.store("sales", retail.RECEIPTS, old_sales)
    open_file_limits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        open_file_limits.append(int(spark.conf.get(MAX_OPEN_FILES_KEY)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert archive_before(live_table, "202101") == NUM_LINES
    assert open_file_limits == [MAX_OPEN_FILES, MAX_OPEN_FILES]
    assert spark.conf.get(MAX_OPEN_FILES_KEY) == "0"
    expected = old_sales.selectExpr("*", "date_format(sale_date, 'yyyyMM') AS part_id")
    assert_same_rows(get_archive_table(live_table).read_placed(), expected)


@pytest.mark.parametrize(
    "job",
    [
        stored.archive_old_months,
        stored.default_partition_scan,
        loads.load_delta_month_range,
        loads.load_delta_partition,
        loads.load_differing_months,
        loads.load_full_jdbc,
        stored.partition_inventory,
        stored.roll_partitions,
        stored.split_default_partition,
    ],
)
def test_every_load_in_job_bounds_task_size(spark, odd_data, bounded_loads, job):
    job(spark, odd_data)
    assert bounded_loads and all(bounded_loads)
