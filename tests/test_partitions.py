from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, connect_duckdb
from tests.shop import SALES, day, create_df, line, populate_warehouse
from tillhouse import retail
from tillhouse.functions.periods import months_in_year
from tillhouse.quality.queries import skew_report
from tillhouse.sources.extracts import read_extract
from tillhouse.warehouse import (
    Distribution,
    ListPartitioning,
    LoadRefused,
    Range,
    RangePartitioning,
    TableSpec,
    ValueList,
)
from tillhouse.warehouse.archive import archive_before, get_archive_table
from tillhouse.warehouse.maintenance import (
    compact,
    exchange_partition,
    find_fragmented_partitions,
    list_partitions,
    split_default,
)
from tillhouse.warehouse.queries import distribute_by_hash, distribute_randomly


@pytest.fixture
def sales(warehouse):
    return populate_warehouse(warehouse, "receipt_lines").table("receipt_lines")


def list_input_files(table, partitions):
    return sorted(table.read(partitions).inputFiles())


def test_out_of_range_row_fails_write_without_default_partition(warehouse):
    partitioning = RangePartitioning.monthly(
        "sale_date", months_in_year(2021), default=None
    )
    table = warehouse.create_table(
        "sales", retail.RECEIPTS.having(partitioning=partitioning)
    )
    table.append_values([line("2021-01-01"), line("2021-12-31")])
    with pytest.raises(LoadRefused, match="outside the partitions being written: 2"):
        table.append_values([line("2021-05-01"), line("2022-01-01"), line(None)])
    assert_same_rows(table.read_placed().select("part_id"), [("202101",), ("202112",)])


def test_invalid_partition_and_sort_key_specs_are_rejected():
    with pytest.raises(ValueError, match="overlaps"):
        RangePartitioning("n", (Range("a", 0, 10), Range("b", 9, 20)))
    with pytest.raises(ValueError, match="is empty"):
        Range("a", 5, 5)
    with pytest.raises(ValueError, match="more than once"):
        ListPartitioning("n", (ValueList("a", (1, 2)), ValueList("b", (2,))))
    with pytest.raises(ValueError, match="undeclared"):
        retail.REGIONS.having(sort_key=("nowhere",))


def test_default_partition_is_pruned_unless_range_exceeds_declared_months():
    names_covering = retail.RECEIPTS.partitioning.names_covering
    assert names_covering(day("2021-05-17"), day("2021-07-01")) == ["202105", "202106"]
    assert names_covering(day("2020-12-31"), day("2021-01-02")) == ["202101", "default"]
    assert names_covering(day("2021-12-01"), day("2022-01-02")) == ["202112", "default"]


def test_partition_read_scans_only_that_partitions_files(sales):
    files = list_input_files(sales, ["default"])
    assert files and all("part_id=default" in file for file in files)


def test_split_rewrites_only_default_partition_and_routes_new_rows(sales):
    months = [str(month) for month in months_in_year(2021)]
    files_before = list_input_files(sales, months)
    split_default(sales, Range.of_month("202005"))
    assert list_input_files(sales, months) == files_before
    assert_same_rows(sales.read(), SALES)
    sales.append_values([line("2020-05-31")])
    counts = dict(list_partitions(sales).select("part_id", "row_count").collect())
    assert (len(counts), counts["202005"], counts["default"]) == (14, 2, 1)


def test_split_rejects_overlapping_range(sales):
    with pytest.raises(ValueError, match="overlaps"):
        split_default(sales, Range("winter", day("2021-12-31"), day("2022-03-01")))
    assert sales.spec == retail.RECEIPTS


def test_exchange_partition_swaps_files_without_copying(warehouse, sales):
    staging = warehouse.create_table_like("stage", sales)
    staging.append_values([line("2021-02-28", "new")])
    old_files = list_input_files(sales, ["202102"])
    other_files = list_input_files(sales, ["202105"])
    new_files = list_input_files(staging, None)
    exchange_partition(sales, "202102", staging)
    assert (list_input_files(sales, ["202102"]), list_input_files(staging, None)) == (
        new_files,
        old_files,
    )
    assert list_input_files(sales, ["202105"]) == other_files


@pytest.mark.parametrize("publishes", [1, 2])
def test_interrupted_exchange_completes_on_retry(
    warehouse, sales, stopping_after, publishes
):
    staging = warehouse.create_table_like("stage", sales)
    staging.append_values([line("2021-02-28", "new")])
    old_files = list_input_files(sales, ["202102"])
    new_files = list_input_files(staging, None)
    with stopping_after(publishes):
        exchange_partition(sales, "202102", staging)
    assert warehouse.unpublished_folders() == []
    exchange_partition(sales, "202102", staging)
    assert (list_input_files(sales, ["202102"]), list_input_files(staging, None)) == (
        new_files,
        old_files,
    )


@pytest.mark.parametrize(("publishes", "moved_by_rerun"), [(1, 2), (2, 0)])
def test_interrupted_archive_does_not_lose_or_duplicate_rows(
    sales, stopping_after, publishes, moved_by_rerun
):
    may_files = list_input_files(sales, ["202105"])
    assert archive_before(sales, "202102") == 2
    with stopping_after(publishes):
        archive_before(sales, "202104")
    assert [archive_before(sales, "202104") for _ in range(2)] == [moved_by_rerun, 0]
    archived_df = get_archive_table(sales).read_placed()
    assert_same_rows(
        archived_df.select("part_id"), zip(["202005", "202101", "202102", "202102"])
    )
    assert_same_rows(sales.read().union(archived_df.drop("part_id")), SALES)
    assert list_input_files(sales, ["202105"]) == may_files


def test_exchange_with_empty_staging_table_empties_partition(warehouse, sales):
    staging = warehouse.create_table_like("stage", sales)
    exchange_partition(sales, "202102", staging)
    assert (sales.read(["202102"]).count(), staging.count()) == (0, 2)


def test_exchange_rejects_out_of_range_rows_and_leaves_tables_unchanged(
    warehouse, sales
):
    staged_rows = [line("2021-02-28"), line("2021-03-01"), line(None)]
    staging = warehouse.create_table_like("stage", sales)
    staging.append_values(staged_rows)
    with pytest.raises(LoadRefused, match=": 2"):
        exchange_partition(sales, "202102", staging)
    assert_same_rows(sales.read(), SALES)
    assert_same_rows(staging.read(), staged_rows)


def test_compaction_merges_only_fragmented_partitions(sales):
    appended_rows = [line("2021-05-02", str(number)) for number in range(3)]
    for row in appended_rows:
        sales.append_values([row])
    february_files = list_input_files(sales, ["202102"])
    assert find_fragmented_partitions(sales) == ["202105"]
    compact(sales, ["202105"])
    assert (
        len(list_input_files(sales, ["202105"])),
        list_input_files(sales, ["202102"]),
    ) == (1, february_files)
    assert_same_rows(sales.read(), SALES + appended_rows)


def test_hash_buckets_colocate_receipt_lines_evenly_and_match_skew_report(
    spark, medium_data
):
    actual = distribute_by_hash(spark, medium_data).collect()
    expected = connect_duckdb(medium_data).sql(
        "SELECT check_nm, count(*) FROM receipt_lines GROUP BY 1"
    )
    assert_same_rows(
        [(row.check_nm, row.line_count) for row in actual], expected.fetchall()
    )
    receipt_counts, line_counts = Counter(), Counter()
    for row in actual:
        receipt_counts[row.bucket] += 1
        line_counts[row.bucket] += row.line_count
    assert all(
        0.08 < receipt_counts[bucket] / len(actual) < 0.17 for bucket in range(8)
    )
    predicted = skew_report(spark, medium_data).where("key_column = 'check_nm'").first()
    assert predicted[-2:] == (min(line_counts.values()), max(line_counts.values()))


def test_segment_assignment_is_independent_of_row_order(spark, warehouse):
    spec = TableSpec(
        retail.RECEIPTS.fields, distribution=Distribution(8, ("check_nm",))
    )
    first = warehouse.store("first", spec, create_df(spark, SALES))
    second = warehouse.store("second", spec, create_df(spark, SALES[::-1]).coalesce(1))
    assert_same_rows(first.read_placed(), second.read_placed())


@pytest.mark.parametrize(("rows", "tasks"), [(1003, 3), (24, 24)])
def test_duplicate_rows_are_spread_evenly_without_distribution_key(
    spark, warehouse, rows, tasks
):
    spec = TableSpec.of(n="int").having(distribution=Distribution(8))
    table = warehouse.store(
        "copies", spec, spark.range(rows, numPartitions=tasks).select(lit(1))
    )
    segment_sizes = dict(table.read_placed().groupBy("segment").count().collect())
    assert all(abs(segment_sizes[segment] - rows / 8) <= 3 for segment in range(8))


def test_random_distribution_preserves_all_rows(spark, odd_data):
    stored_df = distribute_randomly(spark, odd_data).drop("segment")
    assert_same_rows(stored_df, read_extract(spark, odd_data, "plan_lines"))


def test_compaction_splits_partition_of_duplicates_into_multiple_files(spark, sales):
    sales.append(create_df(spark, [line("2021-05-01")] * 800).coalesce(1))
    before_df = sales.read()
    assert compact(sales, rows_per_file=100) == 811
    assert_same_rows(sales.read(), before_df)
    assert (
        len(list_input_files(sales, ["202105"])) >= 4
        and len(list_input_files(sales, ["202102"])) == 1
    )
