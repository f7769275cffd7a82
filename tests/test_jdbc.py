"""Test JDBC loads against embedded Derby, which ships with Spark and runs inside its JVM."""

from __future__ import annotations

import logging

import pytest

from tests.comparing import assert_same_rows, get_executed_plan
from tests.odd_extracts import write_extracts
from tests.shop import SALES, TABLES, day, line
from tillhouse import LoadRefused, Month, TableSpec, retail
from tillhouse.audit.log import AuditLog, Step
from tillhouse.functions.periods import months_in_year
from tillhouse.loads.from_remote import overwrite_from_remote, overwrite_month_range
from tillhouse.marts.serving import publish_remote_mart
from tillhouse.runtime.files import generate_unique_name
from tillhouse.runtime.literals import sql_value
from tillhouse.sources.federation import Federation
from tillhouse.sources.queries import jdbc_partitioned_scan
from tillhouse.sources.remote import RemoteTable, build_date_slice_predicates

# Dummy credentials, used only in tests.
USER, PASSWORD = "loader", "not-a-real-secret"

REMOTE_SALES = [*SALES, line("2022-01-01", " ", "", None, None, "Север"), SALES[0]]


class InMemorySalesDatabase:
    """An in-memory sales table whose column names differ from the warehouse schema."""

    def __init__(self, spark):
        self.url = f"jdbc:derby:memory:{generate_unique_name('remote')}"
        self._connection = spark._jvm.java.sql.DriverManager.getConnection(
            f"{self.url};create=true", USER, PASSWORD
        )
        self.run(
            'CREATE TABLE sold ("date" DATE, area VARCHAR(20), code VARCHAR(20),'
            " channel VARCHAR(20), units INT, receipt VARCHAR(20), place VARCHAR(20))"
        )
        for row in REMOTE_SALES:
            values = (
                "NULL" if v is None else sql_value(v).removeprefix("DATE ") for v in row
            )
            self.run(f"INSERT INTO sold VALUES ({', '.join(values)})")

    def run(self, statement):
        self._connection.createStatement().executeUpdate(statement)

    def source(self, **options):
        return RemoteTable.jdbc(self.url, "sold", USER, PASSWORD, **options)


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return InMemorySalesDatabase(spark)


@pytest.fixture
def receipts(warehouse):
    table = warehouse.create_table("receipt_lines", retail.RECEIPTS)
    table.append_values([line("2021-05-05", "old"), line("2021-09-09", "old")])
    return table


@pytest.mark.parametrize(("slice_days", "connections"), [(31, 15), (16, 27)])
def test_slices_are_read_in_parallel_and_return_each_row_once(
    spark, database, slice_days, connections
):
    predicates = build_date_slice_predicates(
        "sale_date", months_in_year(2021), slice_days
    )
    df = (
        database.source()
        .read_slices(spark, retail.RECEIPTS, predicates)
        .drop("slice_name")
    )
    assert df.rdd.getNumPartitions() == connections
    assert_same_rows(df, REMOTE_SALES)


def test_full_read_uses_one_partition_per_month_for_any_year(spark, database):
    database.run("UPDATE sold SET \"date\" = '1970-01-01' WHERE receipt = 'c3'")
    database.run("UPDATE sold SET \"date\" = '9999-12-31' WHERE receipt = 'c2'")
    source = database.source(slice_days=31)
    df = source.read_whole(spark, retail.RECEIPTS, "sale_date")
    assert_same_rows(df, source.read(spark, retail.RECEIPTS))
    partition_months = df.selectExpr(
        "spark_partition_id()", "trunc(sale_date, 'month')"
    ).distinct()
    assert len(dict(partition_months.collect())) == partition_months.count() == 8


def test_full_load_from_empty_source_truncates_table(database, receipts):
    database.run("DELETE FROM sold")
    assert (overwrite_from_remote(receipts, database.source()), receipts.count()) == (
        0,
        0,
    )


def test_partitioned_scan_reports_row_counts_per_slice(spark, database, empty_data):
    slices = jdbc_partitioned_scan(spark, empty_data, database.source()).where(
        "row_count > 0"
    )
    assert_same_rows(
        slices.select("slice_name", "row_count"),
        [
            ("below", 1),
            ("202101", 1),
            ("202102", 2),
            ("202105", 7),
            ("above", 1),
            ("undated", 1),
        ],
    )


def test_month_filter_is_pushed_down_to_database(spark, database):
    df = database.source().read_months(
        spark, retail.RECEIPTS, "sale_date", [Month(2021, 5)]
    )
    plan = get_executed_plan(df)
    assert (
        "*GreaterThanOrEqual(date,2021-05-01)" in plan
        and "*LessThan(date,2021-06-01)" in plan
    )


def test_month_read_uses_multiple_partitions_of_one_jdbc_relation(spark, database):
    df = database.source().read_months(
        spark, retail.RECEIPTS, "sale_date", [Month(2021, 5)]
    )
    assert_same_rows(
        df, [row for row in REMOTE_SALES if str(row[0]).startswith("2021-05")]
    )
    assert (df.rdd.getNumPartitions(), get_executed_plan(df).count("JDBCRelation")) == (
        8,
        1,
    )


def test_full_load_clears_partitions_missing_from_source(database, receipts):
    for _ in range(2):
        assert overwrite_from_remote(receipts, database.source()) == len(REMOTE_SALES)
        assert_same_rows(receipts.read(), REMOTE_SALES)


def test_not_null_violation_leaves_table_unchanged(database, receipts):
    database.run("UPDATE sold SET receipt = NULL WHERE units = 99")
    with pytest.raises(LoadRefused, match="check_nm is null: 1"):
        overwrite_from_remote(receipts, database.source())
    assert receipts.count() == 2


def test_month_load_reports_staged_and_total_row_counts(database, receipts):
    result = overwrite_month_range(receipts, database.source(), day("2021-05-17"))
    assert result == ([Month(2021, 5)], 7, 8)


def test_federated_table_casts_columns_and_reflects_source_updates(spark, database):
    column_types = {field.name: field.data_type for field in retail.RECEIPTS.fields} | {
        "check_pos": "int"
    }
    Federation(spark).expose(
        "live_sales", database.source(), TableSpec.of(**column_types)
    )
    query = "SELECT check_pos, quantity FROM live_sales WHERE check_nm IN ('c3', ' ')"
    assert_same_rows(spark.sql(query), [(1, 99), (None, None)])
    database.run("UPDATE sold SET units = 5")
    assert_same_rows(spark.sql(query), [(1, 5), (None, 5)])


def test_publishes_dashboard_view_from_jdbc_mart(warehouse, database, tmp_path):
    database.run(
        "CREATE TABLE plan_fact_202105 (a VARCHAR(9), b VARCHAR(9), c VARCHAR(9),"
        " d BIGINT, e BIGINT, f DECIMAL(25,1), g VARCHAR(9))"
    )
    database.run(
        "INSERT INTO plan_fact_202105 VALUES ('R002', '01', '1', 3, 2, 66.7, '200')"
    )
    database.run("CREATE TABLE channels (code VARCHAR(9), name VARCHAR(9))")
    database.run("INSERT INTO channels VALUES (' 01', 'Retail')")
    write_extracts(tmp_path, TABLES)

    def get_remote_table(name):
        if name in ("plan_fact_202105", "channels"):
            return RemoteTable.jdbc(database.url, name, USER, PASSWORD)
        return RemoteTable.parquet(f"{tmp_path}/{name}.parquet")

    def query_view():
        columns = "`Текст канала сбыта`, `Процент выполнения`, `Цена`"
        return warehouse.sql(f"SELECT {columns} FROM {{v_plan_fact_labelled}}")

    assert publish_remote_mart(warehouse, get_remote_table, "202105") == 1
    assert_same_rows(query_view(), [("Retail", 66, 72)])
    database.run("UPDATE channels SET name = 'Shops'")
    database.run("UPDATE plan_fact_202105 SET f = 10")
    assert_same_rows(query_view(), [("Shops", 66, 72)])
    assert publish_remote_mart(warehouse, get_remote_table, "202105") == 1
    assert_same_rows(query_view(), [("Shops", 10, 72)])
    assert (
        PASSWORD
        not in get_executed_plan(query_view())
        + warehouse.releases.latest("channels").query
    )


def test_credentials_do_not_leak_into_logs_plans_or_repr(
    spark, warehouse, database, receipts, caplog
):
    log = AuditLog(warehouse)
    source = database.source()
    unreachable = RemoteTable.jdbc(f"jdbc:nothing://host?password={PASSWORD}", "sold")
    with caplog.at_level(logging.DEBUG, "tillhouse"):
        log.run_step(
            Step("load", "here"), lambda: overwrite_from_remote(receipts, source)
        )
        with pytest.raises(Exception, match="No suitable"):
            log.run_step(
                Step("load", "here"),
                lambda: overwrite_from_remote(receipts, unreachable),
            )
    plan = get_executed_plan(source.read(spark, retail.RECEIPTS))
    for output in (source, unreachable, plan, caplog.text, log.table.read().collect()):
        assert PASSWORD not in str(output)


def test_bucketed_read_splits_skewed_day_and_keeps_negative_and_null_values(
    spark, database
):
    database.run("UPDATE sold SET \"date\" = '2021-05-01', units = units - 5")
    source = database.source(lanes=3, lane_by="units")
    df = source.read_whole(spark, retail.RECEIPTS, "sale_date")
    assert_same_rows(df, database.source().read(spark, retail.RECEIPTS))
    assert df.selectExpr("spark_partition_id()").distinct().count() == 3
    assert PASSWORD not in get_executed_plan(df)


@pytest.mark.parametrize("options", [{"lanes": 2}, {"lanes": 0, "lane_by": "units"}])
def test_bucketed_read_requires_positive_count_and_expression(options):
    with pytest.raises(ValueError, match="lane_by"):
        RemoteTable.jdbc("jdbc:nothing:", "sold", **options)
