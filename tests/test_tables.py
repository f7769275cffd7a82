from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from tests.shop import SALES, create_df, line, populate_warehouse
from tillhouse import retail
from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.warehouse import (
    BatchId,
    ConcurrentChange,
    Distribution,
    Field,
    LoadRefused,
    TableSpec,
    Warehouse,
)
from tillhouse.warehouse.sequences import IdSequence

NOTES_SPEC = TableSpec(
    (Field("n", "int"), Field("note", "string", required=True, width=3))
)


def test_spec_and_rows_persist_across_sessions(spark, warehouse):
    spec = retail.PRICES.having(
        distribution=Distribution(2, ("material",)), checks=("price > 0",)
    )
    warehouse.create_table("prices", spec).append_values([(1, "R001", "1", 5)])
    reopened = Warehouse(spark.newSession(), warehouse.location, "elsewhere").table(
        "prices"
    )
    assert reopened.spec == spec
    assert_same_rows(reopened.read(), [(1, "R001", "1", 5)])


def test_truncate_keeps_spec_and_does_not_affect_clone(warehouse):
    spec = retail.RECEIPTS.having(
        distribution=Distribution(2, ("check_nm",)), compression="gzip"
    )
    table = warehouse.store("sales", spec, create_df(warehouse.spark, SALES))
    clone = warehouse.create_table_like("twin", table)
    assert (clone.spec, clone.count()) == (spec, 0)
    clone.append(table.read())
    table.truncate()
    assert (table.spec, table.count()) == (spec, 0)
    assert_same_rows(clone.read(), SALES)
    assert all(file.endswith(".gz.parquet") for file in clone.read().inputFiles())


def test_drop_is_idempotent_and_allows_name_reuse(warehouse):
    warehouse.drop("notes")
    warehouse.create_table("notes", NOTES_SPEC).append_values([(1, "a")])
    warehouse.drop("notes")
    warehouse.drop("notes")
    assert warehouse.table_names() == []
    with pytest.raises(LookupError):
        warehouse.table("notes").read()
    assert warehouse.create_table("notes", retail.REGIONS).read().collect() == []


@pytest.mark.parametrize("name", ["", "../up", "a b", "Sales", "a*"])
def test_rejects_path_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="not a name"):
        warehouse.table(name)


@pytest.mark.parametrize(
    ("row", "problem"),
    [
        (("11", None), "note is null"),
        (("11", "four"), "note is longer than 3"),
        (("10", "a"), "n > 10 is false"),
        (("eleven", "a"), "value does not fit its type"),
        (("2147483648", "a"), "value does not fit its type"),
    ],
)
def test_invalid_row_rejects_batch_without_leaving_files(
    spark, warehouse, row, problem
):
    table = warehouse.create_table("notes", NOTES_SPEC.having(checks=("n > 10",)))
    table.append_values([(None, "🌿🌿🌿")])
    batch = create_df(spark, [("12", ""), row], TableSpec.of(a="string", b="string"))
    for write in (table.append, table.overwrite):
        with pytest.raises(LoadRefused) as exc_info:
            write(batch)
        assert exc_info.value.problems == {problem: 1}
    assert_same_rows(table.read(), [(None, "🌿🌿🌿")])
    assert warehouse.unpublished_folders() == []


def test_failed_overwrite_keeps_existing_rows(spark, warehouse):
    table = warehouse.create_table("notes", NOTES_SPEC)
    table.append_values([(1, "a")])
    failing_df = spark.range(100).selectExpr(
        "id", "if(id < 99, 'b', raise_error('lost'))"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert_same_rows(table.read(), [(1, "a")])


def test_task_retries_do_not_duplicate_rows_or_counts(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    table = warehouse.create_table(
        "notes", NOTES_SPEC.having(distribution=Distribution(3))
    )
    df = spark.range(100, numPartitions=2).selectExpr("CAST(id AS int)", "'a'")
    assert table.append(df.mapInArrow(fail_first_attempt, df.schema)) == 100
    assert_same_rows(table.read(), df)


def test_append_matches_by_position_and_defaults_only_omitted_columns(spark, warehouse):
    spec = TableSpec((Field("note", "string", default="'hello'"), Field("n", "int")))
    table = warehouse.create_table("notes", spec)
    assert table.append(spark.range(1).selectExpr("NULL AS n", "id AS note")) == 1
    assert table.append(spark.range(1, 3), columns=["n"]) == 2
    assert_same_rows(table.read(), [(None, 0), ("hello", 1), ("hello", 2)])
    with pytest.raises(ValueError, match="expected 2 columns"):
        table.append(spark.range(1))


def test_primary_key_rejects_null_duplicate_and_existing_keys(warehouse):
    table = warehouse.create_table("notes", NOTES_SPEC.having(primary_key=("n",)))
    table.append_values([(1, "a")])
    rows_by_violation = {
        "n is null": [(None, "b")],
        "repeated": [(2, "b"), (2, "b")],
        "already_stored": [(1, "b"), (3, "c")],
    }
    for violation, rows in rows_by_violation.items():
        with pytest.raises(LoadRefused, match=f"{violation}: 1"):
            table.append_values(rows)
    assert table.overwrite(table.read().withColumn("note", lit("z"))) == 1
    assert_same_rows(table.read(), [(1, "z")])


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = populate_warehouse(warehouse, "receipt_lines").table("receipt_lines")
    snapshot_df = table.read()
    table.overwrite(create_df(spark, [line("2021-03-01")]))
    assert_same_rows(snapshot_df, SALES)
    assert_same_rows(table.read(), [line("2021-03-01")])


def test_concurrent_appends_all_commit(spark, warehouse):
    table = warehouse.create_table("notes", NOTES_SPEC)
    run_in_parallel(spark, lambda n: table.append_values([(n, "a")]), range(6))
    assert_same_rows(table.read(), [(n, "a") for n in range(6)])


def test_overwrite_based_on_stale_version_is_rejected(warehouse):
    table = warehouse.create_table("notes", NOTES_SPEC)
    version, df = table.version, table.read()
    table.append_values([(1, "a")])
    with pytest.raises(ConcurrentChange):
        table.overwrite(df, based_on=version)
    assert table.count() == 1


def test_rearrange_keeps_concurrent_append_but_conflicts_with_overwrite(
    spark, warehouse
):
    table = warehouse.create_table("notes", NOTES_SPEC)
    table.append_values([(1, "a")])

    def rearrange_with_concurrent_write(write):
        def transform(df):
            write(create_df(spark, [(2, "b")], NOTES_SPEC))
            return df

        return table.rearrange(transform)

    assert rearrange_with_concurrent_write(table.append) == 1
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    with pytest.raises(ConcurrentChange):
        rearrange_with_concurrent_write(table.overwrite)
    assert_same_rows(table.read(), [(2, "b")])


def test_append_once_is_idempotent_per_batch_id(spark, warehouse):
    table = warehouse.create_table("notes", NOTES_SPEC)
    df = create_df(spark, [(1, "a")], NOTES_SPEC)
    batch_ids = [
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
    ]
    assert [table.append_once(df, batch_id) for batch_id in batch_ids] == [
        1,
        0,
        1,
        1,
        0,
    ]


def test_catalog_reflects_each_change_to_registered_table(spark, warehouse):
    table = populate_warehouse(warehouse, "receipt_lines").table("receipt_lines")
    warehouse.register_all()
    query = f"SELECT * FROM {warehouse.catalog.database}.receipt_lines"
    changes = (
        lambda: table.append_values([line("2021-05-02")]),
        lambda: table.overwrite(create_df(spark, []), ["202102"]),
        lambda: table.overwrite(
            table.read(), spec=table.spec.having(distribution=Distribution(2))
        ),
        table.truncate,
    )
    for change in changes:
        change()
        assert_same_rows(spark.sql(query), table.read_placed())
    warehouse.drop(table.name)
    assert not warehouse.catalog.has(table.name)


def test_view_persists_across_sessions_and_reflects_new_rows(spark, warehouse):
    notes = warehouse.create_table("notes", NOTES_SPEC)
    warehouse.replace_view(
        "long_notes", "SELECT n FROM {notes} WHERE note RLIKE '.{3}'"
    )
    reopened = Warehouse(spark.newSession(), warehouse.location, "without_the_view")
    assert (reopened.table_names(), reopened.view_names()) == (
        ["notes"],
        ["long_notes"],
    )
    assert reopened.read_view("long_notes").collect() == []
    notes.append_values([(1, "a"), (2, "abc")])
    assert_same_rows(reopened.sql("SELECT * FROM {long_notes}"), [(2,)])
    warehouse.drop("long_notes")
    assert reopened.view_names() == [] and not warehouse.catalog.has("long_notes")


@pytest.mark.parametrize(
    ("name", "query", "error"),
    [
        ("numbers", "SELECT missing FROM {notes}", AnalysisException),
        ("numbers", "SELECT n FROM {numbers}", LookupError),
        ("notes", "SELECT 1", ValueError),
    ],
)
def test_failed_replace_view_keeps_existing_view(warehouse, name, query, error):
    warehouse.create_table("notes", NOTES_SPEC).append_values([(1, "a")])
    warehouse.replace_view("numbers", "SELECT n FROM {notes}")
    with pytest.raises(error):
        warehouse.replace_view(name, query)
    assert_same_rows(warehouse.read_view("numbers"), [(1,)])


def test_overwritten_data_is_listed_for_retention_but_not_deleted(spark, warehouse):
    table = populate_warehouse(warehouse, "receipt_lines").table("receipt_lines")
    [may_folder] = table.release().folders_of(["202105"])
    table.overwrite(create_df(spark, [line("2021-05-02")]), ["202105"])
    assert warehouse.unpublished_folders() == [warehouse.folder / may_folder]
    assert warehouse.folder.exists(may_folder)


def test_surrogate_ids_are_stable_and_continue_from_stored_max(spark, warehouse):
    table = warehouse.create_table("ids", TableSpec.of(id="bigint", key="string"))
    key_spec = TableSpec.of(key="string")
    batches = [["m", "b", "m", None], ["z", "a", "m"], ["z", "a", "m"]]
    added_counts = [
        IdSequence(table).assign(create_df(spark, zip(batch), key_spec), ["key"])
        for batch in batches
    ]
    assert added_counts == [2, 2, 0]
    assert_same_rows(table.read(), [(1, "b"), (2, "m"), (3, "a"), (4, "z")])


def test_append_once_accepts_out_of_order_batches(spark, warehouse):
    table = warehouse.create_table("numbers", TableSpec.of(n="bigint"))
    df = spark.range(1)
    loaded_counts = [
        table.append_once(df, BatchId("till", n)) for n in (17, 15, 16, 16, 15, 17)
    ]
    assert loaded_counts == [1, 1, 1, 0, 0, 0]
    assert table.release().marks == {"till": [[15, 17]]}


@pytest.mark.parametrize(
    ("data_type", "fitting", "lossy"),
    [
        ("int", "66.0", "66.7"),
        ("int", "66D", "66.7D"),
        ("decimal(5,1)", "'66.70'", "'66.75'"),
        (
            "date",
            "TIMESTAMP_NTZ '2021-05-01 00:00:00'",
            "TIMESTAMP_NTZ '2021-05-01 09:30:00'",
        ),
    ],
)
def test_append_rejects_lossy_casts(spark, warehouse, data_type, fitting, lossy):
    table = warehouse.create_table("numbers", TableSpec.of(n=data_type))
    assert table.append(spark.sql(f"VALUES ({fitting}), (NULL)")) == 2
    with pytest.raises(LoadRefused, match="does not fit its type: 1"):
        table.append(spark.sql(f"VALUES ({lossy})"))
