"""Tests for the CSV dialect. Malformed lines in the test data are intentional."""

from __future__ import annotations

from decimal import Decimal
from hashlib import sha256
from itertools import product

import pytest

from tests.comparing import assert_same_rows
from tests.odd_extracts import NAMES
from tests.shop import day, create_df
from tillhouse import LoadRefused, TableSpec
from tillhouse.loads.from_files import (
    append_within_reject_limit,
    overwrite_from_csv,
    overwrite_from_deliveries,
)
from tillhouse.sources.csv_files import CsvFiles, export_csv, read_lines
from tillhouse.sources.csv_records import get_invalid_records

NOTES_SPEC = TableSpec.of(n="int", note="string")


def write_lines(path, *lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parses_fields_according_to_dialect(spark, tmp_path, multiline, ending):
    records = {
        "1;": (1, None),
        '2;""': (2, ""),
        '3;"a;b"': (3, "a;b"),
        '4;"q""r"': (4, 'q"r'),
        '" +05 "; a\\ ': (5, " a\\ "),
        ";#": (None, "#"),
    }
    lines = ["n;note", *records, "zz;bad", "6", "7;x;y"]
    path = write_lines(tmp_path / "n + 1 %.csv", *lines, ending=ending)
    df = CsvFiles(path, multiline=multiline).scan(spark, NOTES_SPEC)
    assert_same_rows(df, [("n + 1 %.csv", *row) for row in records.values()])


def test_malformed_lines_are_reported_by_line_number_without_affecting_valid_lines(
    spark, tmp_path
):
    files = CsvFiles(
        write_lines(tmp_path / "a.csv", '1;"open', "2;fine", "", 'x;"shut"'),
        header=False,
    )
    assert_same_rows(files.scan(spark, NOTES_SPEC), [("a.csv", 2, "fine")])
    assert_same_rows(
        get_invalid_records(files.parse(spark, NOTES_SPEC)).drop("file_name"),
        [
            (1, '1;"open', "quoting", None),
            (3, "", "field_count", None),
            (4, 'x;"shut"', "not_integer", "n"),
        ],
    )


def test_parses_date_and_decimal_columns(spark, tmp_path):
    files = CsvFiles(
        write_lines(tmp_path / "a.csv", "2016-10-02;145.5", "2016-02-30;1"),
        header=False,
    )
    parsed_df = files.parse(spark, TableSpec.of(on="date", amount="decimal(10,2)"))
    assert_same_rows(
        parsed_df.select("on", "amount", "reason"),
        [(day("2016-10-02"), Decimal("145.50"), None), (None, Decimal(1), "not_date")],
    )


def test_line_numbers_are_contiguous_across_blocks_and_part_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    lines = [f"line {number}" for number in range(1, 301)]
    write_lines(tmp_path / "whole.csv", *lines)
    write_lines(tmp_path / "parted.csv" / "00", *lines[:100])
    write_lines(tmp_path / "parted.csv" / "01", *lines[100:])
    numbered_lines = list(enumerate(lines, 1))
    expected = [
        (name, *line) for name in ("whole.csv", "parted.csv") for line in numbered_lines
    ]
    lines_df = read_lines(spark, str(tmp_path), TableSpec.of(text="string"))
    assert_same_rows(lines_df.select("file_name", "line_no", "text"), expected)


def test_line_numbering_avoids_skew_when_block_list_is_too_large_to_broadcast(
    spark, tmp_path, configure, shuffled_rows, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "8k",
        }
    )
    monkeypatch.setattr("tillhouse.sources.csv_lines._BLOCK_LIST_BYTES", 0)
    notes = [(n, -n, sha256(str(n).encode()).hexdigest()) for n in range(1, 4001)]
    lines = [f"{n};{note}" for _, n, note in notes]
    lines_df = read_lines(
        spark, write_lines(tmp_path / "notes.csv", *lines), NOTES_SPEC
    )
    assert_same_rows(lines_df.select("line_no", "n", "note"), notes)
    assert len(lines) < sum(shuffled_rows)
    assert max(shuffled_rows) < len(lines) / 4


def test_export_uses_minimal_quoting(spark, tmp_path):
    rows = [(1, None), (None, ""), (-3, " a\\ "), (4, 'a;"b"'), (5, "a\rb")]
    export_csv(create_df(spark, rows, NOTES_SPEC).coalesce(1), str(tmp_path / "out"))
    [part_file] = (tmp_path / "out").glob("part-*")
    assert part_file.read_bytes() == b'1;\n;""\n-3; a\\ \n4;"a;""b"""\n5;"a\rb"\n'


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    write_lines(tmp_path / "precious.txt", "keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_csv(create_df(spark, [], NOTES_SPEC), str(tmp_path))


def test_special_characters_round_trip_without_loss(spark, tmp_path):
    special_chars = 'a;" \\\r\n\t#я🌿\0'
    texts = NAMES + [
        "".join(chars)
        for size in range(5)
        for chars in product(special_chars, repeat=size)
    ]
    spec = TableSpec.of(a="string", b="string")
    rows = list(zip(texts, texts))
    files = export_csv(create_df(spark, rows, spec), str(tmp_path / "out"))
    assert_same_rows(files.scan(spark, spec).drop("file_name"), rows)


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("bad_line", ["x;a", "3", "3;a;b", '3;"open', "", '3;in"si"de'])
def test_single_malformed_line_fails_full_load(
    warehouse, tmp_path, multiline, bad_line
):
    table = warehouse.create_table("notes", NOTES_SPEC)
    table.append_values([(1, "old")])
    files = CsvFiles(
        write_lines(tmp_path / "a.csv", "n;note", bad_line, "2;new"),
        multiline=multiline,
    )
    with pytest.raises(LoadRefused):
        overwrite_from_csv(table, files)
    assert_same_rows(table.read(), [(1, "old")])


def test_deliveries_apply_in_order_and_rejections_are_reported(warehouse, tmp_path):
    table = warehouse.create_table("notes", NOTES_SPEC)
    contents = {3: ["3;c", ""], 1: ["1;a"], 2: ["2;b", "2;b"]}
    deliveries = {
        n: CsvFiles(write_lines(tmp_path / f"{n}.csv", "h", *c))
        for n, c in contents.items()
    }
    results = overwrite_from_deliveries(table, deliveries)
    assert (results[1], results[2], results[3].problems) == (1, 2, {"field_count": 1})
    assert_same_rows(table.read(), [(2, "b"), (2, "b")])
    assert warehouse.table("load_logs").read().where("is_error").count() == 1


def test_reject_limit_allows_nine_malformed_lines_but_not_ten(warehouse, tmp_path):
    write_lines(tmp_path / "in" / "nine.csv", "h", "1;a", "2;b", *["bad"] * 9)
    write_lines(tmp_path / "in" / "ten.csv", "h", *[""] * 10, "4;c")
    write_lines(tmp_path / "in" / "bare.csv", "h")
    table = warehouse.create_table("notes", NOTES_SPEC)
    report = append_within_reject_limit(table, str(tmp_path / "in"), total="n")
    assert_same_rows(
        report,
        [
            ("nine.csv", 2, 9, True, 2, 3),
            ("ten.csv", 1, 10, False, 0, 0),
            ("bare.csv", 0, 0, True, 0, 0),
        ],
    )
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_primary_key_is_validated_per_delivery(warehouse, tmp_path):
    table = warehouse.create_table("notes", NOTES_SPEC.having(primary_key=("n",)))
    contents = {1: ["1;a"], 2: ["1;b"], 3: ["1;c", "1;d"]}
    deliveries = {
        n: CsvFiles(write_lines(tmp_path / f"{n}.csv", "h", *c))
        for n, c in contents.items()
    }
    results = overwrite_from_deliveries(table, deliveries)
    assert (results[1], results[2], results[3].problems) == (1, 1, {"repeated": 1})
    assert_same_rows(table.read(), [(1, "b")])


@pytest.fixture
def tiny_blocks(configure):
    """Lower the maximum partition size so a file of a few hundred lines spans several blocks."""
    configure({"spark.sql.files.maxPartitionBytes": "3000"})


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_multiline_file_is_read_in_multiple_partitions(
    spark, tmp_path, tiny_blocks, ending
):
    texts = [
        "".join(chars) for size in range(5) for chars in product('я;"\r\n', repeat=size)
    ]
    rows = list(enumerate([*texts, "longer than a block\n" * 200]))
    records = ('{};"{}"'.format(n, text.replace('"', '""')) for n, text in rows)
    files = CsvFiles(
        write_lines(tmp_path / "a.csv", "n;note", *records, ending=ending),
        multiline=True,
    )
    df = files.scan(spark, NOTES_SPEC).drop("file_name")
    assert_same_rows(df, rows)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_multiline_record_is_validated_whole_and_inner_lines_are_not_records(
    spark, tmp_path, tiny_blocks
):
    inner_lines = ["2;looks fine"] * 500
    lines = [
        '1;"open',
        *inner_lines,
        '3;"quoted"',
        '4;shut"',
        '5;"two',
        'lines"',
        '6;"open',
        *inner_lines,
    ]
    files = CsvFiles(
        write_lines(tmp_path / "a.csv", *lines), header=False, multiline=True
    )
    assert_same_rows(
        files.parse(spark, NOTES_SPEC).select("line_no", "reason", "note"),
        [(1, "quoting", None), (504, None, "two\nlines"), (506, "quoting", None)],
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_loads_and_exports_very_long_multiline_field(warehouse, tmp_path, ending):
    text = f"7;inside{ending}" * 120_000
    path = write_lines(
        tmp_path / "a.csv", "n;note", f'1;"{text}"', "2;after", ending=ending
    )
    table = warehouse.create_table("notes", NOTES_SPEC)
    assert overwrite_from_csv(table, CsvFiles(path, multiline=True)) == 2
    exported_df = export_csv(table.read(), str(tmp_path / "out")).records(
        warehouse.spark
    )
    assert_same_rows(exported_df.select("raw_line"), [(f'1;"{text}"',), ("2;after",)])


@pytest.mark.parametrize("block_bytes", ["500", "128m"])
def test_load_result_is_independent_of_block_size(
    warehouse, tmp_path, configure, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    table = warehouse.create_table("notes", NOTES_SPEC)
    lines = ["2;some text"] * 100
    write_lines(tmp_path / "in" / "whole.csv", "n;note", "1;a")
    write_lines(tmp_path / "in" / "parted.csv" / "00", "n;note", *lines)
    write_lines(tmp_path / "in" / "parted.csv" / "01", *lines)
    assert (
        overwrite_from_csv(table, CsvFiles(str(tmp_path / "in"), multiline=True)) == 201
    )

    malformed_path = write_lines(
        tmp_path / "bad.csv", "n;note", *lines, '3;a""b', '3;""x""'
    )
    with pytest.raises(LoadRefused, match="quoting: 2"):
        overwrite_from_csv(table, CsvFiles(malformed_path, multiline=True))


@pytest.mark.parametrize("header", [False, True])
def test_small_crlf_file_preserves_quoted_line_breaks(spark, tmp_path, header):
    lines = ["n;note"] * header + ['1;"a\r\nb"', '2;"c\nd"', "3;plain"]
    files = CsvFiles(
        write_lines(tmp_path / "a.csv", *lines, ending="\r\n"), header, multiline=True
    )
    df = files.scan(spark, NOTES_SPEC).drop("file_name")
    assert_same_rows(df, [(1, "a\r\nb"), (2, "c\nd"), (3, "plain")])
