"""Reading and writing UTF-8 files in the warehouse's CSV dialect."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.sources.csv_lines import numbered_lines, numbered_records
from tillhouse.sources.csv_records import (
    parse_lines,
    format_csv_record,
    filter_valid_records,
)
from tillhouse.warehouse import TableSpec


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file or a folder of CSV files. Files are read in blocks regardless of size.

    By default each line is a record, and a malformed line never affects other lines. With
    ``multiline``, a quoted field may contain any number of line breaks, so an unmatched quote
    merges all lines up to the next unmatched quote or the end of the file into one malformed record.
    """

    path: str
    header: bool = True
    multiline: bool = False

    def records(self, spark: SparkSession) -> DataFrame:
        """Return each record's ``file_name``, ``line_no`` and ``raw_line`` (no line ending)."""
        read_fn = numbered_records if self.multiline else numbered_lines
        return self._without_header(_strip_line_ending(read_fn(spark, self.path)))

    def parse(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Parse every record into ``file_name``, the spec's columns and a ``reason`` if invalid."""
        if self.multiline:
            return parse_lines(self.records(spark), spec, header=False)
        return self._without_header(read_lines(spark, self.path, spec))

    def scan(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Return the ``file_name`` and typed columns of valid records, skipping invalid ones."""
        return filter_valid_records(self.parse(spark, spec)).select(
            "file_name", *spec.names
        )

    def _without_header(self, records: DataFrame) -> DataFrame:
        return records.where(col("line_no") != 1) if self.header else records


def read_lines(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Parse and validate each line under ``path`` as a record, with ``file_name`` and ``line_no``.

    Blank lines and headers are included.
    """
    return numbered_lines(
        spark,
        path,
        lambda lines: parse_lines(_strip_line_ending(lines), spec, header=False),
    )


def export_csv(df: DataFrame, path: str) -> CsvFiles:
    """Write a DataFrame to a new folder as headerless CSV files that round-trip losslessly."""
    df.select(format_csv_record(df).alias("record")).write.text(path, lineSep="\n")
    return CsvFiles(path, header=False, multiline=True)


def _strip_line_ending(records: DataFrame) -> DataFrame:
    strip_cr_expr = (
        r"IF(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
    )
    return records.withColumn("raw_line", expr(strip_cr_expr))
