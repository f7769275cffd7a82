"""Read CSV files as numbered lines or records, splitting large files across many tasks.

A line number is the line's offset within its block plus the line count of all preceding blocks.
Spark may split a file differently on each read, so lines are materialized before they are counted.

A very large file may be delivered as a subfolder of part files, which are treated as a single file
ordered by part name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.runtime.files import Folder
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import estimate_size_bytes, can_broadcast
from tillhouse.runtime.tally import RowCountObserver
from tillhouse.runtime.tasks import materialize_in_small_tasks, small_tasks
from tillhouse.sources.csv_records import is_record_sql, count_quotes

_BLOCK_KEYS = ["_part", "_block"]

# Explode a long record's line numbers in batches of this size to avoid one huge array in a row.
_LINE_BATCH_SIZE = 4096

# Broadcast block metadata (one row per block) up to this size, regardless of the session threshold.
_BLOCK_LIST_BYTES = 4 << 20


def numbered_lines(
    spark: SparkSession,
    path: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read each ``raw_line`` under a path, apply ``prepare``, and add ``file_name`` and ``line_no``.

    Blank lines and headers are included. The output of ``prepare`` is materialized, so downstream
    checks and loads do not recompute it.
    """
    staged_lines = materialize(prepare(_read(spark, path)), "lines").withColumn(
        "_odd", lit(False)
    )
    lines = _with_line_numbers(staged_lines, path)
    return lines.drop(*_BLOCK_KEYS, "_seen", "_odd", "_odd_before", "_file_lines")


def numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`numbered_lines`, but merge each multiline record, keeping its first line number.

    Quotes come in pairs, so lines with an odd quote count alternately open and close a multiline
    record. Those few lines determine which lines to merge; all others pass through unchanged.

    Merging requires a sort, so it runs in small tasks whose number scales with the input size.
    """
    observer = RowCountObserver({"odd": "_odd"})
    lines = _read(spark, path).withColumn("_odd", count_quotes("raw_line") % 2 == 1)
    lines = _with_line_numbers(materialize(observer.watch(lines), "lines"), path)
    join_keys = ["file_name", "line_no"]
    raw_lines = lines.select(*join_keys, "raw_line")
    if not observer.counts()["odd"]:
        return raw_lines
    with small_tasks(lines):
        spans = materialize(_find_multiline_spans(lines.where("_odd")), "spanned")
        span_lines = materialize(raw_lines.join(spans, join_keys), "continued")
    single_lines = raw_lines.join(spans, join_keys, "left_anti")
    if not can_broadcast(spans):
        single_lines = materialize_in_small_tasks(single_lines, "single")
    return single_lines.unionByName(
        materialize_in_small_tasks(_merge_multiline_records(span_lines), "gathered")
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS _part",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _seen",
        "value AS raw_line",
    )


def _with_line_numbers(lines: DataFrame, path: str) -> DataFrame:
    """Add ``file_name``, ``line_no``, the file's line count and earlier blocks' odd-quote line count."""
    depth = len(
        [
            segment
            for segment in Folder(lines.sparkSession, path).path.split("/")
            if segment
        ]
    )
    name_sql = f"coalesce(get(split(_part, '/+'), {depth}), element_at(split(_part, '/+'), -1))"
    running_window = "OVER (PARTITION BY file_name ORDER BY _part, _block)"
    blocks = (
        lines.groupBy(*_BLOCK_KEYS)
        .agg(
            *map(
                expr,
                ("count(*) AS lines", "count_if(_odd) AS odd", "min(_seen) AS first"),
            )
        )
        # A plus sign is literal in a URI, so escape it or url_decode would turn it into a space.
        .withColumn("file_name", expr(f"url_decode(replace({name_sql}, '+', '%2B'))"))
        .selectExpr(
            *_BLOCK_KEYS,
            "file_name",
            f"sum(lines) {running_window} - lines - first + 1 AS _shift",
            f"sum(odd) {running_window} - odd AS _odd_before",
            "sum(lines) OVER (PARTITION BY file_name) AS _file_lines",
        )
    )
    joined = _join_block_metadata(lines, materialize(blocks, "blocks"))
    return joined.withColumn("line_no", col("_seen") + col("_shift")).drop("_shift")


def _join_block_metadata(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join lines to their block metadata, shuffling only if the metadata is too large to broadcast.

    All lines of a block share a join key, so a shuffle would make one task sort several full blocks.
    """
    if can_broadcast(blocks) or estimate_size_bytes(blocks) <= _BLOCK_LIST_BYTES:
        return lines.join(broadcast(blocks), _BLOCK_KEYS)
    return materialize_in_small_tasks(lines.join(blocks, _BLOCK_KEYS), "placed")


def _find_multiline_spans(odd_quote_lines: DataFrame) -> DataFrame:
    """Return a row per line from each opening quote (``first``) to its closing quote or end of file."""
    ordinal = col("_odd_before") + row_number().over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("_seen")
    )
    return (
        odd_quote_lines.withColumn("span", ceil(ordinal / 2))
        .groupBy("file_name", "span")
        .agg(
            F.min("line_no").alias("first"),
            expr("IF(count(*) = 2, max(line_no), NULL) AS closing"),
            expr("IF(count(*) = 2, max(line_no), max(_file_lines)) AS last"),
        )
        .selectExpr("*", f"explode(sequence(first, last, {_LINE_BATCH_SIZE})) AS start")
        .selectExpr(
            "file_name",
            "first",
            "closing",
            f"explode(sequence(start, least(start + {_LINE_BATCH_SIZE - 1}, last))) AS line_no",
        )
    )


def _merge_multiline_records(span_lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each well-formed span into one record, with no limit on line count.

    Spans are validated line by line. A malformed span keeps only its first line, whose unclosed
    quote marks it as a single invalid record, so quoted content is never parsed as separate records.
    """
    balanced_line = "concat(IF(line_no = first, '', '\"'), raw_line, IF(line_no = closing, '', '\"'))"
    is_valid = is_record_sql(rf"regexp_replace({balanced_line}, r'\r\z', '')")
    malformed = span_lines.where(f"closing IS NULL OR NOT {is_valid}").select(
        "file_name", "first"
    )
    malformed = malformed.distinct().withColumn("broken", lit(True))
    sorted_lines = sort_array(collect_list(struct("line_no", "raw_line")))
    return (
        join_lookup(span_lines, malformed, ["file_name", "first"], "left")
        .where("broken IS NULL OR line_no = first")
        .groupBy("file_name", "first")
        .agg(array_join(sorted_lines["raw_line"], "\n").alias("raw_line"))
        .withColumnRenamed("first", "line_no")
    )
