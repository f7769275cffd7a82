"""Column expressions that parse and serialize the warehouse's CSV dialect.

Fields are separated by ``;``. A field either contains no double quotes or is fully quoted, with
embedded quotes doubled. An unquoted empty field is null and ``""`` is an empty string. Spaces are
preserved and a backslash is not an escape character.

Spark's CSV reader skips blank lines, tolerates stray quotes and does not report why a line failed,
so lines that need row-level validation are parsed here instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    replace,
    when,
)

from tillhouse.functions.numbers import INTEGER_TYPES, parse_integer_expr
from tillhouse.runtime.literals import sql_name, sql_value
from tillhouse.warehouse import Field, TableSpec

SEPARATOR = ";"
QUOTE = '"'

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^";]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"
_NEEDS_QUOTES_PATTERN = r'\A\z|[;"\r\n]'


def parse_lines(lines: DataFrame, spec: TableSpec, header: bool = True) -> DataFrame:
    """Parse and validate each ``raw_line`` as one record, skipping line 1 if ``header`` is set.

    Adds the same columns as :func:`conform_fields`. Only invalid records keep their ``raw_line``.
    """
    raw_fields_sql = f"""
        CASE WHEN NOT contains(raw_line, '"') THEN split(raw_line, ';')
             WHEN {is_record_sql("raw_line")}
             THEN regexp_extract_all(raw_line || ';', r'({_FIELD_PATTERN});')
        END AS _written
    """
    format_error = f"""
        CASE WHEN _written IS NULL THEN 'quoting'
             WHEN size(_written) != {len(spec.fields)} THEN 'field_count' END
    """
    records = _with_columns_evaluated_once(
        lines.where("line_no != 1") if header else lines, [raw_fields_sql]
    )
    text_exprs = [
        _unquote_sql(f"get(_written, {position})")
        for position in range(len(spec.fields))
    ]
    parsed = conform_fields(records, text_exprs, format_error, spec).drop("_written")
    return parsed.withColumn(
        "raw_line", when(col("reason").isNotNull(), col("raw_line"))
    )


def is_record_sql(text_expr: str) -> str:
    """Return a SQL predicate that checks every field is either quote-free or fully quoted."""
    return f"{text_expr} RLIKE r'{_RECORD_PATTERN}'"


def conform_fields(
    records: DataFrame, text_exprs: Sequence[str], format_error: str, spec: TableSpec
) -> DataFrame:
    """Cast text fields to the declared columns by position and add each record's validation result.

    ``text_exprs`` and ``format_error`` are SQL expressions. ``reason`` is null for a valid record.
    Otherwise it holds the format error, or the error of the leftmost invalid field (identified by
    ``column_name``): ``missing``, ``too_long``, ``not_integer``, or ``not_<type>`` for other types.
    Values are never truncated or nulled to make a record pass validation.
    """
    text_cols = [f"_text_{position}" for position in range(len(text_exprs))]
    fields = list(zip(text_cols, spec.fields, strict=True))
    reason_cases = column_cases = ""
    for text_col, field in fields:
        for reason, condition in _field_error_conditions(text_col, field).items():
            reason_cases += f" WHEN {condition} THEN '{reason}'"
            column_cases += f" WHEN {condition} THEN {sql_value(field.name)}"
    when_malformed = f"WHEN {format_error} IS NOT NULL"
    return (
        records.selectExpr(
            "*", *(f"{expr} AS {name}" for expr, name in zip(text_exprs, text_cols))
        )
        .transform(
            _with_columns_evaluated_once,
            [_cast_field_sql(text_col, field) for text_col, field in fields],
        )
        .selectExpr(
            "*",
            f"CASE {when_malformed} THEN {format_error} {reason_cases} END AS reason",
            f"CASE {when_malformed} THEN CAST(NULL AS string) {column_cases} END AS column_name",
        )
        .drop(*text_cols)
    )


def list_rejection_reasons(spec: TableSpec) -> list[str]:
    """Return every ``reason`` for which a record of this table can be rejected."""
    field_errors = (
        reason
        for field in spec.fields
        for reason in _field_error_conditions("text", field)
    )
    return list(dict.fromkeys(["quoting", "field_count", *field_errors]))


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("reason").isNull())


def get_invalid_records(parsed: DataFrame) -> DataFrame:
    """Return the location, raw text and rejection reason of each invalid record."""
    invalid = parsed.where(col("reason").isNotNull())
    return invalid.select("file_name", "line_no", "raw_line", "reason", "column_name")


def format_csv_record(rows: DataFrame) -> Column:
    """Serialize each row as a CSV record, quoting strings only when necessary."""
    fields = []
    for name, data_type in rows.dtypes:
        text = col(sql_name(name)).cast("string")
        if data_type == "string":
            escaped = replace(text, lit(QUOTE), lit(QUOTE * 2))
            quoted = concat(lit(QUOTE), escaped, lit(QUOTE))
            text = when(text.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(text)
        fields.append(coalesce(text, lit("")))
    return concat_ws(SEPARATOR, *fields)


def count_quotes(column: str) -> Column:
    return octet_length(column) - octet_length(replace(column, lit(QUOTE)))


def _with_columns_evaluated_once(
    rows: DataFrame, expressions: Sequence[str]
) -> DataFrame:
    """Add columns via a generator so Spark does not inline their expressions into later filters."""
    return rows.selectExpr("*", f"inline(array(struct({', '.join(expressions)})))")


def _unquote_sql(raw_field: str) -> str:
    return f"""
        CASE WHEN startswith({raw_field}, '"')
             THEN replace(substr({raw_field}, 2, length({raw_field}) - 2), '""', '"')
             WHEN {raw_field} != '' THEN {raw_field} END
    """


def _cast_field_sql(text_col: str, field: Field) -> str:
    if field.data_type in INTEGER_TYPES:
        return (
            f"{parse_integer_expr(text_col, field.data_type)} AS {sql_name(field.name)}"
        )
    return f"try_cast({text_col} AS {field.data_type}) AS {sql_name(field.name)}"


def _field_error_conditions(text_col: str, field: Field) -> dict[str, str]:
    """Map each of a field's rejection reasons to the SQL condition that triggers it."""
    conditions = {}
    if field.required:
        conditions["missing"] = f"{text_col} IS NULL"
    if field.data_type != "string":
        type_name = (
            "integer"
            if field.data_type in INTEGER_TYPES
            else field.data_type.split("(")[0]
        )
        conditions[f"not_{type_name}"] = (
            f"{text_col} IS NOT NULL AND {sql_name(field.name)} IS NULL"
        )
    if field.width is not None:
        conditions["too_long"] = f"length({text_col}) > {field.width}"
    return conditions
