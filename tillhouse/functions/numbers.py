"""Exact arithmetic on codes and quantities.

Integer parsing and percentages are defined once as Spark SQL expressions, so that views and SQL
functions can reuse them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.runtime.literals import sql_name

# An optional sign followed by ASCII digits, allowing leading and trailing spaces.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def parse_integer(column: str, data_type: str = "bigint") -> Column:
    """Parse a string column as an integer, returning null if it is malformed or out of range.

    Product and direction codes are strings in fact tables and integers in dimension tables, so
    ``' 007'`` must join to ``7``, while ``'7.0'`` and ``'1e6'`` must not match any key.
    """
    return F.expr(parse_integer_expr(sql_name(column), data_type))


def parse_integer_expr(expr: str, data_type: str = "bigint") -> str:
    return (
        f"IF({expr} RLIKE r'{INTEGER_PATTERN}', try_cast({expr} AS {data_type}), NULL)"
    )


def percent(part: str, total: str) -> Column:
    """Return ``100 * part / total`` to one decimal place, or null if ``total`` is 0.

    Rounds half away from zero using integer arithmetic. Floating point would round 23 of 80 to
    28.7, and decimal division would cause double rounding.
    """
    return F.expr(percent_expr(sql_name(part), sql_name(total)))


def percent_expr(part: str, total: str) -> str:
    abs_part, abs_total = (
        f"abs(CAST({operand} AS decimal(19,0)))" for operand in (part, total)
    )
    dividend = f"({abs_part} * 2000 + {abs_total})"
    divisor = f"IF({total} = 0, NULL, {abs_total} * 2)"
    sign = f"IF(({part} < 0) = ({total} < 0), 1, -1)"
    rounded = f"{sign} * ({dividend} - {dividend} % {divisor}) / ({divisor} * 10)"
    return f"CAST({rounded} AS decimal(25,1))"


def to_decimal(column: Column | str) -> Column:
    """Cast a 64-bit integer to decimal so that multiplying two of them cannot overflow."""
    return (col(column) if isinstance(column, str) else column).cast("decimal(19,0)")


def null_to_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return null_to_zero(F.sum(column))
