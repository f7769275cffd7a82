"""Column profiling, used to choose column widths and NOT NULL constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from tillhouse.runtime.literals import sql_name, sql_value


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, min, max and max string length in one scan."""
    profile_exprs = ", ".join(f"""struct(
            {sql_value(name)} AS column_name,
            count(*) AS row_count,
            count_if({column} IS NULL) AS null_count,
            CAST(min({column}) AS string) AS min_value,
            CAST(max({column}) AS string) AS max_value,
            max(length(CAST({column} AS string))) AS max_length
        )""" for name, column in zip(df.columns, map(sql_name, df.columns)))
    return df.selectExpr(f"array({profile_exprs}) AS profiles").select(
        inline("profiles")
    )
