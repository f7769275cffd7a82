"""Row counts collected as observed metrics during a write, avoiding a second pass over the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr


class RowCountObserver:
    """Counts the rows that match each named SQL condition during a single action.

    Attach the observer after the last shuffle, where retried tasks are counted only once.
    """

    def __init__(self, conditions: Mapping[str, str]):
        self._conditions = dict(conditions)
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        count_exprs = ", ".join(
            f"count_if({condition})" for condition in self._conditions.values()
        )
        return df.observe(self._observation, expr(f"array({count_exprs}) AS counts"))

    def counts(self) -> dict[str, int]:
        """Return the counts by name. Call after an action on the observed DataFrame finishes."""
        return dict(zip(self._conditions, self._observation.get["counts"], strict=True))
