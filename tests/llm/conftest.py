from __future__ import annotations

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    """Return edge-case documents.

    Covers nulls in every column, empty and very long texts, a duplicate row, and conflicting
    column names.
    """
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
