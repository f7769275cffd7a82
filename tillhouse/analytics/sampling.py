"""Deterministic sampling of whole receipts, for test warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def sample_receipts(sales: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all lines of approximately ``fraction`` of the receipts.

    Receipts are selected by a hash of the receipt number and the seed. The sample therefore needs
    no shuffle, is deterministic, and retains its receipts when new ones are added to the input.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, unlike {fraction}")
    normalized_hash = shiftrightunsigned(xxhash64("check_nm", lit(seed)), 11) / 2**53
    return sales.where(normalized_hash < fraction)
