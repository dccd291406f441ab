"""Ordering helpers for top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, count_col: str, labels: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``count_col``; ties by ``labels``
    ascending (byte order), NULLs last.

    Sort plus limit plans as a per-partition top-k and one small merge, never
    a global sort.
    """
    order = [F.col(count_col).desc()] + [F.col(c).asc_nulls_last() for c in labels]
    return df.orderBy(*order).limit(k)
