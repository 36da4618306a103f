"""Top-k selection.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task
keeps only its best ``k`` rows and one task merges them, so the cost is one
pass over the input plus ``k`` rows per partition, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, k: int = 20, tiebreak=(), rank_col: str | None = None) -> DataFrame:
    """The ``k`` rows with the highest ``by`` (nulls last), ties broken by
    ``tiebreak`` columns ascending with nulls last.  With ``rank_col`` the
    rows are numbered 1..k in that order."""
    order: list[Column] = [F.col(by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # The window runs over at most k rows, already in one partition.
    from pyspark.sql import Window

    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def stable_top_k(df: DataFrame, by: str, order_col: str, k: int = 20, rank_col: str | None = None) -> DataFrame:
    """``top_k`` whose ties keep the order of ``order_col`` ascending (the
    order the records were listed in)."""
    return top_k(df, by, k, tiebreak=(order_col,), rank_col=rank_col)
