"""Shared shapes: top-k by an aggregate and ordering with NULLs last.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
only its k best rows and one final task merges them, so no full sort or
range shuffle happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_then_key(value: str, *keys: str) -> list[Column]:
    """Order by ``value`` descending (NULL last), then keys ascending (NULL last)."""
    return [F.col(value).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, value: str, keys: list[str], k: int) -> DataFrame:
    """The k rows with the largest ``value``; ties by the keys ascending."""
    return df.orderBy(*desc_then_key(value, *keys)).limit(k)


def sorted_desc(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """All rows, largest ``value`` first; ties by the keys ascending."""
    return df.orderBy(*desc_then_key(value, *keys))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as DOUBLE; NULL for a NULL or zero denominator.

    The product is taken before the division so the result does not depend
    on evaluation order.
    """
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))
