"""Relational building blocks: ranking and exact money."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k in ``rank_col``.

    Planned as a per-partition top-k followed by a merge of at most
    ``k x partitions`` rows; only the final ``k`` rows are ranked together.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    The ``rank <= k`` filter lets Spark insert a partial group limit before the
    shuffle, so a hot group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def exact_money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """A price as an exact decimal with two places, ready to be summed without rounding drift."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(f"decimal({precision},{scale})")
