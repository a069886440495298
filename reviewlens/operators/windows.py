"""Window helpers that stay within bounded partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_top(df: DataFrame, score: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``score`` is among the n highest distinct values, with their dense rank.

    A global dense_rank would sort every row in one task. Instead the n highest
    distinct scores are found with a distributed top-k, ranked (n rows), and
    broadcast back; the broadcast side is bounded by n by construction.
    """
    top = df.select(score).where(F.col(score).isNotNull()).distinct().orderBy(F.desc(score)).limit(n)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(F.desc(score))))
    return df.join(F.broadcast(ranked), score)


def series_window(key: str | list[str], order: str | list[str]) -> Window:
    keys = [key] if isinstance(key, str) else key
    orders = [order] if isinstance(order, str) else order
    return Window.partitionBy(*keys).orderBy(*orders)


def growth(current: Column, previous: Column) -> Column:
    """(current - previous) / previous as a fraction; null without a previous value."""
    return F.try_divide((current - previous).cast("double"), previous.cast("double"))
