"""Top-n and ranking operators.

Each ranking is applied to aggregated rows (one per airport, carrier, route
...), never to raw flights, so the sort sizes follow the number of distinct
keys rather than the number of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3 ... within each group of ``keys`` in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    n: int = 10, rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered in ``order``; a tie at the cut
    keeps the row that sorts first.  Spark plans the filter as a
    ``WindowGroupLimit`` on both sides of the shuffle, so only n rows per
    group and task cross it."""
    return rank_within(df, keys, order, rank_col).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int = 10,
          rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` in ``order`` with a ``rank`` column.  The sort and
    limit run as one ``TakeOrderedAndProject`` (n rows per task, then a
    final merge), and only those n rows are numbered."""
    head = df.orderBy(*order).limit(n)
    return rank_within(head, (), order, rank_col)


def largest_n(df: DataFrame, metric: str, key: str, n: int = 10) -> DataFrame:
    """Top ``n`` by ``metric`` descending; ties go to the later key."""
    return top_n(df, [F.col(metric).desc(), F.col(key).desc()], n)


def smallest_n(df: DataFrame, metric: str, key: str, n: int = 10) -> DataFrame:
    """Bottom ``n`` by ``metric``; ties go to the earlier key.  Null metrics
    must be removed first."""
    return top_n(df, [F.col(metric).asc(), F.col(key).asc()], n)
