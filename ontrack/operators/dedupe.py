"""Keeping the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` value (nulls equal): the row with the greatest
    ``order`` tuple, all columns unchanged.

    Written as a ``max_by`` aggregate rather than a window.  Rows are dealt out by key
    first: a struct aggregate sorts its input, and otherwise each task would sort
    all rows of its input split, which may be a very large one, to drop few of them."""
    cols = df.columns
    best = F.max_by(F.struct(*cols), F.struct(*order)).alias("latest")
    return df.repartition(*keys).groupBy(*keys).agg(best).select(*[F.col(f"latest.{c}").alias(c) for c in cols])
