"""Mean delays per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_RULES = ("skip", "zero")


def mean_of(metric: str, missing: str = "skip") -> Column:
    """Mean of a delay column.

    ``missing="skip"`` ignores nulls (a group without values has a null
    mean); ``"zero"`` counts a null as zero delay, so the mean is the sum of
    the values over the group's row count."""
    if missing not in MISSING_RULES:
        raise ValueError(f"missing must be one of {MISSING_RULES}, not {missing!r}")
    if missing == "zero":
        return F.avg(F.coalesce(F.col(metric), F.lit(0)))
    return F.avg(metric)


def mean_delay(flights: DataFrame, keys: Sequence[str], metric: str, alias: str,
               missing: str = "skip", drop_null_keys: bool = True,
               drop_null_means: bool = True) -> DataFrame:
    """Mean of ``metric`` per group of ``keys``.

    Null keys form no group; with ``drop_null_means`` groups without a mean
    are removed before any ranking.  Average is a two-phase aggregate
    (partial sums and counts per task, merged after the shuffle)."""
    df = flights
    if drop_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        df = df.where(cond)
    out = df.groupBy(*keys).agg(mean_of(metric, missing).alias(alias))
    if drop_null_means:
        out = out.where(F.col(alias).isNotNull())
    return out
