"""Joining facts to descriptions that are valid over date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_OPEN_END = "9999-12-31"


def validity_segments(names: DataFrame, id_col: str) -> DataFrame:
    """Resolve a description table into non-overlapping segments per code.

    Input rows are ``code, description, valid_from, valid_to`` (``valid_to``
    exclusive, null = open).  Where periods overlap, the row with the latest
    ``valid_from`` and then the highest id wins.  Output rows are
    ``code, seg_from, seg_to, description``: every date of a code falls in at
    most one segment, so a fact joins at most one row and needs no
    de-duplication afterwards.  Work is proportional to the description
    table, which is small and slowly changing."""
    bounds = (names.select("code", F.col("valid_from").alias("b"))
              .unionByName(names.select("code", F.col("valid_to").alias("b"))
                           .where(F.col("b").isNotNull()))
              .distinct())
    w = Window.partitionBy("code").orderBy("b")
    segs = (bounds.withColumn("seg_to", F.lead("b").over(w))
            .select("code", F.col("b").alias("seg_from"), "seg_to"))
    n = names.select(F.col("code").alias("n_code"), "description", "valid_from", "valid_to",
                     F.col(id_col).alias("n_id"))
    covering = segs.join(
        n, (segs.code == n.n_code) & (n.valid_from <= segs.seg_from)
        & (n.valid_to.isNull() | (segs.seg_to.isNotNull() & (segs.seg_to <= n.valid_to))))
    best = F.max_by("description", F.struct("valid_from", "n_id")).alias("description")
    return covering.groupBy("code", "seg_from", "seg_to").agg(best)


def describe_on_date(facts: DataFrame, segments: DataFrame, code_col: str, date_col: str,
                     out_col: str) -> DataFrame:
    """Add the description of ``code_col`` valid on ``date_col``; null when
    none applies.  An equi-join on the code with the date range as a join
    filter.  Spark broadcasts segments below its size threshold; larger ones
    are joined by a shuffle on the code, and AQE splits a hot code."""
    s = segments.select(F.col("code").alias(f"_{out_col}_code"),
                        F.col("seg_from").alias(f"_{out_col}_from"),
                        F.col("seg_to").alias(f"_{out_col}_to"),
                        F.col("description").alias(out_col))
    cond = ((F.col(code_col) == F.col(f"_{out_col}_code"))
            & (F.col(f"_{out_col}_from") <= F.col(date_col))
            & (F.coalesce(F.col(f"_{out_col}_to"), F.lit(_OPEN_END).cast("date"))
               > F.col(date_col)))
    return facts.join(s, cond, "left").drop(f"_{out_col}_code", f"_{out_col}_from",
                                            f"_{out_col}_to")
