"""Consecutive row numbers within large groups, computed in parallel.

``row_number()`` over a window partitioned by a group sends each whole group
to one task; a month of flights would then be sorted by a single core.
Here the rows are range-partitioned and sorted on (group, order) by all
tasks, each task tags rows with their position inside its partition, and a
small table of per-partition counts turns positions into group-wide
numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontrack.session import checkpointed

_POS_BITS = 33


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                out_col: str = "row_no", partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, 3 ... within each group of ``groups`` in
    ``order``.  Rows equal in every ordering column get distinct numbers in
    an unspecified order.  ``partitions`` is how many tasks sort, by default as many as
    the session uses for shuffles; rows that are known to be few need fewer.

    Steps: one global sort (range-partitioned, so every task sorts a slice);
    ``monotonically_increasing_id`` then encodes (partition, position); the
    tagged rows are checkpointed so the ids are fixed; per-(partition, group)
    counts - at most partitions + groups rows - give each partition's offset
    within its group; a join applies the offsets."""
    keys = [F.col(g) for g in groups] + [F.col(o) if isinstance(o, str) else o for o in order]
    ordered = df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys) if partitions else df.orderBy(*keys)
    tagged = (ordered
              .withColumn("_id", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_id", _POS_BITS))
              .withColumn("_pos", F.col("_id").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
              .drop("_id"))
    tagged = checkpointed(tagged)
    counts = tagged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"),
                                                  F.min("_pos").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select(F.col("_part").alias("_o_part"),
                             *[F.col(g).alias(f"_o_{g}") for g in groups], "_offset", "_first")
    # Group values are matched null-safely, so a null group is numbered too.
    cond = [F.col("_part") == F.col("_o_part")] + [
        F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in groups]
    numbered = tagged.join(offsets, cond)
    return numbered.withColumn(
        out_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    ).drop("_part", "_pos", "_offset", "_first", "_o_part", *[f"_o_{g}" for g in groups])
