"""Tables kept between steps, and connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontrack.session import fresh_path


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once as a table in the shared folder and read back, so
    later steps neither repeat the work nor depend on the executors that did it."""
    path = fresh_path(rows.sparkSession, "llm", name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, directly or
    not) for every node of ``links`` (``a``, ``b``) that is not itself a root.

    Alternates two steps, each a minimum per node and a join: every node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour.  The
    links end as stars after a number of rounds that grows with the logarithm of
    the graph, and no task ever holds a whole component."""
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = (both.where("b > a").join(least, "a").where("b <> m")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        larger = saved(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        after = saved(smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(smaller.select("a", "m")).distinct(), "links")
        changed = after.exceptAll(links).limit(1).count() or links.exceptAll(after).limit(1).count()
        links = after
        if not changed:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
