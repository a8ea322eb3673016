"""Lookup tables for serving rankings, and load scripts for an outside store.

A published table lives in a folder of immutable versions::

    <path>/v=<version>/part-*.parquet   rows, range-partitioned and sorted by key
    <path>/_commits/<version>           empty marker written after the data

A publish writes a new version and then its marker; readers take the newest
committed version.  A reader therefore sees the old rows or the new rows,
never a mix, and a publish that stops half way leaves no marker and is
ignored.  Older versions stay for readers that are still open; removing
them is left to the storage's retention policy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.functions import sql_quote
from ontrack.sources.files import list_names, touch

COMMITS = "_commits"


def _new_version() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed versions of a published table, oldest first."""
    return list_names(spark, f"{path.rstrip('/')}/{COMMITS}")


def publish_table(df: DataFrame, path: str, keys: Sequence[str] = (),
                  partitions: int | None = None, partition_by: Sequence[str] = ()) -> str:
    """Full refresh of a published table; returns the version written.

    With ``keys`` the rows are range-partitioned and sorted by them, so each
    file covers a key range and Parquet statistics let a key lookup skip the
    others.  With ``partition_by`` (for large tables) the rows are written
    into folders by those columns instead, without a global sort."""
    spark = df.sparkSession
    version = _new_version()
    base = path.rstrip("/")
    target = f"{base}/v={version}"
    if partition_by:
        (df.hint("rebalance", *partition_by).write.mode("errorifexists")
         .partitionBy(*partition_by).parquet(target))
    else:
        ordered = (df.repartitionByRange(partitions, *keys) if partitions
                   else df.repartitionByRange(*keys))
        ordered.sortWithinPartitions(*keys).write.mode("errorifexists").parquet(target)
    touch(spark, f"{base}/{COMMITS}/{version}")
    return version


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest committed version of a lookup table."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/v={versions[-1]}")


def lookup_keys(published: DataFrame, keys: DataFrame) -> DataFrame:
    """Published rows whose key columns equal a requested key, in rank
    order.  ``keys`` holds distinct key tuples named like the table's key
    columns; a key without rows gives none."""
    cols = keys.columns
    return published.join(keys.distinct(), on=cols, how="left_semi")


def plain_decimal(c) -> Column:
    """A double written as a decimal number without an exponent, whatever its
    size, that reads back as the same double."""
    x = F.col(c) if isinstance(c, str) else c
    text = F.abs(x).cast("string")
    number = F.substring_index(text, "E", 1)
    exponent = F.when(text.contains("E"), F.substring_index(text, "E", -1).try_cast("int")).otherwise(0)
    whole = F.substring_index(number, ".", 1)
    digits = F.concat(whole, F.substring_index(number, ".", -1))
    # The decimal point goes after so many digits; zeros fill up to it on either side.
    point = F.length(whole) + exponent
    padded = F.concat(F.repeat(F.lit("0"), 1 - point), digits, F.repeat(F.lit("0"), point + 1 - F.length(digits)))
    point = F.greatest(point, F.lit(1))
    plain = F.concat(F.substr(padded, F.lit(1), point), F.lit("."), F.substr(padded, point + 1))
    return F.concat(F.when(x < 0, "-").otherwise(""), F.regexp_replace(plain, r"(\.\d+?)0+$", "$1"))


def insert_statements(df: DataFrame, table: str, text_columns: Sequence[str],
                      number_column: str) -> DataFrame:
    """One INSERT statement per row: text columns as quoted literals with
    inner quotes doubled, then the mean as a plain decimal number."""
    names = ", ".join([*text_columns, number_column])
    values = F.concat_ws(", ", *[sql_quote(c) for c in text_columns], plain_decimal(number_column))
    return df.withColumn(
        "statement",
        F.concat(F.lit(f"INSERT INTO {table} ({names}) VALUES("), values, F.lit(");")),
    )


def write_load_script(statements: DataFrame, table: str, path: str) -> None:
    """Write a load script as one text output: the truncate line, then the
    statements.  ``union`` keeps its inputs' partitions in order, so the
    one-line truncate partition becomes the first part file and the
    statements follow in parallel part files, with no sort."""
    spark = statements.sparkSession
    head = spark.createDataFrame([(f"truncate {table};",)], "value string").coalesce(1)
    body = statements.select(F.col("statement").alias("value"))
    head.union(body).write.mode("overwrite").text(path)


def read_load_script(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a load script in file order."""
    return spark.read.text(path)
