"""Reading the input tables and the year-partitioned flights layout."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of input table ``name``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The historical flights table."""
    return read_table(spark, tables_dir, "ontime_flights")


def years_filter(date_col: str, years: Iterable[int]):
    """A predicate keeping dates in the listed calendar years, written as date
    ranges so Parquet min/max statistics can skip row groups."""
    cond = F.lit(False)
    for y in sorted(set(int(v) for v in years)):
        if dt.MINYEAR <= y <= dt.MAXYEAR:
            cond = cond | F.col(date_col).between(F.lit(dt.date(y, 1, 1)), F.lit(dt.date(y, 12, 31)))
    return cond


def write_flights_by_year(flights: DataFrame, path: str, date_col: str = "flight_date") -> None:
    """Store flights partitioned by calendar year, so later reads of chosen
    years open only those folders.  Rows with a null date go to the
    ``year=__HIVE_DEFAULT_PARTITION__`` folder.  A rebalance by year keeps
    each task on few years while AQE splits a large year into evenly sized
    files; rows are sorted by date inside each file, so date filters can
    skip row groups."""
    with_year = flights.withColumn("year", F.year(date_col))
    (with_year.hint("rebalance", "year")
     .sortWithinPartitions("year", date_col)
     .write.mode("overwrite").partitionBy("year").parquet(path))


def scan_years(flights: DataFrame, years: Sequence[int], date_col: str = "flight_date") -> DataFrame:
    """The flights of the calendar years asked for.  The dates are filtered in the
    Parquet scan, which skips row groups of other years; of a table that is stored by
    ``year``, only those folders are opened."""
    chosen = flights.where(years_filter(date_col, years))
    return chosen.where(F.col("year").isin([int(y) for y in years])) if "year" in flights.columns else chosen
