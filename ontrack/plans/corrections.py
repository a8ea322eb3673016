"""What landed archives change: field by field, and in the published rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.plans.ingest import (archive_source, corrections_path, latest_source_rows, latest_target_rows,
                                  run_upsert_archive_corrections)
from ontrack.plans.quality import run_dedupe_flight_records
from ontrack.plans.rankings import (top_airports, top_carriers, top_carriers_by_origin, top_carriers_by_route,
                                    top_destinations_by_origin, top_weekdays)
from ontrack.schema import CLEAN_VALUE_COLUMNS, NATURAL_KEY
from ontrack.session import stored
from ontrack.sources.serving import publish_table, read_published
from ontrack.sources.tables import read_flights, read_table

#: Columns that a redelivery can correct: all but the flight's key.
CORRECTED_COLUMNS = sorted(set(CLEAN_VALUE_COLUMNS) - set(NATURAL_KEY))


def archive_change_log(target_flights: DataFrame, source_rows: DataFrame) -> DataFrame:
    """One row for each value that archive rows change in a stored flight.

    Both sides are reduced to one row for each key, as the merge does it.  Null equals
    null and differs from every value; keys on one side only give no rows.  Writing
    each ``new_value`` into the stored row gives the merged one.

    The date is part of the key, so only stored flights of the archives' days are reduced."""
    days = F.broadcast(source_rows.select(F.col("flight_date").alias("_day")).distinct())
    same_days = target_flights.join(days, F.col("flight_date").eqNullSafe(F.col("_day")), "left_semi")
    old = latest_target_rows(same_days).select(
        *[F.col(k).alias(f"_{k}") for k in NATURAL_KEY], F.struct(*CORRECTED_COLUMNS).alias("old"))
    new = latest_source_rows(source_rows).select(*NATURAL_KEY, "archive_id", F.struct(*CORRECTED_COLUMNS).alias("new"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in NATURAL_KEY]
    changes = F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"),
            F.col(f"new.{c}").cast("string").alias("new_value"))) for c in CORRECTED_COLUMNS])
    return (new.join(old, same_key)
            .select(*NATURAL_KEY, "archive_id", F.explode(F.array_compact(changes)).alias("change"))
            .select(*NATURAL_KEY, "change.*", "archive_id"))


def all_rankings(flights: DataFrame, n: int = 10) -> DataFrame:
    """The six rankings of ``flights`` as one table: ``question, origin, dest, rank,
    item, value``.  Airports, carriers and weekdays are questions 1.1 to 1.3; an airport's
    carriers and destinations and a route's carriers are 2.1 to 2.3."""
    rankings = {
        "1.1": (top_airports(flights, n), None, None, "airport", "flights"),
        "1.2": (top_carriers(flights, n), None, None, "unique_carrier", "arrival_delay_avg"),
        "1.3": (top_weekdays(flights, n), None, None, "weekday", "arrival_delay_avg"),
        "2.1": (top_carriers_by_origin(flights, n), "origin", None, "unique_carrier", "dep_delay_avg"),
        "2.2": (top_destinations_by_origin(flights, n), "origin", None, "dest", "dep_delay_avg"),
        "2.3": (top_carriers_by_route(flights, n), "origin", "dest", "unique_carrier", "arrival_delay_avg"),
    }
    out = None
    for question, (ranked, origin, dest, item, value) in rankings.items():
        keys = [(F.col(c) if c else F.lit(None).cast("string")).alias(name)
                for name, c in (("origin", origin), ("dest", dest))]
        rows = ranked.select(F.lit(question).alias("question"), *keys, "rank", F.col(item).alias("item"),
                             F.col(value).cast("double").alias("value"))
        out = rows if out is None else out.unionByName(rows)
    return out


def ranking_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What differs between two results of ``all_rankings``: a row for each item that only
    one of them lists, or that has another rank or value.  Ranks and values are null where
    the item isn't listed."""
    both = before.withColumn("side", F.lit("old")).unionByName(after.withColumn("side", F.lit("new")))
    figures = [F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}")
               for side in ("old", "new") for c in ("rank", "value")]
    same = F.col("old_rank").eqNullSafe(F.col("new_rank")) & F.col("old_value").eqNullSafe(F.col("new_value"))
    return both.groupBy("question", "origin", "dest", "item").agg(*figures).where(~same)


# ---------------------------------------------------------------- jobs

def run_archive_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What redelivered archives change in stored flights, field by field."""
    rows, _ = archive_source(read_table(spark, tables_dir, "monthly_archives"))
    return archive_change_log(read_flights(spark, tables_dir), rows)


def run_refresh_all_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed archives into the flights, then publish all six rankings.

    They are one table with one commit, so readers see all six as they were or all six
    anew, also if the run stops half way."""
    merged = run_upsert_archive_corrections(spark, tables_dir)
    path = corrections_path(spark, tables_dir, "all_rankings")
    publish_table(all_rankings(merged), path, ["question", "origin", "dest", "rank"])
    return read_published(spark, path)


def run_ranking_changes_after_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the landed archives changes in the six published rankings."""
    # Six rankings read these flights, so they are deduplicated once and kept.
    before = all_rankings(stored(run_dedupe_flight_records(spark, tables_dir), "flights_before_merge"))
    return ranking_changes(before, run_refresh_all_rankings(spark, tables_dir))
