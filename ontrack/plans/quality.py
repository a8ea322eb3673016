"""Data quality of the flights history: deduplication, redelivery audit,
load lateness, record checks, description tables and names on a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.functions import hhmm_is_valid, iso_weekday
from ontrack.operators.dedupe import latest_per_key
from ontrack.operators.traffic import airport_endpoints
from ontrack.operators.validity import describe_on_date, validity_segments
from ontrack.plans.rankings import flights_output_path
from ontrack.schema import FLIGHT_COLUMNS, NATURAL_KEY
from ontrack.sources.tables import read_flights, read_table, scan_years

LATE_AFTER_DAYS = 60
UNTIDY_LENGTH = 120


def dedupe_flight_records(flights: DataFrame) -> DataFrame:
    """One record per natural key: the latest loaded, then the highest
    record_id.  Distinct flights that share a key collapse to one row."""
    return latest_per_key(flights, NATURAL_KEY, ["loaded_at", "record_id"]).select(
        *FLIGHT_COLUMNS)


def corrections_audit(flights: DataFrame) -> DataFrame:
    """Natural keys recorded more than once, with first and last loaded
    arrival delay and whether the copies differ."""
    order = F.struct("loaded_at", "record_id")
    compared = F.struct("dest", "dep_time", "dep_delay", "arr_time", "arr_delay")
    g = flights.groupBy(*NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("arr_delay", order).alias("first_arr_delay"),
        F.max_by("arr_delay", order).alias("last_arr_delay"),
        F.min(compared).alias("_lo"), F.max(compared).alias("_hi"))
    return g.where(F.col("copies") >= 2).select(
        *NATURAL_KEY, "copies", "first_loaded_at", "last_loaded_at", "first_arr_delay",
        "last_arr_delay", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed"))


def late_record_report(flights: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per source file: rows, rows loaded ``late_after_days`` or more after
    the first day of the month following the flight month, the largest lag
    in whole UTC days, and the load time range.  Epoch arithmetic keeps the
    result independent of the session time zone."""
    loaded_s = F.unix_seconds("loaded_at")
    month_end_day = F.unix_date(F.add_months(F.trunc("flight_date", "month"), 1))
    late = loaded_s >= (month_end_day + late_after_days) * F.lit(86400)
    lag_days = F.floor(loaded_s / 86400) - F.unix_date("flight_date")
    return flights.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.max(lag_days).cast("int").alias("max_lag_days"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))


def record_checks(flights: DataFrame) -> dict[str, object]:
    """Row-level checks by name: a column expression true when a row fails."""
    def bad_clamp(delay, minutes):
        """True when both values are present and the minutes are not the delay clamped at 0."""
        return (F.col(delay).isNotNull() & F.col(minutes).isNotNull()
                & (F.col(minutes) != F.when(F.col(delay) < 0, 0).otherwise(F.col(delay))))

    def bad_time(c):
        """True when a present clock time is not a valid hhmm."""
        return F.col(c).isNotNull() & ~hhmm_is_valid(c)

    return {
        "missing_departure": F.col("dep_delay_minutes").isNull(),
        "missing_arrival": F.col("arr_delay_minutes").isNull(),
        "weekday_mismatch": F.col("day_of_week").isNull()
        | F.coalesce(F.col("day_of_week") != iso_weekday("flight_date"), F.lit(True)),
        "bad_clamp": bad_clamp("dep_delay", "dep_delay_minutes")
        | bad_clamp("arr_delay", "arr_delay_minutes"),
        "bad_time": bad_time("dep_time") | bad_time("arr_time"),
        "self_loops": F.coalesce(F.col("origin") == F.col("dest"), F.lit(False)),
    }


def validate_flight_records(flights: DataFrame) -> DataFrame:
    """Per source file: row count and the number of rows failing each check,
    plus rows whose natural key occurs more than once in the whole table.

    Key repeats are counted on aggregated rows (one per key and file), so no
    step sorts or joins the raw records by key."""
    checks = record_checks(flights)
    per_file = flights.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in checks.items()])
    key_file = flights.groupBy(*NATURAL_KEY, "source_file").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*NATURAL_KEY)
    repeated = (key_file.withColumn("key_total", F.sum("n").over(w))
                .groupBy("source_file")
                .agg(F.sum(F.when(F.col("key_total") > 1, F.col("n")).otherwise(0))
                     .alias("repeated_keys")))
    return per_file.join(repeated, "source_file", "left").select(
        "source_file", "row_count", *checks.keys(),
        F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"))


def failing_records(flights: DataFrame) -> DataFrame:
    """``record_id, check`` for every failed row-level check, and
    ``repeated_keys`` for rows whose natural key occurs more than once."""
    checks = record_checks(flights)
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    row_level = (flights.select("record_id", F.explode(F.array_compact(names)).alias("check")))
    dup_keys = (flights.groupBy(*NATURAL_KEY).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).drop("n"))
    dup_keys = dup_keys.select(*[F.col(k).alias(f"k_{k}") for k in NATURAL_KEY])
    repeated = flights.join(
        dup_keys, [F.col(k).eqNullSafe(F.col(f"k_{k}")) for k in NATURAL_KEY], "left_semi")
    return row_level.unionByName(
        repeated.select("record_id", F.lit("repeated_keys").alias("check")))


def _description_checks(names: DataFrame, kind: str) -> DataFrame:
    """Per code of a description table: rows, current rows, overlapping
    periods and untidy text."""
    w = (Window.partitionBy("code").orderBy("valid_from", "valid_to")
         .rowsBetween(Window.unboundedPreceding, -1))
    open_end = F.lit("9999-12-31").cast("date")
    end = F.coalesce("valid_to", open_end)
    flagged = (names
               .withColumn("_prev_end", F.max(end).over(w))
               .withColumn("_overlap", (F.col("_prev_end") > F.col("valid_from"))
                           & (end > F.col("valid_from")))
               .withColumn("_untidy", F.col("description").rlike(r"^\s|\s$")
                           | (F.length("description") > UNTIDY_LENGTH)))
    return flagged.groupBy("code").agg(
        F.count(F.lit(1)).alias("description_rows"),
        F.count(F.when(F.col("valid_to").isNull(), F.lit(1))).alias("current_rows"),
        F.coalesce(F.max("_overlap"), F.lit(False)).alias("overlaps"),
        F.coalesce(F.max("_untidy"), F.lit(False)).alias("untidy"),
    ).withColumn("kind", F.lit(kind))


def validate_code_descriptions(flights: DataFrame, airports: DataFrame,
                               carriers: DataFrame) -> DataFrame:
    """Per kind and code seen in the flights or a description table: how
    often it is flown, its description rows, current rows, overlapping
    periods and untidy descriptions."""
    flown_airports = (airport_endpoints(flights).groupBy(F.col("airport").alias("code"))
                      .agg(F.count(F.lit(1)).alias("flown")).withColumn("kind", F.lit("airport")))
    flown_carriers = (flights.where(F.col("unique_carrier").isNotNull())
                      .groupBy(F.col("unique_carrier").alias("code"))
                      .agg(F.count(F.lit(1)).alias("flown")).withColumn("kind", F.lit("carrier")))
    flown = flown_airports.unionByName(flown_carriers)
    described = _description_checks(airports, "airport").unionByName(
        _description_checks(carriers, "carrier"))
    out = flown.join(described, ["kind", "code"], "full")
    return out.select(
        "kind", "code",
        F.coalesce("flown", F.lit(0)).cast("long").alias("flown"),
        F.coalesce("description_rows", F.lit(0)).cast("long").alias("description_rows"),
        F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows"),
        F.coalesce("overlaps", F.lit(False)).alias("overlaps"),
        F.coalesce("untidy", F.lit(False)).alias("untidy"))


def flights_with_names(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Each flight with the airport and carrier descriptions valid on its
    flight date."""
    airport_segs = validity_segments(airports, "airport_id")
    carrier_segs = validity_segments(carriers, "carrier_id")
    base = flights.select("record_id", "flight_date", "origin", "dest", "unique_carrier")
    out = describe_on_date(base, airport_segs, "origin", "flight_date", "origin_description")
    out = describe_on_date(out, airport_segs, "dest", "flight_date", "dest_description")
    out = describe_on_date(out, carrier_segs, "unique_carrier", "flight_date", "carrier_name")
    return out.select("record_id", "flight_date", "origin", "origin_description", "dest",
                      "dest_description", "unique_carrier", "carrier_name")


# ---------------------------------------------------------------- jobs

def run_dedupe_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated flights, written as a table."""
    path = flights_output_path(spark, tables_dir, "tables", "flights_deduplicated")
    dedupe_flight_records(read_flights(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_corrections_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights recorded more than once, with first and last loaded arrival delay."""
    return corrections_audit(read_flights(spark, tables_dir))


def run_late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: how long after the flight month its rows were loaded."""
    return late_record_report(read_flights(spark, tables_dir))


def run_validate_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report per source file, plus a quarantine table of failing
    record ids with their check names."""
    flights = read_flights(spark, tables_dir)
    path = flights_output_path(spark, tables_dir, "reports", "flight_quality")
    validate_flight_records(flights).write.mode("overwrite").parquet(path)
    (failing_records(flights).write.mode("overwrite")
     .parquet(flights_output_path(spark, tables_dir, "quarantine", "flight_records")))
    return spark.read.parquet(path)


def run_validate_code_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description checks, plus a review list of codes flown but not
    described."""
    result = validate_code_descriptions(read_flights(spark, tables_dir),
                                        read_table(spark, tables_dir, "airports"),
                                        read_table(spark, tables_dir, "carriers"))
    path = flights_output_path(spark, tables_dir, "reports", "code_descriptions")
    result.write.mode("overwrite").parquet(path)
    checked = spark.read.parquet(path)
    (checked.where((F.col("flown") > 0) & (F.col("description_rows") == 0))
     .select("kind", "code", "flown").write.mode("overwrite")
     .parquet(flights_output_path(spark, tables_dir, "review", "undescribed_codes")))
    return checked


def run_flights_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight with the airport and carrier names valid on its date."""
    return flights_with_names(read_flights(spark, tables_dir),
                              read_table(spark, tables_dir, "airports"),
                              read_table(spark, tables_dir, "carriers"))


def run_flights_of_years(spark: SparkSession, tables_dir: str,
                         years: Sequence[int] = (2008,)) -> DataFrame:
    """The flights of chosen years, reading no other year's data."""
    return scan_years(read_flights(spark, tables_dir), years).select(*FLIGHT_COLUMNS)
