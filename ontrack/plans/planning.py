"""Planning two-leg trips ahead: from the timetable and past delays, and on other dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.operators.ranking import rank_within
from ontrack.plans.trips import (CUTOFF, GAP_DAYS, LEG_KEY, candidate_legs, request_leg_keys, request_years,
                                 restrict_to_years, served_legs, valid_requests)
from ontrack.session import checkpointed
from ontrack.sources.tables import read_flights, read_table

_CARRIER_ROUTE = ["carrier", "origin", "dest"]


def delays_until(flights: DataFrame, asked: DataFrame) -> DataFrame:
    """For each ``carrier, origin, dest, planned_on`` of ``asked``: how many flights with a
    known delay the carrier had on that route before that day (``past_flights``), and their
    mean delay (``expected_delay``, null if none).

    Delays are first added up by day, so a running total has at most one row a day."""
    daily = (flights.where(F.col("arr_delay_minutes").isNotNull())
             .groupBy(F.col("unique_carrier").alias("carrier"), "origin", "dest",
                      F.col("flight_date").alias("planned_on"))
             .agg(F.count("*").alias("n"), F.sum("arr_delay_minutes").alias("minutes"))
             .join(asked.select(*_CARRIER_ROUTE).distinct(), _CARRIER_ROUTE, "left_semi"))
    days = daily.withColumn("asked", F.lit(False)).unionByName(
        asked.select(*_CARRIER_ROUTE, "planned_on").distinct().withColumn("asked", F.lit(True)),
        allowMissingColumns=True)
    before = (Window.partitionBy(*_CARRIER_ROUTE).orderBy(F.unix_date("planned_on"))
              .rangeBetween(Window.unboundedPreceding, -1))
    return (days.withColumn("past_flights", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .withColumn("expected_delay", F.sum("minutes").over(before) / F.sum("n").over(before))
            .where("asked").select(*_CARRIER_ROUTE, "planned_on", "past_flights", "expected_delay"))


def plan_trips_from_history(flights: DataFrame, requests: DataFrame, gap_days: int = GAP_DAYS,
                            cutoff: int = CUTOFF) -> DataFrame:
    """The scheduled flights of both legs of each valid request, those first whose carrier
    had the least mean delay on the route before the day the trip starts.

    Nothing that happens from that day on has any influence.  Flights of a leg are ranked
    once, however many requests ask for them."""
    asked = request_leg_keys(valid_requests(requests), gap_days)
    departs = F.col("crs_dep_time")
    scheduled = (restrict_to_years(flights, request_years(valid_requests(requests), gap_days))
                 .select(F.when(departs < cutoff, 1).when(departs > cutoff, 2).alias("leg"),
                         F.col("flight_num").alias("flightno"), "origin", "dest",
                         F.col("unique_carrier").alias("carrier"), F.col("flight_date").alias("date"), departs)
                 .join(asked.select(*LEG_KEY).distinct(), LEG_KEY, "left_semi").distinct()
                 .withColumn("planned_on", F.when(F.col("leg") == 1, F.col("date"))
                             .otherwise(F.date_sub("date", gap_days))))
    scheduled = checkpointed(scheduled)
    known = scheduled.join(delays_until(flights, scheduled), [*_CARRIER_ROUTE, "planned_on"], "left").withColumn(
        "past_flights", F.coalesce("past_flights", F.lit(0)))
    ranked = checkpointed(rank_within(known, LEG_KEY, [
        F.col("expected_delay").asc_nulls_last(), F.col("crs_dep_time"), F.col("carrier"), F.col("flightno")]))
    return served_legs(asked, ranked).select(
        "request_id", "leg", "rank", "flightno", "origin", "dest", "carrier", "date", "crs_dep_time",
        "past_flights", "expected_delay")


def nearest_dates_for_unserved_trips(flights: DataFrame, requests: DataFrame, gap_days: int = GAP_DAYS,
                                     cutoff: int = CUTOFF) -> DataFrame:
    """For each valid request that can't be flown on its date, the nearest date on which it
    can (of two equally near ones the earlier), how many days off that is, and the trip's least total
    delay.  These are null if no date will do.

    Only routes that requests ask for are followed.  Each is reduced to the list of days on
    which it is flown, at most one entry a day, so a request meets two short lists and never
    a row for each day.  Delays are looked up for the chosen day alone."""
    asked = valid_requests(requests)
    routes = request_leg_keys(asked, gap_days).select("leg", "origin", "dest").distinct()
    least = checkpointed(candidate_legs(flights, cutoff).join(routes, ["leg", "origin", "dest"], "left_semi")
                         .groupBy(*LEG_KEY).agg(F.min("delay").alias("delay")))
    first = least.where("leg = 1").select(
        F.col("origin").alias("x"), F.col("dest").alias("y"), F.col("date").alias("nearest_date"),
        F.col("delay").alias("first_delay"))
    second = least.where("leg = 2").select(
        F.col("origin").alias("y"), F.col("dest").alias("z"), F.date_sub("date", gap_days).alias("nearest_date"),
        F.col("delay").alias("second_delay"))
    flown = F.collect_list(F.unix_date("nearest_date"))
    day = F.unix_date("travel_date")
    nearest = F.array_min(F.transform("days", lambda d: F.struct(F.abs(d - day), d.alias("day"))))
    found = (asked.select("x", "y", "z", "travel_date").distinct()
             .join(first.groupBy("x", "y").agg(flown.alias("first_days")), ["x", "y"], "left")
             .join(second.groupBy("y", "z").agg(flown.alias("second_days")), ["y", "z"], "left")
             .withColumn("days", F.array_intersect("first_days", "second_days"))
             .where(~F.coalesce(F.array_contains("days", day), F.lit(False)))
             .select("x", "y", "z", "travel_date", F.date_from_unix_date(nearest["day"]).alias("nearest_date")))
    priced = (found.join(first, ["x", "y", "nearest_date"], "left")
              .join(second, ["y", "z", "nearest_date"], "left"))
    return asked.join(priced, ["x", "y", "z", "travel_date"]).select(
        "request_id", "x", "y", "z", "travel_date", "nearest_date",
        F.datediff("nearest_date", "travel_date").alias("days_off"),
        (F.col("first_delay") + F.col("second_delay")).alias("total_delay"))


# ---------------------------------------------------------------- jobs

def run_plan_trips_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled flights for each trip request, by what was known of their delays before."""
    return plan_trips_from_history(read_flights(spark, tables_dir), read_table(spark, tables_dir, "trip_requests"))


def run_nearest_dates_for_unserved_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest possible date for each trip that can't be flown as requested."""
    return nearest_dates_for_unserved_trips(read_flights(spark, tables_dir),
                                            read_table(spark, tables_dir, "trip_requests"))
