"""Global and per-key rankings of airports, carriers, weekdays and routes.

"On-time performance" means the lowest mean delay in minutes, where early
flights count as zero (the ``*_delay_minutes`` columns).  Every flight row
counts, repeats included.  Codes are compared exactly as stored, so
``XX (1)`` is a carrier of its own, and strings sort in binary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.functions import weekday_label
from ontrack.operators.aggregates import mean_delay, mean_of
from ontrack.operators.ranking import largest_n, rank_within, smallest_n, top_n_per_group
from ontrack.operators.traffic import airport_traffic
from ontrack.session import checkpointed, output_path
from ontrack.sources.files import version_tag
from ontrack.sources.serving import (committed_versions, insert_statements, publish_table,
                                     read_published, write_load_script)
from ontrack.sources.tables import read_flights, read_table, scan_years, table_path
from ontrack.sources.text import write_result_tsv

# Keyed tables of the outside store that the load scripts fill.
CARRIERS_BY_ORIGIN_STORE = "mykeyspace.results1"
DESTINATIONS_BY_ORIGIN_STORE = "mykeyspace.results2"
CARRIERS_BY_ROUTE_STORE = "mykeyspace.results3"

def _busiest():
    """Busiest first; ties by airport code descending."""
    return [F.col("flights").desc(), F.col("airport").desc()]


# ---------------------------------------------------------------- airports

def top_airports(flights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest airports by departures plus arrivals; ties go to the
    later code.  Plan: scan -> explode -> partial count -> shuffle -> count
    -> take-ordered."""
    return largest_n(airport_traffic(flights), "flights", "airport", n).select(
        "rank", "airport", "flights")


def airport_traffic_ranked(flights: DataFrame) -> DataFrame:
    """Every airport with its movements and its rank, busiest first.

    The ranking window runs over one row per airport, so its single sort
    grows with the number of airports, not with the flights."""
    return rank_within(airport_traffic(flights), (), _busiest()).select("rank", "airport", "flights")


def airport_traffic_by_year(flights: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Movements per calendar year and airport, ranked within the year.

    With ``years`` the date filter is pushed to the Parquet scan; on a
    year-partitioned table it prunes whole folders."""
    if years is not None:
        flights = scan_years(flights, years)
    counted = airport_traffic(flights.withColumn("year", F.year("flight_date")), by=["year"])
    counted = counted.where(F.col("year").isNotNull())
    return rank_within(counted, ["year"], _busiest()).select("year", "airport", "flights", "rank")


def top_airports_by_carrier(flights: DataFrame, n: int = 10) -> DataFrame:
    """Each carrier's ``n`` busiest airports by its own movements."""
    own = flights.where(F.col("unique_carrier").isNotNull())
    counted = airport_traffic(own, by=["unique_carrier"])
    return top_n_per_group(counted, ["unique_carrier"], _busiest(), n).select(
        "unique_carrier", "rank", "airport", "flights")


# ---------------------------------------------------------------- carriers and weekdays

def top_carriers(flights: DataFrame, n: int = 10, missing: str = "skip") -> DataFrame:
    """The ``n`` carriers with the lowest mean arrival delay; ties go to the
    earlier code.  With ``missing="zero"`` a missing delay counts as 0."""
    means = mean_delay(flights, ["unique_carrier"], "arr_delay_minutes", "arrival_delay_avg",
                       missing)
    return smallest_n(means, "arrival_delay_avg", "unique_carrier", n).select(
        "rank", "unique_carrier", "arrival_delay_avg")


def top_weekdays(flights: DataFrame, n: int = 10, labels: str = "iso",
                 missing: str = "skip") -> DataFrame:
    """Weekday labels ranked by mean arrival delay.  ``labels="iso"`` reads
    code 1 as Monday, ``"legacy"`` as Sunday; other codes are ``INV``."""
    labelled = flights.withColumn("weekday", weekday_label("day_of_week", labels))
    means = mean_delay(labelled, ["weekday"], "arr_delay_minutes", "arrival_delay_avg", missing)
    return smallest_n(means, "arrival_delay_avg", "weekday", n).select(
        "rank", "weekday", "arrival_delay_avg")


def carrier_delay_by_month(flights: DataFrame) -> DataFrame:
    """Per flight month and carrier: rows, mean arrival delay (nulls
    skipped) and rank among that month's carriers with a mean."""
    monthly = (flights.where(F.col("unique_carrier").isNotNull())
               .withColumn("year", F.year("flight_date")).withColumn("month", F.month("flight_date"))
               .groupBy("year", "month", "unique_carrier")
               .agg(F.count(F.lit(1)).alias("flights"),
                    F.avg("arr_delay_minutes").alias("arrival_delay_avg")))
    w = Window.partitionBy("year", "month").orderBy(
        F.col("arrival_delay_avg").asc_nulls_last(), F.col("unique_carrier").asc())
    ranked = monthly.withColumn(
        "rank", F.when(F.col("arrival_delay_avg").isNotNull(), F.row_number().over(w)).cast("int"))
    return ranked.select("year", "month", "unique_carrier", "flights", "arrival_delay_avg", "rank")


# ---------------------------------------------------------------- per-key rankings

def top_carriers_by_origin(flights: DataFrame, n: int = 10, missing: str = "skip") -> DataFrame:
    """Per origin, the ``n`` carriers with the lowest mean departure delay."""
    means = mean_delay(flights, ["origin", "unique_carrier"], "dep_delay_minutes",
                       "dep_delay_avg", missing)
    order = [F.col("dep_delay_avg").asc(), F.col("unique_carrier").asc()]
    return top_n_per_group(means, ["origin"], order, n).select(
        "origin", "rank", "unique_carrier", "dep_delay_avg")


def top_destinations_by_origin(flights: DataFrame, n: int = 10,
                               missing: str = "skip") -> DataFrame:
    """Per origin, the ``n`` destinations with the lowest mean departure
    delay on that route; a self-loop is a route like any other."""
    means = mean_delay(flights, ["origin", "dest"], "dep_delay_minutes", "dep_delay_avg", missing)
    order = [F.col("dep_delay_avg").asc(), F.col("dest").asc()]
    return top_n_per_group(means, ["origin"], order, n).select(
        "origin", "rank", "dest", "dep_delay_avg")


def top_carriers_by_route(flights: DataFrame, n: int = 10, missing: str = "skip") -> DataFrame:
    """Per directed route, the ``n`` carriers with the lowest mean arrival
    delay."""
    means = mean_delay(flights, ["origin", "dest", "unique_carrier"], "arr_delay_minutes",
                       "arrival_delay_avg", missing)
    order = [F.col("arrival_delay_avg").asc(), F.col("unique_carrier").asc()]
    return top_n_per_group(means, ["origin", "dest"], order, n).select(
        "origin", "dest", "rank", "unique_carrier", "arrival_delay_avg")


def route_delay_summary(flights: DataFrame) -> DataFrame:
    """Per directed route: flights, cancellations and mean departure and
    arrival delay (nulls skipped), the table behind the route rankings."""
    return (flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
            .groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count(F.when(F.col("cancelled"), F.lit(1))).alias("cancelled"),
                 mean_of("dep_delay_minutes").alias("dep_delay_avg"),
                 mean_of("arr_delay_minutes").alias("arr_delay_avg")))


def carrier_delay_against_routes(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, mean arrival delay, the mean that is usual on the routes
    it flies (over all carriers, each flight counting once), and their ratio.

    Flights are added up by carrier and route first; what is usual on a route then
    comes from at most one row for each of its carriers."""
    counted = flights.where(F.col("arr_delay_minutes").isNotNull() & F.col("unique_carrier").isNotNull()
                            & F.col("origin").isNotNull() & F.col("dest").isNotNull())
    by_route = counted.groupBy("unique_carrier", "origin", "dest").agg(
        F.count(F.lit(1)).alias("n"), F.sum("arr_delay_minutes").alias("minutes"))
    route = Window.partitionBy("origin", "dest")
    usual = F.sum("minutes").over(route) / F.sum("n").over(route)
    flown = F.sum("n")
    means = by_route.withColumn("usual", F.col("n") * usual).groupBy("unique_carrier").agg(
        flown.alias("flights"), (F.sum("minutes") / flown).alias("arrival_delay_avg"),
        (F.sum("usual") / flown).alias("expected_delay_avg"))
    expected = F.col("expected_delay_avg")
    return means.withColumn("ratio", F.when(expected != 0, F.col("arrival_delay_avg") / expected))


# ---------------------------------------------------------------- names

def current_descriptions(names: DataFrame, id_col: str) -> DataFrame:
    """One current description per code: rows without ``valid_to``, the
    latest ``valid_from`` first, then the highest id."""
    return (names.where(F.col("valid_to").isNull())
            .groupBy("code")
            .agg(F.max_by("description", F.struct("valid_from", id_col)).alias("description")))


def with_descriptions(df: DataFrame, names: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add the current description of ``key``; codes without one keep a
    null description."""
    current = current_descriptions(names, id_col).withColumnRenamed("code", key)
    return df.join(current, on=key, how="left")


def top_airports_named(flights: DataFrame, airports: DataFrame, n: int = 10) -> DataFrame:
    """Busiest airports with their current descriptions."""
    return with_descriptions(top_airports(flights, n), airports, "airport", "airport_id").select(
        "rank", "airport", "flights", "description")


def top_carriers_named(flights: DataFrame, carriers: DataFrame, n: int = 10) -> DataFrame:
    """Most punctual carriers with their current names."""
    return with_descriptions(top_carriers(flights, n), carriers, "unique_carrier",
                             "carrier_id").select(
        "rank", "unique_carrier", "arrival_delay_avg", "description")


# ---------------------------------------------------------------- jobs

def flights_output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where a job over the flights writes.  Each version of the flights has its
    own folder, so a run over other flights never replaces an earlier result."""
    return output_path(spark, *parts, version_tag(spark, table_path(tables_dir, "ontime_flights")))


def with_result_text(spark: SparkSession, tables_dir: str, result: DataFrame, name: str) -> DataFrame:
    """``result``, computed once and also written as tab-separated text."""
    result = checkpointed(result)
    write_result_tsv(result, flights_output_path(spark, tables_dir, "results", name))
    return result


def run_top_airports(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Busiest airports, written as a tab-separated result."""
    result = top_airports(read_flights(spark, tables_dir), n)
    return with_result_text(spark, tables_dir, result, "top_airports")


def run_airport_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All airports by traffic, written busiest first."""
    result = airport_traffic_ranked(read_flights(spark, tables_dir)).orderBy("rank")
    return with_result_text(spark, tables_dir, result, "airport_traffic")


def run_airport_traffic_by_year(spark: SparkSession, tables_dir: str,
                                years: Sequence[int] | None = None) -> DataFrame:
    """Traffic per year; with ``years`` only the flights of those years are read."""
    return airport_traffic_by_year(read_flights(spark, tables_dir), years)


def run_top_airports_by_carrier(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each carrier's ten busiest airports by its own movements."""
    return top_airports_by_carrier(read_flights(spark, tables_dir), n)


def run_top_carriers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Most punctual carriers, written as a tab-separated result."""
    result = top_carriers(read_flights(spark, tables_dir), n)
    return with_result_text(spark, tables_dir, result, "top_carriers")


def run_top_carriers_zero_filled(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Most punctual carriers when a missing arrival delay counts as zero."""
    return top_carriers(read_flights(spark, tables_dir), n, missing="zero")


def run_top_weekdays(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Most punctual weekdays (ISO labels), written as a tab-separated result."""
    result = top_weekdays(read_flights(spark, tables_dir), n)
    return with_result_text(spark, tables_dir, result, "top_weekdays")


def run_top_weekdays_legacy_labels(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Weekdays by mean arrival delay with legacy labels (1 = SUN)."""
    return top_weekdays(read_flights(spark, tables_dir), n, labels="legacy")


def run_carrier_delay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's mean arrival delay and rank, month by month."""
    return carrier_delay_by_month(read_flights(spark, tables_dir))


def run_route_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, cancellations and mean delays of every directed route."""
    return route_delay_summary(read_flights(spark, tables_dir))


def run_carrier_delay_against_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's mean arrival delay against what is usual on its routes."""
    return carrier_delay_against_routes(read_flights(spark, tables_dir))


def run_top_airports_named(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Busiest airports with their current descriptions."""
    return top_airports_named(read_flights(spark, tables_dir),
                              read_table(spark, tables_dir, "airports"), n)


def run_top_carriers_named(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Most punctual carriers with their current names."""
    return top_carriers_named(read_flights(spark, tables_dir),
                              read_table(spark, tables_dir, "carriers"), n)


def run_top_carriers_by_origin_zero_filled(spark: SparkSession, tables_dir: str,
                                           n: int = 10) -> DataFrame:
    """Per origin, carriers by mean departure delay with missing delays as zero."""
    return top_carriers_by_origin(read_flights(spark, tables_dir), n, missing="zero")


def run_top_destinations_by_origin_zero_filled(spark: SparkSession, tables_dir: str,
                                               n: int = 10) -> DataFrame:
    """Per origin, destinations by mean departure delay with missing delays as zero."""
    return top_destinations_by_origin(read_flights(spark, tables_dir), n, missing="zero")


def run_top_carriers_by_route_zero_filled(spark: SparkSession, tables_dir: str,
                                          n: int = 10) -> DataFrame:
    """Per route, carriers by mean arrival delay with missing delays as zero."""
    return top_carriers_by_route(read_flights(spark, tables_dir), n, missing="zero")


# Per-key rankings: name, builder, lookup keys, store table, quoted columns of
# the insert statement, and the mean column.
PER_KEY_RANKINGS = {
    "carriers_by_origin": (top_carriers_by_origin, ["origin"], CARRIERS_BY_ORIGIN_STORE,
                           ["origin", "unique_carrier"], "dep_delay_avg"),
    "destinations_by_origin": (top_destinations_by_origin, ["origin"],
                               DESTINATIONS_BY_ORIGIN_STORE, ["origin", "dest"],
                               "dep_delay_avg"),
    "carriers_by_route": (top_carriers_by_route, ["origin", "dest"], CARRIERS_BY_ROUTE_STORE,
                          ["origin", "dest", "unique_carrier"], "arrival_delay_avg"),
}


def publish_ranking(spark: SparkSession, tables_dir: str, name: str, n: int = 10) -> DataFrame:
    """Rank the flights, publish the lookup table, and write it as a
    tab-separated result and as a load script; returns the published rows.
    The ranking is computed once: both texts are written from the table."""
    build, keys, store, text_cols, mean_col = PER_KEY_RANKINGS[name]
    lookup = flights_output_path(spark, tables_dir, "lookup", name)
    publish_table(build(read_flights(spark, tables_dir), n), lookup, [*keys, "rank"])
    published = read_published(spark, lookup)
    write_result_tsv(published, flights_output_path(spark, tables_dir, "results", name))
    write_load_script(insert_statements(published, store, text_cols, mean_col), store,
                      flights_output_path(spark, tables_dir, "load_scripts", name))
    return published


def published_ranking(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The lookup table ``name`` of these flights.  It is published first if
    these flights, as they are now, have none."""
    lookup = flights_output_path(spark, tables_dir, "lookup", name)
    if committed_versions(spark, lookup):
        return read_published(spark, lookup)
    return publish_ranking(spark, tables_dir, name)


def run_top_carriers_by_origin(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per origin, the ten carriers with the lowest mean departure delay, published for lookup."""
    return publish_ranking(spark, tables_dir, "carriers_by_origin", n)


def run_top_destinations_by_origin(spark: SparkSession, tables_dir: str,
                                   n: int = 10) -> DataFrame:
    """Per origin, the ten destinations with the lowest mean departure delay, published for lookup."""
    return publish_ranking(spark, tables_dir, "destinations_by_origin", n)


def run_top_carriers_by_route(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per route, the ten carriers with the lowest mean arrival delay, published for lookup."""
    return publish_ranking(spark, tables_dir, "carriers_by_route", n)
