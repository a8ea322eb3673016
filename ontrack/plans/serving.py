"""Serving the per-key rankings: publishing lookup tables, answering batches
of lookups, producing load scripts and reading result text back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.functions import normalize_code
from ontrack.plans.rankings import (CARRIERS_BY_ROUTE_STORE,
                                    PER_KEY_RANKINGS, flights_output_path, publish_ranking,
                                    published_ranking, top_airports, top_carriers_by_route,
                                    with_result_text)
from ontrack.sources.serving import insert_statements, lookup_keys, write_load_script
from ontrack.sources.tables import read_flights, read_table
from ontrack.sources.text import parse_result_lines, write_result_tsv

ROUTE_RESULT_NAMES = ["origin", "dest", "rank", "unique_carrier", "arrival_delay_avg"]
ROUTE_RESULT_TYPES = {"rank": "int", "arrival_delay_avg": "double"}


def request_keys(requests: DataFrame, *columns: str, names: tuple[str, ...]) -> DataFrame:
    """Distinct normalised codes (trimmed, upper-cased) of request columns,
    renamed to the lookup table's key names; rows with a missing code are
    dropped."""
    keys = requests.select(*[normalize_code(c).alias(n) for c, n in zip(columns, names)])
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return keys.where(cond).distinct()


def lookup_batch(published: DataFrame, keys: DataFrame) -> DataFrame:
    """Published rows for a batch of keys; unknown keys give no rows."""
    return lookup_keys(published, keys)


def publish_delay_rankings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Refresh all three per-key lookup tables (each sorted by its key,
    replaced atomically, with its load script) and return their rows tagged
    by table."""
    return tagged_rankings(*[publish_ranking(spark, tables_dir, name, n) for name in PER_KEY_RANKINGS])


def tagged_rankings(by_origin: DataFrame, dest_by_origin: DataFrame, by_route: DataFrame) -> DataFrame:
    """The rows of the three lookup tables as one, each with its table's name."""
    null_s = F.lit(None).cast("string")
    return (by_origin.select(F.lit("carriers_by_origin").alias("table_name"), "origin",
                             null_s.alias("dest"), "unique_carrier", "rank",
                             F.col("dep_delay_avg").alias("delay_avg"))
            .unionByName(dest_by_origin.select(
                F.lit("destinations_by_origin").alias("table_name"), "origin", "dest",
                null_s.alias("unique_carrier"), "rank",
                F.col("dep_delay_avg").alias("delay_avg")))
            .unionByName(by_route.select(
                F.lit("carriers_by_route").alias("table_name"), "origin", "dest",
                "unique_carrier", "rank", F.col("arrival_delay_avg").alias("delay_avg"))))


def ranking_inserts(ranked: DataFrame) -> DataFrame:
    """Insert statements for the carriers-by-route ranking."""
    return insert_statements(ranked, CARRIERS_BY_ROUTE_STORE, ["origin", "dest", "unique_carrier"],
                             "arrival_delay_avg").select(
        "origin", "dest", "unique_carrier", "arrival_delay_avg", "statement")


# ---------------------------------------------------------------- jobs

def lookup_codes(spark: SparkSession, tables_dir: str, table: str, *codes: str) -> DataFrame:
    """The rows of one airport (``carriers_by_origin``, ``destinations_by_origin``)
    or one route (``carriers_by_route``) in a lookup table, best first."""
    rows = published_ranking(spark, tables_dir, table)
    keys = PER_KEY_RANKINGS[table][1]
    if len(codes) != len(keys):
        raise ValueError(f"{table} is looked up by {' and '.join(keys)}")
    for key, code in zip(keys, codes):
        rows = rows.where(F.col(key) == normalize_code(F.lit(code)))
    return rows.orderBy("rank")


def lookup_rankings(spark: SparkSession, tables_dir: str, origin: str, dest: str | None = None) -> DataFrame:
    """The published rows of one airport: its carriers, its destinations and, if
    ``dest`` is given, the carriers of that route.  Case and white space around the codes
    don't matter; a code without rows gives none."""
    here, there = (normalize_code(F.lit(code).cast("string")) for code in (origin, dest))
    tables = {name: published_ranking(spark, tables_dir, name).where(F.col("origin") == here)
              for name in PER_KEY_RANKINGS}
    tables["carriers_by_route"] = tables["carriers_by_route"].where(F.col("dest") == there)
    return tagged_rankings(*tables.values())


def run_lookup_rankings_for_arguments(spark: SparkSession, tables_dir: str, origin: str | None = None,
                                      dest: str | None = None) -> DataFrame:
    """The published rankings of one airport or route; without arguments, of the route
    between the two busiest airports."""
    if origin is None:
        busiest = [r.airport for r in top_airports(read_flights(spark, tables_dir), 2).orderBy("rank").collect()]
        origin, dest = [*busiest, None, None][:2]
    return lookup_rankings(spark, tables_dir, origin, dest)


def run_lookup_carriers_for_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published carriers-by-origin rows for the requested start airports."""
    keys = request_keys(read_table(spark, tables_dir, "trip_requests"), "x", names=("origin",))
    return lookup_batch(published_ranking(spark, tables_dir, "carriers_by_origin"), keys)


def run_lookup_destinations_for_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published destinations-by-origin rows for the requested stopovers."""
    keys = request_keys(read_table(spark, tables_dir, "trip_requests"), "y", names=("origin",))
    return lookup_batch(published_ranking(spark, tables_dir, "destinations_by_origin"), keys)


def run_lookup_carriers_for_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published carriers-by-route rows for the requested first-leg routes."""
    keys = request_keys(read_table(spark, tables_dir, "trip_requests"), "x", "y",
                        names=("origin", "dest"))
    return lookup_batch(published_ranking(spark, tables_dir, "carriers_by_route"), keys)


def run_publish_delay_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh all three per-key lookup tables and their load scripts."""
    return publish_delay_rankings(spark, tables_dir)


def run_export_ranking_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert statements for the carriers-by-route ranking, written as one
    load script (truncate line first); returns the statements."""
    ranked = with_result_text(spark, tables_dir, top_carriers_by_route(read_flights(spark, tables_dir)),
                              "carriers_by_route_for_inserts")
    statements = ranking_inserts(ranked)
    script = flights_output_path(spark, tables_dir, "load_scripts", "carriers_by_route_inserts")
    write_load_script(statements, CARRIERS_BY_ROUTE_STORE, script)
    return statements


def run_read_ranking_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the carriers-by-route ranking as tab-separated text, then read
    the text back line by line into typed rows."""
    path = flights_output_path(spark, tables_dir, "results", "carriers_by_route_text")
    write_result_tsv(top_carriers_by_route(read_flights(spark, tables_dir)), path)
    return parse_result_lines(spark.read.text(path), ROUTE_RESULT_NAMES, ROUTE_RESULT_TYPES)
