"""What landed archives change in flights and rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ontrack.plans import corrections, rankings
from ontrack.plans.ingest import archive_source, run_upsert_archive_corrections, upsert_corrections
from ontrack.schema import NATURAL_KEY
from ontrack.sources.tables import read_flights, read_table
from tests.flight_rows import edge_flights

SOURCE_SCHEMA = (
    "archive_id long, line_no long, modified_at timestamp, flight_date date, flight_num int, origin string, "
    "dest string, unique_carrier string, carrier string, arr_time int, arr_delay int, arr_delay_minutes int, "
    "dep_time int, dep_delay int, dep_delay_minutes int, day_of_week int, year int")


def test_changed_values_are_listed_one_by_one(spark):
    landed, day = dt.datetime(2008, 9, 1), dt.date(2008, 1, 7)
    source = spark.createDataFrame([
        (9, 1, landed, day, 10, "AAA", "BBB", "C1", "C1", 1, 1, 1, 1, 1, 1, 1, 2008),
        (9, 2, landed, day, 10, "AAA", "BBB", "C1", "C1", 905, None, 0, 700, -2, 0, 1, 2008),
        (8, 1, landed, day, 13, "AAA", "CCC", "C2", "C2", None, None, None, None, None, None, 1, 2008),
        (8, 2, landed, day, 99, "EEE", "AAA", "C9", "C9", 900, 1, 1, 700, 0, 0, 5, 2008)], SOURCE_SCHEMA)
    found = sorted(tuple(r)[2:] for r in corrections.archive_change_log(edge_flights(spark), source).collect())
    assert found == [(10, "AAA", "arr_delay", "-5", None, 9), (10, "AAA", "arr_time", "900", "905", 9),
                     (13, "AAA", "dest", "BBB", "CCC", 8)]


def test_only_stored_flights_of_the_archives_days_are_compared(spark):
    landed, day = dt.datetime(2008, 9, 1), dt.date(2008, 1, 7)
    source = spark.createDataFrame([
        (9, 1, landed, when, 10, "AAA", "BBB", "C1", "C1", 905, None, 0, 700, -2, 0, 1, 2008)
        for when in (day, None)], SOURCE_SCHEMA)
    flights = edge_flights(spark)
    undated = flights.where(F.col("flight_date") == F.lit(day)).withColumn("flight_date", F.lit(None).cast("date"))
    log = corrections.archive_change_log(flights.unionByName(undated), source)
    assert {r.flight_date for r in log.collect()} == {day, None}
    # The days are picked before flights are dealt out and sorted.
    plan = log._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.rindex("RepartitionByExpression"):]


def test_applying_the_log_gives_the_merged_rows(spark, small_tables):
    flights = read_flights(spark, small_tables)
    source, _ = archive_source(read_table(spark, small_tables, "monthly_archives"))
    log = corrections.run_archive_change_log(spark, small_tables).collect()
    assert log and len({(*r[:4], r.column_name) for r in log}) == len(log)
    old = {tuple(r[k] for k in NATURAL_KEY): r.asDict() for r in upsert_corrections(flights, source.limit(0)).collect()}
    new = {tuple(r[k] for k in NATURAL_KEY): r.asDict() for r in upsert_corrections(flights, source).collect()}
    for r in log:
        row = old[tuple(r[k] for k in NATURAL_KEY)]
        assert str(row[r.column_name]) == str(r.old_value)
        row[r.column_name] = r.new_value
    for key, row in old.items():
        assert {k: str(v) for k, v in row.items() if k != "from_archive"} == {
            k: str(v) for k, v in new[key].items() if k != "from_archive"}


def test_all_rankings_rest_on_the_merged_flights_and_commit_at_once(spark, small_tables, monkeypatch):
    rows = corrections.run_refresh_all_rankings(spark, small_tables)
    first = sorted(map(tuple, rows.collect()), key=repr)
    merged = run_upsert_archive_corrections(spark, small_tables)
    assert [(r.rank, r.item, r.value) for r in rows.where("question = '1.1'").orderBy("rank").collect()] == [
        (r.rank, r.airport, r.flights) for r in rankings.top_airports(merged).orderBy("rank").collect()]
    want = sorted(map(tuple, rankings.top_carriers_by_route(merged).collect()))
    assert sorted((r.origin, r.dest, r.rank, r.item, r.value)
                  for r in rows.where("question = '2.3'").collect()) == want
    assert {r.question for r in rows.select("question").distinct().collect()} == {
        "1.1", "1.2", "1.3", "2.1", "2.2", "2.3"}
    assert sorted(map(tuple, corrections.run_refresh_all_rankings(spark, small_tables).collect()), key=repr) == first


def test_flights_are_deduplicated_once_for_all_rankings(spark, small_tables, monkeypatch):
    ranked, all_rankings = [], corrections.all_rankings
    monkeypatch.setattr(corrections, "all_rankings", lambda flights: ranked.append(flights) or all_rankings(flights))
    corrections.run_ranking_changes_after_merge(spark, small_tables)
    assert len(ranked) == 2
    for flights in ranked:
        assert "Aggregate" not in flights._jdf.queryExecution().optimizedPlan().toString()
