"""Importance of airports, stopovers, planning ahead and the reliability of rankings."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ontrack.plans import corrections, network, planning, quality, reliability
from tests.flight_rows import edge_flights, requests


def importance_by_solving(routes: list[tuple[str, str]]) -> dict[str, float]:
    codes = sorted({c for route in routes for c in route if c})
    n = len(codes)
    moves = np.zeros((n, n))
    for a, b in routes:
        if a and b:
            moves[codes.index(b), codes.index(a)] += 1
    for j in range(n):
        moves[:, j] = moves[:, j] / moves[:, j].sum() if moves[:, j].any() else 1 / n
    p = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return dict(zip(codes, p, strict=True))


@pytest.mark.parametrize("routes", [
    [("A", "B"), ("A", "B"), ("A", "C"), ("B", "A"), ("C", "C"), ("D", "A"), ("A", "E"), (None, "F"), ("E", None)],
    [("A", "B"), ("B", "A"), ("B", "C"), ("C", "B")],
    [("A", "A")],
])
def test_importance_solves_its_equation(spark, routes):
    flights = spark.createDataFrame(routes, "origin string, dest string")
    for rows in (flights, flights.unionByName(flights)):
        found = network.airport_importance(rows).orderBy("rank").collect()
        want = importance_by_solving(routes)
        assert {r.airport: r.importance for r in found} == pytest.approx(want, rel=1e-9)
        assert [r.rank for r in found] == list(range(1, len(want) + 1))
        assert sum(r.importance for r in found) == pytest.approx(1)


def test_no_flights_give_no_rows(spark):
    none, asked = edge_flights(spark).limit(0), requests(spark, [("AAA", "BBB", "CCC", "1/7/2008")])
    assert network.airport_importance(none).collect() == []
    assert network.best_stopovers(none).collect() == []
    assert reliability.carrier_ranking_history(none).collect() == []
    assert reliability.route_ranking_certainty(none).collect() == []
    assert planning.plan_trips_from_history(none, asked).collect() == []
    assert [tuple(r)[5:] for r in planning.nearest_dates_for_unserved_trips(none, asked).collect()] == [
        (None, None, None)]


def test_a_stopover_is_neither_start_nor_end(spark):
    found = [tuple(r) for r in network.best_stopovers(edge_flights(spark)).collect()]
    # Morning flights to BBB were -5 (counted as 0), 20 and 10 minutes late, those on to CCC 9, 3, 3 and 10.
    assert found == [("AAA", "CCC", 1, "BBB", 10.0, 6.25, 16.25)]


def test_nearest_date_prefers_the_earlier_of_two(spark):
    flights = edge_flights(spark)
    apart = flights.where("flight_date = '2008-01-07' AND flight_num = 10 OR flight_num = 20")
    later = apart.withColumn("flight_date", F.date_add("flight_date", 4)).withColumn(
        "arr_delay_minutes", F.lit(1))
    asked = requests(spark, [("aaa ", "bbb", "CCC", "1/9/2008"), ("AAA", "BBB", "CCC", "1/10/2008"),
                             ("AAA", "BBB", "CCC", "1/7/2008"), ("AAA", "CCC", "BBB", "1/7/2008"),
                             ("AAA", "BBB", "CCC", "1/10/2008"), ("AAA", "", "CCC", "1/7/2008")])
    found = planning.nearest_dates_for_unserved_trips(apart.unionByName(later), asked).orderBy("request_id")
    assert [(r.request_id, r.nearest_date, r.days_off, r.total_delay) for r in found.collect()] == [
        (1, dt.date(2008, 1, 7), -2, 9), (2, dt.date(2008, 1, 11), 1, 2), (4, None, None, None),
        (5, dt.date(2008, 1, 11), 1, 2)]
    # Requests meet lists of days: nothing is sorted that has a row for each trip and day.
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_plans_ignore_what_happens_from_the_day_on(spark):
    flights = edge_flights(spark).withColumn("crs_dep_time", F.coalesce("dep_time", F.lit(1000)))
    asked = requests(spark, [("AAA", "BBB", "CCC", "1/7/2008")])
    changed = flights.withColumn("arr_delay_minutes", F.when(
        F.col("flight_date") < "2008-01-07", F.col("arr_delay_minutes")))
    for rows in (flights, changed):
        found = planning.plan_trips_from_history(rows, asked).orderBy("leg", "rank").collect()
        assert [(r.leg, r.flightno, r.past_flights, r.expected_delay) for r in found] == [
            (1, 13, 1, 10.0), (1, 11, 1, 10.0), (1, 10, 0, None),
            (2, 20, 0, None), (2, 24, 0, None), (2, 21, 0, None)]


def test_last_month_of_the_history_is_the_deduplicated_ranking(spark, small_tables):
    history = reliability.run_carrier_ranking_history(spark, small_tables)
    last = history.agg(F.max("known_until")).first()[0]
    now = (quality.run_dedupe_flight_records(spark, small_tables).groupBy("unique_carrier")
           .agg(F.count("*"), F.avg("arr_delay_minutes")))
    assert sorted(tuple(r)[1:4] for r in history.where(F.col("known_until") == last).collect()) == sorted(
        map(tuple, now.collect()))


def test_places_lie_between_best_and_worst(spark, small_tables):
    places = reliability.run_route_ranking_certainty(spark, small_tables)
    assert places.where("best_rank > rank OR rank > worst_rank").isEmpty()
    assert not places.where("best_rank < worst_rank").isEmpty()


def test_changes_turn_the_old_rankings_into_the_new(spark, small_tables):
    def listed(rows):
        return {(r.question, r.origin, r.dest, r.item): (r.rank, r.value) for r in rows.collect()}

    before = listed(corrections.all_rankings(quality.run_dedupe_flight_records(spark, small_tables)))
    after = listed(corrections.run_refresh_all_rankings(spark, small_tables))
    changes = corrections.run_ranking_changes_after_merge(spark, small_tables).collect()
    assert changes
    for r in changes:
        key = (r.question, r.origin, r.dest, r.item)
        assert before.pop(key, (None, None)) == (r.old_rank, r.old_value) != (r.new_rank, r.new_value)
        if r.new_rank is not None:
            before[key] = (r.new_rank, r.new_value)
    assert before == after
