"""Rankings on hand-written flights with known answers."""

from __future__ import annotations

import pytest

from ontrack.plans import rankings as R
from tests.flight_rows import edge_flights


@pytest.fixture(scope="module")
def flights(spark):
    return edge_flights(spark).cache()


def pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_top_airports_ties_descend_and_self_loops_count_twice(flights):
    assert pairs(R.top_airports(flights), "airport", "flights") == [
        ("BBB", 11), ("CCC", 6), ("AAA", 6), ("DDD", 3)]


def test_top_n_is_prefix_of_top_n_plus_one(flights):
    for n in range(1, 4):
        assert pairs(R.top_airports(flights, n), "airport") == pairs(
            R.top_airports(flights, n + 1), "airport")[:n]


def test_traffic_sums_to_twice_the_rows(flights):
    total = R.airport_traffic_ranked(flights).agg({"flights": "sum"}).first()[0]
    assert total == 2 * flights.count()


def test_top_carriers_skip_and_zero_rules(flights):
    assert pairs(R.top_carriers(flights), "unique_carrier", "arrival_delay_avg") == [
        ("C1", 3.0), ("C3 (1)", 3.0), ("C2", 10.0)]
    assert pairs(R.top_carriers(flights, missing="zero"), "unique_carrier",
                 "arrival_delay_avg") == [("C4", 0.0), ("C1", 3.0), ("C3 (1)", 3.0), ("C2", 8.0)]


def test_weekday_labels_iso_and_legacy(flights):
    iso = pairs(R.top_weekdays(flights), "weekday", "arrival_delay_avg")
    assert [w for w, _ in iso] == ["TUE", "WED", "MON"]
    assert iso[0][1] == 3.0 and iso[1][1] == 5.5 and abs(iso[2][1] - 6.6) < 1e-12
    legacy = pairs(R.top_weekdays(flights, labels="legacy"), "weekday")
    assert [w for (w,) in legacy] == ["MON", "TUE", "SUN"]


def test_weekday_codes_outside_range_are_invalid(spark):
    df = spark.createDataFrame([(0, 5), (8, 7), (None, 9), (3, 1)],
                               "day_of_week int, arr_delay_minutes int")
    got = pairs(R.top_weekdays(df), "weekday", "arrival_delay_avg")
    assert got == [("WED", 1.0), ("INV", 7.0)]


def test_carriers_by_origin_and_cut_inside_tie(flights):
    at_bbb = R.top_carriers_by_origin(flights).where("origin = 'BBB'")
    assert pairs(at_bbb, "unique_carrier", "dep_delay_avg") == [
        ("C2", 3.0), ("C1", 4.0), ("C3 (1)", 4.0), ("C4", 30.0)]
    cut = R.top_carriers_by_origin(flights, n=2).where("origin = 'BBB'")
    assert pairs(cut, "unique_carrier") == [("C2",), ("C1",)]


def test_destinations_by_origin_skip_nulls(flights):
    at_aaa = R.top_destinations_by_origin(flights).where("origin = 'AAA'")
    assert pairs(at_aaa, "dest", "dep_delay_avg") == [("DDD", 0.0), ("BBB", 3.75)]


def test_carriers_by_route_drop_groups_without_mean(flights):
    route = R.top_carriers_by_route(flights).where("origin = 'BBB' AND dest = 'CCC'")
    assert pairs(route, "unique_carrier", "arrival_delay_avg") == [
        ("C3 (1)", 3.0), ("C2", 5.0), ("C1", 6.0)]


def test_rankings_survive_repartitioning(flights):
    a = R.top_carriers_by_route(flights).collect()
    b = R.top_carriers_by_route(flights.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
