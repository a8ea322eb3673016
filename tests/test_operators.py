"""Operators against brute-force versions."""

from __future__ import annotations

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from ontrack.operators.dedupe import latest_per_key
from ontrack.operators.numbering import number_rows
from ontrack.operators.validity import describe_on_date, validity_segments
from ontrack.plans.approximate import approx_top_airports
from ontrack.plans.rankings import top_airports
from ontrack.sources.tables import read_flights


def test_number_rows_matches_sorted_enumeration(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c", None]), rng.randint(0, 50), rng.choice([None, "x", "y"]))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, s string").repartition(7)
    got = number_rows(df, ["g"], [F.col("v").asc(), F.col("s").asc_nulls_first()], "n").collect()
    by_group = collections.defaultdict(list)
    for r in got:
        by_group[r.g].append((r.n, r.v, r.s))
    for g, items in by_group.items():
        items.sort()
        assert [n for n, _, _ in items] == list(range(1, len(items) + 1))
        keys = [(v, "" if s is None else "~" + s) for _, v, s in items]
        assert keys == sorted(keys)


def test_approx_top_airports_within_bound(spark, small_tables):
    flights = read_flights(spark, small_tables)
    exact = {r.airport: r.flights for r in top_airports(flights, 400).collect()}
    total = sum(exact.values())
    approx = approx_top_airports(flights).collect()
    assert [r.rank for r in approx] == list(range(1, 11))
    for r in approx:
        assert abs(exact[r.airport] - r.flights) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {a for a, c in exact.items() if c > tenth + 0.002 * total}
    assert must <= {r.airport for r in approx}


def test_validity_segments_pick_latest_valid_row(spark):
    # Made-up descriptions: overlapping periods for AAA, a rename for BBB.
    names = spark.createDataFrame([
        (1, "AAA", "Old A", dt.date(2000, 1, 1), None),
        (2, "AAA", "New A", dt.date(2008, 1, 1), dt.date(2008, 6, 1)),
        (3, "BBB", "B one", dt.date(2000, 1, 1), dt.date(2007, 1, 1)),
        (4, "BBB", "B two", dt.date(2007, 1, 1), None),
    ], "airport_id long, code string, description string, valid_from date, valid_to date")
    facts = spark.createDataFrame([
        (1, "AAA", dt.date(2007, 12, 31)), (2, "AAA", dt.date(2008, 3, 1)),
        (3, "AAA", dt.date(2008, 6, 1)), (4, "BBB", dt.date(2006, 12, 31)),
        (5, "BBB", dt.date(2007, 1, 1)), (6, "CCC", dt.date(2007, 1, 1)),
        (7, "AAA", dt.date(1999, 1, 1))], "id long, code string, d date")
    out = describe_on_date(facts, validity_segments(names, "airport_id"), "code", "d", "name")
    got = {r.id: r.name for r in out.collect()}
    assert got == {1: "Old A", 2: "New A", 3: "Old A", 4: "B one", 5: "B two", 6: None,
                   7: None}


def test_sampled_carrier_delays_are_close_to_exact(spark):
    import os
    from ontrack.plans.approximate import SAMPLE_FRACTION, approx_carrier_delay_sampled
    from ontrack.plans.rankings import top_carriers
    flights = read_flights(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    est = {r.unique_carrier: r for r in approx_carrier_delay_sampled(flights).collect()}
    exact = {r.unique_carrier: r.arrival_delay_avg for r in top_carriers(flights, 100).collect()}
    values = flights.where("arr_delay_minutes IS NOT NULL AND unique_carrier IS NOT NULL").count()
    sampled = sum(r.sampled_values for r in est.values())
    assert SAMPLE_FRACTION >= 0.01 and sampled >= 0.01 * values
    assert sorted(r.rank for r in est.values()) == list(range(1, len(est) + 1))
    for carrier, r in est.items():
        if r.sampled_values >= 500:
            assert abs(r.arrival_delay_avg - exact[carrier]) < 3.0


def test_rows_are_dealt_by_key_before_they_are_sorted_for_the_latest(spark):
    rows = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new"), (None, 1, "x"), (None, 3, "y")],
                                 "k string, at int, v string")
    latest = latest_per_key(rows, ["k"], ["at"])
    assert sorted(latest.collect(), key=repr) == [("a", 2, "new"), (None, 3, "y")]
    before_dealing = latest._jdf.queryExecution().sparkPlan().toString()
    before_dealing = before_dealing[before_dealing.index("Exchange"):]
    assert "Aggregate" not in before_dealing and "Sort" not in before_dealing
