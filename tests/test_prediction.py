"""Predicted delays on made-up flights and on the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ontrack.plans.prediction import predict_arrival_delay
from ontrack.sources.tables import read_flights
from tests.conftest import tables_dir

SCHEMA = ("record_id long, flight_date date, unique_carrier string, origin string, dest string, "
          "day_of_week int, crs_dep_time int, arr_delay_minutes int")
OLD, NEW = dt.date(2007, 5, 1), dt.date(2008, 1, 1)


def predictions(flights):
    return {r.record_id: r.predicted_delay for r in predict_arrival_delay(flights).collect()}


def test_learns_from_earlier_years_only_and_covers_unknown_codes(spark):
    history = [(i, OLD, "AA" if i % 2 else "BB", "X", "Y", 1, 900, 20 if i % 2 else 4) for i in range(40_000)]
    planned = [(100_001, NEW, "AA", "X", "Y", 1, 930, None), (100_002, NEW, "BB", "X", "Y", 1, 900, 500),
               (100_003, NEW, "BB", "X", "Y", 1, 959, 0), (100_004, NEW, "ZZ", "Q", None, None, None, 7)]
    found = predictions(spark.createDataFrame(history + planned, SCHEMA))
    assert sorted(found) == [100_001, 100_002, 100_003, 100_004]
    assert 18 < found[100_001] < 20.5 and 3.5 < found[100_002] < 6
    assert found[100_002] == found[100_003] and 4 < found[100_004] < 20
    changed = [(*row[:-1], 9999) for row in planned]
    again = predictions(spark.createDataFrame(history + changed, SCHEMA))
    assert all(abs(again[k] - found[k]) < 1e-9 for k in found)


def test_nothing_to_learn_from_and_little_to_learn_from(spark):
    planned = (9, NEW, "AA", "X", "Y", 1, 900, 3)
    assert predictions(spark.createDataFrame([planned, (1, OLD, "AA", "X", "Y", 1, 900, None)], SCHEMA)) == {9: None}
    one = predictions(spark.createDataFrame([planned, (1, OLD, None, None, None, None, None, 12)], SCHEMA))
    assert abs(one[9] - 12) < 1e-9
    assert predictions(spark.createDataFrame([], SCHEMA)) == {}


def test_predictions_tell_late_flights_from_punctual_ones(spark):
    flights = read_flights(spark, tables_dir("sf0.1"))
    rows = predict_arrival_delay(flights).where("actual_delay is not null").cache()
    learned = flights.where(F.col("flight_date") < NEW).agg(F.avg("arr_delay_minutes")).first()[0]
    low, high = rows.approxQuantile("predicted_delay", [0.1, 0.9], 0.001)
    means = rows.agg(F.avg("predicted_delay"), F.avg(F.when(F.col("predicted_delay") >= high, F.col("actual_delay"))),
                     F.avg(F.when(F.col("predicted_delay") <= low, F.col("actual_delay")))).first()
    assert abs(means[0] / learned - 1) < 0.1
    assert means[1] >= 1.2 * means[2]
