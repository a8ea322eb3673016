"""Quality jobs on hand-made records."""

from __future__ import annotations

import datetime as dt

import pytest

from ontrack.plans import quality as Q
from ontrack.schema import FLIGHT_COLUMNS, FLIGHTS_SCHEMA


def flight(record_id, date, num, origin, carrier, loaded, arr_delay=5, dest="BBB",
           source="f1.csv", dep_time=800, arr_time=1000, day=None, dep_delay=3,
           dep_minutes=3, arr_minutes=None):
    d = dt.date.fromisoformat(date) if date else None
    return (record_id, source, d, num, origin, dest, carrier, carrier, 800, dep_time, dep_delay,
            dep_minutes, arr_time, arr_delay,
            arr_minutes if arr_minutes is not None else (max(arr_delay, 0)
                                                         if arr_delay is not None else None),
            False, False, day if day is not None else (d.isoweekday() if d else 1),
            dt.datetime.fromisoformat(loaded))


@pytest.fixture(scope="module")
def records(spark):
    # Made-up loads: a redelivery with a corrected delay, a double load, a
    # null carrier key repeated, and odd field values.
    rows = [
        flight(1, "2008-01-07", 10, "AAA", "C1", "2008-02-20 06:00:00", 5),
        flight(2, "2008-01-07", 10, "AAA", "C1", "2008-06-01 06:00:00", 9, source="f1_r2.csv"),
        flight(3, "2008-01-08", 11, "AAA", "C1", "2008-02-20 06:00:00", 1),
        flight(4, "2008-01-08", 11, "AAA", "C1", "2008-02-20 06:00:00", 1),
        flight(5, "2008-01-09", 12, "BBB", None, "2008-02-20 06:00:00", None, dest="BBB"),
        flight(6, "2008-01-09", 12, "BBB", None, "2008-02-21 06:00:00", None, dest="BBB",
               dep_time=2460, day=9, dep_delay=-4, dep_minutes=4),
    ]
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA).cache()


def test_dedupe_keeps_latest_and_collapses_null_keys(records):
    out = Q.dedupe_flight_records(records)
    assert out.columns == FLIGHT_COLUMNS
    assert sorted(r.record_id for r in out.collect()) == [2, 4, 6]


def test_corrections_audit(records):
    rows = {r.flight_num: r for r in Q.corrections_audit(records).collect()}
    assert rows[10].copies == 2 and rows[10].first_arr_delay == 5
    assert rows[10].last_arr_delay == 9 and rows[10].changed
    assert rows[11].changed is False
    assert rows[12].changed is True and rows[12].unique_carrier is None


def test_late_record_report(records):
    rows = {r.source_file: r for r in Q.late_record_report(records).collect()}
    # first day of the month after January 2008 is 2008-02-01; 60 days later is 2008-04-01
    assert rows["f1_r2.csv"].late_rows == 1 and rows["f1.csv"].late_rows == 0
    assert rows["f1_r2.csv"].max_lag_days == (dt.date(2008, 6, 1) - dt.date(2008, 1, 7)).days


def test_validate_flight_records(records):
    rows = {r.source_file: r for r in Q.validate_flight_records(records).collect()}
    f1 = rows["f1.csv"]
    assert f1.row_count == 5 and f1.missing_arrival == 2 and f1.self_loops == 2
    assert f1.bad_time == 1 and f1.weekday_mismatch == 1 and f1.bad_clamp == 1
    assert f1.repeated_keys == 5
    assert rows["f1_r2.csv"].repeated_keys == 1
    checks = {(r.record_id, r.check) for r in Q.failing_records(records).collect()}
    assert (6, "bad_time") in checks and (1, "repeated_keys") in checks
