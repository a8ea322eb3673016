"""Readers and writers on small hand-made files."""

from __future__ import annotations

import datetime as dt
import os

from ontrack.sources.tables import scan_years, write_flights_by_year
from ontrack.sources.text import read_cleaned_text
from tests.flight_rows import edge_flights


def test_cleaned_text_reader_drops_headers_and_reads_missing_values(spark, scratch):
    path = os.path.join(scratch, "ontime_2008_01.txt")
    with open(path, "w") as fh:
        fh.write("record_no,FlightDate,FlightNum,Origin,Dest,UniqueCarrier,Carrier,ArrTime,"
                 "ArrDelay,ArrDelayMinutes,DepTime,DepDelay,DepDelayMinutes,DayOfWeek\n")
        fh.write("1,2008-01-07,10,AAA,BBB,C1 (1),C1,0900,-5,0,700,-2,0,1\n")
        fh.write("2,2008-01-07,11,AAA,BBB,C2,C2,NA,NA,NA,,12.00,12,1\n")
    rows = read_cleaned_text(spark, path).orderBy("record_no").collect()
    assert len(rows) == 2
    assert rows[0].unique_carrier == "C1 (1)" and rows[0].arr_time == 900
    assert rows[0].flight_date == dt.date(2008, 1, 7)
    assert rows[1].arr_time is None and rows[1].dep_time is None and rows[1].dep_delay == 12


def test_year_layout_round_trip(spark, scratch):
    flights = edge_flights(spark)
    path = os.path.join(scratch, "by_year")
    write_flights_by_year(flights, path)
    assert sorted(n for n in os.listdir(path) if n.startswith("year=")) == [
        "year=2007", "year=2008"]
    got = scan_years(spark.read.parquet(path), [2008]).drop("year")
    want = flights.where("year(flight_date) = 2008")
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(
        map(tuple, want.collect()))
