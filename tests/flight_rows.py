"""Small flight tables written by hand for exact expectations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ontrack.schema import FLIGHTS_SCHEMA

# record_no, date, flight, origin, dest, unique_carrier, carrier, arr_time, arr_delay,
# arr_delay_minutes, dep_time, dep_delay, dep_delay_minutes, day_of_week
EDGE_ROWS = """\
1,2008-01-07,10,AAA,BBB,C1,C1,900,-5,0,700,-2,0,1
2,2008-01-07,11,AAA,BBB,C2,C2,1400,20,20,1159,10,10,1
3,2008-01-07,12,AAA,BBB,C1,C1,1400,0,0,1200,0,0,1
4,2008-01-07,13,AAA,BBB,C2,C2,NA,NA,NA,NA,NA,NA,1
5,2008-01-09,20,BBB,CCC,C1,C1,1500,9,9,1201,4,4,3
6,2008-01-09,21,BBB,CCC,C3 (1),C3,2000,3,3,1800,4,4,3
7,2008-01-09,22,BBB,CCC,C2,C2,1400,0,0,1200,0,0,3
8,2008-01-08,23,BBB,CCC,C1,C1,1700,3,3,1500,4,4,2
9,2008-01-09,24,BBB,CCC,C4,C4,,,,1600,30,30,3
10,2007-12-31,30,AAA,BBB,C2,C2,1000,10,10,800,5,5,1
11,2008-01-02,31,BBB,CCC,C2,C2,2100,10,10,1900,6,6,3
12,2008-01-07,40,DDD,DDD,C1,C1,1100,3,3,1000,0,0,1
13,2008-01-08,41,AAA,DDD,C1,C1,1100,3,3,900,0,0,2
"""


def _int(v: str):
    return None if v in ("", "NA") else int(v)


def edge_flights(spark: SparkSession) -> DataFrame:
    rows = []
    loaded = dt.datetime(2008, 2, 1, 6, 0, 0)
    for line in EDGE_ROWS.strip().splitlines():
        f = line.split(",")
        rows.append((
            int(f[0]), "edge.csv", dt.date.fromisoformat(f[1]), int(f[2]), f[3], f[4], f[5],
            f[6], None, _int(f[10]), _int(f[11]), _int(f[12]), _int(f[7]), _int(f[8]),
            _int(f[9]), f[10] in ("", "NA"), False, int(f[13]), loaded))
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def requests(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        [(i, x, y, z, d, dt.datetime(2008, 3, 1) + dt.timedelta(minutes=i))
         for i, (x, y, z, d) in enumerate(rows, start=1)],
        "request_id long, x string, y string, z string, travel_date string, "
        "submitted_at timestamp")
