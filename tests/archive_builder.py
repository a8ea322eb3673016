"""Zip archives built in memory for ingest tests.

All flight values below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

LAYOUT_A = ("Year,Month,DayofMonth,DayOfWeek,FlightDate,UniqueCarrier,Carrier,TailNum,FlightNum,"
            "Origin,OriginCityName,Dest,DestCityName,CRSDepTime,DepTime,DepDelay,"
            "DepDelayMinutes,CRSArrTime,ArrTime,ArrDelay,ArrDelayMinutes,Cancelled,Diverted,"
            "Distance")
LAYOUT_B = ("FlightDate,DayOfWeek,Origin,Dest,UniqueCarrier,Carrier,FlightNum,DepTime,DepDelay,"
            "DepDelayMinutes,ArrTime,ArrDelay,ArrDelayMinutes,Cancelled,Diverted,CRSDepTime,"
            "OriginCityName,Distance,Month,Year")


def zipped(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


JULY = "\n".join([
    LAYOUT_A,
    '2008,7,1,2,2008-07-01,"EI","EI","N1",272,"OBQ","Holven, FM","GNJ","Garar, BD",1203,1203,'
    '0.00,0.00,1444,1438,-6.00,0.00,0.00,0.00,979',
    '2008,7,1,2,2008-07-01,"QK (1)","QK","N2",0268,"LKP","Kel, DY","RIW","Har, WY",1232,1230,'
    '-2.00,0.00,1359,,,,0.00,1.00,1865',
    '2008,7,2,3,2008-07-02,"EI","EI","N3",12,"OBQ","Holven, FM","GNJ","Garar, BD",1203',
    '2008,7,2,3,2008-07-02,"EI","EI","N4",13,"OBQ","Holven, FM,"GNJ","Garar, BD",1203,1203,'
    '0.00,0.00,1444,1438,-6.00,0.00,0.00,0.00,979',
    '2008,7,1,2,2008-07-01,"EI","EI","N1",272,"OBQ","Holven, FM","GNJ","Garar, BD",1203,1203,'
    '0.00,0.00,1444,1438,-6.00,0.00,0.00,0.00,979',
]) + "\n"

OCTOBER = "\n".join([
    LAYOUT_B,
    '2008-10-01,3,JZA,GAU,EI,EI,300,0608,-3.00,0.00,0713,-18,0,0.00,0.00,0611,"Pel, QZ",1362,10,2008',
    '2008-10-02,4,RIW,GGR,TI,TI,133,NA,NA,NA,NA,NA,NA,1.00,0.00,1856,"Har, WY",547,10,2008',
    '2008-13-02,4,RIW,GGR,TI,TI,134,1853,-3.00,0.00,2130,-8,0,0.00,0.00,1856,"Har, WY",547,10,2008',
    LAYOUT_B,
    "#### transfer interrupted ####",
])

NOVEMBER = LAYOUT_A + "\n" + JULY.splitlines()[1].replace("2008,7,1", "2008,11,1") + "\n"

EXPECTED_ROWS = [
    (1, dt.date(2008, 7, 1), 272, "OBQ", "GNJ", "EI", "EI", 1438, -6, 0, 1203, 0, 0, 2, 2008),
    (1, dt.date(2008, 7, 1), 268, "LKP", "RIW", "QK (1)", "QK", None, None, None, 1230, -2, 0, 2,
     2008),
    (1, dt.date(2008, 7, 1), 272, "OBQ", "GNJ", "EI", "EI", 1438, -6, 0, 1203, 0, 0, 2, 2008),
    (5, dt.date(2008, 10, 1), 300, "JZA", "GAU", "EI", "EI", 713, -18, 0, 608, -3, 0, 3, 2008),
    (5, dt.date(2008, 10, 2), 133, "RIW", "GGR", "TI", "TI", None, None, None, None, None, None,
     4, 2008),
]

EXPECTED_REJECTED = [
    (1, 4, "field_count"), (1, 5, "field_count"),
    (5, 4, "bad_date"), (5, 5, "bad_date"), (5, 6, "field_count"),
]


def archive_rows() -> list[tuple]:
    """``archive_id, path, modified_at, content`` for six landed archives."""
    base = dt.datetime(2008, 8, 1, 6, 0)
    return [
        (1, "/landing/ontime/2008/ontime_2008_7_d000.zip", base,
         zipped({"ontime_2008_7_d000.csv": JULY})),
        (2, "/landing/ontime/2008/ontime_2008_8_d000_retry.zip", base + dt.timedelta(days=1),
         zipped({"ontime_2008_8_d000_retry.csv": JULY})[:200]),
        (3, "/landing/ontime/2008/ontime_2008_9_d000.zip", base + dt.timedelta(days=2),
         zipped({"other.csv": JULY})),
        (5, "/landing/ontime/2008/ontime_2008_10_d000.zip", base + dt.timedelta(days=3),
         zipped({"ontime_2008_10_d000.csv": OCTOBER, "readme.html": "<html></html>"})),
        (6, "/landing/ontime/2008/ontime_2008_11_d000.zip", base + dt.timedelta(days=4),
         zipped({"ontime_2008_11_d000.csv": NOVEMBER})),
        (7, "/landing/ontime/2008/ontime_2008_12_d000.zip", base + dt.timedelta(days=5),
         b"not a zip at all"),
    ]


def archives(spark):
    return spark.createDataFrame(
        archive_rows(), "archive_id long, path string, modified_at timestamp, content binary")
