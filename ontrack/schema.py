"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The natural key of a flight record; nulls compare equal.
NATURAL_KEY = ["flight_date", "unique_carrier", "flight_num", "origin"]

# Columns of the historical flights table as loaded.
FLIGHT_COLUMNS = [
    "record_id", "source_file", "flight_date", "flight_num", "origin", "dest",
    "unique_carrier", "carrier", "crs_dep_time", "dep_time", "dep_delay",
    "dep_delay_minutes", "arr_time", "arr_delay", "arr_delay_minutes",
    "cancelled", "diverted", "day_of_week", "loaded_at",
]

# The thirteen value fields of the cleaned flights layout, in file order.
CLEAN_VALUE_COLUMNS = [
    "flight_date", "flight_num", "origin", "dest", "unique_carrier", "carrier",
    "arr_time", "arr_delay", "arr_delay_minutes", "dep_time", "dep_delay",
    "dep_delay_minutes", "day_of_week",
]

# Integer fields of the cleaned layout.
CLEAN_INT_COLUMNS = [
    "flight_num", "arr_time", "arr_delay", "arr_delay_minutes", "dep_time",
    "dep_delay", "dep_delay_minutes", "day_of_week",
]

# Archive header names for each cleaned column.
ARCHIVE_HEADER_NAMES = {
    "flight_date": "FlightDate",
    "flight_num": "FlightNum",
    "origin": "Origin",
    "dest": "Dest",
    "unique_carrier": "UniqueCarrier",
    "carrier": "Carrier",
    "arr_time": "ArrTime",
    "arr_delay": "ArrDelay",
    "arr_delay_minutes": "ArrDelayMinutes",
    "dep_time": "DepTime",
    "dep_delay": "DepDelay",
    "dep_delay_minutes": "DepDelayMinutes",
    "day_of_week": "DayOfWeek",
}

CLEAN_TEXT_SCHEMA = T.StructType(
    [T.StructField("record_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CLEAN_VALUE_COLUMNS]
)

INGESTED_COLUMNS = ["archive_id", *CLEAN_VALUE_COLUMNS, "year"]

FLIGHTS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("flight_date", T.DateType()),
    T.StructField("flight_num", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("unique_carrier", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("crs_dep_time", T.IntegerType()),
    T.StructField("dep_time", T.IntegerType()),
    T.StructField("dep_delay", T.IntegerType()),
    T.StructField("dep_delay_minutes", T.IntegerType()),
    T.StructField("arr_time", T.IntegerType()),
    T.StructField("arr_delay", T.IntegerType()),
    T.StructField("arr_delay_minutes", T.IntegerType()),
    T.StructField("cancelled", T.BooleanType()),
    T.StructField("diverted", T.BooleanType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("x", T.StringType()),
    T.StructField("y", T.StringType()),
    T.StructField("z", T.StringType()),
    T.StructField("travel_date", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

ARCHIVES_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])
