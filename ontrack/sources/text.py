"""Text layouts: tab-separated result files and the cleaned comma layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontrack.functions import parse_flight_date, parse_int
from ontrack.schema import CLEAN_INT_COLUMNS, CLEAN_TEXT_SCHEMA, CLEAN_VALUE_COLUMNS


def write_result_tsv(df: DataFrame, path: str) -> None:
    """Replace a result folder with headerless tab-separated rows.

    Text is written as it is, without quotes or escapes, and null as an empty field.
    Doubles are written in Java's shortest round-trip form, so reading the
    file back gives the same values."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.mode("overwrite").text(path)


def read_result_tsv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read every part file of a tab-separated result, naming and typing the
    columns from ``schema``.  An empty text field is an empty text."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    parts = F.split("value", "\t", -1)
    return spark.read.text(path).select(*[
        F.get(parts, F.lit(i)).try_cast(field.dataType).alias(field.name) for i, field in enumerate(fields)])


def parse_result_lines(lines: DataFrame, names: list[str], types: dict[str, str],
                       text_col: str = "value") -> DataFrame:
    """Typed rows from raw result lines split at tabs only.

    A line that does not split into exactly ``len(names)`` fields, or whose
    typed fields do not parse, becomes a row of nulls, so one bad line never
    stops a load.  Codes such as ``XX (1)`` stay whole; means may use an
    exponent."""
    parts = F.split(F.col(text_col), "\t", -1)
    typed: dict[str, Column] = {}
    for i, name in enumerate(names):
        raw = parts.getItem(i)
        kind = types.get(name, "string")
        typed[name] = raw if kind == "string" else F.trim(raw).try_cast(kind)
    ok = F.size(parts) == len(names)
    for name, kind in types.items():
        if kind != "string":
            ok = ok & typed[name].isNotNull()
    return lines.select(*[F.when(ok, typed[n]).alias(n) for n in names])


def cleaned_line(df: DataFrame, record_no: str = "record_no") -> Column:
    """One line of the cleaned layout: record number, then the thirteen value
    fields joined by commas, unquoted, null written ``NA``."""
    fields = [F.col(record_no).cast("string")]
    for c in CLEAN_VALUE_COLUMNS:
        v = F.date_format(c, "yyyy-MM-dd") if c == "flight_date" else F.col(c).cast("string")
        fields.append(F.coalesce(v, F.lit("NA")))
    return F.concat_ws(",", *fields)


def read_cleaned_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed positional read of the cleaned comma layout.

    ``NA`` and empty fields become null; a line whose date field is the
    literal ``FlightDate`` (a header) is dropped."""
    raw = (spark.read.schema(CLEAN_TEXT_SCHEMA)
           .option("header", "false").option("nullValue", "NA")
           .option("emptyValue", None).option("quote", "\u0000")
           .option("mode", "PERMISSIVE").csv(path))
    raw = raw.where(F.col("flight_date").isNull() | (F.col("flight_date") != "FlightDate"))
    out = [F.col("record_no")]
    for c in CLEAN_VALUE_COLUMNS:
        if c == "flight_date":
            out.append(parse_flight_date(c).alias(c))
        elif c in CLEAN_INT_COLUMNS:
            out.append(parse_int(c).alias(c))
        else:
            out.append(F.when(F.col(c) != "", F.col(c)).alias(c))
    return raw.select(*out)
