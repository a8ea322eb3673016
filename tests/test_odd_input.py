"""Damaged deliveries, codes with spaces and far-off dates: none may stop a
run or change another row."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F
from ontrack.functions import normalize_code, parse_flight_date, parse_int
from ontrack.operators.fits import weibull_fit
from ontrack.plans import ingest
from ontrack.sources.text import read_result_tsv, write_result_tsv
from tests.archive_builder import JULY, archive_rows

SCHEMA = "archive_id long, path string, modified_at timestamp, content binary"


def zipped(name: str, text: str) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(name, text)
    return bytearray(out.getvalue())


def test_damaged_and_encrypted_archives_are_reported(spark, scratch):
    _, path, landed, _ = archive_rows()[0]
    name = path.rsplit("/", 1)[1].replace(".zip", ".csv")
    text = JULY if isinstance(JULY, str) else JULY.decode()
    damaged, encrypted = zipped(name, text), zipped(name, text)
    start = 30 + len(name)
    damaged[start:start + 12] = b"\xff" * 12
    # The flag that marks a member as encrypted, in both of its headers.
    encrypted[6] |= 1
    encrypted[encrypted.index(b"PK\x01\x02") + 8] |= 1
    rows = [(1, path, landed, damaged), (2, path, landed, encrypted), (3, path, landed, bytearray(b"no"))]
    run = ingest.ingest_archives(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert run.read_flights().count() == run.read_quarantine().count() == 0
    assert {r.status for r in run.summary().collect()} == {"unreadable"}


def test_an_unreadable_ledger_is_not_an_empty_one(spark, scratch):
    with open(f"{scratch}/_SUCCESS", "w"), open(f"{scratch}/part-0.parquet", "w") as broken:
        broken.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        ingest.read_committed(spark, scratch, scratch).count()


def test_numbers_dates_and_codes_are_read_strictly(spark):
    row = spark.createDataFrame([("12d", "12.00", "+12008-01-05", "\t aaa\n")], "a string, b string, c string, d string")
    got = row.select(parse_int("a"), parse_int("b"), parse_flight_date("c"), normalize_code("d")).first()
    assert tuple(got) == (None, 12, None, "AAA")


def test_result_text_keeps_spaces_in_codes(spark, scratch):
    rows = [(" AAA ", 1), ("AAA", 2)]
    write_result_tsv(spark.createDataFrame(rows, "code string, n int"), f"{scratch}/out")
    assert sorted(map(tuple, read_result_tsv(spark, f"{scratch}/out", "code string, n int").collect())) == rows


def test_an_unsettled_fit_is_no_estimate(spark):
    values = spark.range(1, 50).select((F.col("id") * F.col("id")).alias("x"))
    assert weibull_fit(values, max_iter=1).first().shape is None
    assert weibull_fit(values).first().shape > 0
