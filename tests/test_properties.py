"""Property checks of the scalar parsers and ranking laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ontrack.functions import parse_int, parse_request_date, weekday_label
from ontrack.operators.ranking import largest_n, top_n_per_group
from pyspark.sql import functions as F

SETTINGS = settings(max_examples=25, deadline=None)


@SETTINGS
@given(st.lists(st.integers(min_value=-999, max_value=9999), min_size=1, max_size=20))
def test_parse_int_reads_plain_padded_and_decimal_forms(spark, values):
    texts = []
    for v in values:
        texts += [str(v), f"{v}.00", f" {v} "]
        if v >= 0:
            texts.append(f"{v:05d}")
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_int("s")).collect()]
    expected = []
    for v in values:
        expected += [v, v, v] + ([v] if v >= 0 else [])
    assert got == expected


@SETTINGS
@given(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)),
       st.booleans(), st.booleans())
def test_request_dates_with_or_without_zero_padding(spark, day, pad_month, pad_day):
    month = f"{day.month:02d}" if pad_month else str(day.month)
    dom = f"{day.day:02d}" if pad_day else str(day.day)
    df = spark.createDataFrame([(f"{month}/{dom}/{day.year}",)], "s string")
    assert df.select(parse_request_date("s")).first()[0] == day


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=10)), max_size=15))
def test_weekday_labels_cover_every_code(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "c int")
    labels = [r[0] for r in df.select(weekday_label("c")).collect()]
    names = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]
    assert labels == [names[c - 1] if c is not None and 1 <= c <= 7 else "INV" for c in codes]


@SETTINGS
@given(st.dictionaries(st.text("ABCDEFGH", min_size=1, max_size=3),
                       st.integers(min_value=1, max_value=50), min_size=1, max_size=12),
       st.integers(min_value=1, max_value=6))
def test_top_n_is_a_prefix_of_top_n_plus_one(spark, counts, n):
    df = spark.createDataFrame(list(counts.items()), "airport string, flights long")
    a = [r.airport for r in largest_n(df, "flights", "airport", n).orderBy("rank").collect()]
    b = [r.airport for r in largest_n(df, "flights", "airport", n + 1).orderBy("rank").collect()]
    assert a == b[:n]
    by_code_desc = sorted(counts.items(), key=lambda kv: kv[0], reverse=True)
    expected = sorted(by_code_desc, key=lambda kv: -kv[1])
    assert a == [k for k, _ in expected][:n]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["AAA", "BBB"]), st.sampled_from(["C1", "C2", "C3"]),
                          st.integers(min_value=0, max_value=5)), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=3))
def test_per_group_limit_keeps_at_most_n_rows(spark, rows, n):
    df = spark.createDataFrame(rows, "origin string, carrier string, v int")
    ranked = top_n_per_group(df, ["origin"], [F.col("v").asc(), F.col("carrier").asc()], n)
    for origin in {r[0] for r in rows}:
        got = [(r.v, r.carrier) for r in ranked.where(F.col("origin") == origin)
               .orderBy("rank").collect()]
        want = sorted((v, c) for o, c, v in rows if o == origin)[:n]
        assert got == want
