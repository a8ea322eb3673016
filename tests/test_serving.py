"""Lookup tables, load scripts and result text."""

from __future__ import annotations

import glob
import os


from pyspark.sql import functions as F

from ontrack.plans.rankings import top_carriers_by_route
from ontrack.plans.serving import (ROUTE_RESULT_NAMES, ROUTE_RESULT_TYPES, lookup_codes,
                                   ranking_inserts, run_lookup_carriers_for_origin)
from ontrack.sources.serving import (committed_versions, lookup_keys, plain_decimal,
                                     publish_table, read_published, write_load_script)
from ontrack.sources.text import parse_result_lines, read_result_tsv, write_result_tsv
from tests.flight_rows import edge_flights


def test_second_publish_leaves_no_old_rows(spark, scratch):
    path = f"{scratch}/lookup"
    first = spark.createDataFrame([("AAA", 1, "C1"), ("BBB", 1, "C2")],
                                  "origin string, rank int, unique_carrier string")
    second = spark.createDataFrame([("CCC", 1, "C3")], "origin string, rank int, unique_carrier string")
    publish_table(first, path, ["origin", "rank"])
    publish_table(second, path, ["origin", "rank"])
    assert [tuple(r) for r in read_published(spark, path).collect()] == [("CCC", 1, "C3")]
    assert len(committed_versions(spark, path)) == 2


def test_unfinished_publish_is_invisible(spark, scratch):
    path = f"{scratch}/lookup"
    rows = spark.createDataFrame([("AAA", 1)], "origin string, rank int")
    publish_table(rows, path, ["origin"])
    # rows written without a commit marker, as after a stop mid-publish
    spark.createDataFrame([("ZZZ", 9)], "origin string, rank int").write.parquet(
        f"{path}/v=999999999999999-unfinished")
    assert [tuple(r) for r in read_published(spark, path).collect()] == [("AAA", 1)]


def test_lookup_returns_only_requested_keys(spark):
    table = spark.createDataFrame([("AAA", 1), ("AAA", 2), ("BBB", 1)], "origin string, rank int")
    keys = spark.createDataFrame([("AAA",), ("AAA",), ("ZZZ",)], "origin string")
    assert sorted(tuple(r) for r in lookup_keys(table, keys).collect()) == [("AAA", 1), ("AAA", 2)]


def test_insert_statements_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [("O'H", "BBB", "C1 (1)", 1 / 3), ("AAA", "BBB", "C2", 123456.789), ("A", "B", "C", 5e-5),
         ("A", "B", "D", 0.0)],
        "origin string, dest string, unique_carrier string, arrival_delay_avg double")
    rows = ranking_inserts(df).collect()
    for r in rows:
        assert r.statement.startswith("INSERT INTO mykeyspace.results3 (origin, dest, "
                                      "unique_carrier, arrival_delay_avg) VALUES(")
        number = r.statement.rsplit(", ", 1)[1].rstrip(");")
        assert "E" not in number and float(number) == r.arrival_delay_avg
    quoted = [r.statement for r in rows if r.origin == "O'H"][0]
    assert "VALUES('O''H', 'BBB', 'C1 (1)', " in quoted
    write_load_script(ranking_inserts(df), "mykeyspace.results3", f"{scratch}/script")
    parts = sorted(glob.glob(os.path.join(scratch, "script", "part-*")))
    lines = [line for p in parts for line in open(p).read().splitlines()]
    assert lines[0] == "truncate mykeyspace.results3;" and len(lines) == 5


def test_numbers_are_plain_and_exact_at_every_size(spark):
    values = [0.0, 0.1, 7.0, 12.5, 1e7, 12345678901.5, 1.7e300, 5e-324, 1e-14, -2.5e-7, -3e20]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", plain_decimal("x").alias("text"))
    for r in df.collect():
        assert "E" not in r.text and "." in r.text and float(r.text) == r.x


def test_lookups_read_the_published_table(spark, small_tables):
    first = run_lookup_carriers_for_origin(spark, small_tables)
    again = run_lookup_carriers_for_origin(spark, small_tables)
    assert not any("ontime_flights" in f for f in again.select("origin", "rank").inputFiles()
                   if "/lookup/" not in f)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    code = first.first().origin
    rows = lookup_codes(spark, small_tables, "carriers_by_origin", f" {code.lower()}\t").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and rows[0].origin == code


def test_result_text_round_trip_and_bad_lines(spark, scratch):
    ranked = top_carriers_by_route(edge_flights(spark))
    path = f"{scratch}/tsv"
    write_result_tsv(ranked, path)
    back = read_result_tsv(spark, path, ranked.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ranked.collect()))
    lines = spark.read.text(path).unionByName(spark.createDataFrame(
        [("AAA\tBBB\t1\tXX (1)\t1.5E-3",), ("AAA\tBBB\t1",), ("AAA\tBBB\tx\tC1\t2.0",)],
        "value string"))
    parsed = parse_result_lines(lines, ROUTE_RESULT_NAMES, ROUTE_RESULT_TYPES).collect()
    assert len(parsed) == ranked.count() + 3
    assert ("AAA", "BBB", 1, "XX (1)", 0.0015) in [tuple(r) for r in parsed]
    assert sum(1 for r in parsed if r.origin is None) == 2


def test_arguments_find_one_airport_or_route(spark, small_tables):
    from ontrack.plans.serving import run_lookup_rankings_for_arguments as look_up
    busiest = sorted(map(tuple, look_up(spark, small_tables).collect()), key=repr)
    origin, dest = busiest[0][1], [r[2] for r in busiest if r[0] == "carriers_by_route"]
    assert {r[1] for r in busiest} == {origin} and len(set(dest)) <= 1
    alone = look_up(spark, small_tables, f" {origin.lower()}\n").collect()
    assert sorted(map(tuple, alone), key=repr) == [r for r in busiest if r[0] != "carriers_by_route"]
    assert look_up(spark, small_tables, "???", "!!!").count() == 0


def test_codes_pass_through_result_text_unchanged(spark, scratch):
    from ontrack.plans.rankings import run_top_airports
    from ontrack.plans.serving import run_read_ranking_results
    # Made-up codes: empty, with quotes and a backslash, with spaces around.
    codes = ["", 'A"B', '"', "C\\", " D ", "NA"]
    flights = edge_flights(spark).limit(1)
    odd = None
    for code in codes:
        rows = flights.selectExpr("* except (origin, dest, unique_carrier)").select(
            "*", *[F.lit(code).alias(c) for c in ("origin", "dest", "unique_carrier")])
        odd = rows if odd is None else odd.unionByName(rows)
    odd.withColumn("arr_delay_minutes", F.lit(3)).write.parquet(f"{scratch}/ontime_flights.parquet")
    assert sorted(r.airport for r in run_top_airports(spark, scratch).collect()) == sorted(codes)
    back = run_read_ranking_results(spark, scratch).collect()
    assert sorted(r.origin for r in back) == sorted(r.unique_carrier for r in back) == sorted(codes)
