"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import pytest

from ontrack.plans import quality, rankings
from ontrack.plans.ingest import export_cleaned_text
from ontrack.sources.tables import read_flights
from ontrack.sources.text import read_cleaned_text
from tests.helpers import canon, rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def flights(spark, small_tables):
    return read_flights(spark, small_tables)


def test_top_airports_plan(flights):
    plan = plan_of(rankings.top_airports(flights))
    assert "Generate" in plan and "partial_count" in plan
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<origin:string,dest:string>" in plan
    assert "CartesianProduct" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_per_key_rankings_limit_before_and_after_shuffle(flights):
    plan = plan_of(rankings.top_carriers_by_route(flights))
    assert plan.count("WindowGroupLimit") >= 1
    assert "partial_avg" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_dedupe_combines_before_the_shuffle(flights):
    plan = plan_of(quality.dedupe_flight_records(flights))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_cleaned_text_round_trip(spark, flights, scratch):
    from ontrack.plans.ingest import write_cleaned_text
    from ontrack.schema import CLEAN_VALUE_COLUMNS
    lines = export_cleaned_text(flights)
    names = write_cleaned_text(lines, scratch)
    assert names and all(n.startswith("ontime_") and n.endswith(".txt") for n in names)
    back = read_cleaned_text(spark, f"{scratch}/ontime_*.txt")
    assert canon(rows_of(back.drop("record_no"))) == canon(
        rows_of(flights.select(*CLEAN_VALUE_COLUMNS)))
    per_month = back.groupBy("record_no").count().where("count > 20")
    assert per_month.count() == 0


def test_traffic_by_year_reads_only_listed_years(spark, small_tables):
    got = rankings.run_airport_traffic_by_year(spark, small_tables, years=[2007])
    assert {r.year for r in got.select("year").distinct().collect()} == {2007}
    plan = plan_of(got)
    assert "PartitionFilters" in plan and "year" in plan
    full = rankings.run_airport_traffic_by_year(spark, small_tables).where("year = 2007")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
