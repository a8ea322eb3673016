"""Months combined from several deliveries."""

from __future__ import annotations

import datetime as dt

from ontrack.plans.consolidation import consolidate_archives, run_consolidate_monthly_archives
from ontrack.plans.ingest import run_ingest_monthly_archives
from ontrack.schema import ARCHIVES_SCHEMA


def test_flights_are_those_of_the_single_deliveries(spark, small_tables):
    combined = run_consolidate_monthly_archives(spark, small_tables).drop("csv_name")
    single = run_ingest_monthly_archives(spark, small_tables).drop("archive_id")
    assert not combined.isEmpty()
    assert combined.exceptAll(single).isEmpty() and single.exceptAll(combined).isEmpty()


def test_no_deliveries_give_no_rows(spark, scratch):
    assert consolidate_archives(spark, spark.createDataFrame([], ARCHIVES_SCHEMA), scratch).collect() == []
