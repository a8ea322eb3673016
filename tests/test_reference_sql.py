"""Every job that has reference SQL returns the SQL's rows; numbers that went
through logarithms may differ by a billionth."""

from __future__ import annotations

import importlib

import pytest

from ontrack.plans.sql import reference_sql, reference_sql_names
from tests.helpers import assert_same_rows, rows_of

PLAN_MODULES = ["rankings", "trips", "quality", "distribution", "ingest", "serving",
                "approximate", "prediction", "corrections", "network", "reliability", "planning"]


def job_for(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"ontrack.plans.{module}")
        fn = getattr(mod, f"run_{name}", None)
        if fn is not None:
            return fn
    return None


BATCH_JOBS = [n for n in reference_sql_names() if job_for(n) is not None]


def test_every_sql_file_has_a_job():
    for name in reference_sql_names():
        assert job_for(name) is not None, name


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, duck, small_tables, name):
    result = job_for(name)(spark, small_tables)
    expected = duck.execute(reference_sql(name)).fetchall()
    columns = [d[0] for d in duck.description]
    assert result.columns == columns
    assert_same_rows(rows_of(result), expected)
