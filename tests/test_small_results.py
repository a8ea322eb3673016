"""Reports over a few made-up flights, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ontrack.plans import distribution as D
from ontrack.plans import rankings as R
from ontrack.plans.quality import validate_code_descriptions
from tests.helpers import canon, rows_of

PERIODS = "code string, description string, valid_from date, valid_to date"
YEAR_2000, YEAR_2005 = dt.date(2000, 1, 1), dt.date(2005, 1, 1)


@pytest.fixture(scope="module")
def flights(spark):
    return spark.createDataFrame(
        [(dt.date(2008, 1, 5), "AAA", "BBB", "C1", 4, 10, False),
         (dt.date(2008, 1, 6), "BBB", "AAA", "C1", None, None, True),
         (dt.date(2008, 1, 7), "AAA", "CCC", "C2", 0, 2, False),
         (dt.date(2008, 2, 1), "AAA", "BBB", "C2", 6, None, False)],
        "flight_date date, origin string, dest string, unique_carrier string, "
        "dep_delay_minutes int, arr_delay_minutes int, cancelled boolean")


@pytest.fixture(scope="module")
def airports(spark):
    return spark.createDataFrame([(1, "AAA", "Old, OO: Alpha", YEAR_2000, YEAR_2005),
                                  (2, "AAA", "New, NN: Alpha", YEAR_2005, None)],
                                 f"airport_id long, {PERIODS}")


@pytest.fixture(scope="module")
def carriers(spark):
    return spark.createDataFrame([(1, "C2", "Second Air", YEAR_2000, None)],
                                 f"carrier_id long, {PERIODS}")


@pytest.fixture(scope="module")
def zipf(spark):
    """Traffic that falls exactly with the rank."""
    return spark.createDataFrame([(r, f"A{r}", 1200 // r) for r in (1, 2, 3, 4, 5, 6)],
                                 "rank int, airport string, flights long")


def test_rankings_by_carrier_month_and_route(flights):
    assert canon(rows_of(R.top_airports_by_carrier(flights, 1))) == [
        ("C1", 1, "BBB", 2), ("C2", 1, "AAA", 2)]
    assert canon(rows_of(R.carrier_delay_by_month(flights))) == [
        (2008, 1, "C1", 2, 10.0, 2), (2008, 1, "C2", 1, 2.0, 1), (2008, 2, "C2", 1, None, None)]
    assert canon(rows_of(R.route_delay_summary(flights))) == [
        ("AAA", "BBB", 2, 0, 5.0, 10.0), ("AAA", "CCC", 1, 0, 0.0, 2.0),
        ("BBB", "AAA", 1, 1, None, None)]


def test_names_are_the_current_ones(flights, airports, carriers):
    assert canon(rows_of(R.top_airports_named(flights, airports, 2))) == [
        (1, "AAA", 4, "New, NN: Alpha"), (2, "BBB", 3, None)]
    assert canon(rows_of(R.top_carriers_named(flights, carriers))) == [
        (1, "C2", 2.0, "Second Air"), (2, "C1", 10.0, None)]


def test_description_checks(flights, airports, carriers):
    got = canon(rows_of(validate_code_descriptions(flights, airports, carriers)))
    assert got == [
        ("airport", "AAA", 4, 2, 1, False, False), ("airport", "BBB", 3, 0, 0, False, False),
        ("airport", "CCC", 1, 0, 0, False, False), ("carrier", "C1", 2, 0, 0, False, False),
        ("carrier", "C2", 2, 1, 1, False, False)]


def test_exact_zipf_traffic_is_expected(zipf):
    for row in D.zipf_expected_traffic(zipf).collect():
        assert row.expected == pytest.approx(row.flights, rel=1e-9)
        assert row.ratio == pytest.approx(1, rel=1e-9)
    summary = D.popularity_distribution(zipf).first()
    assert (summary.zm_shift, summary.zm_exponent) == (0, pytest.approx(1))
    assert summary.weibull_shape == pytest.approx(D.fit_weibull_traffic(zipf).first().shape)


def test_weibull_bins_and_positions(spark):
    ranked = spark.createDataFrame([(1, "A", 10), (2, "B", 6), (3, "C", 2)],
                                   "rank int, airport string, flights long")
    fit = D.fit_weibull_traffic(ranked).first()

    def cdf(x):
        return 1 - np.exp(-(x / fit.scale) ** fit.shape)

    bins = sorted(D.weibull_histogram(ranked, bins=2).collect())
    assert [tuple(b)[:5] for b in bins] == [(1, 2.0, 6.0, 1, pytest.approx(1 / 12)),
                                            (2, 6.0, 10.0, 2, pytest.approx(2 / 12))]
    assert bins[0].fitted_density == pytest.approx((cdf(6) - cdf(2)) / 4)
    rows = {r.airport: r for r in D.weibull_diagnostics(ranked).collect()}
    assert (rows["C"].i, rows["C"].p, rows["C"].empirical_cdf) == (
        1, pytest.approx(1 / 6), pytest.approx(1 / 3))
    assert rows["A"].fitted_cdf == pytest.approx(cdf(10))
    assert cdf(rows["B"].fitted_quantile) == pytest.approx(0.5)


def test_weibull_shape_of_each_carrier_solves_its_equation(flights):
    fits = {r.unique_carrier: r for r in D.weibull_fit_by_carrier(flights).collect()}
    assert fits["C1"].n_airports == 2 and fits["C1"].shape is None
    x, k = np.array([2.0, 1.0, 1.0]), fits["C2"].shape
    gap = (x ** k * np.log(x)).sum() / (x ** k).sum() - 1 / k - np.log(x).mean()
    assert gap == pytest.approx(0, abs=1e-10)


def test_fits_without_flights_have_one_row(zipf):
    none = zipf.where("false")
    assert [tuple(r) for r in D.fit_zipf_mandelbrot(none).collect()] == [(None,) * 7]
    assert [tuple(r) for r in D.fit_weibull_traffic(none).collect()] == [(0, *[None] * 6)]
