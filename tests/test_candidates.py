"""Fits of several distributions: known parameters are recovered."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ontrack.operators.candidates import digamma, distances, distribution_fits, gamma_shape, lower_gamma
from ontrack.plans.distribution import compare_traffic_distributions

RANDOM = np.random.default_rng(3)
SAMPLES = {
    "exponential": (RANDOM.exponential(70, 20_000), None, 70),
    "gamma": (RANDOM.gamma(2.5, 40, 20_000), 2.5, 40),
    "lognormal": (RANDOM.lognormal(3, 0.8, 20_000), 0.8, math.exp(3)),
    "pareto": (5 * (1 + RANDOM.pareto(1.7, 20_000)), 1.7, 5),
    "weibull": (60 * RANDOM.weibull(0.7, 20_000), 0.7, 60),
}


@pytest.mark.parametrize("name", SAMPLES)
def test_known_parameters_are_recovered_and_rank_first(spark, name):
    sample, shape, scale = SAMPLES[name]
    values = spark.createDataFrame([(float(x),) for x in sample], "x double")
    fits = distribution_fits(values)
    rows = {r.distribution: r for r in fits.collect()}
    assert shape is None or math.isclose(rows[name].shape, shape, rel_tol=0.03)
    assert math.isclose(rows[name].scale, scale, rel_tol=0.03)
    # A gamma or Weibull of shape 1 is exponential, so either may fit as well.
    assert rows[name].aic <= min(r.aic for r in rows.values()) + 2
    gaps = {r.distribution: r.ks_distance for r in distances(values, fits).collect()}
    assert gaps[name] < 0.015 and max(gaps.values()) > 0.03


def test_special_functions_at_known_values():
    assert math.isclose(digamma(1.0)[0], -0.5772156649015329, rel_tol=1e-12)
    assert math.isclose(digamma(1.0)[1], math.pi ** 2 / 6, rel_tol=1e-11)
    for shape in (0.05, 1.0, 30.0):
        assert math.isclose(gamma_shape(math.log(shape) - digamma(shape)[0]), shape, rel_tol=1e-9)
    x = np.array([0.0, 0.1, 1, 5, 40])
    assert np.allclose(lower_gamma(1.0, x), 1 - np.exp(-x), atol=1e-13)
    assert np.allclose(lower_gamma(0.5, x), [math.erf(math.sqrt(v)) for v in x], atol=1e-13)


def test_fewer_than_two_distinct_values_give_nulls(spark):
    for traffic in ([], [("AAA", 7, 1)], [("AAA", 7, 1), ("BBB", 7, 2)]):
        ranked = spark.createDataFrame(traffic, "airport string, flights long, rank int")
        rows = compare_traffic_distributions(ranked).collect()
        assert sorted(r.distribution for r in rows) == ["exponential", "gamma", "lognormal", "pareto", "weibull"]
        assert all(v is None for r in rows for v in r[1:])


def test_ranks_follow_aic(spark):
    ranked = spark.createDataFrame([(f"A{i}", int(x) + 1, i) for i, x in enumerate(SAMPLES["lognormal"][0][:500])],
                                   "airport string, flights long, rank int")
    rows = sorted(compare_traffic_distributions(ranked).collect(), key=lambda r: r.rank)
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    assert [r.aic for r in rows] == sorted(r.aic for r in rows)
