"""Distribution fits recover known parameters; KS and standard errors agree
with direct numpy computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ontrack.operators.fits import ks_distance, weibull_fit, zipf_mandelbrot_fit


def test_zipf_mandelbrot_recovers_shift_and_exponent(spark):
    pts = spark.createDataFrame(
        [(r, 1e6 * (r + 5) ** -1.5) for r in range(1, 101)], "rank int, flights double")
    fit = zipf_mandelbrot_fit(pts).first()
    assert fit.shift == 5
    assert abs(fit.exponent - 1.5) < 1e-6
    assert abs(fit.coefficient - 1e6) / 1e6 < 1e-6
    assert fit.r2 > 0.999999
    assert fit.at_boundary is False


def test_zipf_needs_three_points(spark):
    pts = spark.createDataFrame([(1, 10.0), (2, 5.0)], "rank int, flights double")
    fit = zipf_mandelbrot_fit(pts).first()
    assert fit.points == 2 and fit.shift is None and fit.exponent is None


def weibull_sample(shape, scale, n):
    return [scale * (-math.log(1 - (i - 0.5) / n)) ** (1 / shape) for i in range(1, n + 1)]


def test_weibull_recovers_shape_and_scale(spark):
    df = spark.createDataFrame([(x,) for x in weibull_sample(0.7, 1000, 1000)], "x double")
    fit = weibull_fit(df).first()
    assert fit.n == 1000
    assert abs(fit.shape - 0.7) / 0.7 < 0.01
    assert abs(fit.scale - 1000) / 1000 < 0.01


def test_weibull_grouped_fits_each_group(spark):
    rows = [("a", x) for x in weibull_sample(0.7, 1000, 500)]
    rows += [("b", x) for x in weibull_sample(2.0, 50, 500)]
    rows += [("c", 5.0), ("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    fits = {r.g: r for r in weibull_fit(df, by=["g"]).collect()}
    assert abs(fits["a"].shape - 0.7) < 0.02 and abs(fits["b"].shape - 2.0) < 0.05
    assert fits["c"].n == 2 and fits["c"].shape is None


def _loglik(k, lam, x):
    return np.sum(np.log(k / lam) + (k - 1) * np.log(x / lam) - (x / lam) ** k)


def test_weibull_errors_and_ks_match_numpy(spark):
    rng = np.random.default_rng(7)
    x = np.round(rng.weibull(0.8, 300) * 5000) + 1
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    fit = weibull_fit(df).first()
    k, lam = fit.shape, fit.scale
    assert fit.loglik == pytest.approx(_loglik(k, lam, x), rel=1e-7)
    # numeric observed information
    h = 1e-4
    def f(a, b):
        return _loglik(a, b, x)
    hk, hl = k * h, lam * h
    i_kk = -(f(k + hk, lam) - 2 * f(k, lam) + f(k - hk, lam)) / hk ** 2
    i_ll = -(f(k, lam + hl) - 2 * f(k, lam) + f(k, lam - hl)) / hl ** 2
    i_kl = -(f(k + hk, lam + hl) - f(k + hk, lam - hl) - f(k - hk, lam + hl)
             + f(k - hk, lam - hl)) / (4 * hk * hl)
    cov = np.linalg.inv(np.array([[i_kk, i_kl], [i_kl, i_ll]]))
    assert fit.shape_se == pytest.approx(math.sqrt(cov[0, 0]), rel=1e-3)
    assert fit.scale_se == pytest.approx(math.sqrt(cov[1, 1]), rel=1e-3)
    xs = np.sort(x)
    n = len(xs)
    cdf = 1 - np.exp(-(xs / lam) ** k)
    i = np.arange(1, n + 1)
    expected = max(np.max(i / n - cdf), np.max(cdf - (i - 1) / n))
    got = ks_distance(df, weibull_fit(df)).first().ks_distance
    assert got == pytest.approx(expected, rel=1e-7)


def test_rank_spectrum_per_group(spark):
    from ontrack.plans.distribution import airport_rank_spectrum
    ranked = spark.createDataFrame(
        [("a", 1, "X", 10), ("a", 2, "Y", 5), ("b", 1, "X", 7)],
        "g string, rank int, airport string, flights long")
    rows = {(r.g, r.m): r for r in airport_rank_spectrum(ranked, by=["g"]).collect()}
    assert rows[("a", 1)].v_total == 15 and rows[("a", 2)].n_total == 20
    assert rows[("b", 1)].v_total == 7 and rows[("b", 1)].n_total == 7
