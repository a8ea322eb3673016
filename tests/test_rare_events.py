"""The population model for counts with many rare types."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ontrack.operators.rare_events import fit_rare_events, spectrum_per_token, types_per_token
from ontrack.plans.distribution import airport_rank_spectrum, fit_lnre_zipf_mandelbrot


@pytest.mark.parametrize(("alpha", "b"), [(0.0, 0.02), (0.4, 0.3), (0.8, 0.01)])
def test_expected_numbers_follow_the_density(alpha, b):
    tokens = 5000
    log_p = np.linspace(math.log(b) - 150, math.log(b), 1_500_001)
    p = np.exp(log_p)
    density = (1 - alpha) * b ** (alpha - 1) * p ** -alpha
    assert tokens * types_per_token(alpha, tokens * b) == pytest.approx(
        np.trapezoid(-np.expm1(-tokens * p) * density, log_p), rel=1e-6)
    assert tokens * spectrum_per_token(alpha, tokens * b, 3)[2] == pytest.approx(
        np.trapezoid((tokens * p) ** 3 * np.exp(-tokens * p) / 6 * density, log_p), rel=1e-6)


def test_known_parameters_are_recovered():
    tokens, b = 1e5, 0.01
    for alpha in (0.0, 0.35, 0.7):
        spectrum = tokens * spectrum_per_token(alpha, tokens * b, 15)
        found = fit_rare_events(list(spectrum), tokens * types_per_token(alpha, tokens * b), tokens)
        assert found[:3] == pytest.approx((alpha, b, 0), abs=1e-4)
        assert found[3] == (found[0] == 0)


def test_rank_table_gives_one_row(spark):
    ranked = spark.createDataFrame([(1, "A", 900), (2, "B", 500), (3, "C", 20)], "rank int, airport string, flights long")
    (found,) = fit_lnre_zipf_mandelbrot(airport_rank_spectrum(ranked)).collect()
    assert 0 <= found.alpha < 1 and found.b > 0 and found.chi_squared > 0
    for few in (ranked.where("rank = 1"), ranked.limit(0)):
        assert [tuple(r) for r in fit_lnre_zipf_mandelbrot(airport_rank_spectrum(few)).collect()] == [(None,) * 4]
