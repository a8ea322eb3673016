"""A population model for counts with many rare types: the Zipf-Mandelbrot law as a density.

Types have probabilities ``p`` up to ``b`` with density ``C * p ** (-alpha - 1)``, so that all
probabilities add up to 1.  The fit takes only the first few numbers of a rank table, whatever the
size of the data behind it."""

from __future__ import annotations

import math

import numpy as np

# Quadrature over u = log(b / p); beyond the last node types are too rare to be seen twice.
_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(10)
_END, _STEP = 80.0, 0.5
_U = (np.arange(0, _END, _STEP)[:, None] + (_POINTS + 1) * _STEP / 2).ravel()
_DU = np.tile(_WEIGHTS * _STEP / 2, int(_END / _STEP))


def _mass(alpha: float) -> tuple[np.ndarray, float]:
    """The share of all tokens at each node, and beyond the last."""
    return (1 - alpha) * np.exp(-(1 - alpha) * _U) * _DU, math.exp(-(1 - alpha) * _END)


def types_per_token(alpha: float, nb: float) -> float:
    """Expected number of types among N tokens, divided by N; ``nb`` is N * b."""
    mass, rest = _mass(alpha)
    seen = nb * np.exp(-_U)
    return float(mass @ (-np.expm1(-seen) / seen)) + rest


def spectrum_per_token(alpha: float, nb: float, length: int) -> np.ndarray:
    """Expected number of types seen 1, 2 ... ``length`` times, divided by N."""
    mass, rest = _mass(alpha)
    log_seen = math.log(nb) - _U
    expected = np.array([mass @ np.exp((m - 1) * log_seen - np.exp(log_seen) - math.lgamma(m + 1))
                         for m in range(1, length + 1)])
    expected[0] += rest
    return expected


def fit_rare_events(spectrum: list[float], types: float, tokens: float) -> tuple[float, float, float, bool]:
    """``alpha, b, chi_squared, at_boundary`` of the model with the least chi-squared over
    ``spectrum``, the numbers of types seen once, twice and so on.  For each ``alpha``, ``b`` is
    such that the expected number of types is ``types``.  Needs more tokens than types."""
    observed = np.array(spectrum, float)

    def scaled_limit(alpha: float) -> float:
        low, high = -40.0, 60.0
        for _ in range(70):
            middle = (low + high) / 2
            low, high = (middle, high) if types_per_token(alpha, math.exp(middle)) > types / tokens else (low, middle)
        return math.exp((low + high) / 2)

    def misfit(alpha: float) -> float:
        expected = tokens * spectrum_per_token(alpha, scaled_limit(alpha), len(observed))
        return float(((observed - expected) ** 2 / expected).sum())

    grid = np.linspace(0, 0.99, 100)
    best = int(np.argmin([misfit(a) for a in grid]))
    low, high = grid[max(best - 1, 0)], grid[best] + 0.0099
    for _ in range(40):
        left, right = low + (high - low) * 0.382, low + (high - low) * 0.618
        low, high = (low, right) if misfit(left) <= misfit(right) else (left, high)
    alpha = min(0.0, float(low + high) / 2, key=misfit)
    return alpha, scaled_limit(alpha) / tokens, misfit(alpha), alpha == 0
