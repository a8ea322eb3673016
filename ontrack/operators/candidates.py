"""Maximum-likelihood fits of several distributions to the same values.

Exponential, lognormal, gamma and Pareto follow from four sums over the values, taken in
one aggregate; only the gamma's shape needs a few steps on those sums.  The Weibull fit
is that of ``fits``."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontrack.operators.fits import weibull_cdf, weibull_fit

DISTRIBUTIONS = ("exponential", "gamma", "lognormal", "pareto", "weibull")
FIT_SCHEMA = "distribution string, shape double, scale double, loglik double, aic double"


def digamma(x: float) -> tuple[float, float]:
    """The first and second derivative of ln gamma at ``x`` > 0."""
    first = second = 0.0
    while x < 16:
        first -= 1 / x
        second += 1 / (x * x)
        x += 1
    y = 1 / (x * x)
    first += math.log(x) - 0.5 / x - y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y / 240)))
    second += 1 / x + y / 2 + y / x * (1 / 6 - y * (1 / 30 - y * (1 / 42 - y / 30)))
    return first, second


def gamma_shape(gap: float) -> float:
    """The shape of a gamma distribution from ln(mean) - mean(ln x) > 0, by Newton's
    method on the reciprocal shape, where the equation is nearly a straight line."""
    shape = (3 - gap + math.sqrt((gap - 3) ** 2 + 24 * gap)) / (12 * gap)
    for _ in range(50):
        first, second = digamma(shape)
        miss = math.log(shape) - first - gap
        step = miss / (shape * shape * (1 / shape - second))
        following = 1 / (1 / shape + step)
        if abs(following - shape) <= 1e-14 * shape:
            break
        shape = following
    return shape


def lower_gamma(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The share of a gamma distribution with this shape and scale 1 below ``x``: a
    series below the mean, a continued fraction above it."""
    shape, x = (np.asarray(v, float) for v in np.broadcast_arrays(shape, x))
    out = np.zeros(x.shape)
    front = np.exp(-x + shape * np.log(np.maximum(x, 1e-300)) - np.vectorize(math.lgamma, otypes=[float])(shape))
    low, high = (x > 0) & (x < shape + 1), x >= shape + 1
    if low.any():
        a, term = shape[low].copy(), 1 / shape[low]
        total = term.copy()
        while (term > total * 1e-17).any():
            a += 1
            term *= x[low] / a
            total += term
        out[low] = front[low] * total
    if high.any():
        b = x[high] + 1 - shape[high]
        c, d = np.full(b.shape, 1e300), 1 / b
        fraction, i = d.copy(), 0
        change = np.zeros(b.shape)
        while (np.abs(change - 1) > 1e-15).any() and i < 10_000:
            i += 1
            factor = -i * (i - shape[high])
            b += 2
            d, c = 1 / (factor * d + b), b + factor / c
            change = c * d
            fraction *= change
        out[high] = 1 - front[high] * fraction
    return out


def gamma_cdf(x: Column, shape: Column, scale: Column) -> Column:
    """Gamma distribution function."""
    def share(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in columns:
            yield pd.Series(lower_gamma(a.to_numpy(), b.to_numpy()))

    share.__annotations__ = {"columns": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    return F.pandas_udf(share, "double")(shape, x / scale)


def lognormal_cdf(x: Column, shape: Column, scale: Column) -> Column:
    """Lognormal distribution function; its normal integral is a gamma one of shape 1/2."""
    z = F.log(x / scale) / shape
    return 0.5 + 0.5 * F.signum(z) * gamma_cdf(z * z / 2, F.lit(0.5), F.lit(1.0))


def distribution_fits(values: DataFrame, value_col: str = "x") -> DataFrame:
    """One row for each of DISTRIBUTIONS: ``shape``, ``scale``, log-likelihood and AIC.

    exponential: scale is the mean, no shape.  lognormal: the standard deviation of ln x
    and e to its mean.  gamma and Weibull: shape and scale.  pareto: density ``shape *
    scale**shape / x**(shape + 1)`` from scale, the least value, upwards.  Values that are not
    positive are ignored.  Fewer than two distinct values give nulls."""
    x = F.col(value_col).cast("double")
    positive = values.where(x > 0)
    s = positive.agg(F.count("*").alias("n"), F.avg(x).alias("mean"), F.avg(F.log(x)).alias("log_mean"),
                     F.stddev_pop(F.log(x)).alias("log_sd"), F.min(x).alias("least"),
                     F.max(x).alias("most")).first()
    if not s.n or s.least == s.most:
        return values.sparkSession.createDataFrame([(d, None, None, None, None) for d in DISTRIBUTIONS], FIT_SCHEMA)
    n, logs = s.n, s.n * s.log_mean
    shape = gamma_shape(math.log(s.mean) - s.log_mean)
    scale, slope = s.mean / shape, 1 / (s.log_mean - math.log(s.least))
    weibull = weibull_fit(positive, value_col).first()
    fits = [
        ("exponential", None, s.mean, -n * math.log(s.mean) - n),
        ("gamma", shape, scale, (shape - 1) * logs - n * shape * (1 + math.log(scale)) - n * math.lgamma(shape)),
        ("lognormal", s.log_sd, math.exp(s.log_mean),
         -logs - n * math.log(s.log_sd) - n / 2 * (1 + math.log(2 * math.pi))),
        ("pareto", slope, s.least, n * math.log(slope) + n * slope * math.log(s.least) - (slope + 1) * logs),
        ("weibull", weibull["shape"], weibull["scale"], weibull["loglik"]),
    ]
    return values.sparkSession.createDataFrame(
        [(name, a, b, loglik, None if loglik is None else 2 * (1 if a is None else 2) - 2 * loglik)
         for name, a, b, loglik in fits], FIT_SCHEMA)


def distances(values: DataFrame, fits: DataFrame, value_col: str = "x") -> DataFrame:
    """``distribution, ks_distance``: the largest gap between the empirical and each
    fitted distribution, on both sides of each jump.  ``values`` are sorted in one task, so
    they should be aggregated ones, such as one for each airport."""
    x, shape, scale = F.col("_x"), F.col("shape"), F.col("scale")
    order = Window.orderBy("_x")
    ordered = (values.where(F.col(value_col) > 0).select(F.col(value_col).cast("double").alias("_x"))
               .select("_x", F.row_number().over(order).alias("i"), F.count("*").over(Window.partitionBy()).alias("n")))
    cdf = {"exponential": 1 - F.exp(-x / scale), "gamma": gamma_cdf(x, shape, scale),
           "lognormal": lognormal_cdf(x, shape, scale), "pareto": 1 - F.pow(scale / x, shape),
           "weibull": weibull_cdf(x, shape, scale)}
    gaps = None
    for name, share in cdf.items():
        fit = fits.where((F.col("distribution") == name) & scale.isNotNull())
        part = ordered.join(F.broadcast(fit), how="inner").select("distribution", "i", "n", share.alias("share"))
        gaps = part if gaps is None else gaps.unionByName(part)
    return gaps.groupBy("distribution").agg(F.max(F.greatest(
        F.col("i") / F.col("n") - F.col("share"), F.col("share") - (F.col("i") - 1) / F.col("n"))).alias("ks_distance"))
