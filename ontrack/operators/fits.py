"""Distribution fits as Spark aggregates.

Both fits work on a table of values with optional grouping columns ``by``
(one fit per group).  Data stays in the executors: a least-squares fit is
one aggregate, and each Newton step of the Weibull fit is one aggregate of
three sums per group, after which only the current shape per group (a few
numbers) returns to the driver.  The values are typically per-airport
counts, so they are cached for the iterations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_SHIFT = 200
MIN_ZIPF_POINTS = 3

_ONE = "_group"


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped table one constant group column, so every step is
    the same keyed aggregate or keyed lookup."""
    by = list(by)
    if by:
        return df, by
    return df.withColumn(_ONE, F.lit(0)), [_ONE]


def _ungrouped(df: DataFrame) -> DataFrame:
    return df.drop(_ONE) if _ONE in df.columns else df


# ---------------------------------------------------------------- Zipf-Mandelbrot

def zipf_mandelbrot_fit(points: DataFrame, rank_col: str = "rank", value_col: str = "flights",
                        by: Sequence[str] = (), max_shift: int = MAX_SHIFT,
                        min_points: int = MIN_ZIPF_POINTS) -> DataFrame:
    """Fit ``value = C * (rank + b) ** -s`` for every integer shift b in
    0..max_shift by least squares of ln(value) on ln(rank + b).

    Each point is expanded to one row per shift (``explode`` of a sequence,
    no join), the regressions are one grouped aggregate, and the best shift
    per group (highest r2, ties to the smallest b) is picked by a window over
    the max_shift + 1 candidate rows.  Returns one row per group:
    ``points, shift, exponent, coefficient, r2, at_boundary, zipf_exponent,
    zipf_r2``; all fit values are null with fewer than ``min_points``."""
    by = list(by)
    expanded = points.select(
        *by, F.log(F.col(value_col).cast("double")).alias("_ly"),
        F.col(rank_col).cast("double").alias("_r"),
        F.explode(F.sequence(F.lit(0), F.lit(max_shift))).alias("shift"))
    expanded = expanded.withColumn("_lx", F.log(F.col("_r") + F.col("shift")))
    per_shift = expanded.groupBy(*by, "shift").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("_ly", "_lx").alias("_slope"),
        F.regr_intercept("_ly", "_lx").alias("_intercept"),
        F.regr_r2("_ly", "_lx").alias("_r2"))
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    ordered = w.orderBy(F.col("_r2").desc_nulls_last(), F.col("shift").asc())
    scored = (per_shift
              .withColumn("_pick", F.row_number().over(ordered))
              .withColumn("_zipf_slope", F.max(F.when(F.col("shift") == 0, F.col("_slope"))).over(w))
              .withColumn("_zipf_r2", F.max(F.when(F.col("shift") == 0, F.col("_r2"))).over(w)))
    best = scored.where(F.col("_pick") == 1)
    enough = F.col("points") >= min_points

    def fit(c: Column) -> Column:
        return F.when(enough, c)

    return best.select(
        *by, F.col("points").cast("int").alias("points"),
        F.when(enough, F.col("shift")).cast("int").alias("shift"),
        fit(-F.col("_slope")).alias("exponent"),
        fit(F.exp("_intercept")).alias("coefficient"),
        fit(F.col("_r2")).alias("r2"),
        F.when(enough, F.col("shift") == max_shift).alias("at_boundary"),
        fit(-F.col("_zipf_slope")).alias("zipf_exponent"),
        fit(F.col("_zipf_r2")).alias("zipf_r2"))


def zipf_expected(points: DataFrame, fit: DataFrame, rank_col: str = "rank",
                  value_col: str = "flights", by: Sequence[str] = ()) -> DataFrame:
    """Observed and model-expected value at each rank: ``expected = C *
    (rank + b) ** -s`` and ``ratio = observed / expected``.  The fit table
    has one row per group, so the join is a small lookup."""
    pts, keys = _grouped(points, by)
    fitted, _ = _grouped(fit, by)
    f = fitted.select(*keys, F.col("shift").alias("_b"), F.col("exponent").alias("_s"),
                      F.col("coefficient").alias("_c"))
    joined = pts.join(f, keys, "left")
    expected = F.col("_c") * F.pow(F.col(rank_col) + F.col("_b"), -F.col("_s"))
    return (joined.withColumn("expected", expected)
            .withColumn("ratio", F.col(value_col) / expected)
            .drop("_b", "_s", "_c", _ONE))


# ---------------------------------------------------------------- Weibull

WEIBULL_SCHEMA_FIELDS = ["n", "shape", "scale", "shape_se", "scale_se", "loglik"]


def weibull_cdf(x: Column, shape: Column, scale: Column) -> Column:
    """Weibull distribution function."""
    return 1 - F.exp(-F.pow(x / scale, shape))


def weibull_quantile(p: Column, shape: Column, scale: Column) -> Column:
    """Weibull quantile function."""
    return scale * F.pow(-F.log(1 - p), 1 / shape)


def _key(row, by):
    return tuple(row[c] for c in by)


def _params(spark, rows, key_fields, names):
    """A parameter table built on the driver, one row per group.  Spark
    decides by its size how to join it."""
    schema = T.StructType([*key_fields, *[T.StructField(n, T.DoubleType()) for n in names]])
    return spark.createDataFrame(rows, schema)


def weibull_fit(values: DataFrame, value_col: str = "x", by: Sequence[str] = (),
                max_iter: int = 100, tol: float = 1e-10) -> DataFrame:
    """Maximum-likelihood shape and scale of a two-parameter Weibull per
    group, with standard errors from the observed information and the
    log-likelihood.

    With ``u = ln(x / max x)`` and ``S_j = sum(u**j * exp(k*u))``, the shape
    solves ``S1/S0 - 1/k - mean(u) = 0``; Newton's method starts at
    ``1.2 / stddev(ln x)`` and halves k if a step would leave k <= 0.  Each step
    squares the error, so a step below ``tol`` leaves none that counts.  The
    scale is ``max x * (S0 / n) ** (1/k)``.  Non-positive values are ignored;
    fewer than two distinct values, or a shape that has not settled after
    ``max_iter`` steps, give null estimates.  Returns one row per
    group: ``n, shape, scale, shape_se, scale_se, loglik``."""
    spark = values.sparkSession
    grouped, keys = _grouped(values.where(F.col(value_col) > 0), by)
    vals = grouped.select(*keys, F.col(value_col).cast("double").alias("_x"))
    key_fields = [vals.schema[c] for c in keys]
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max("_x").alias("_max"), F.min("_x").alias("_min"),
        F.stddev_pop(F.log("_x")).alias("_sd")).collect()
    maxes = _params(spark, [(*_key(r, keys), r["_max"]) for r in stats], key_fields, ["_max"])
    vals_u = (vals.join(maxes, keys)
              .withColumn("_u", F.log(F.col("_x") / F.col("_max")))).cache()
    try:
        mean_u = {_key(r, keys): r["_mu"]
                  for r in vals_u.groupBy(*keys).agg(F.avg("_u").alias("_mu")).collect()}
        shape: dict[tuple, float | None] = {}
        active: dict[tuple, float] = {}
        for r in stats:
            key = _key(r, keys)
            shape[key] = None
            if r["_min"] < r["_max"] and r["_sd"]:
                active[key] = 1.2 / r["_sd"]
        for _ in range(max_iter):
            if not active:
                break
            ks = _params(spark, [(*key, k) for key, k in active.items()], key_fields, ["_k"])
            e = F.exp(F.col("_k") * F.col("_u"))
            sums = vals_u.join(ks, keys).groupBy(*keys).agg(
                F.sum(e).alias("s0"), F.sum(F.col("_u") * e).alias("s1"),
                F.sum(F.col("_u") * F.col("_u") * e).alias("s2")).collect()
            nxt = {}
            for r in sums:
                key = _key(r, keys)
                k = active[key]
                m1 = r["s1"] / r["s0"]
                g = m1 - 1 / k - mean_u[key]
                dg = r["s2"] / r["s0"] - m1 * m1 + 1 / (k * k)
                k_new = k - g / dg
                if k_new <= 0:
                    k_new = k / 2
                if abs(k_new - k) <= tol * k:
                    shape[key] = k_new
                else:
                    nxt[key] = k_new
            active = nxt
        params = _params(spark, [(*key, k) for key, k in shape.items()], key_fields, ["_k"])
        summary = _weibull_summary(vals_u, params, keys).collect()
        out_fields = [*key_fields, T.StructField("n", T.LongType()),
                      *[T.StructField(c, T.DoubleType()) for c in WEIBULL_SCHEMA_FIELDS[1:]]]
        return _ungrouped(spark.createDataFrame(
            [tuple(r) for r in summary], T.StructType(out_fields)))
    finally:
        vals_u.unpersist()


def _weibull_summary(vals_u: DataFrame, params: DataFrame, keys: list[str]) -> DataFrame:
    """Scale, standard errors and log-likelihood at the fitted shape."""
    joined = vals_u.join(params, keys)
    k = F.col("_k")
    scale = joined.groupBy(*keys).agg(
        (F.max("_max") * F.pow(F.sum(F.exp(k * F.col("_u"))) / F.count(F.lit(1)),
                               1 / F.first("_k"))).alias("_lam"))
    per = joined.join(scale, keys)
    v = F.log(F.col("_x") / F.col("_lam"))
    w = F.exp(F.col("_k") * v)
    sums = per.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.first("_k").alias("_k"), F.first("_lam").alias("_lam"),
        F.sum(F.log("_x")).alias("_slnx"), F.sum(w).alias("_sw"),
        F.sum(w * v).alias("_swv"), F.sum(w * v * v).alias("_swvv"))
    n, kk, lam = F.col("n"), F.col("_k"), F.col("_lam")
    loglik = n * F.log(kk) - n * kk * F.log(lam) + (kk - 1) * F.col("_slnx") - F.col("_sw")
    i_kk = n / (kk * kk) + F.col("_swvv")
    i_kl = n / lam - F.col("_sw") / lam - (kk / lam) * F.col("_swv")
    i_ll = -(kk / (lam * lam)) * (n - (kk + 1) * F.col("_sw"))
    det = i_kk * i_ll - i_kl * i_kl
    return sums.select(
        *keys, n.cast("long").alias("n"), kk.alias("shape"),
        lam.alias("scale"), F.sqrt(i_ll / det).alias("shape_se"),
        F.sqrt(i_kk / det).alias("scale_se"), loglik.alias("loglik"))


def ks_distance(values: DataFrame, fit: DataFrame, value_col: str = "x",
                by: Sequence[str] = ()) -> DataFrame:
    """Two-sided Kolmogorov-Smirnov distance between the empirical and the
    fitted distribution per group, checked on both sides of each jump:
    ``max(i/n - F(x_i), F(x_i) - (i-1)/n)`` over the sorted values.  The
    window sorts each group's values, which are per-airport counts."""
    grouped, keys = _grouped(values.where(F.col(value_col) > 0), by)
    fitted, _ = _grouped(fit, by)
    vals = grouped.select(*keys, F.col(value_col).cast("double").alias("_x"))
    joined = vals.join(fitted.select(*keys, "n", "shape", "scale"), keys)
    w = Window.partitionBy(*keys).orderBy("_x")
    cdf = weibull_cdf(F.col("_x"), F.col("shape"), F.col("scale"))
    i = F.row_number().over(w)
    gaps = joined.select(*keys, F.greatest(i / F.col("n") - cdf, cdf - (i - 1) / F.col("n"))
                         .alias("_gap"))
    return _ungrouped(gaps.groupBy(*keys).agg(F.max("_gap").alias("ks_distance")))
