"""Which law does airport popularity follow?

Airports are ranked by traffic (departures plus arrivals).  The hundred
busiest are fitted with Zipf (``flights ~ rank ** -s``) and Zipf-Mandelbrot
(``flights ~ (rank + b) ** -s``) laws by least squares on logs; the traffic
of all airports is fitted with a two-parameter Weibull distribution by
maximum likelihood, with the Kolmogorov-Smirnov distance as fit measure.

The per-airport traffic table is small (one row per airport) but costs a
full scan of the flights; it is therefore checkpointed once into the shared
checkpoint folder and every fit step reads that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.operators.candidates import distances, distribution_fits
from ontrack.operators.fits import (ks_distance, weibull_cdf, weibull_fit, weibull_quantile,
                                    zipf_expected, zipf_mandelbrot_fit)
from ontrack.operators.ranking import rank_within
from ontrack.operators.rare_events import fit_rare_events
from ontrack.operators.traffic import airport_traffic
from ontrack.plans.rankings import airport_traffic_ranked
from ontrack.session import checkpointed
from ontrack.sources.tables import read_flights

HEAD = 100
BINS = 10
#: Ranks that the population model is fitted to.
SPECTRUM_LENGTH = 15


def ranked_traffic(flights: DataFrame) -> DataFrame:
    """``rank, airport, flights`` for all airports, checkpointed."""
    return checkpointed(airport_traffic_ranked(flights))


def airport_rank_spectrum(ranked: DataFrame, head: int = HEAD,
                          by: Sequence[str] = ()) -> DataFrame:
    """Rank/frequency table of the ``head`` busiest airports: m = rank,
    vm = flights, with totals V = sum(vm) and N = sum(m * vm) on every row.
    With ``by`` (for example year and month, ranked within each) there is
    one table per group."""
    top = ranked.where(F.col("rank") <= head)
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return top.select(
        *by, F.col("rank").cast("int").alias("m"), F.col("flights").cast("long").alias("vm"),
        F.sum("flights").over(w).cast("long").alias("v_total"),
        F.sum(F.col("rank") * F.col("flights")).over(w).cast("long").alias("n_total"))


def fit_zipf_mandelbrot(ranked: DataFrame, head: int = HEAD) -> DataFrame:
    """Best Zipf-Mandelbrot shift over the top ``head`` ranks, with the plain
    Zipf values (shift 0) beside it.  One row, of nulls without flights."""
    fit = zipf_mandelbrot_fit(ranked.where(F.col("rank") <= head))
    return _one_row(fit, "shift", "exponent", "coefficient", "r2", "at_boundary",
                    "zipf_exponent", "zipf_r2")


def fit_lnre_zipf_mandelbrot(spectrum: DataFrame, length: int = SPECTRUM_LENGTH) -> DataFrame:
    """The Zipf-Mandelbrot population model of a rank table, read as a frequency spectrum:
    ``vm`` types seen ``m`` times.  One row ``alpha, b, chi_squared, at_boundary``, of nulls with
    fewer than two airports.  Only the first ``length`` ranks and the totals are collected."""
    head = spectrum.where(F.col("m") <= length).orderBy("m").collect()
    fit = (None,) * 4
    if len(head) > 1:
        seen = [float(r.vm) for r in head] + [0.0] * (length - len(head))
        fit = fit_rare_events(seen, head[0].v_total, head[0].n_total)
    return spectrum.sparkSession.createDataFrame(
        [fit], "alpha double, b double, chi_squared double, at_boundary boolean")


def _one_row(fit: DataFrame, *columns: str) -> DataFrame:
    """The only row of ``fit``, or a row of nulls where there is none."""
    return fit.agg(*[F.first(c).alias(c) for c in columns])


def zipf_expected_traffic(ranked: DataFrame, head: int = HEAD) -> DataFrame:
    """Observed against Zipf-Mandelbrot-expected traffic per top rank."""
    top = ranked.where(F.col("rank") <= head)
    return zipf_expected(top, zipf_mandelbrot_fit(top)).select(
        "rank", "airport", "flights", "expected", "ratio")


def fit_weibull_traffic(ranked: DataFrame) -> DataFrame:
    """Weibull fit of all airports' traffic with the KS distance.  One row;
    without flights ``n`` is 0 and the rest null."""
    values = ranked.select(F.col("flights").alias("x"))
    fit = weibull_fit(values)
    distance = ks_distance(values, fit).first()
    row = _one_row(fit, "n", "shape", "scale", "shape_se", "scale_se", "loglik")
    return row.withColumn("n", F.coalesce("n", F.lit(0))).withColumn(
        "ks_distance", F.lit(distance["ks_distance"] if distance else None).cast("double"))


def weibull_diagnostics(ranked: DataFrame) -> DataFrame:
    """Per airport: position, plotting probability, empirical and fitted
    CDF, fitted quantile - the data behind CDF, P-P and Q-Q plots."""
    fit = weibull_fit(ranked.select(F.col("flights").alias("x"))).first()
    k, s, n = (fit["shape"], fit["scale"], fit["n"]) if fit else (None, None, 0)
    pos = rank_within(ranked, (), [F.col("flights").asc(), F.col("airport").asc()], "i")
    at_most = Window.orderBy("flights").rangeBetween(Window.unboundedPreceding, 0)
    p = (F.col("i") - 0.5) / F.lit(n)
    shape, scale = F.lit(k).cast("double"), F.lit(s).cast("double")
    return pos.select(
        "airport", "flights", "i", p.alias("p"),
        (F.count(F.lit(1)).over(at_most) / F.lit(n)).alias("empirical_cdf"),
        weibull_cdf(F.col("flights"), shape, scale).alias("fitted_cdf"),
        weibull_quantile(p, shape, scale).alias("fitted_quantile"))


def weibull_histogram(ranked: DataFrame, bins: int = BINS) -> DataFrame:
    """Equal-width bins between the smallest and largest traffic, with the
    observed and fitted densities; the largest value goes in the last bin."""
    fit = weibull_fit(ranked.select(F.col("flights").alias("x"))).first()
    st = ranked.agg(F.min("flights").cast("double").alias("lo"),
                    F.max("flights").cast("double").alias("hi"),
                    F.count(F.lit(1)).alias("n"))
    width = (F.col("hi") - F.col("lo")) / bins
    k, s = (fit["shape"], fit["scale"]) if fit else (None, None)
    shape, scale = F.lit(k).cast("double"), F.lit(s).cast("double")
    edges = st.select(
        "lo", "hi", "n", width.alias("width"),
        F.explode(F.when(F.col("hi") > F.col("lo"), F.sequence(F.lit(1), F.lit(bins)))
                  .otherwise(F.array(F.lit(1)))).alias("bin"))
    edges = edges.select(
        "bin", "n", "width",
        F.when(F.col("width") > 0, F.col("lo") + (F.col("bin") - 1) * F.col("width"))
        .otherwise(F.col("lo")).alias("lower"),
        F.when(F.col("width") > 0, F.col("lo") + F.col("bin") * F.col("width"))
        .otherwise(F.col("hi")).alias("upper"))
    stats = st.first()
    lo, hi = (stats["lo"], stats["hi"]) if stats else (None, None)
    w = (F.lit(hi) - F.lit(lo)) / bins
    binned = F.when(w > 0, F.least(F.floor((F.col("flights") - F.lit(lo)) / w) + 1,
                                   F.lit(bins))).otherwise(F.lit(1)).cast("int")
    counts = ranked.groupBy(binned.alias("bin")).agg(F.count(F.lit(1)).alias("bin_count"))
    out = edges.join(counts, "bin", "left").withColumn(
        "bin_count", F.coalesce("bin_count", F.lit(0)).cast("long"))
    dens = F.when(F.col("width") > 0, F.col("bin_count") / (F.col("n") * F.col("width")))
    fitted = F.when(F.col("width") > 0,
        (weibull_cdf(F.col("upper"), shape, scale) - weibull_cdf(F.col("lower"), shape, scale))
        / F.col("width"))
    return out.select(F.col("bin").cast("int"), "lower", "upper", "bin_count",
                      dens.alias("density"), fitted.alias("fitted_density"))


def weibull_fit_by_carrier(flights: DataFrame) -> DataFrame:
    """A Weibull fit of airport traffic within each carrier's network."""
    traffic = airport_traffic(flights.where(F.col("unique_carrier").isNotNull()),
                              by=["unique_carrier"])
    traffic = checkpointed(traffic)
    fit = weibull_fit(traffic.select("unique_carrier", F.col("flights").alias("x")),
                      by=["unique_carrier"])
    return fit.select("unique_carrier", F.col("n").alias("n_airports"), "shape", "scale",
                      "loglik")


def zipf_fit_by_month(flights: DataFrame, head: int = HEAD) -> DataFrame:
    """Zipf-Mandelbrot fit of each flight month's airport traffic."""
    monthly = airport_traffic(
        flights.withColumn("year", F.year("flight_date")).withColumn("month",
                                                                     F.month("flight_date")),
        by=["year", "month"]).where(F.col("year").isNotNull())
    ranked = rank_within(monthly, ["year", "month"],
                         [F.col("flights").desc(), F.col("airport").desc()])
    fit = zipf_mandelbrot_fit(ranked.where(F.col("rank") <= head), by=["year", "month"])
    return fit.select(F.col("year").cast("int"), F.col("month").cast("int"), "points", "shift",
                      "exponent", "coefficient", "r2")


def popularity_distribution(ranked: DataFrame, head: int = HEAD) -> DataFrame:
    """One row: Zipf and Zipf-Mandelbrot fits of the top ``head`` airports
    and the Weibull fit of all, with their fit measures."""
    z = fit_zipf_mandelbrot(ranked, head).first()
    w = fit_weibull_traffic(ranked).first()
    spark = ranked.sparkSession
    row = (z["zipf_exponent"] if z else None, z["zipf_r2"] if z else None,
           z["shift"] if z else None, z["exponent"] if z else None, z["r2"] if z else None,
           z["at_boundary"] if z else None,
           w["shape"] if w else None, w["scale"] if w else None, w["shape_se"] if w else None,
           w["scale_se"] if w else None, w["loglik"] if w else None,
           w["ks_distance"] if w else None)
    return spark.createDataFrame(
        [row],
        "zipf_exponent double, zipf_r2 double, zm_shift int, zm_exponent double, zm_r2 double, "
        "zm_at_boundary boolean, weibull_shape double, weibull_scale double, "
        "weibull_shape_se double, weibull_scale_se double, weibull_loglik double, "
        "ks_distance double")


def compare_traffic_distributions(ranked: DataFrame) -> DataFrame:
    """Exponential, gamma, lognormal, Pareto and Weibull fits of all airports'
    traffic, the best one by AIC first; nulls with fewer than two distinct values."""
    values = ranked.select(F.col("flights").alias("x"))
    fits = distribution_fits(values)
    order = Window.orderBy(F.asc_nulls_last("aic"), "distribution")
    return fits.join(distances(values, fits), "distribution", "left").select(
        "distribution", "shape", "scale", "loglik", "aic", "ks_distance",
        F.when(F.col("aic").isNotNull(), F.row_number().over(order)).cast("int").alias("rank"))


# ---------------------------------------------------------------- jobs

def run_airport_rank_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank/frequency table of the hundred busiest airports with its totals."""
    return airport_rank_spectrum(ranked_traffic(read_flights(spark, tables_dir)))


def run_fit_zipf_mandelbrot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best Zipf-Mandelbrot fit (and plain Zipf) of the hundred busiest airports."""
    return fit_zipf_mandelbrot(ranked_traffic(read_flights(spark, tables_dir)))


def run_fit_lnre_zipf_mandelbrot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Zipf-Mandelbrot population model of the hundred busiest airports."""
    return fit_lnre_zipf_mandelbrot(run_airport_rank_spectrum(spark, tables_dir))


def run_zipf_expected_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed against fitted Zipf-Mandelbrot traffic for each top-hundred airport."""
    return zipf_expected_traffic(ranked_traffic(read_flights(spark, tables_dir)))


def run_fit_weibull_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood Weibull fit of all airports' traffic, with errors and KS distance."""
    return fit_weibull_traffic(ranked_traffic(read_flights(spark, tables_dir)))


def run_weibull_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport: empirical against fitted Weibull probabilities and quantiles."""
    return weibull_diagnostics(ranked_traffic(read_flights(spark, tables_dir)))


def run_weibull_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width traffic bins with observed and fitted Weibull densities."""
    return weibull_histogram(ranked_traffic(read_flights(spark, tables_dir)))


def run_weibull_fit_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Weibull fit of airport traffic within each carrier's network."""
    return weibull_fit_by_carrier(read_flights(spark, tables_dir))


def run_zipf_fit_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Zipf-Mandelbrot fit of each flight month's airport traffic."""
    return zipf_fit_by_month(read_flights(spark, tables_dir))


def run_popularity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row deciding which law airport popularity follows: Zipf, Zipf-Mandelbrot and Weibull fits."""
    return popularity_distribution(ranked_traffic(read_flights(spark, tables_dir)))


def run_compare_traffic_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of five distributions all airports' traffic follows best."""
    return compare_traffic_distributions(ranked_traffic(read_flights(spark, tables_dir)))
