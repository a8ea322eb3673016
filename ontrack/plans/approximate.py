"""Quick, approximate answers at a fraction of the cost of the exact jobs.

* ``approx_top_airports`` - busiest airports from a bounded-memory sketch: every
  estimate is within ``error`` x all movements of the true count.
* ``approx_carrier_delay_sampled`` - carrier mean arrival delays from a
  uniform random sample of the flights.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.operators.ranking import rank_within, top_n
from ontrack.operators.traffic import airport_endpoints
from ontrack.sources.tables import read_flights

ERROR_SHARE = 0.001
SAMPLE_FRACTION = 0.02
SAMPLE_SEED = 20080101


def approx_top_airports(flights: DataFrame, n: int = 10,
                        error: float = ERROR_SHARE) -> DataFrame:
    """The ``n`` busiest airports by estimated movements, ties by code
    descending.

    Spark's frequent-items sketch with a map of M slots, three quarters of them
    used, is off by at most 3.5 / M of all values, so ``error`` sets its size.
    All items it kept are ranked, not only its first ``n``, to order ties."""
    tracked = max(n, math.ceil(0.75 * 3.5 / error))
    kept = (airport_endpoints(flights).where(F.col("airport").isNotNull())
            .agg(F.expr(f"approx_top_k(airport, {tracked}, {tracked})").alias("items"))
            .select(F.inline("items"))
            .select(F.col("item").alias("airport"), F.col("count").alias("flights")))
    return top_n(kept, [F.col("flights").desc(), F.col("airport").desc()], n).select(
        "rank", "airport", "flights")


def approx_carrier_delay_sampled(flights: DataFrame, fraction: float = SAMPLE_FRACTION,
                                 seed: int = SAMPLE_SEED) -> DataFrame:
    """Mean arrival delay per carrier over a Bernoulli sample of the flights
    (each row kept with probability ``fraction``), ranked lowest first.
    The sample is taken inside the scan, before any shuffle."""
    sample = flights.sample(withReplacement=False, fraction=fraction, seed=seed)
    means = (sample.where(F.col("unique_carrier").isNotNull()
                          & F.col("arr_delay_minutes").isNotNull())
             .groupBy("unique_carrier")
             .agg(F.count(F.lit(1)).alias("sampled_values"),
                  F.avg("arr_delay_minutes").alias("arrival_delay_avg")))
    return rank_within(means, (), [F.col("arrival_delay_avg").asc(),
                                   F.col("unique_carrier").asc()]).select(
        "unique_carrier", "sampled_values", "arrival_delay_avg", "rank")


def run_approx_top_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest airports estimated in one bounded-memory pass."""
    return approx_top_airports(read_flights(spark, tables_dir))


def run_approx_carrier_delay_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier mean arrival delays estimated from a 2% sample of the flights."""
    return approx_carrier_delay_sampled(read_flights(spark, tables_dir))
