"""The route network: which airports matter most in it, and where to change planes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.operators.ranking import rank_within, top_n_per_group
from ontrack.operators.traffic import airport_traffic
from ontrack.plans.trips import CUTOFF, candidate_legs
from ontrack.session import checkpointed
from ontrack.sources.tables import read_flights

#: Share of an airport's importance that its departures pass on.
DAMPING = 0.85
#: Steps between two looks at how much the importance still changes.
STEPS = 5


def airport_importance(flights: DataFrame, damping: float = DAMPING, tolerance: float = 1e-12) -> DataFrame:
    """Every airport with its movements, its importance (PageRank) and its rank by that.

    An airport passes ``damping`` of its importance on to the airports its flights go to,
    in proportion to their number; the rest, and all of an airport without departures, is
    spread evenly.  The values add up to 1.

    The flights are read once for each of two small tables, one row for each airport and
    one for each route; all steps work on these.  Even spreading only scales the result, so
    the steps leave it out and the values are divided by their sum at the end."""
    airports = checkpointed(airport_traffic(flights))
    routes = (flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
              .groupBy(F.col("origin").alias("airport"), "dest").agg(F.count("*").alias("n")))
    of_origin = F.sum("n").over(Window.partitionBy("airport"))
    routes = checkpointed(routes.select("airport", "dest", (damping * F.col("n") / of_origin).alias("share")))
    own = airports.select("airport", F.lit(1.0).alias("weight"))
    weights = airports.select("airport", F.lit(1 / (1 - damping)).alias("weight"))
    while True:
        before = weights.withColumnRenamed("weight", "before")
        for _ in range(STEPS):
            passed_on = weights.join(routes, "airport").select(
                F.col("dest").alias("airport"), (F.col("weight") * F.col("share")).alias("weight"))
            weights = passed_on.unionByName(own).groupBy("airport").agg(F.sum("weight").alias("weight"))
        weights = checkpointed(weights)
        change, total = weights.join(before, "airport").agg(
            F.sum(F.abs(F.col("weight") - F.col("before"))), F.sum("weight")).first()
        if total is None or change <= tolerance * total:
            break
    importance = airports.join(weights, "airport").select(
        "airport", "flights", (F.col("weight") / F.lit(total or 1.0)).alias("importance"))
    return rank_within(importance, (), [F.col("importance").desc(), F.col("airport").asc()])


def best_stopovers(flights: DataFrame, n: int = 10, cutoff: int = CUTOFF) -> DataFrame:
    """For each start ``x`` and end ``z``, the ``n`` stopovers ``y`` with the least usual
    delay: the mean of morning flights to ``y`` plus that of afternoon flights on from it.

    The flights are first reduced to one mean for each leg and route, so the join of
    routes at their stopover grows with the network, not with the flights."""
    usual = checkpointed(
        candidate_legs(flights, cutoff).where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
        .groupBy("leg", "origin", "dest").agg(F.avg("delay").alias("delay")))
    first = usual.where("leg = 1 AND origin <> dest").select(
        F.col("origin").alias("x"), F.col("dest").alias("y"), F.col("delay").alias("first_delay_avg"))
    second = usual.where("leg = 2 AND origin <> dest").select(
        F.col("origin").alias("y"), F.col("dest").alias("z"), F.col("delay").alias("second_delay_avg"))
    trips = first.join(second, "y").withColumn(
        "total_delay_avg", F.round(F.col("first_delay_avg") + F.col("second_delay_avg"), 6))
    return top_n_per_group(trips, ["x", "z"], [F.col("total_delay_avg").asc(), F.col("y").asc()], n).select(
        "x", "z", "rank", "y", "first_delay_avg", "second_delay_avg", "total_delay_avg")


# ---------------------------------------------------------------- jobs

def run_airport_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All airports by their importance in the route network."""
    return airport_importance(read_flights(spark, tables_dir))


def run_best_stopovers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten best stopovers between every two airports."""
    return best_stopovers(read_flights(spark, tables_dir), n)
