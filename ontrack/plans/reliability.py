"""How far the carrier rankings can be relied on: what was known when an earlier report
was made, and which places rest on too few flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.schema import NATURAL_KEY
from ontrack.session import checkpointed
from ontrack.sources.tables import read_flights

#: Standard errors by which two means must differ to be told apart (95 %).
SURE = 1.96


def carrier_ranking_history(flights: DataFrame) -> DataFrame:
    """The carrier ranking as it stood at the end of each month in which records were
    loaded (UTC), with each flight as it was known then.

    A flight counts anew only in months that brought a record of it.  These changes are
    added up by carrier and month, and each month's figures are the sum of the changes
    until then, so no month needs the flights a second time."""
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    known = (flights.withColumn("known_until", F.add_months(F.trunc(loaded, "month"), 1))
             .groupBy(*NATURAL_KEY, "known_until")
             .agg(F.max_by(F.struct("arr_delay_minutes"), F.struct("loaded_at", "record_id")).alias("last"))
             .select(*NATURAL_KEY, "known_until", F.col("last.arr_delay_minutes").alias("delay")))
    versions = Window.partitionBy(*NATURAL_KEY).orderBy("known_until")
    changes = checkpointed(
        known.withColumn("before", F.lag("delay").over(versions))
        .withColumn("is_new", (F.row_number().over(versions) == 1).cast("int"))
        .groupBy("unique_carrier", "known_until").agg(
            F.sum("is_new").alias("flights"),
            (F.count("delay") - F.count("before")).alias("delays"),
            F.sum(F.coalesce("delay", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("minutes")))
    # One entry for each month of loading.
    months = [F.lit(r.known_until) for r in changes.select("known_until").distinct().collect()]
    later = F.filter(F.array(*months).cast("array<date>"), lambda month: month >= F.col("known_until"))
    figures = (changes.withColumn("known_until", F.explode(later)).groupBy("known_until", "unique_carrier")
               .agg(F.sum("flights").alias("flights"),
                    F.when(F.sum("delays") > 0, F.sum("minutes") / F.sum("delays")).alias("arrival_delay_avg")))
    order = Window.partitionBy("known_until").orderBy(F.col("arrival_delay_avg").asc_nulls_last(), "unique_carrier")
    return figures.withColumn("rank", F.when(F.col("arrival_delay_avg").isNotNull(), F.row_number().over(order)))


def route_ranking_certainty(flights: DataFrame) -> DataFrame:
    """Each carrier's place by mean arrival delay on each route, with the best and the worst
    place it could have, given how few flights the means rest on.

    One carrier is surely better than another if their means differ by more than ``SURE``
    standard errors, from the spread of all delays on the route.  Flights are first added up
    by carrier; a route then has one entry for each of its carriers, which are compared
    within one row.  The spread comes from exact decimal sums."""
    delay = F.col("arr_delay_minutes").cast("long")
    by_carrier = (flights.where(delay.isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull()
                                & F.col("unique_carrier").isNotNull())
                  .groupBy("origin", "dest", "unique_carrier")
                  .agg(F.avg(delay).alias("mean"), F.count("*").alias("flights"), F.sum(delay).alias("minutes"),
                       F.sum(delay * delay).alias("squares")))
    n, minutes, squares = [F.sum(c).cast("decimal(19,0)") for c in ("flights", "minutes", "squares")]
    routes = by_carrier.groupBy("origin", "dest").agg(
        F.sort_array(F.collect_list(F.struct("mean", "unique_carrier", "flights"))).alias("carriers"),
        F.when(n > 1, F.sqrt((n * squares - minutes * minutes).cast("double") / (n * (n - 1)).cast("double")))
        .alias("spread"))

    def surely_better(a, b):
        return b["mean"] - a["mean"] > SURE * F.col("spread") * F.sqrt(1 / a["flights"] + 1 / b["flights"])

    def place(carrier, index):
        better = F.size(F.filter("carriers", lambda other: surely_better(other, carrier)))
        worse = F.size(F.filter("carriers", lambda other: surely_better(carrier, other)))
        return F.struct(carrier["unique_carrier"].alias("unique_carrier"), carrier["flights"].alias("flights"),
                        carrier["mean"].alias("arrival_delay_avg"), (index + 1).alias("rank"),
                        (better + 1).alias("best_rank"), (F.size("carriers") - worse).alias("worst_rank"))

    return routes.select("origin", "dest", F.inline(F.transform("carriers", place)))


# ---------------------------------------------------------------- jobs

def run_carrier_ranking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carrier ranking as it stood at each month's end."""
    return carrier_ranking_history(read_flights(spark, tables_dir))


def run_route_ranking_certainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every carrier's place on every route, with the places it could have."""
    return route_ranking_certainty(read_flights(spark, tables_dir))
