"""Expected arrival delays of flights that have not flown yet.

A ridge regression on what is known when a flight is planned: carrier, airports,
weekday and hour of departure.  Flights alike in these are first added up, so the fit works
on their means and its input grows with the timetable, not with the flights."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.session import checkpointed
from ontrack.sources.tables import read_flights

FIRST_PREDICTED = dt.date(2008, 1, 1)
#: A code's own mean counts half once it has so many flights; below, the general mean
#: weighs more.
PRIOR_FLIGHTS = 1500

#: What a prediction depends on, as SQL over the flights.
_FEATURES = {
    "by": "unique_carrier",
    "start": "origin",
    "end": "dest",
    "weekday": "cast(day_of_week as string)",
    "hour": "cast(crs_dep_time div 100 as string)",
}


def _features() -> list[Column]:
    return [F.expr(value).alias(name) for name, value in _FEATURES.items()]


def delay_model(flights: DataFrame, prior_flights: float = PRIOR_FLIGHTS):
    """A model of the mean ``arr_delay_minutes``, or None if no flight has one.

    Each code is a feature of its own.  A null, or a code that no flight here has, adds
    nothing to the mean."""
    groups = checkpointed(
        flights.where(F.col("arr_delay_minutes").isNotNull()).groupBy(*_features())
        .agg(F.avg("arr_delay_minutes").alias("delay"), F.count("*").cast("double").alias("flights")))
    total = groups.agg(F.sum("flights")).first()[0]
    if total is None:
        return None
    # A feature needs at least one known value to be encoded.
    known = groups.agg(*[F.count(name).alias(name) for name in _FEATURES]).first()
    names = [name for name in _FEATURES if known[name]]
    indexed, encoded = [f"{name}_index" for name in names], [f"{name}_vector" for name in names]
    steps = [StringIndexer(inputCols=names, outputCols=indexed, handleInvalid="keep"),
             OneHotEncoder(inputCols=indexed, outputCols=encoded)] if names else []
    return Pipeline(stages=[
        *steps, VectorAssembler(inputCols=encoded, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="delay", weightCol="flights",
                         predictionCol="expected", regParam=prior_flights / total, standardization=False),
    ]).fit(groups)


def predict_arrival_delay(flights: DataFrame, first_predicted: dt.date = FIRST_PREDICTED) -> DataFrame:
    """``record_id, actual_delay, predicted_delay`` of the flights from
    ``first_predicted`` on, learned from all earlier ones.  A prediction is never negative, and null only if
    no earlier flight has a delay.  It follows from carrier, airports, weekday and hour alone."""
    model = delay_model(flights.where(F.col("flight_date") < first_predicted))
    planned = flights.where(F.col("flight_date") >= first_predicted).select(
        "record_id", F.col("arr_delay_minutes").alias("actual_delay"), *_features())
    if model is None:
        return planned.select("record_id", "actual_delay", F.lit(None).cast("double").alias("predicted_delay"))
    return model.transform(planned).select(
        "record_id", "actual_delay", F.greatest("expected", F.lit(0.0)).alias("predicted_delay"))


def run_predict_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected arrival delay of each flight from 2008 on, learned from the years before."""
    return predict_arrival_delay(read_flights(spark, tables_dir))
