"""Airport movements: every flight is a departure at its origin and an
arrival at its destination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def airport_endpoints(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per movement: each flight becomes two rows, one for each end.

    A self-loop gives two rows at the same airport; null codes are not
    airports.  ``explode`` runs inside the scan's code-generated stage, so
    the flights are read once."""
    return (flights.select(*by, F.explode(F.array("origin", "dest")).alias("airport"))
            .where(F.col("airport").isNotNull()))


def airport_traffic(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Departures plus arrivals per airport (and per ``by`` group).

    The count is combined map-side before the shuffle, so a hub holding a
    large share of all rows costs one partial count per task, not a hot
    reducer."""
    return (airport_endpoints(flights, by)
            .groupBy(*by, "airport").agg(F.count(F.lit(1)).alias("flights")))
