"""Running totals of a stream are kept in few partitions."""

from __future__ import annotations

import os

from ontrack.streaming import jobs
from tests.flight_rows import edge_flights


def test_totals_take_few_partitions_whatever_the_session_uses(spark, scratch):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    edge_flights(spark).write.parquet(f"{scratch}/landing")
    spark.conf.set(name, "40")
    try:
        jobs.run_until_done(jobs.start_carrier_delay(
            spark, f"{scratch}/landing", f"{scratch}/target", f"{scratch}/checkpoint"))
        assert spark.conf.get(name) == "40"
    finally:
        spark.conf.set(name, before)
    partitions = [p for p in os.listdir(f"{scratch}/checkpoint/state/0") if p.isdigit()]
    assert len(partitions) == jobs.STATE_PARTITIONS
    flights = {r.unique_carrier: r.flights for r in jobs.read_carrier_delay(spark, f"{scratch}/target").collect()}
    assert flights == {"C1": 6, "C2": 5, "C3 (1)": 1, "C4": 1}
