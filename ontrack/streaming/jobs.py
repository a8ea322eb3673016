"""The streaming jobs.

Every ``start_*`` function takes the session, the landing folder of the
input stream, a target folder and a checkpoint folder, and starts a
streaming query (``available_now`` processes what has landed and stops;
otherwise it keeps running with ``trigger_seconds``).  ``read_*`` returns
the current result.  Restarting with the same checkpoint continues exactly
where the stream stopped.

Running totals use Spark's state store (one row per key; keys are
airports, carriers, routes or months, so the state stays small) with no
watermark: a record loaded months late still counts.  They are kept in a few
partitions, as every partition costs each batch a task and its own files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontrack.operators.dedupe import latest_per_key
from ontrack.operators.ranking import top_n, top_n_per_group
from ontrack.operators.traffic import airport_endpoints
from ontrack.plans.ingest import IngestRun, cleaned_rows, rejected_lines
from ontrack.plans.trips import TRIP_OPTION_COLUMNS, trip_options
from ontrack.schema import (ARCHIVES_SCHEMA, FLIGHT_COLUMNS, FLIGHTS_SCHEMA, INGESTED_COLUMNS,
                            NATURAL_KEY, REQUESTS_SCHEMA)
from ontrack.streaming.tables import (KeyedTable, SlicedTable, overwrite_partitions,
                                      read_partitioned)


# ---------------------------------------------------------------- sources

def _landing_stream(spark: SparkSession, landing: str, schema, files_per_trigger: int | None):
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing)


def flight_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None):
    """Flight loads landing as Parquet files, read oldest file first."""
    return _landing_stream(spark, landing, FLIGHTS_SCHEMA, files_per_trigger)


def request_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None):
    """Trip requests landing as Parquet files, read oldest file first."""
    return _landing_stream(spark, landing, REQUESTS_SCHEMA, files_per_trigger)


def archive_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = 1):
    """Archive rows (id, path, landing time, zip bytes) landing as Parquet
    files, read oldest file first."""
    return _landing_stream(spark, landing, ARCHIVES_SCHEMA, files_per_trigger)


#: Partitions of a stream's running totals.  A checkpoint keeps the number it began with.
STATE_PARTITIONS = 8


@contextmanager
def _shuffle_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams started inside have at most this many shuffle partitions; the session's own
    setting is as before afterwards."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _start(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, trigger_seconds: int, mode: str = "update") -> StreamingQuery:
    def keep_and_handle(batch: DataFrame, bid: int) -> None:
        # Handlers read their totals several times; without this, each read would take
        # the batch through the state store again.
        kept = batch.persist()
        try:
            handler(kept, bid)
        finally:
            kept.unpersist()

    writer = (df.writeStream.outputMode(mode).foreachBatch(keep_and_handle if mode == "update" else handler)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{trigger_seconds} seconds"))
    if mode != "update":
        return writer.start()
    with _shuffle_partitions(df.sparkSession, STATE_PARTITIONS):
        return writer.start()


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    """The committed result, or an empty one before any batch has committed."""
    return df if df is not None else spark.createDataFrame([], schema)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# ---------------------------------------------------------------- airport traffic

def _airport_counts(flights) -> DataFrame:
    return (airport_endpoints(flights).groupBy("airport")
            .agg(F.count(F.lit(1)).alias("flights")))


def start_airport_traffic(spark: SparkSession, landing: str, target: str, checkpoint: str,
                          files_per_trigger: int | None = None, available_now: bool = True,
                          trigger_seconds: int = 60) -> StreamingQuery:
    """Movements per airport; each batch upserts the airports it changed."""
    table = KeyedTable(spark, target, ["airport"])
    counts = _airport_counts(flight_stream(spark, landing, files_per_trigger))
    return _start(counts, lambda df, bid: table.upsert(df, bid), checkpoint, available_now,
                  trigger_seconds)


def read_airport_traffic(spark: SparkSession, target: str) -> DataFrame:
    """Current movements per airport."""
    df = _or_empty(spark, KeyedTable(spark, target, ["airport"]).read(),
                   "airport string, flights long")
    return df.select("airport", F.col("flights").cast("long"))


def start_top_airports(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       n: int = 10, files_per_trigger: int | None = None,
                       available_now: bool = True, trigger_seconds: int = 60) -> StreamingQuery:
    """The ``n`` busiest airports, republished after every batch from the
    running per-airport counts."""
    counts_table = KeyedTable(spark, f"{target}/counts", ["airport"])
    top_table = KeyedTable(spark, f"{target}/top", ["rank"])

    def handle(df: DataFrame, bid: int) -> None:
        counts = counts_table.upsert(df, bid)
        top = top_n(counts, [F.col("flights").desc(), F.col("airport").desc()], n)
        top_table.replace(top.select("rank", "airport", "flights"), bid)

    counts = _airport_counts(flight_stream(spark, landing, files_per_trigger))
    return _start(counts, handle, checkpoint, available_now, trigger_seconds)


def read_top_airports(spark: SparkSession, target: str) -> DataFrame:
    """Current list of the busiest airports."""
    df = _or_empty(spark, KeyedTable(spark, f"{target}/top", ["rank"]).read(),
                   "rank int, airport string, flights long")
    return df.select(F.col("rank").cast("int"), "airport", F.col("flights").cast("long"))


# ---------------------------------------------------------------- carrier delays

def _delay_state(flights, keys):
    return flights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("arr_delay_minutes").alias("delay_sum"),
        F.count("arr_delay_minutes").alias("delay_count"))


def _mean(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_delay_avg", F.when(
        F.col("delay_count") > 0, F.col("delay_sum") / F.col("delay_count")))


def start_carrier_delay(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        files_per_trigger: int | None = None, available_now: bool = True,
                        trigger_seconds: int = 60) -> StreamingQuery:
    """Rows and mean arrival delay per carrier, upserted per batch."""
    table = KeyedTable(spark, target, ["unique_carrier"])
    flights = flight_stream(spark, landing, files_per_trigger).where(
        F.col("unique_carrier").isNotNull())
    state = _delay_state(flights, ["unique_carrier"])
    return _start(state, lambda df, bid: table.upsert(df, bid), checkpoint, available_now,
                  trigger_seconds)


def read_carrier_delay(spark: SparkSession, target: str) -> DataFrame:
    """Current rows and mean arrival delay per carrier."""
    df = _mean(_or_empty(spark, KeyedTable(spark, target, ["unique_carrier"]).read(),
                         "unique_carrier string, flights long, delay_sum long, "
                         "delay_count long"))
    return df.select("unique_carrier", F.col("flights").cast("long"), "arrival_delay_avg")


def start_monthly_carrier_delay(spark: SparkSession, landing: str, target: str,
                                checkpoint: str, files_per_trigger: int | None = None,
                                available_now: bool = True,
                                trigger_seconds: int = 60) -> StreamingQuery:
    """Per flight month and carrier: rows, mean arrival delay and rank in
    the month.  Rows go to the month of their flight date, so a late or
    redelivered record revises its own month; revised months are re-ranked."""
    keys = ["year", "month", "unique_carrier"]
    state_table = KeyedTable(spark, f"{target}/state", keys)
    result_table = KeyedTable(spark, f"{target}/result", keys)

    def handle(df: DataFrame, bid: int) -> None:
        state = state_table.upsert(df, bid)
        revised = df.select("year", "month").distinct()
        w = Window.partitionBy("year", "month").orderBy(
            F.col("arrival_delay_avg").asc_nulls_last(), F.col("unique_carrier").asc())
        reranked = (_mean(state.join(revised, ["year", "month"], "left_semi"))
                    .withColumn("rank", F.when(F.col("arrival_delay_avg").isNotNull(),
                                               F.row_number().over(w)).cast("int"))
                    .select(*keys, "flights", "arrival_delay_avg", "rank"))
        previous = result_table.read(before=bid)
        out = reranked if previous is None else previous.join(
            revised, ["year", "month"], "left_anti").unionByName(reranked)
        result_table.replace(out, bid)

    flights = (flight_stream(spark, landing, files_per_trigger)
               .where(F.col("unique_carrier").isNotNull())
               .withColumn("year", F.year("flight_date")).withColumn("month",
                                                                     F.month("flight_date")))
    state = _delay_state(flights, ["year", "month", "unique_carrier"])
    return _start(state, handle, checkpoint, available_now, trigger_seconds)


def read_monthly_carrier_delay(spark: SparkSession, target: str) -> DataFrame:
    """Current monthly carrier delays with ranks."""
    df = _or_empty(spark, KeyedTable(spark, f"{target}/result",
                                     ["year", "month", "unique_carrier"]).read(),
                   "year int, month int, unique_carrier string, flights long, "
                   "arrival_delay_avg double, rank int")
    return df.select(F.col("year").cast("int"), F.col("month").cast("int"), "unique_carrier",
                     F.col("flights").cast("long"), "arrival_delay_avg",
                     F.col("rank").cast("int"))


# ---------------------------------------------------------------- route rankings

def start_route_rankings(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         n: int = 10, files_per_trigger: int | None = None,
                         available_now: bool = True,
                         trigger_seconds: int = 60) -> StreamingQuery:
    """Destinations-by-origin lookup table kept current: route departure
    delay totals live in the state store; each batch re-ranks only the
    origins whose routes changed and replaces those origins' rows as a
    whole, so no stale rank survives.  The lookup holds at most ``n`` rows
    per origin, so each batch commits it as one small new version."""
    routes = KeyedTable(spark, f"{target}/routes", ["origin", "dest"])
    lookup = KeyedTable(spark, f"{target}/lookup", ["origin"])

    def handle(df: DataFrame, bid: int) -> None:
        all_routes = routes.upsert(df, bid)
        changed = df.select("origin").distinct()
        means = (all_routes.join(changed, "origin", "left_semi")
                 .where(F.col("delay_count") > 0)
                 .withColumn("dep_delay_avg", F.col("delay_sum") / F.col("delay_count")))
        ranked = top_n_per_group(means, ["origin"],
                                 [F.col("dep_delay_avg").asc(), F.col("dest").asc()], n)
        ranked = ranked.select("origin", "rank", "dest", "dep_delay_avg")
        previous = lookup.read(before=bid)
        out = ranked if previous is None else previous.join(
            changed, "origin", "left_anti").unionByName(ranked)
        lookup.replace(out, bid)

    flights = flight_stream(spark, landing, files_per_trigger).where(
        F.col("origin").isNotNull() & F.col("dest").isNotNull())
    state = flights.groupBy("origin", "dest").agg(
        F.sum("dep_delay_minutes").alias("delay_sum"),
        F.count("dep_delay_minutes").alias("delay_count"))
    return _start(state, handle, checkpoint, available_now, trigger_seconds)


def read_route_rankings(spark: SparkSession, target: str) -> DataFrame:
    """Current destinations-by-origin lookup rows."""
    df = _or_empty(spark, KeyedTable(spark, f"{target}/lookup", ["origin"]).read(),
                   "origin string, rank int, dest string, dep_delay_avg double")
    return df.select("origin", F.col("rank").cast("int"), "dest", "dep_delay_avg")


# ---------------------------------------------------------------- deduplication

KEY_BUCKETS = 16


def start_flight_dedupe(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        files_per_trigger: int | None = None, available_now: bool = True,
                        trigger_seconds: int = 60, buckets: int = KEY_BUCKETS) -> StreamingQuery:
    """Keep the latest loaded record of every natural key.

    A slice of the target is a flight month and a hash bucket of the natural
    key.  Each batch is merged with the slices its keys fall in (however old
    the month), and only those are replaced, so a late redelivery rewrites a
    slice of its month, not the month."""
    table = SlicedTable(spark, target)
    bucket = F.pmod(F.xxhash64(*NATURAL_KEY), F.lit(buckets)).cast("string")
    month = F.coalesce(F.date_format("flight_date", "yyyyMM"), F.lit("none"))

    def handle(df: DataFrame, bid: int) -> None:
        batch = df.withColumn("slice", F.concat(F.lit("month-"), month, F.lit("-bucket-"), bucket))
        touched = {row.slice for row in batch.select("slice").distinct().collect()}
        current = table.read(before=bid, slices=touched)
        rows = batch if current is None else batch.unionByName(current)
        table.replace(latest_per_key(rows, NATURAL_KEY, ["loaded_at", "record_id"]), bid)

    return _start(flight_stream(spark, landing, files_per_trigger), handle, checkpoint,
                  available_now, trigger_seconds, mode="append")


def read_flight_dedupe(spark: SparkSession, target: str) -> DataFrame:
    """Current latest record of every flight."""
    df = SlicedTable(spark, target).read()
    if df is None:
        return spark.createDataFrame([], FLIGHTS_SCHEMA)
    return df.select(*FLIGHT_COLUMNS)


# ---------------------------------------------------------------- trip answers

def start_trip_answers(spark: SparkSession, landing: str, flights: DataFrame, target: str,
                       checkpoint: str, files_per_trigger: int | None = None,
                       available_now: bool = True,
                       trigger_seconds: int = 60) -> StreamingQuery:
    """Answer each arriving batch of trip requests against the stored
    flights with the batch trip search; answers are written per micro-batch
    partition, so a replayed batch replaces its own answers."""
    def handle(df: DataFrame, bid: int) -> None:
        answers = trip_options(flights, df).withColumn("batch_id", F.lit(bid))
        overwrite_partitions(answers, target, ["batch_id"])

    return _start(request_stream(spark, landing, files_per_trigger), handle, checkpoint,
                  available_now, trigger_seconds, mode="append")


def read_trip_answers(spark: SparkSession, target: str) -> DataFrame:
    """All trip answers written so far."""
    df = _or_empty(spark, read_partitioned(spark, target),
                   "request_id long, leg int, rank int, flightno int, origin string, "
                   "dest string, carrier string, date date, dep_time int, delay int")
    return df.select(*TRIP_OPTION_COLUMNS)


# ---------------------------------------------------------------- archive ingest

def start_archive_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         files_per_trigger: int | None = 1, available_now: bool = True,
                         trigger_seconds: int = 60) -> StreamingQuery:
    """Clean archives as they land with the batch ingest rules.  Rows go to
    the year-partitioned flights table under per-archive sub-partitions and
    rejected lines to the quarantine, both replaced per archive, so a
    replayed batch never doubles rows."""
    def handle(df: DataFrame, bid: int) -> None:
        run = IngestRun(spark, df, f"{target}/_batch")
        try:
            overwrite_partitions(cleaned_rows(run.classified), f"{target}/flights",
                                 ["year", "archive_id"])
            overwrite_partitions(rejected_lines(run.classified), f"{target}/quarantine",
                                 ["archive_id"])
        finally:
            run.rows.unpersist()

    return _start(archive_stream(spark, landing, files_per_trigger), handle, checkpoint,
                  available_now, trigger_seconds, mode="append")


def read_archive_ingest(spark: SparkSession, target: str) -> DataFrame:
    """Cleaned rows of the archives processed so far."""
    df = read_partitioned(spark, f"{target}/flights")
    if df is None:
        return spark.createDataFrame([], ", ".join(
            ["archive_id long", "flight_date date", "flight_num int", "origin string",
             "dest string", "unique_carrier string", "carrier string", "arr_time int",
             "arr_delay int", "arr_delay_minutes int", "dep_time int", "dep_delay int",
             "dep_delay_minutes int", "day_of_week int", "year int"]))
    return (df.withColumn("archive_id", F.col("archive_id").cast("long"))
            .withColumn("year", F.col("year").cast("int")).select(*INGESTED_COLUMNS))
