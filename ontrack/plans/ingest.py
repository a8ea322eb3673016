"""From landed zip archives to the cleaned, year-partitioned flights table.

An archive counts when it is a readable zip holding its same-named CSV
member and its month is not excluded.  Each data line of a counted archive
either becomes one cleaned row or is quarantined with a reason:

* ``field_count`` - unbalanced quotes, or a different number of fields than
  the header;
* ``bad_date``    - FlightDate is not a valid ``yyyy-mm-dd`` date (a
  repeated header lands here).

Numbers are read leniently (``12.00`` is 12, ``0706`` is 706, empty / NA /
text is null); they never reject a line.  Repeated lines stay repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.functions import parse_flight_date, parse_int
from ontrack.operators.dedupe import latest_per_key
from ontrack.operators.numbering import number_rows
from ontrack.plans.rankings import flights_output_path, top_carriers_by_origin
from ontrack.schema import (CLEAN_INT_COLUMNS, CLEAN_VALUE_COLUMNS, FLIGHT_COLUMNS,
                            INGESTED_COLUMNS, NATURAL_KEY)
from ontrack.session import output_path, stored
from ontrack.sources.archives import (EXCLUDED_PERIODS, LINES_SCHEMA, archive_lines, list_archives,
                                      split_archives, split_lines, with_period)
from ontrack.sources.files import exists, filesystem, location_tag, version_tag
from ontrack.sources.serving import committed_versions, publish_table, read_published
from ontrack.sources.tables import read_flights, read_table, table_path
from ontrack.sources.text import cleaned_line, read_cleaned_text

#: Years and months to leave out.
Periods = Sequence[tuple[int, int]]

REASON_FIELD_COUNT = "field_count"
REASON_BAD_DATE = "bad_date"


# ---------------------------------------------------------------- line rules

def classify_lines(lines: DataFrame) -> DataFrame:
    """Typed fields and a rejection reason (null for good lines)."""
    raw = {c: F.col(f"raw_{c}") for c in CLEAN_VALUE_COLUMNS}
    date = parse_flight_date(raw["flight_date"])
    reason = (F.when(~F.col("balanced") | (F.col("field_count") != F.col("header_fields")),
                     REASON_FIELD_COUNT)
              .when(date.isNull(), REASON_BAD_DATE))
    typed = []
    for c in CLEAN_VALUE_COLUMNS:
        if c == "flight_date":
            typed.append(date.alias(c))
        elif c in CLEAN_INT_COLUMNS:
            typed.append(parse_int(raw[c]).alias(c))
        else:
            typed.append(raw[c].alias(c))
    return lines.select("archive_id", "line_no", "line", reason.alias("reason"), *typed)


def cleaned_rows(classified: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """Good lines as cleaned flight rows with their year."""
    extra = ["line_no"] if keep_line_no else []
    return (classified.where(F.col("reason").isNull())
            .select("archive_id", *extra, *CLEAN_VALUE_COLUMNS)
            .withColumn("year", F.year("flight_date")))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with their 1-based line number (header is line 1)."""
    return classified.where(F.col("reason").isNotNull()).select(
        "archive_id", F.col("line_no").cast("int").alias("line_no"), "line", "reason")


# ---------------------------------------------------------------- inventory

def archive_manifest(archives: DataFrame) -> DataFrame:
    """Every archive with its period, expected member, readability,
    exclusion and data line count (the member is scanned, not parsed)."""
    meta = with_period(archives)
    status, _ = split_archives(meta, with_lines=False)
    return meta.join(status, "archive_id", "left").select(
        "archive_id", "path", "year", "month", "member_name",
        F.coalesce("readable", F.lit(False)).alias("readable"), "excluded", "data_lines")


class IngestRun:
    """One batch ingest: archives are opened once; the cleaned table, the
    quarantine and the status of every archive are written from that single
    pass, kept on executors (memory, spilling to disk) between the writes."""

    def __init__(self, spark: SparkSession, archives: DataFrame, out_dir: str,
                 excluded: Periods = EXCLUDED_PERIODS):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        meta = with_period(archives, excluded)
        self.meta = meta.drop("content")
        counted = meta.where(~F.col("excluded"))
        self.rows = archive_lines(counted).persist(StorageLevel.MEMORY_AND_DISK)
        status = (self.rows.where(F.col("kind") == "status").groupBy("archive_id")
                  .agg(F.min("readable").alias("readable"),
                       F.max("data_lines").alias("data_lines")))
        self.status = status
        lines = self.rows.where(F.col("kind") == "line").join(
            status.where(F.col("readable")).select("archive_id"), "archive_id", "left_semi")
        self.classified = classify_lines(lines)

    @property
    def flights_path(self) -> str:
        """Folder of the cleaned, year-partitioned flights."""
        return f"{self.out_dir}/flights"

    @property
    def quarantine_path(self) -> str:
        """Folder of the rejected lines."""
        return f"{self.out_dir}/quarantine"

    @property
    def status_path(self) -> str:
        """Folder of the per-archive status rows."""
        return f"{self.out_dir}/archive_status"

    def write(self) -> "IngestRun":
        """Write flights, quarantine, status and the unreadable-archive report."""
        try:
            # Rebalance lets AQE split a large year into evenly sized files.
            (cleaned_rows(self.classified).hint("rebalance", "year")
             .write.mode("overwrite").partitionBy("year").parquet(self.flights_path))
            rejected_lines(self.classified).write.mode("overwrite").parquet(self.quarantine_path)
            self.status.write.mode("overwrite").parquet(self.status_path)
        finally:
            self.rows.unpersist()
        unreadable = self.read_status().where(~F.col("readable"))
        (self.meta.join(unreadable, "archive_id", "left_semi").select("archive_id", "path")
         .write.mode("overwrite").parquet(f"{self.out_dir}/unreadable_archives"))
        return self

    def read_flights(self) -> DataFrame:
        """The cleaned flight rows written by this run."""
        # The schema is given because a run without a good line writes no file.
        df = self.spark.read.schema(cleaned_rows(self.classified).schema).parquet(self.flights_path)
        return df.select(*INGESTED_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        """The rejected lines written by this run."""
        return self.spark.read.schema(rejected_lines(self.classified).schema).parquet(
            self.quarantine_path)

    def read_status(self) -> DataFrame:
        """Readability and data line count of every opened archive."""
        return self.spark.read.parquet(self.status_path)

    def summary(self) -> DataFrame:
        """Per archive: loaded, excluded or unreadable, with line accounting
        for loaded archives (data_lines = loaded + rejected)."""
        status = self.read_status()
        loaded = self.read_flights().groupBy("archive_id").agg(
            F.count(F.lit(1)).alias("loaded_rows"))
        rejected = self.read_quarantine().groupBy("archive_id").agg(
            F.count(F.when(F.col("reason") == REASON_FIELD_COUNT, 1)).alias("field_count_lines"),
            F.count(F.when(F.col("reason") == REASON_BAD_DATE, 1)).alias("bad_date_lines"))
        joined = (self.meta.join(status, "archive_id", "left")
                  .join(loaded, "archive_id", "left").join(rejected, "archive_id", "left"))
        state = (F.when(F.col("excluded"), "excluded").when(F.col("readable"), "loaded")
                 .otherwise("unreadable"))
        # An excluded archive is never opened; its readability comes from the
        # manifest rule, so check it without parsing.
        joined = joined.withColumn("status", state)
        is_loaded = F.col("status") == "loaded"
        return joined.select(
            "archive_id", "path", "status",
            F.when(is_loaded, F.col("data_lines")).cast("long").alias("data_lines"),
            F.when(is_loaded, F.coalesce("loaded_rows", F.lit(0))).cast("long")
            .alias("loaded_rows"),
            F.when(is_loaded, F.coalesce("field_count_lines", F.lit(0))).cast("long")
            .alias("field_count_lines"),
            F.when(is_loaded, F.coalesce("bad_date_lines", F.lit(0))).cast("long")
            .alias("bad_date_lines"))


def ingest_archives(spark: SparkSession, archives: DataFrame, out_dir: str,
                    excluded: Periods = EXCLUDED_PERIODS) -> IngestRun:
    """Run a batch ingest into ``out_dir`` (flights partitioned by year,
    quarantine, archive status, unreadable archives), without the ``excluded``
    years and months."""
    return IngestRun(spark, archives, out_dir, excluded).write()


def ingest_archive_folder(spark: SparkSession, folder: str, out_dir: str,
                          excluded: Periods = EXCLUDED_PERIODS) -> DataFrame:
    """Clean every ``.zip`` file at any depth below ``folder`` and return its flights
    with ``path``, the file's place below the folder.  Also written to ``out_dir``: the
    flights by year, and with their paths the rejected lines (``quarantine_by_path``) and
    unreadable archives.  A folder without readable archives gives no rows."""
    landed = list_archives(spark, folder)
    run = ingest_archives(spark, landed, out_dir, excluded)
    root = filesystem(spark, folder)[1].toUri().getPath().rstrip("/")
    # Listed paths may start with a scheme and host.
    plain = F.regexp_replace("path", "^[A-Za-z0-9+.-]+:(//[^/]*)?", "")
    paths = landed.select("archive_id", F.substr(plain, F.lit(len(root) + 1)).alias("path"))
    (run.read_quarantine().join(paths, "archive_id").select("path", "line_no", "line", "reason")
     .write.mode("overwrite").parquet(f"{run.out_dir}/quarantine_by_path"))
    return run.read_flights().join(paths, "archive_id").select(
        "path", *[c for c in INGESTED_COLUMNS if c != "archive_id"])


def archive_ingest_summary(spark: SparkSession, archives: DataFrame, out_dir: str) -> DataFrame:
    """Ingest, then account for every archive: unreadable archives are
    reported even when their month is excluded."""
    run = ingest_archives(spark, archives, out_dir)
    summary = run.summary()
    manifest = archive_manifest(
        archives.join(summary.where(F.col("status") == "excluded").select("archive_id"),
                      "archive_id", "left_semi"))
    unreadable_excluded = manifest.where(~F.col("readable")).select(
        "archive_id", F.lit(True).alias("_unreadable"))
    return (summary.join(unreadable_excluded, "archive_id", "left")
            .withColumn("status", F.when(F.col("_unreadable"), "unreadable")
                        .otherwise(F.col("status")))
            .drop("_unreadable"))


# ---------------------------------------------------------------- resumable ingest

LEDGER_SCHEMA = "archive_id long, modified_at timestamp, committed_at timestamp"


def _committed(spark: SparkSession, ledger: str) -> DataFrame | None:
    """Archives in the ledger, or None before its first entry.  A ledger that is
    there but cannot be read raises: taking it for an empty one would ingest every
    archive again."""
    if not exists(spark, f"{ledger}/_SUCCESS"):
        return None
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger).select("archive_id", "modified_at").distinct()


def resumable_ingest(spark: SparkSession, archives: DataFrame, table: str, ledger: str,
                     batch_size: int | None = None) -> DataFrame:
    """Ingest archives with a ledger of those committed.

    Pending archives (counted, not in the ledger as they landed) are processed in
    landing order, as many side by side as the cluster has cores or ``batch_size``
    says.  Their rows are written into per-archive partitions with dynamic
    partition overwrite, then they are appended to the ledger.  A stop before the ledger
    append leaves them pending: the next run rewrites their partitions from the start.  A run
    with nothing pending writes nothing.  Returns the committed rows of ``archives``."""
    batch_size = batch_size or spark.sparkContext.defaultParallelism
    meta = with_period(archives)
    counted = meta.where(~F.col("excluded"))
    committed = _committed(spark, ledger)
    pending = counted if committed is None else counted.join(
        committed, ["archive_id", "modified_at"], "left_anti")
    landed = (pending.select("archive_id", "modified_at").orderBy("modified_at", "archive_id").collect())
    for start in range(0, len(landed), batch_size):
        batch = landed[start:start + batch_size]
        todo = counted.where(F.col("archive_id").isin([r.archive_id for r in batch]))
        rows = archive_lines(todo).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _, lines = split_lines(rows)
            classified = classify_lines(lines)
            (cleaned_rows(classified).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("archive_id", "year").parquet(table))
            (rejected_lines(classified).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("archive_id").parquet(f"{table}_quarantine"))
        finally:
            rows.unpersist()
        stamp = dt.datetime.now(dt.timezone.utc)
        (spark.createDataFrame([(*r, stamp) for r in batch], LEDGER_SCHEMA)
         .coalesce(1).write.mode("append").parquet(ledger))
    return read_committed(spark, table, ledger).join(counted.select("archive_id"), "archive_id", "left_semi").select(
        *INGESTED_COLUMNS)


def read_committed(spark: SparkSession, table: str, ledger: str) -> DataFrame:
    """Rows of committed archives only; partitions of an interrupted batch
    are invisible until that batch is redone and committed."""
    committed = _committed(spark, ledger)
    if committed is None or not exists(spark, table):
        return spark.createDataFrame([], ", ".join(
            ["archive_id long", "flight_date date"]
            + [f"{c} {'int' if c in CLEAN_INT_COLUMNS else 'string'}"
               for c in CLEAN_VALUE_COLUMNS if c != "flight_date"] + ["year int"]))
    schema = cleaned_rows(classify_lines(spark.createDataFrame([], LINES_SCHEMA))).schema
    df = spark.read.schema(schema).parquet(table).withColumn("archive_id", F.col("archive_id").cast("long"))
    df = df.withColumn("year", F.col("year").cast("int"))
    return df.join(committed, "archive_id", "left_semi").select(*INGESTED_COLUMNS)


# ---------------------------------------------------------------- corrections merge

def archive_source(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned archive rows with their line number and landing time, and the
    ``archive_id, path`` of unreadable archives.  The lines are stored on the way, so
    that each archive is opened once."""
    meta = with_period(archives)
    status, lines = split_lines(stored(archive_lines(meta.where(~F.col("excluded"))), "archive_lines"))
    rows = cleaned_rows(classify_lines(lines), keep_line_no=True)
    unreadable = meta.join(status.where(~F.col("readable")), "archive_id", "left_semi")
    return (rows.join(meta.select("archive_id", "modified_at"), "archive_id"),
            unreadable.select("archive_id", "path"))


def latest_target_rows(flights: DataFrame) -> DataFrame:
    """One stored flight for each key: the one loaded last, then of highest record id."""
    return latest_per_key(flights.select(*FLIGHT_COLUMNS), NATURAL_KEY, ["loaded_at", "record_id"])


def latest_source_rows(rows: DataFrame) -> DataFrame:
    """One archive row for each key: from the archive landed last (then of highest
    id), its last line."""
    return latest_per_key(rows, NATURAL_KEY, ["modified_at", "archive_id", "line_no"])


def upsert_corrections(target_flights: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Merge archive rows into the flights by natural key (nulls equal).

    Both are reduced to one row per key.  A source key replaces the target row
    (``from_archive`` true); target-only keys stay (false).  Both
    reductions are keyed aggregates, and the anti-join on the key is the
    only shuffle join."""
    cols = [*CLEAN_VALUE_COLUMNS, "year"]
    target = latest_target_rows(target_flights).withColumn("year", F.year("flight_date"))
    source = latest_source_rows(source_rows)
    keys = source.select(*[F.col(k).alias(f"_k_{k}") for k in NATURAL_KEY])
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in NATURAL_KEY]
    target_only = target.join(keys, cond, "left_anti")
    return (source.select(*cols, F.lit(True).alias("from_archive"))
            .unionByName(target_only.select(*cols, F.lit(False).alias("from_archive"))))


def merge_counts(target_flights: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Inserted and replaced key counts of a merge."""
    src = source_rows.select(*NATURAL_KEY).distinct()
    tgt = target_flights.select(*[F.col(k).alias(f"_k_{k}") for k in NATURAL_KEY]).distinct()
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in NATURAL_KEY]
    marked = src.join(tgt.withColumn("_hit", F.lit(True)), cond, "left")
    return marked.agg(F.count(F.when(F.col("_hit").isNull(), 1)).alias("inserted_keys"),
                      F.count(F.when(F.col("_hit"), 1)).alias("replaced_keys"))


# ---------------------------------------------------------------- text layout

def export_cleaned_text(flights: DataFrame) -> DataFrame:
    """Rows of the cleaned text layout: ``year, month, record_no, line``.

    Record numbers restart each month and follow the ascending order of the
    thirteen value fields (nulls first, text in binary order); they are
    assigned in parallel, not by one task per month."""
    base = flights.select(*CLEAN_VALUE_COLUMNS).withColumn("year", F.year("flight_date")) \
        .withColumn("month", F.month("flight_date"))
    order = [F.col(c).asc_nulls_first() for c in CLEAN_VALUE_COLUMNS]
    numbered = number_rows(base, ["year", "month"], order, "record_no")
    return numbered.select(F.col("year").cast("int"), F.col("month").cast("int"), "record_no",
                           cleaned_line(numbered).alias("line"))


def write_cleaned_text(lines: DataFrame, path: str) -> list[str]:
    """Write one text output per month, ``ontime_<year>_<month>.txt``,
    replacing earlier output.  Months are written in one parallel job into
    ``year=/month=`` folders, which are then renamed.  Rows from
    ``export_cleaned_text`` are already range-partitioned in record order,
    so each task only sorts its own slice; part files follow record order."""
    spark = lines.sparkSession
    (lines.sortWithinPartitions("year", "month", "record_no")
     .select("year", "month", "line").withColumnRenamed("line", "value")
     .write.mode("overwrite").partitionBy("year", "month").text(path))
    fs, root = filesystem(spark, path)
    names = []
    for ydir in fs.listStatus(root):
        yname = ydir.getPath().getName()
        if not yname.startswith("year="):
            continue
        for mdir in fs.listStatus(ydir.getPath()):
            mname = mdir.getPath().getName()
            if not mname.startswith("month="):
                continue
            year, month = int(yname[5:]), int(mname[6:])
            name = f"ontime_{year}_{month:02d}.txt"
            fs.rename(mdir.getPath(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                f"{path.rstrip('/')}/{name}"))
            names.append(name)
        fs.delete(ydir.getPath(), False)
    return sorted(names)


def read_cleaned_text_output(spark: SparkSession, path: str) -> DataFrame:
    """Read all monthly files of a cleaned text export."""
    return read_cleaned_text(spark, f"{path.rstrip('/')}/ontime_*.txt")


# ---------------------------------------------------------------- jobs

def _run_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Output folder for one input version, so runs over different inputs
    never mix."""
    tag = version_tag(spark, table_path(tables_dir, "monthly_archives"))
    return output_path(spark, name, tag)


def run_archive_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of landed archives: period, expected member, readability, exclusion, lines."""
    return archive_manifest(read_table(spark, tables_dir, "monthly_archives"))


def run_ingest_monthly_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed archives into the year-partitioned flights table (with quarantine)."""
    run = ingest_archives(spark, read_table(spark, tables_dir, "monthly_archives"),
                          _run_dir(spark, tables_dir, "ingest_monthly_archives"))
    return run.read_flights()


def run_quarantine_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive lines the ingest rejects, with line number and reason."""
    run = ingest_archives(spark, read_table(spark, tables_dir, "monthly_archives"),
                          _run_dir(spark, tables_dir, "quarantine_archive_lines"))
    return run.read_quarantine()


def run_archive_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account for every landed archive after an ingest: loaded, excluded or unreadable."""
    return archive_ingest_summary(spark, read_table(spark, tables_dir, "monthly_archives"),
                                  _run_dir(spark, tables_dir, "archive_ingest_summary"))


def corrections_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Output folder of a job over flights and archives, for these versions of both."""
    return f"{_run_dir(spark, tables_dir, name)}/{version_tag(spark, table_path(tables_dir, 'ontime_flights'))}"


def run_resume_archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive ingest that keeps a ledger, resumes after a stop and reads only
    archives that have landed since."""
    base = output_path(spark, "resumable_ingest", location_tag(spark, table_path(tables_dir, "monthly_archives")))
    return resumable_ingest(spark, read_table(spark, tables_dir, "monthly_archives"),
                            f"{base}/flights", f"{base}/ledger")


def run_upsert_archive_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge archive rows into the flights and publish the merged table as a
    new version (readers see the old or the new table, never a mix).  Counts of
    inserted and replaced keys and the unreadable archives are written beside it."""
    flights = read_flights(spark, tables_dir)
    source, unreadable = archive_source(read_table(spark, tables_dir, "monthly_archives"))
    path = corrections_path(spark, tables_dir, "merged_flights")
    publish_table(upsert_corrections(flights, source), path, partition_by=["year"])
    for name, report in (("merge_report", merge_counts(flights, source)), ("unreadable_archives", unreadable)):
        report.write.mode("overwrite").parquet(corrections_path(spark, tables_dir, name))
    return read_published(spark, path).select(*CLEAN_VALUE_COLUMNS, "year", "from_archive")


def refresh_origins(flights: DataFrame, touched: DataFrame, table: str, n: int = 10) -> None:
    """Publish the carriers-by-origin lookup table with the ``touched`` origins
    ranked anew and all others as they were.  ``flights`` holds all flights of
    the touched origins and no others.  The table has at most ``n`` rows an
    origin, so it is written whole as one new version: readers see the old or
    the new ranking of every origin, also if the run stops half way."""
    spark = flights.sparkSession
    kept = read_published(spark, table).join(touched, "origin", "left_anti")
    publish_table(kept.unionByName(top_carriers_by_origin(flights, n)), table, ["origin", "rank"])


def run_refresh_rankings_after_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the ranking of the current flights once, merge the archive
    corrections, then rank only the origins that the merge touched.  Other flights, or
    flights that have changed, have a ranking of their own."""
    flights = read_flights(spark, tables_dir)
    source, _ = archive_source(read_table(spark, tables_dir, "monthly_archives"))
    table = corrections_path(spark, tables_dir, "carriers_by_origin_after_merge")
    if not committed_versions(spark, table):
        publish_table(top_carriers_by_origin(latest_target_rows(flights)), table, ["origin", "rank"])
    touched = source.select("origin").where(F.col("origin").isNotNull()).distinct()
    # The origin is part of the key, so no other origin's flights can be replaced.
    merged = upsert_corrections(flights.join(touched, "origin", "left_semi"), source)
    refresh_origins(merged, touched, table)
    return read_published(spark, table)


def run_export_cleaned_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the flights in the cleaned text layout, one output per month."""
    lines = export_cleaned_text(read_flights(spark, tables_dir))
    path = flights_output_path(spark, tables_dir, "exports", "cleaned_text")
    write_cleaned_text(lines, path)
    text = spark.read.text(f"{path}/ontime_*.txt").withColumn("_file", F.input_file_name())
    parsed = text.select(
        F.regexp_extract("_file", r"ontime_(\d+)_\d+\.txt", 1).cast("int").alias("year"),
        F.regexp_extract("_file", r"ontime_\d+_(\d+)\.txt", 1).cast("int").alias("month"),
        F.substring_index("value", ",", 1).cast("long").alias("record_no"),
        F.col("value").alias("line"))
    return parsed


def run_cleaned_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export, then read the text back with the fixed positional schema."""
    lines = export_cleaned_text(read_flights(spark, tables_dir))
    path = flights_output_path(spark, tables_dir, "exports", "cleaned_text_round_trip")
    write_cleaned_text(lines, path)
    return read_cleaned_text_output(spark, path)
