"""One zip archive for each month, from however many deliveries it came in."""

from __future__ import annotations

import csv
import io
import uuid
import zipfile
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.functions import archive_member
from ontrack.plans.ingest import classify_lines, cleaned_rows, ingest_archive_folder
from ontrack.schema import ARCHIVE_HEADER_NAMES, CLEAN_VALUE_COLUMNS
from ontrack.session import fresh_path, stored
from ontrack.sources.archives import archive_lines, split_lines, with_period
from ontrack.sources.files import filesystem
from ontrack.sources.tables import read_table

#: The publisher's name of a month's file, without its ending.
MONTH_NAME = "On_Time_On_Time_Performance_{}_{}"


def write_month_archives(lines: DataFrame, folder: str) -> DataFrame:
    """Write ``lines`` (``year, month`` and the cleaned columns) to one archive for each
    month in ``folder`` and return ``archive, data_lines``.  A month whose only line
    has no flight date gets an archive with just a header.

    A zip file is written from start to end, so a month is one task, which passes its lines
    on as they come.  An archive gets its name once it is complete; a repeated task
    leaves one that is there."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for period, month_rows in groupby(rows, key=lambda row: row[:2]):
            name, count = MONTH_NAME.format(*period), 0
            unfinished = f"{root}/{name}.{uuid.uuid4().hex}"
            with (store.open_output_stream(unfinished, compression=None) as out,
                  zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive,
                  archive.open(f"{name}.csv", "w", force_zip64=True) as member,
                  io.TextIOWrapper(member, "utf-8", newline="") as text):
                table = csv.writer(text, lineterminator="\n")
                table.writerow([ARCHIVE_HEADER_NAMES[c] for c in CLEAN_VALUE_COLUMNS])
                for _, _, *values in month_rows:
                    if values[0] is not None:
                        table.writerow(values)
                        count += 1
            if store.get_file_info(f"{root}/{name}.zip").type == fs.FileType.NotFound:
                store.move(unfinished, f"{root}/{name}.zip")
            yield pa.RecordBatch.from_pydict({"archive": [f"{name}.zip"], "data_lines": [count]})

    by_month = lines.select("year", "month", *CLEAN_VALUE_COLUMNS).repartition("year", "month")
    return stored(by_month.sortWithinPartitions("year", "month", "flight_date")
                  .mapInArrow(write, "archive string, data_lines long"), "month_archives")


def consolidate_archives(spark: SparkSession, archives: DataFrame, out_dir: str) -> DataFrame:
    """Combine the accepted lines of all deliveries of a month into one archive, then clean
    the flights from these; returns them with ``csv_name``, the file they were read from.

    Every month gets its archive; the months left out of analysis are skipped by name
    when the archives are read again.  ``out_dir`` then holds the ``archives``, the
    ``cleaned`` flights and ``unreadable_deliveries`` with their paths.  Text that a delivery
    has no column for is empty."""
    deliveries = with_period(archives)
    periods = deliveries.select("archive_id", "path", "year", "month")
    status, lines = split_lines(stored(archive_lines(deliveries), "delivery_lines"))
    (periods.join(status.where(~F.col("readable")), "archive_id", "left_semi").select("archive_id", "path")
     .write.mode("overwrite").parquet(f"{out_dir}/unreadable_deliveries"))
    readable = periods.where("year IS NOT NULL AND month IS NOT NULL").join(
        status.where("readable"), "archive_id", "left_semi").select("archive_id", "year", "month")
    folder = f"{out_dir}/archives"
    store, root = filesystem(spark, folder)
    store.mkdirs(root)
    # Deliveries without a good line are kept, so that their month has an archive.
    write_month_archives(
        readable.join(cleaned_rows(classify_lines(lines)).drop("year"), "archive_id", "left"), folder)
    return ingest_archive_folder(spark, folder, f"{out_dir}/cleaned").select(
        archive_member("path").alias("csv_name"), *CLEAN_VALUE_COLUMNS, "year")


def run_consolidate_monthly_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights cleaned from one archive a month, combined from all its deliveries."""
    return consolidate_archives(spark, read_table(spark, tables_dir, "monthly_archives"),
                                fresh_path(spark, "consolidated_archives"))
