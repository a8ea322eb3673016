"""Archive ingest on hand-built zips: both layouts, quoted commas, lenient
numbers, bad lines, extra members, corrupt and excluded archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ontrack.plans import ingest as I
from ontrack.schema import INGESTED_COLUMNS
from tests.archive_builder import EXPECTED_REJECTED, EXPECTED_ROWS, archives
from tests.flight_rows import edge_flights


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_manifest(spark):
    rows = {r.archive_id: r for r in I.archive_manifest(archives(spark)).collect()}
    assert rows[1].readable and rows[1].data_lines == 5 and rows[1].member_name == (
        "ontime_2008_7_d000.csv")
    assert not rows[2].readable and rows[2].data_lines is None
    assert not rows[3].readable
    assert rows[5].readable and rows[5].data_lines == 5 and not rows[5].excluded
    assert rows[6].excluded and rows[6].readable and rows[6].data_lines == 1
    assert rows[7].excluded and not rows[7].readable
    assert (rows[5].year, rows[5].month) == (2008, 10)


def test_ingest_rows_and_quarantine(spark, scratch):
    run = I.ingest_archives(spark, archives(spark), scratch)
    flights = run.read_flights()
    assert flights.columns == INGESTED_COLUMNS
    assert sorted_rows(flights) == sorted(EXPECTED_ROWS, key=repr)
    rejected = [(r.archive_id, r.line_no, r.reason) for r in run.read_quarantine().collect()]
    assert sorted(rejected) == EXPECTED_REJECTED
    lines = {(r.archive_id, r.line_no): r.line for r in run.read_quarantine().collect()}
    assert lines[(5, 6)] == "#### transfer interrupted ####"


def test_summary_accounts_for_every_line(spark, scratch):
    summary = {r.archive_id: r for r in
               I.archive_ingest_summary(spark, archives(spark), scratch).collect()}
    assert {k: v.status for k, v in summary.items()} == {
        1: "loaded", 2: "unreadable", 3: "unreadable", 5: "loaded", 6: "excluded",
        7: "unreadable"}
    for r in summary.values():
        if r.status == "loaded":
            assert r.data_lines == r.loaded_rows + r.field_count_lines + r.bad_date_lines


def test_resume_after_a_stop_gives_each_archive_once(spark, scratch):
    table, ledger = f"{scratch}/flights", f"{scratch}/ledger"
    partial = I.resumable_ingest(spark, archives(spark).where("archive_id = 1"), table, ledger)
    assert {r.archive_id for r in partial.collect()} == {1}
    # A write of archive 5 that stopped before its commit: rows present, id not
    # in the ledger.  Made-up duplicate rows stand in for the partial write.
    dup = I.read_committed(spark, table, ledger).where("archive_id = 1").withColumn(
        "archive_id", F.lit(5).cast("long"))
    (dup.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("archive_id", "year").parquet(table))
    assert I.read_committed(spark, table, ledger).where("archive_id = 5").count() == 0
    full = I.resumable_ingest(spark, archives(spark), table, ledger, batch_size=1)
    assert sorted_rows(full) == sorted(EXPECTED_ROWS, key=repr)
    ledger_rows = spark.read.parquet(ledger).count()
    again = I.resumable_ingest(spark, archives(spark), table, ledger)
    assert spark.read.parquet(ledger).count() == ledger_rows
    assert sorted_rows(again) == sorted(EXPECTED_ROWS, key=repr)


def test_upsert_prefers_archive_rows(spark):
    target = edge_flights(spark)
    source = spark.createDataFrame(
        [(9, 1, dt.datetime(2008, 9, 1), dt.date(2008, 1, 7), 10, "AAA", "BBB", "C1", "C1",
          900, 7, 7, 700, -2, 0, 1),
         (9, 2, dt.datetime(2008, 9, 1), dt.date(2008, 1, 7), 10, "AAA", "BBB", "C1", "C1",
          905, 9, 9, 700, -2, 0, 1),
         (9, 3, dt.datetime(2008, 9, 1), dt.date(2008, 2, 1), 99, "EEE", "AAA", "C9", "C9",
          900, 1, 1, 700, 0, 0, 5)],
        "archive_id long, line_no long, modified_at timestamp, flight_date date, flight_num int, "
        "origin string, dest string, unique_carrier string, carrier string, arr_time int, "
        "arr_delay int, arr_delay_minutes int, dep_time int, dep_delay int, "
        "dep_delay_minutes int, day_of_week int").withColumn("year", F.year("flight_date"))
    merged = I.upsert_corrections(target, source)
    assert merged.count() == 14
    row = merged.where("flight_num = 10").first()
    assert row.from_archive and row.arr_delay == 9
    assert merged.where("from_archive").count() == 2
    counts = I.merge_counts(target, source).first()
    assert (counts.inserted_keys, counts.replaced_keys) == (1, 1)


def test_refresh_ranks_only_touched_origins(spark, scratch):
    from ontrack.plans.rankings import top_carriers_by_origin
    from ontrack.sources.serving import publish_table, read_published
    schema = "origin string, unique_carrier string, dep_delay_minutes int"
    flights = spark.createDataFrame([("007", "C1", 5), ("AAA", "C1", 3), ("BBB", "C1", 1)], schema)
    publish_table(top_carriers_by_origin(flights), scratch, ["origin", "rank"])
    touched = spark.createDataFrame([("AAA",), ("BBB",)], "origin string")
    I.refresh_origins(spark.createDataFrame([("AAA", "C2", 2)], schema), touched, scratch)
    assert sorted(map(tuple, read_published(spark, scratch).collect())) == [
        ("007", 1, "C1", 5.0), ("AAA", 1, "C2", 2.0)]


def test_refresh_after_merge_equals_a_full_ranking(spark, small_tables):
    from ontrack.plans.rankings import top_carriers_by_origin
    merged = I.run_upsert_archive_corrections(spark, small_tables)
    want = sorted_rows(top_carriers_by_origin(merged))
    for _ in range(2):
        assert sorted_rows(I.run_refresh_rankings_after_merge(spark, small_tables)) == want


def test_illegible_headers_are_reported_and_the_rest_is_loaded(spark, scratch):
    from tests.archive_builder import JULY, archive_rows, zipped
    # Made-up damage: bare carriage returns, and a header field beyond the csv module's limit.
    damaged = {20: "a,b\rc,d" + JULY, 21: "x" * 200_000 + '",' + JULY}
    rows = [*archive_rows()[:1], *[
        (i, f"/landing/ontime_2008_7_d{i}.zip", dt.datetime(2008, 9, 1), zipped({f"ontime_2008_7_d{i}.csv": text}))
        for i, text in damaged.items()]]
    landed = spark.createDataFrame(rows, archives(spark).schema)
    run = I.ingest_archives(spark, landed, scratch)
    assert {r.archive_id for r in run.read_flights().collect()} == {1}
    unreadable = spark.read.parquet(f"{scratch}/unreadable_archives").collect()
    assert sorted(r.path for r in unreadable) == ["/landing/ontime_2008_7_d20.zip", "/landing/ontime_2008_7_d21.zip"]


def test_a_landing_archive_is_the_only_one_read(spark, scratch, monkeypatch):
    from tests.archive_builder import archive_rows
    opened = []
    real = I.archive_lines
    monkeypatch.setattr(I, "archive_lines", lambda rows, *a: opened.extend(
        r.archive_id for r in rows.select("archive_id").collect()) or real(rows, *a))
    table = f"{scratch}/monthly_archives.parquet"
    spark.createDataFrame(archive_rows()[:1], archives(spark).schema).write.parquet(table)
    I.run_resume_archive_ingest(spark, scratch)
    assert opened == [1]
    spark.createDataFrame(archive_rows()[3:4], archives(spark).schema).write.mode("append").parquet(table)
    assert sorted_rows(I.run_resume_archive_ingest(spark, scratch)) == sorted(EXPECTED_ROWS, key=repr)
    assert opened == [1, 5]


def test_folder_ingest_gives_paths_and_takes_the_excluded_months(spark, scratch):
    import os
    from tests.archive_builder import archive_rows
    folder = f"{scratch}/landed"
    for _, path, _, content in archive_rows():
        os.makedirs(os.path.dirname(folder + path), exist_ok=True)
        with open(folder + path, "wb") as file:
            file.write(content)
    with open(f"{folder}/notes.txt", "w") as file:
        file.write("not an archive")
    paths = {r[0]: r[1] for r in archive_rows()}
    found = I.ingest_archive_folder(spark, folder, f"{scratch}/a")
    assert sorted_rows(found) == sorted([(paths[r[0]], *r[1:]) for r in EXPECTED_ROWS], key=repr)
    rejected = spark.read.parquet(f"{scratch}/a/quarantine_by_path").collect()
    assert sorted((r.path, r.line_no, r.reason) for r in rejected) == sorted(
        (paths[i], line, reason) for i, line, reason in EXPECTED_REJECTED)
    found = I.ingest_archive_folder(spark, folder, f"{scratch}/b", excluded=[(2008, 7), (2008, 10)])
    assert {r.path for r in found.collect()} == {paths[6]}
    os.makedirs(f"{scratch}/empty")
    assert I.ingest_archive_folder(spark, f"{scratch}/empty", f"{scratch}/c").count() == 0


def test_months_are_read_from_both_file_names(spark):
    from ontrack.functions import archive_period
    names = [("/x/ontime_2008_7_d0.zip",), ("/x/On_Time_On_Time_Performance_2008_11.zip",), ("/x/other_2008_1.zip",)]
    found = spark.createDataFrame(names, "path string").select(*archive_period("path")).collect()
    assert [tuple(r) for r in found] == [(2008, 7), (2008, 11), (None, None)]


def test_new_flights_reach_the_refreshed_ranking(spark, small_tables, scratch):
    from ontrack.sources.tables import read_flights, read_table
    read_table(spark, small_tables, "monthly_archives").write.parquet(f"{scratch}/monthly_archives.parquet")
    flights = read_flights(spark, small_tables)
    flights.write.parquet(f"{scratch}/ontime_flights.parquet")
    I.run_refresh_rankings_after_merge(spark, scratch)
    # A made-up airport that no archive mentions.
    new = flights.where("dep_delay_minutes >= 0").limit(1).withColumn("origin", F.lit("0NEW"))
    new.write.mode("append").parquet(f"{scratch}/ontime_flights.parquet")
    assert I.run_refresh_rankings_after_merge(spark, scratch).where("origin = '0NEW'").count() == 1
