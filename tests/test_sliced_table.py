"""A table whose slices are replaced batch by batch keeps all rows whenever a
batch stops."""

from __future__ import annotations

from ontrack.streaming.tables import SlicedTable


def rows(spark, *values):
    return spark.createDataFrame(values, "id int, slice string")


def held(df):
    return sorted((r.id, r.slice) for r in df.collect())


def test_a_stopped_or_replayed_batch_loses_nothing(spark, scratch):
    table = SlicedTable(spark, scratch)
    assert table.read() is None
    table.replace(rows(spark, (1, "a"), (2, "b")), 0)
    # A batch that stopped after writing its rows and before its commit.
    rows(spark, (9, "a")).write.partitionBy("slice").parquet(f"{scratch}/rows/written=000000000001-stopped")
    assert held(table.read()) == [(1, "a"), (2, "b")]
    table.replace(rows(spark, (1, "a"), (3, "a")), 1)
    assert held(table.read()) == [(1, "a"), (2, "b"), (3, "a")]
    table.replace(table.read(before=1).where("slice = 'a'").select("id", "slice"), 1)
    assert held(SlicedTable(spark, scratch).read()) == [(1, "a"), (2, "b"), (3, "a")]
    assert held(table.read(before=1)) == [(1, "a"), (2, "b")]


def test_only_the_folders_of_named_slices_are_opened(spark, scratch):
    table = SlicedTable(spark, scratch)
    table.replace(rows(spark, (1, "a"), (2, "b"), (3, "c")), 0)
    table.replace(rows(spark, (4, "a")), 1)
    some = table.read(slices={"a", "b", "none"})
    assert held(some) == [(2, "b"), (4, "a")]
    assert len(some.inputFiles()) == 2 and not any("slice=c" in f for f in some.inputFiles())
    assert table.read(slices={"none"}) is None
