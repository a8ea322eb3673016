"""Result tables written from ``foreachBatch``.

A micro-batch may be replayed after a restart, so every write here is
idempotent per batch id:

* ``KeyedTable`` - a small keyed table (one row per airport, carrier,
  route ...) kept as one immutable version per batch.  An upsert merges the
  batch's rows into the newest version written by an earlier batch and
  writes version ``batch_id``; replaying a batch rewrites the same version
  from the same inputs.  Readers take the newest committed version.
* ``SlicedTable`` - a large table of which a batch replaces only some slices,
  each merged with what earlier batches left there.
* partition overwrites - partitions that belong to one batch or one archive
  alone are overwritten, so a replay replaces rather than appends.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from ontrack.sources.files import filesystem, list_names

_COMMITS = "_commits"


def _version_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


class KeyedTable:
    """A small keyed result table kept as one committed version per batch.

    Versions this object wrote earlier in the same run are removed once two
    newer ones exist, so a long-running stream keeps a bounded number of
    copies; versions from other runs are left alone."""

    KEEP = 2

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._written: list[str] = []

    def versions(self) -> list[str]:
        """Committed version names, oldest first."""
        return list_names(self.spark, f"{self.path}/{_COMMITS}")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (older than batch ``before`` if
        given), or None."""
        names = self.versions()
        if before is not None:
            names = [v for v in names if v < _version_name(before)]
        if not names:
            return None
        return self.spark.read.parquet(f"{self.path}/v={names[-1]}")

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as version ``batch_id`` and commit it.  A batch that is
        replayed after its commit changes nothing, so readers keep their files."""
        name = _version_name(batch_id)
        if name in self.versions():
            return
        # One file: the state store's many partitions would leave as many tiny ones.
        rows.repartition(1).write.mode("overwrite").parquet(f"{self.path}/v={name}")
        fs, marker = filesystem(self.spark, f"{self.path}/{_COMMITS}/{name}")
        fs.create(marker, True).close()
        if name not in self._written:
            self._written.append(name)
        self._prune()

    def _prune(self) -> None:
        """Remove this run's versions older than the newest ``KEEP``: the
        commit marker first, so readers never pick a half-removed version."""
        newest = set(self.versions()[-self.KEEP:])
        for name in [v for v in self._written if v not in newest]:
            fs, marker = filesystem(self.spark, f"{self.path}/{_COMMITS}/{name}")
            fs.delete(marker, False)
            data_fs, data = filesystem(self.spark, f"{self.path}/v={name}")
            data_fs.delete(data, True)
            self._written.remove(name)

    def upsert(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Merge ``updates`` (absolute values per key) into the previous
        version and commit the result as version ``batch_id``."""
        current = self.read(before=batch_id)
        merged = updates if current is None else current.join(
            updates.select(*self.keys), self.keys, "left_anti").unionByName(updates)
        self.replace(merged, batch_id)
        return self.read()


class SlicedTable:
    """A large table of which each batch replaces whole slices.

    Rows have a text column ``slice``.  A batch writes its slices into a folder
    of its own; then one small keyed table, committed at once, says which folder
    holds each slice.  Nothing is replaced in place, so a stop at any point loses
    no row, and the files of replaced slices stay for readers that are still open."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.current = KeyedTable(spark, f"{self.path}/current", ["slice"])

    def read(self, before: int | None = None, slices: Collection[str] | None = None) -> DataFrame | None:
        """The rows of all slices, or of those named, as they are now or were before
        batch ``before``; None if there are none.  Only the folders that hold these
        slices are opened."""
        current = self.current.read(before)
        held = [] if current is None else current.collect()
        folders = [f"{self.path}/rows/written={row.written}/slice={row.slice}" for row in held
                   if slices is None or row.slice in slices]
        if not folders:
            return None
        rows = self.spark.read.option("basePath", f"{self.path}/rows").parquet(*folders)
        return rows.drop("written")

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Replace exactly the slices present in ``rows``."""
        written = f"{_version_name(batch_id)}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/rows/written={written}"
        rows.hint("rebalance", "slice").write.partitionBy("slice").parquet(folder)
        slices = [name.removeprefix("slice=") for name in list_names(self.spark, folder)
                  if name.startswith("slice=")]
        if slices:
            self.current.upsert(self.spark.createDataFrame(
                [(s, written) for s in slices], "slice string, written string"), batch_id)


def overwrite_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``rows``."""
    (rows.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def read_partitioned(spark: SparkSession, path: str) -> DataFrame | None:
    """A partitioned table, or None when nothing was written yet."""
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return None
    return spark.read.parquet(path)
