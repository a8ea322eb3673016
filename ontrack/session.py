"""Session helpers: building a session and locating shared output folders.

Jobs that write (result files, lookup tables, ledgers, stream checkpoints)
put their output under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.  Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ontrack",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE re-plans joins and coalesces small shuffles at run time; its skew
    handling splits oversized join partitions.  Timestamps are read in UTC.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``.  When it is unset, a
    local-mode session gets a new temporary folder; a cluster session must
    name shared storage, so it raises instead.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None)
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for outputs")
        path = tempfile.mkdtemp(prefix="ontrack-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable output location under the shared folder, e.g. for a result
    that each run replaces."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([root, "ontrack", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the shared folder for one run."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def local_path(path: str) -> str | None:
    """The local file-system form of ``path`` if it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the shared checkpoint folder, with
    its lineage cut.  The rows are persisted while the checkpoint is written,
    so the plan runs once rather than once to count and once to save."""
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new table in the shared folder and read back, for a
    costly result that several steps use."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
