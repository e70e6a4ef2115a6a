"""Spark session settings and shared-storage helpers.

Every job in the library is a lazy DataFrame plan, so the session settings
here are the main tuning surface: UTC timestamps (kickoffs arrive with
offsets and are stored in UTC), adaptive query execution (coalesces small
shuffles and splits skewed join partitions at run time) and a shared
checkpoint folder for the few places that cut lineage.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every session running these jobs should carry.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Heap for local runs, where the driver JVM also runs every task.
LOCAL_DRIVER_MEMORY = "16g"


def build_session(
    master: str | None = None,
    app_name: str = "matchflow",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to roughly 2-3x the executor cores; AQE then
    coalesces what is left small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, or None.

    ``spark.checkpoint.dir`` is a static setting: it is read from the
    context's configuration (or an already-set checkpoint folder), never
    changed at run time.
    """
    sc = spark.sparkContext
    return sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names this folder; it must be visible to every executor, so
    the library never invents a machine-local one.  Raises when unset.
    """
    value = configured_checkpoint_dir(spark)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set."""
    if not configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and return a short plan, so that a loop's plan does not grow with its rounds.

    With a shared checkpoint folder this is a reliable checkpoint, which
    survives the loss of executors; a single machine without one caches.
    """
    if configured_checkpoint_dir(df.sparkSession):
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")
