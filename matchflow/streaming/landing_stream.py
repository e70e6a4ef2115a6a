"""Streaming landing of saved response pages.

Pages are read as a file stream and handled per micro-batch with
``foreachBatch``: the new pages are staged (one partition per epoch,
overwritten on replay), the staged pages are assembled into accepted
requests, requests already in the manifest are skipped, and the rest are
landed as one new batch.  The stream's checkpoint records progress, and
the manifest anti join makes a replayed epoch land nothing twice, so a
restart resumes without duplicates or gaps.

Pages of one request may arrive in different epochs; staging keeps them
until the request is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.schemas import API_PAGES
from matchflow.sources.landing import MANIFEST_SCHEMA, land_new_keys

# Each trigger reads the manifest and the staged pages anew, so many small files are taken in one trigger.
BYTES_PER_TRIGGER = 1 << 30


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def landed_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    path = f"{out_root}/manifest"
    if _path_exists(spark, path):
        return spark.read.parquet(path).select("endpoint", "request_key", "batch", "rows")
    return spark.createDataFrame([], MANIFEST_SCHEMA)


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files at ``path``, a folder or a single file.

    Without a number of files, a trigger takes files up to ``BYTES_PER_TRIGGER``.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    reader = spark.readStream.schema(schema).option(*limit)
    if path.endswith(".parquet") and not _is_directory(spark, path):
        # A single file: watch its folder, restricted to that file name.
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_page_stream(
    spark: SparkSession,
    pages_path: str,
    base_manifest: DataFrame,
    out_root: str,
    files_per_trigger: int | None = None,
):
    """Start the landing stream with an available-now trigger; returns the StreamingQuery."""
    stream = parquet_stream(spark, pages_path, API_PAGES, files_per_trigger)
    base = base_manifest.select("endpoint", "request_key", "batch", "rows")

    def land(batch_df: DataFrame, epoch_id: int) -> None:
        session = batch_df.sparkSession
        staging = batch_df.withColumn("_epoch", F.lit(epoch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        staging.partitionBy("_epoch").parquet(f"{out_root}/staged_pages")
        # Only requests with a page in this trigger can have become complete, so
        # only their staged pages (from this and earlier triggers) are assembled.
        touched = batch_df.select("endpoint", "request_key").distinct()
        staged = (
            session.read.parquet(f"{out_root}/staged_pages")
            .drop("_epoch")
            .join(touched, ["endpoint", "request_key"], "left_semi")
        )
        manifest = base.unionByName(landed_manifest(session, out_root))
        land_new_keys(staged, manifest, out_root)

    return (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{out_root}/_progress")
        .trigger(availableNow=True)
        .start()
    )


def stream_land_pages(
    spark: SparkSession, pages_path: str, base_manifest: DataFrame, out_root: str
) -> DataFrame:
    """Run the landing stream until the available pages are processed; return what it landed."""
    query = start_page_stream(spark, pages_path, base_manifest, out_root)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return landed_manifest(spark, out_root).select("endpoint", "request_key", "rows")
