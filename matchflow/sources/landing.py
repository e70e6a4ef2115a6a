"""Landing raw API responses: page assembly, raw batches and the manifest.

Saved response pages become one ordered record list per request.  A
request is accepted when every page 1..total is present and no page
carries errors.  Accepted records are written as raw JSON text,
partitioned by endpoint and landing batch, and every accepted request
(including "asked, no rows") gets a manifest row, so a rerun can skip
what is already landed with an anti join instead of listing files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.schemas import FIXTURE_RECORD

# Error texts that mean "no error".
NO_ERRORS = ["[]", "{}"]

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def safe_endpoint(c):
    """Endpoint text usable as a folder name: '/' becomes '_'."""
    return F.regexp_replace(c, "/", "_")


def accepted_requests(pages: DataFrame) -> DataFrame:
    """(endpoint, request_key, n_records) for complete, error-free requests.

    Identical repeated page rows count once; a missing paging total
    means a single page.
    """
    distinct = pages.dropDuplicates()
    per_request = distinct.groupBy("endpoint", "request_key").agg(
        F.max(F.when(F.col("errors").isNotNull() & ~F.col("errors").isin(*NO_ERRORS), F.lit(1)).otherwise(F.lit(0))).alias("_bad"),
        F.max(F.coalesce(F.col("paging.total"), F.lit(1))).alias("_total"),
        F.count_distinct(F.col("page")).alias("_pages"),
        F.min("page").alias("_first"),
        F.max("page").alias("_last"),
        F.sum(F.size("response")).alias("n_records"),
    )
    complete = (
        (F.col("_bad") == 0)
        & (F.col("_first") == 1)
        & (F.col("_last") == F.col("_total"))
        & (F.col("_pages") == F.col("_total"))
    )
    return per_request.filter(complete).select("endpoint", "request_key", F.col("n_records").cast("bigint"))


def response_pages(pages: DataFrame) -> DataFrame:
    """One row per record of each accepted request, with its 0-based position.

    Positions follow page order, then order within the page.  Each page's
    offset is a running sum over the (small) per-page record counts, so a
    request with very many pages is not funnelled into one window task.
    """
    distinct = pages.dropDuplicates()
    ok = accepted_requests(pages).select("endpoint", "request_key")
    kept = distinct.join(ok, ["endpoint", "request_key"], "left_semi")
    page_sizes = kept.select("endpoint", "request_key", "page", F.size("response").alias("_n"))
    w = Window.partitionBy("endpoint", "request_key").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offsets = page_sizes.select(
        "endpoint", "request_key", "page", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off")
    )
    records = kept.select("endpoint", "request_key", "page", F.posexplode("response").alias("_i", "record"))
    return records.join(offsets, ["endpoint", "request_key", "page"]).select(
        "endpoint",
        "request_key",
        (F.col("_off") + F.col("_i")).cast("int").alias("pos"),
        "record",
    )


def parse_fixture_records(records: DataFrame) -> DataFrame:
    """Parse 'fixtures' records into flat fixture columns; malformed JSON fails the job."""
    parsed = records.filter(F.col("endpoint") == "fixtures").select(
        "request_key", "pos", F.from_json("record", FIXTURE_RECORD, {"mode": "FAILFAST"}).alias("r")
    )
    return parsed.select(
        "request_key",
        "pos",
        F.col("r.fixture.id").alias("match_id"),
        F.col("r.fixture.date").alias("kickoff_text"),
        F.col("r.fixture.referee").alias("referee"),
        F.col("r.fixture.status.short").alias("status"),
        F.col("r.league.id").alias("league_id"),
        F.col("r.league.season").alias("season"),
        F.col("r.teams.home.id").alias("home_team_id"),
        F.col("r.teams.home.name").alias("home_team"),
        F.col("r.teams.away.id").alias("away_team_id"),
        F.col("r.teams.away.name").alias("away_team"),
        F.col("r.goals.home").alias("home_goals"),
        F.col("r.goals.away").alias("away_goals"),
    )


def inject_request_fields(records: DataFrame) -> DataFrame:
    """Add fields named in the request key (e.g. fixture=123 -> fixture_id) to each JSON record.

    The record's own value wins a clash: the field is only added when the
    record does not already carry it.
    """
    fixture = F.regexp_extract(F.col("request_key"), r"(?:^|&)fixture=(\d+)", 1)
    has_key = F.coalesce(F.array_contains(F.json_object_keys("record"), "fixture_id"), F.lit(False))
    empty_object = F.col("record").rlike(r"^\s*\{\s*\}\s*$")
    injected = F.when(
        empty_object, F.concat(F.lit('{"fixture_id":'), fixture, F.lit("}"))
    ).otherwise(F.regexp_replace(F.col("record"), r"^\s*\{", F.concat(F.lit('{"fixture_id":'), fixture, F.lit(","))))
    return records.withColumn(
        "record", F.when((fixture != "") & ~has_key, injected).otherwise(F.col("record"))
    )


def land_raw_batch(records: DataFrame, accepted: DataFrame, out_root: str, batch: int) -> DataFrame:
    """Write one batch of records and append its manifest rows; return the manifest rows.

    Records go to ``out_root/raw`` partitioned by endpoint and batch, the
    manifest to ``out_root/manifest`` partitioned by batch.  Both writes
    replace only this batch's partitions, so rerunning a batch gives the
    same files.
    """
    spark = records.sparkSession
    raw = inject_request_fields(records).select(
        safe_endpoint(F.col("endpoint")).alias("endpoint"),
        F.lit(batch).cast("bigint").alias("batch"),
        "request_key",
        "pos",
        "record",
    )
    raw.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("endpoint", "batch").parquet(f"{out_root}/raw")
    manifest = accepted.select(
        safe_endpoint(F.col("endpoint")).alias("endpoint"),
        "request_key",
        F.lit(batch).cast("bigint").alias("batch"),
        F.col("n_records").cast("bigint").alias("rows"),
    )
    manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out_root}/manifest")
    return spark.read.parquet(f"{out_root}/manifest").filter(F.col("batch") == batch).select(
        "endpoint", "request_key", "batch", "rows"
    )


def new_keys(accepted: DataFrame, manifest: DataFrame, force: bool = False) -> DataFrame:
    """Accepted requests whose (endpoint, request_key) has no manifest row, with the next batch number.

    The next batch is 1 + the highest manifest batch (one scalar).  With
    ``force`` every accepted request is returned.
    """
    top = manifest.agg(F.max("batch")).collect()[0][0]
    next_batch = (int(top) if top is not None else 0) + 1
    acc = accepted.select(
        safe_endpoint(F.col("endpoint")).alias("endpoint"), "request_key", F.col("n_records").alias("rows")
    )
    if not force:
        acc = acc.join(manifest.select("endpoint", "request_key").distinct(), ["endpoint", "request_key"], "left_anti")
    return acc.select("endpoint", "request_key", F.lit(next_batch).cast("bigint").alias("batch"), "rows")


def land_new_keys(
    pages: DataFrame, manifest: DataFrame, out_root: str, force: bool = False
) -> DataFrame:
    """Land only requests not yet in the manifest, as one new batch; return what was landed.

    The batch's records and manifest rows are written with partition
    overwrite, so a restart after a failure rewrites the same batch and
    never duplicates; once the manifest holds the keys a rerun lands
    nothing.
    """
    spark = pages.sparkSession
    accepted = accepted_requests(pages)
    todo = new_keys(accepted, manifest, force).cache()
    if todo.isEmpty():
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    batch = todo.select("batch").first()[0]
    records = response_pages(pages).withColumn("endpoint", safe_endpoint(F.col("endpoint"))).join(
        todo.select("endpoint", "request_key"), ["endpoint", "request_key"], "left_semi"
    )
    landed_accepted = todo.select("endpoint", "request_key", F.col("rows").alias("n_records"))
    return land_raw_batch(records, landed_accepted, out_root, batch)


def read_landed(spark: SparkSession, out_root: str) -> DataFrame:
    """The records of each request's newest landing, so a forced landing replaces the earlier ones."""
    keys = ["endpoint", "request_key"]
    newest = spark.read.parquet(f"{out_root}/manifest").groupBy(*keys).agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{out_root}/raw").join(newest, [*keys, "batch"], "left_semi")
