"""The matches table kept current batch by batch, with a log of what each landing changed.

A run reads only the fixture rows of batches that it has not seen, compares
each match's newest version per batch with the one before, and publishes the
new table, the changes and how far it came as one release.  A run that stops
half-way publishes nothing, so the next one starts from the same batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.operators.silver import finished_only, flatten_fixtures, latest_version
from matchflow.sources.releases import every_release, publish, published

TABLE, CHANGES, PROGRESS = "matches", "match_changes", "matches_progress"


def match_changes(fixture_feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Every difference that the batches of ``fixture_feed`` make to the table ``current`` (None: no matches yet).

    One row per batch and match whose row in the matches table differs from
    before the batch: 'added', 'changed', or 'removed' when its newest version
    is no longer finished.  ``row`` is the new row, null if removed.  A match
    that lands very often is reduced to one version per batch before its
    versions meet.
    """
    newest = latest_version(flatten_fixtures(fixture_feed), ["match_id", "batch"], ["landed_at"])
    finished = finished_only(newest, keep=["batch"])
    columns = [c for c in finished.columns if c != "batch"]
    rows = finished.select("match_id", "batch", F.struct(*columns).alias("row"))
    unfinished = newest.join(finished.select("match_id", "batch"), ["match_id", "batch"], "left_anti")
    versions = rows.unionByName(unfinished.select("match_id", "batch"), allowMissingColumns=True)
    if current is not None:
        touched = current.join(newest.select("match_id").distinct(), "match_id", "left_semi")
        versions = versions.unionByName(touched.select("match_id", F.struct(*columns).alias("row")), allowMissingColumns=True)
    # Rows of the current table have no batch and come first.
    before = F.lag("row").over(Window.partitionBy("match_id").orderBy(F.asc_nulls_first("batch")))
    compared = versions.withColumn("before", before).where("batch IS NOT NULL AND NOT (row <=> before)")
    change = F.when(F.col("before").isNull(), "added").when(F.col("row").isNull(), "removed").otherwise("changed")
    return compared.select("batch", "match_id", change.alias("change"), "row")


def matches_after(changes: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The matches table once ``changes`` are applied to ``current``."""
    newest = changes.groupBy("match_id").agg(F.max_by("row", "batch").alias("row"))
    rows = newest.where("row IS NOT NULL").select("row.*")
    return rows if current is None else rows.unionByName(current.join(newest, "match_id", "left_anti"))


def update_matches(fixture_feed: DataFrame, folder: str, through: int | None = None) -> int | None:
    """Bring the matches table in ``folder`` up to date with all landed batches, or those up to ``through``.

    Returns the last batch now in the table (None: none has landed yet).  Batches must
    arrive in ascending order; one that was processed is never read again.
    """
    spark = fixture_feed.sparkSession
    progress = published(spark, folder, PROGRESS)
    done = progress.first()["batch"] if progress else None
    new = fixture_feed if done is None else fixture_feed.where(F.col("batch") > done)
    if through is not None:
        new = new.where(F.col("batch") <= through)
    last = new.agg(F.max("batch")).first()[0]
    if last is None:
        return done
    current = published(spark, folder, TABLE)
    changes = match_changes(new, current).persist(StorageLevel.MEMORY_AND_DISK)
    state = spark.createDataFrame([(last,)], "batch bigint")
    publish({CHANGES: changes, TABLE: matches_after(changes, current), PROGRESS: state}, folder)
    changes.unpersist()
    return last


def change_log(spark: SparkSession, folder: str) -> DataFrame | None:
    """All changes so far, from every run; None before the first."""
    runs = every_release(spark, folder, CHANGES)
    return reduce(DataFrame.unionByName, runs) if runs else None


def matches_as_of(spark: SparkSession, folder: str, batch: int) -> DataFrame:
    """The matches table as it was after ``batch``, whether or not a run ended there."""
    return matches_after(change_log(spark, folder).where(F.col("batch") <= batch))
