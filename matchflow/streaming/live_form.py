"""Form guide of every team, kept current while fixture rows stream in.

The stream's state is a table with the newest version of every match.  Each
trigger merges its rows into it and works out anew the teams of the matches that
it touched, so results may arrive late, be corrected or be withdrawn.  State,
form guide and the trigger's number are published as one release: a trigger that
is repeated after a stop finds its number and changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow import params
from matchflow.operators.silver import finished_only, flatten_fixtures, latest_version, team_matches
from matchflow.operators.snapshots import latest_rows
from matchflow.schemas import FIXTURE_FEED
from matchflow.sources.releases import publish, published
from matchflow.streaming.landing_stream import parquet_stream

STATE, FORM, PROGRESS = "form_matches", "live_form", "form_progress"
FORM_SCHEMA = "team_id bigint, form string, unbeaten bigint, last_kickoff timestamp"


def form_guide(matches: DataFrame, n: int = params.FORM_WINDOW) -> DataFrame:
    """Results of each team's ``n`` newest gold matches, newest first, and its matches since the last defeat.

    The unbeaten run is counted over the whole history by grouped sums, so a
    team with very many matches is not gathered in one task.
    """
    letter = F.when(F.col("points") == params.POINTS_WIN, "W").when(F.col("points") == params.POINTS_DRAW, "D").otherwise("L")
    played = team_matches(matches).select("team_id", "kickoff_utc", "match_id", letter.alias("result"))
    place = F.struct("kickoff_utc", "match_id")
    newest = latest_rows(played, "team_id", n).groupBy("team_id").agg(
        F.sort_array(F.collect_list(F.struct("kickoff_utc", "match_id", "result")), asc=False).alias("rows")
    )
    defeat = played.groupBy("team_id").agg(F.max(F.when(F.col("result") == "L", place)).alias("defeat"))
    since = played.join(defeat, "team_id").groupBy("team_id").agg(
        F.count(F.when(F.col("defeat").isNull() | (place > F.col("defeat")), 1)).alias("unbeaten")
    )
    return newest.join(since, "team_id").select(
        "team_id", F.array_join("rows.result", "").alias("form"), "unbeaten", F.col("rows")[0]["kickoff_utc"].alias("last_kickoff")
    )


def _merge(batch: DataFrame, epoch: int, folder: str) -> None:
    spark = batch.sparkSession
    progress = published(spark, folder, PROGRESS)
    if progress and progress.first()["epoch"] >= epoch:
        return
    state, form = published(spark, folder, STATE), published(spark, folder, FORM)
    new = flatten_fixtures(batch).persist(StorageLevel.MEMORY_AND_DISK)
    merged = latest_version(new if state is None else new.unionByName(state), ["match_id"])
    # A version can name other teams than the one it replaces; both then change.
    versions = new if state is None else new.unionByName(state.join(new.select("match_id").distinct(), "match_id", "left_semi"))
    touched = versions.select(F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).distinct()
    matches = finished_only(merged)
    theirs = [matches.join(touched.withColumnRenamed("team_id", f"{side}_team_id"), f"{side}_team_id", "left_semi") for side in ("home", "away")]
    guide = form_guide(theirs[0].unionByName(theirs[1]).distinct()).join(touched, "team_id", "left_semi")
    if form is not None:
        guide = guide.unionByName(form.join(touched, "team_id", "left_anti"))
    publish({STATE: merged, FORM: guide, PROGRESS: spark.createDataFrame([(epoch,)], "epoch bigint")}, folder)
    new.unpersist()


def update_live_form(spark: SparkSession, path: str, folder: str, files_per_trigger: int = 100) -> DataFrame:
    """Process the fixture rows that arrived at ``path`` since the last call and return the current form guide.

    ``folder`` keeps the stream's progress and tables.
    """
    stream = parquet_stream(spark, path, FIXTURE_FEED, files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda batch, epoch: _merge(batch, epoch, folder))
        .option("checkpointLocation", f"{folder}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    form = published(spark, folder, FORM)
    return spark.createDataFrame([], FORM_SCHEMA) if form is None else form
