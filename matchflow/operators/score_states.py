"""The course of matches: which score stood from which minute on, and how such matches ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Regular time; goals in stoppage time fall on minute 45 or 90.
LAST_MINUTE = 90


def score_states(matches: DataFrame, event_feed: DataFrame) -> DataFrame:
    """One row per match and score that stood, numbered from 0 (0-0 from minute 0).

    Goals are those of a match's newest landed event list, repeated rows
    counted once and missed penalties left out, each for the team that it names.
    Goals without a minute or for neither side are left out.  Covers every match
    with events.  Each minute with goals starts a new state; the last one lasts
    to minute 90, or to its own start if that is later.
    """
    newest = event_feed.groupBy("fixture_id").agg(F.max(F.struct("batch", "landed_at")).alias("_landing"))
    scored = (F.col("type") == "Goal") & ~F.col("detail").eqNullSafe("Missed Penalty") & (F.col("time.elapsed") >= 0)
    goals = event_feed.where(scored).distinct().select(
        "fixture_id", F.struct("batch", "landed_at").alias("_landing"), F.col("time.elapsed").alias("minute"), F.col("team.id").alias("team_id")
    )
    goals = goals.groupBy("fixture_id", "_landing", "minute", "team_id").agg(F.count("*").alias("n"))
    covered = matches.select("match_id", "home_team_id", "away_team_id").join(newest.withColumnRenamed("fixture_id", "match_id"), "match_id")
    sides = [F.sum(F.when(F.col("team_id") == F.col(f"{side}_team_id"), F.col("n")).otherwise(0)).alias(side) for side in ("home", "away")]
    by_minute = covered.join(goals.withColumnRenamed("fixture_id", "match_id"), ["match_id", "_landing"]).groupBy("match_id", "minute").agg(*sides)
    start = covered.select("match_id", F.lit(None).cast("bigint").alias("minute"), *[F.lit(0).cast("bigint").alias(c) for c in ("home", "away")])
    changes = start.unionByName(by_minute.where("home + away > 0"))
    course = Window.partitionBy("match_id").orderBy(F.asc_nulls_first("minute"))
    begun = F.coalesce("minute", F.lit(0))
    return changes.select(
        "match_id",
        (F.row_number().over(course) - 1).alias("state"),
        begun.alias("from_minute"),
        F.coalesce(F.lead("minute").over(course), F.greatest(begun, F.lit(LAST_MINUTE))).alias("to_minute"),
        F.sum("home").over(course).alias("home_goals"),
        F.sum("away").over(course).alias("away_goals"),
    )


def inplay_outcomes(states: DataFrame, matches: DataFrame) -> DataFrame:
    """How matches ended, by minute and by the home side's lead once that minute's goals are counted.

    Takes the matches whose last state is their final score.  Equal stretches
    are counted before they are spread over their minutes.
    """
    own = Window.partitionBy("match_id").orderBy("state")
    final = [F.last(c).over(own.rowsBetween(0, Window.unboundedFollowing)).alias(f"last_{c}") for c in ("home_goals", "away_goals")]
    until = F.least(F.coalesce(F.lead("from_minute").over(own) - 1, F.lit(LAST_MINUTE)), F.lit(LAST_MINUTE))
    stretches = states.select("match_id", "from_minute", until.alias("until"), (F.col("home_goals") - F.col("away_goals")).alias("lead"), *final)
    ended = matches.select("match_id", F.col("home_goals").alias("last_home_goals"), F.col("away_goals").alias("last_away_goals"), "result_1x2")
    stretches = stretches.where("from_minute <= until").join(ended, ["match_id", "last_home_goals", "last_away_goals"])
    counted = stretches.groupBy("from_minute", "until", "lead", "result_1x2").agg(F.count("*").alias("n"))
    minutes = counted.select("*", F.explode(F.sequence(F.col("from_minute").cast("int"), F.col("until").cast("int"))).alias("minute"))
    results = [F.sum(F.when(F.col("result_1x2") == i, F.col("n")).otherwise(0)).alias(c) for i, c in enumerate(("home_wins", "draws", "away_wins"))]
    return minutes.groupBy("minute", "lead").agg(F.sum("n").alias("matches"), *results)
