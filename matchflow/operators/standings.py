"""League tables from finished matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow import params


def season_table(matches: DataFrame) -> DataFrame:
    """Points, goal difference and rank of each team within each league season.

    Counts finished matches with both scores, a known league season and both
    teams.  Teams level on points and goal difference share a rank, and the
    next rank is skipped accordingly.
    """
    known = matches.dropna(subset=["league_id", "season", "home_team_id", "away_team_id", "home_goals", "away_goals"])
    sides = known.select(
        "league_id",
        "season",
        F.inline(
            F.array(
                *[
                    F.struct(F.col(f"{a}_team_id").alias("team_id"), F.col(f"{a}_goals").alias("scored"), F.col(f"{b}_goals").alias("conceded"))
                    for a, b in (("home", "away"), ("away", "home"))
                ]
            )
        ),
    )
    points = (
        F.when(F.col("scored") > F.col("conceded"), params.POINTS_WIN)
        .when(F.col("scored") == F.col("conceded"), params.POINTS_DRAW)
        .otherwise(params.POINTS_LOSS)
    )
    totals = sides.groupBy("league_id", "season", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("scored").alias("goals_for"),
        F.sum("conceded").alias("goals_against"),
        F.sum(F.col("scored") - F.col("conceded")).alias("goal_diff"),
        F.sum(points).cast("bigint").alias("points"),
    )
    table = Window.partitionBy("league_id", "season").orderBy(F.desc("points"), F.desc("goal_diff"))
    return totals.withColumn("rank", F.rank().over(table))
