"""Current per-entity snapshots: the state a forecast reads.

``latest(n)`` keeps each entity's n newest rows (by kickoff_utc then
match_id, newest first) with ``row_number() <= n``.  Spark plans that as
a partial window-group limit before the shuffle, so an entity with
millions of rows ships only n of them per input partition.  Unlike the
gold features, snapshots *include* the newest match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow import params
from matchflow.functions.text import blank_to_null
from matchflow.operators.features import match_cards, match_sides, player_appearances
from matchflow.operators.silver import team_matches


def latest_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """Each ``key``'s ``n`` newest rows by (kickoff_utc, match_id) descending."""
    w = Window.partitionBy(key).orderBy(F.col("kickoff_utc").desc_nulls_last(), F.col("match_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def _feature_team_rows(features: DataFrame) -> DataFrame:
    return features.select(
        "match_id",
        "kickoff_utc",
        F.inline(
            F.array(
                F.struct(
                    F.col("home_team_id").alias("team_id"),
                    F.col("home_elo").alias("elo"),
                    F.col("away_elo").alias("opp_elo"),
                    F.lit(1).alias("is_home"),
                ),
                F.struct(
                    F.col("away_team_id").alias("team_id"),
                    F.col("away_elo").alias("elo"),
                    F.col("home_elo").alias("opp_elo"),
                    F.lit(0).alias("is_home"),
                ),
            )
        ),
    )


def latest_elo(features: DataFrame, post_elo: DataFrame | None = None) -> DataFrame:
    """Current Elo per team: the pre-match rating of its newest gold match.

    With ``post_elo`` (match_id, home_elo_post, away_elo_post) the rating
    after that match is returned instead.
    """
    rows = _feature_team_rows(features)
    if post_elo is not None:
        rows = rows.join(post_elo.select("match_id", "home_elo_post", "away_elo_post"), "match_id").withColumn(
            "elo", F.when(F.col("is_home") == 1, F.col("home_elo_post")).otherwise(F.col("away_elo_post"))
        )
    return rows.groupBy("team_id").agg(F.max_by("elo", F.struct("kickoff_utc", "match_id")).alias("elo"))


def elo_ranking(current: DataFrame, directory: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` teams by current Elo with names; ties by team id."""
    top = (
        current.join(directory, "team_id", "left")
        .orderBy(F.col("elo").desc(), F.col("team_id").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("elo").desc(), F.col("team_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "team_id", "team_name", "elo")


def recent_form(matches: DataFrame, n: int = params.FORM_WINDOW) -> DataFrame:
    """Mean points, goals for and against over each team's ``n`` newest gold matches."""
    rows = latest_rows(team_matches(matches), "team_id", n)
    return rows.groupBy("team_id").agg(
        F.avg("points").alias("form_pts"),
        F.avg("goals_for").alias("gf"),
        F.avg("goals_against").alias("ga"),
        F.count(F.lit(1)).alias("n"),
    )


def recent_sos(features: DataFrame, n: int = params.SOS_WINDOW) -> DataFrame:
    """Mean opponent pre-match Elo over each team's ``n`` newest feature rows."""
    rows = latest_rows(_feature_team_rows(features), "team_id", n)
    return rows.groupBy("team_id").agg(F.avg("opp_elo").alias("sos"))


def _both_sides(df: DataFrame, home: dict[str, str], away: dict[str, str]) -> DataFrame:
    structs = []
    for side, mapping, flag in (("home", home, 1), ("away", away, 0)):
        structs.append(
            F.struct(
                F.col(f"{side}_team_id").alias("team_id"),
                F.lit(flag).alias("is_home"),
                *[F.col(src).alias(out) for out, src in mapping.items()],
            )
        )
    return df.select("match_id", "kickoff_utc", F.inline(F.array(*structs)))


def recent_cards(matches: DataFrame, stats: DataFrame, n: int = params.TEAM_CARD_WINDOW) -> DataFrame:
    """Mean match-total cards over each team's ``n`` newest finished matches with statistics."""
    base = matches.join(match_cards(matches, stats), "match_id")
    rows = _both_sides(base, {"cards": "total_cards"}, {"cards": "total_cards"})
    return latest_rows(rows, "team_id", n).groupBy("team_id").agg(F.avg("cards").alias("avg_cards"))


def recent_corners(matches: DataFrame, stats: DataFrame, n: int = params.SERVING_CORNER_WINDOW) -> DataFrame:
    """Mean own and opponent corners over each team's ``n`` newest rows with both counts."""
    base = matches.select("match_id", "kickoff_utc", "home_team_id", "away_team_id").join(
        match_sides(matches, stats, None), "match_id"
    )
    rows = _both_sides(
        base,
        {"cf": "home_corners", "ca": "away_corners"},
        {"cf": "away_corners", "ca": "home_corners"},
    )
    return (
        latest_rows(rows, "team_id", n)
        .groupBy("team_id")
        .agg(F.avg("cf").alias("corners_for"), F.avg("ca").alias("corners_against"))
    )


def recent_shots(matches: DataFrame, stats: DataFrame, n: int = params.SERVING_SHOTS_WINDOW) -> DataFrame:
    """Mean own shots over each team's ``n`` newest matches where both sides' shots exist."""
    s = stats.select("match_id", "team_id", "total_shots")
    base = (
        matches.select("match_id", "kickoff_utc", "home_team_id", "away_team_id")
        .join(s.toDF("match_id", "home_team_id", "home_shots"), ["match_id", "home_team_id"])
        .join(s.toDF("match_id", "away_team_id", "away_shots"), ["match_id", "away_team_id"])
        .filter(F.col("home_shots").isNotNull() & F.col("away_shots").isNotNull())
    )
    rows = _both_sides(base, {"shots": "home_shots"}, {"shots": "away_shots"})
    return latest_rows(rows, "team_id", n).groupBy("team_id").agg(F.avg("shots").alias("shots_for"))


def player_recent(players: DataFrame, matches: DataFrame, n: int = params.PLAYER_WINDOW) -> DataFrame:
    """Each player's means over the ``n`` newest appearances, with the newest name."""
    apps = latest_rows(player_appearances(players, matches), "player_id", n)
    means = apps.groupBy("player_id").agg(
        F.avg(F.coalesce(F.col("shots_on"), F.lit(0.0))).alias("shots_on_avg"),
        F.avg(F.coalesce(F.col("shots_total"), F.lit(0.0))).alias("shots_total_avg"),
        F.avg(F.coalesce(F.col("minutes"), F.lit(0.0))).alias("minutes_avg"),
        F.count(F.lit(1)).alias("n"),
    )
    named = (
        players.filter(F.col("player_id") != 0)
        .select("match_id", "player_id", "player_name")
        .join(matches.select("match_id", "kickoff_utc"), "match_id")
        .groupBy("player_id")
        .agg(F.max_by("player_name", F.struct("kickoff_utc", "match_id")).alias("player_name"))
    )
    return means.join(named, "player_id", "left").select(
        "player_id", "player_name", "shots_on_avg", "shots_total_avg", "minutes_avg", "n"
    )


def top_shooters(
    players: DataFrame,
    matches: DataFrame,
    n: int = 5,
    window: int = params.TOP_SHOOTER_MATCHES,
) -> DataFrame:
    """Each team's top ``n`` players by mean shots on target in its ``window`` newest matches.

    Matches without player data still count towards the window.
    """
    sides = matches.filter(F.col("kickoff_utc").isNotNull()).select(
        "match_id",
        "kickoff_utc",
        F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"),
    )
    recent = latest_rows(sides, "team_id", window).select("match_id", "team_id")
    rows = players.filter(
        (F.col("player_id") != 0) & F.col("shots_on").isNotNull()
    ).join(recent, ["match_id", "team_id"], "left_semi")
    means = rows.groupBy("team_id", "player_id").agg(F.avg("shots_on").alias("shots_on_avg"))
    w = Window.partitionBy("team_id").orderBy(F.col("shots_on_avg").desc(), F.col("player_id").asc())
    return (
        means.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("team_id", "rank", "player_id", "shots_on_avg")
    )


def referee_card_average(matches: DataFrame, stats: DataFrame) -> DataFrame:
    """All-time mean match cards and match count per referee text, exactly as landed."""
    cards = match_cards(matches, stats)
    rows = matches.select("match_id", "referee").join(cards, "match_id")
    return (
        rows.filter(blank_to_null(F.col("referee")).isNotNull())
        .groupBy("referee")
        .agg(F.avg("total_cards").alias("avg_cards"), F.count(F.lit(1)).alias("n"))
    )
