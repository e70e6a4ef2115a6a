"""Final tables of unfinished league seasons.

Expected points are exact sums over the remaining fixtures.  Who finishes
first depends on all fixtures of a league season together, so the seasons are
played out many times: a league season's table and fixtures make one small row,
and blocks of repetitions of it are dealt over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow import params
from matchflow.functions.poisson import with_outcomes
from matchflow.operators.markets import fixture_goal_rates, goal_rate_inputs
from matchflow.operators.standings import season_table

SEASON = ["league_id", "season"]
UNPLAYED = ("NS", "TBD")
#: Each season is played out BLOCKS * REPEATS times: a chance is off by 0.0023 (one standard deviation) at most.
BLOCKS, REPEATS = 16, 3000


def remaining_fixtures(latest: DataFrame, league_meta: DataFrame, snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Fixtures still to play with a league season and both teams, and the goals expected of each side."""
    left = latest.where(F.col("status").isin(*UNPLAYED)).dropna(subset=[*SEASON, "home_team_id", "away_team_id"])
    left = left.join(league_meta.select("league_id", "is_neutral"), "league_id", "left").select(
        F.col("match_id").alias("request_id"), *SEASON, "home_team_id", "away_team_id", F.coalesce("is_neutral", F.lit(False)).alias("neutral")
    )
    rates = fixture_goal_rates(goal_rate_inputs(left, snapshots)).drop("method")
    return left.drop("neutral").join(rates, "request_id")


def _firsts(teams: pa.StructArray, fixtures: pa.StructArray, rng: np.random.Generator) -> np.ndarray:
    """How often each team finished first in REPEATS seasons, shared among level teams."""
    ids = teams.field("team_id").to_numpy()
    points, goal_diff = (
        np.repeat(teams.field(c).to_numpy().astype(np.int32)[:, None], REPEATS, axis=1) for c in ("points", "goal_diff")
    )
    homes, aways = (np.searchsorted(ids, fixtures.field(f"{side}_team_id").to_numpy()) for side in ("home", "away"))
    rates = (fixtures.field(f"lam_{side}").to_numpy() for side in ("home", "away"))
    for home, away, lam_home, lam_away in zip(homes, aways, *rates, strict=True):
        ahead = rng.poisson(lam_home, REPEATS) - rng.poisson(lam_away, REPEATS)
        for side, lead in ((home, ahead), (away, -ahead)):
            goal_diff[side] += lead.astype(np.int32)
            points[side] += np.where(lead > 0, params.POINTS_WIN, np.where(lead == 0, params.POINTS_DRAW, params.POINTS_LOSS)).astype(np.int32)
    best = points == points.max(axis=0)
    best &= goal_diff == goal_diff.max(axis=0, where=best, initial=np.iinfo(np.int32).min)
    level = best.sum(axis=0)
    return np.array([(first / level).sum() for first in best])


def _play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``firsts`` of each row (a league season and a block), one row at a time so that no more is held in memory."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            league, season, block = (row.column(c)[0].as_py() for c in (*SEASON, "block"))
            teams, fixtures = (row.column(c).flatten() for c in ("teams", "fixtures"))
            firsts = _firsts(teams, fixtures, np.random.default_rng([league % 2**32, season % 2**32, block]))
            n = len(firsts)
            columns = [pa.array(np.full(n, league)), pa.array(np.full(n, season)), teams.field("team_id"), pa.array(firsts)]
            yield pa.RecordBatch.from_arrays(columns, ["league_id", "season", "team_id", "firsts"])


def season_forecast(matches: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Points, remaining fixtures, expected final points and chance of finishing first, per team.

    ``fixtures`` is the result of ``remaining_fixtures``.  Covers every league
    season with such fixtures and all of its teams, those with none left too.
    First is decided by points, then goal difference; teams level in both share
    the place.  The same input gives the same chances.
    """
    chances = with_outcomes(fixtures, "lam_home", "lam_away")
    win, draw = F.lit(float(params.POINTS_WIN)), F.lit(float(params.POINTS_DRAW))
    sides = [
        F.struct(F.col(f"{side}_team_id").alias("team_id"), (win * F.col(f"p_{side}") + draw * F.col("p_draw")).alias("gain"))
        for side in ("home", "away")
    ]
    to_come = chances.select(*SEASON, F.inline(F.array(*sides))).groupBy(*SEASON, "team_id").agg(
        F.count("*").alias("remaining"), F.sum("gain").alias("gain")
    )
    played = season_table(matches).select(*SEASON, "team_id", "points", "goal_diff").join(fixtures.select(*SEASON).distinct(), SEASON, "left_semi")
    table = played.join(to_come, [*SEASON, "team_id"], "full").fillna(0, ["points", "goal_diff", "remaining"]).fillna(0.0, ["gain"])

    # One row per league season: the table and the schedule of one competition in one year.
    teams = table.groupBy(*SEASON).agg(F.sort_array(F.collect_list(F.struct("team_id", "points", "goal_diff"))).alias("teams"))
    schedule = fixtures.groupBy(*SEASON).agg(
        F.sort_array(F.collect_list(F.struct("request_id", "home_team_id", "away_team_id", "lam_home", "lam_away"))).alias("fixtures")
    )
    blocks = teams.join(schedule, SEASON).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))).repartition(*SEASON, "block")
    firsts = blocks.mapInArrow(_play, "league_id long, season long, team_id long, firsts double")
    p_first = firsts.groupBy(*SEASON, "team_id").agg((F.sum("firsts") / (BLOCKS * REPEATS)).alias("p_first"))
    return table.join(p_first, [*SEASON, "team_id"]).select(
        *SEASON, "team_id", "points", "remaining", (F.col("points") + F.col("gain")).alias("expected_points"), "p_first"
    )
