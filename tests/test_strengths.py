"""Team strengths solve their equations, and season forecasts match chances worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from matchflow.operators.season_forecast import season_forecast

MATCHES = "match_id long, kickoff_utc timestamp, league_id long, season long, home_team_id long, away_team_id long, home_goals long, away_goals long"
T0 = dt.datetime(2025, 8, 1)


def league(rng, season, teams, n, first_id):
    """Random made-up scores; the first team plays in half of all matches."""
    out = []
    for i in range(n):
        home, away = rng.sample(teams, 2)
        if i % 2 and home != teams[0]:
            away = teams[0]
        out.append((first_id + i, T0, 1, season, home, away, rng.choice([0, 1, 1, 2, 3]), rng.choice([0, 0, 1, 2])))
    return out


def chances(lam_home, lam_away):
    """Chance of each goal difference."""
    mass = [[math.exp(-lam) * lam**k / math.factorial(k) for k in range(40)] for lam in (lam_home, lam_away)]
    out = defaultdict(float)
    for i, p in enumerate(mass[0]):
        for j, q in enumerate(mass[1]):
            out[i - j] += p * q
    return out


def test_last_match_decides(spark):
    """Teams 1 and 2 meet once more, 1 being a point and two goals ahead; team 3 has nothing left to play."""
    played = [
        (1, T0, 7, 2025, 1, 3, 2, 0),
        (2, T0, 7, 2025, 2, 3, 1, 1),
        (3, T0, 7, 2025, 3, 2, 1, 1),
        (4, T0, 8, 2025, 1, 2, 1, 0),  # a finished league season is not forecast
    ]
    fixtures = [(9, 7, 2025, 1, 2, 1.2, 1.7), (10, 6, 2025, 5, 6, 1.0, 1.0)]
    schema = "request_id long, league_id long, season long, home_team_id long, away_team_id long, lam_home double, lam_away double"
    got = {(r.league_id, r.team_id): r for r in season_forecast(spark.createDataFrame(played, MATCHES), spark.createDataFrame(fixtures, schema)).collect()}
    assert set(got) == {(7, 1), (7, 2), (7, 3), (6, 5), (6, 6)}
    ahead = chances(1.2, 1.7)
    home, draw = sum(p for d, p in ahead.items() if d > 0), ahead[0]
    assert (got[7, 1].points, got[7, 1].remaining, got[7, 3].points, got[7, 3].remaining) == (3, 1, 2, 0)
    assert got[7, 1].expected_points == pytest.approx(3 + 3 * home + draw)
    assert got[7, 2].expected_points == pytest.approx(2 + 3 * (1 - home - draw) + draw)
    # A win takes team 2 to five points, ahead of three; otherwise team 1 stays first.
    assert got[7, 1].p_first == pytest.approx(home + draw, abs=0.015)
    assert got[7, 3].p_first == 0
    # Two level newcomers: a draw leaves them sharing first place.
    assert (got[6, 5].p_first, got[6, 5].points) == (pytest.approx(0.5, abs=0.015), 0)
    assert got[6, 5].p_first + got[6, 6].p_first == pytest.approx(1)


def test_goal_difference_breaks_ties(spark):
    """Team 2 needs a win by three goals or more against team 3 to pass team 1; by two they share the place."""
    played = [(1, T0, 7, 2025, 1, 3, 2, 0)]
    schema = "request_id long, league_id long, season long, home_team_id long, away_team_id long, lam_home double, lam_away double"
    fixtures = spark.createDataFrame([(9, 7, 2025, 2, 3, 2.5, 0.5)], schema)
    got = {r.team_id: r.p_first for r in season_forecast(spark.createDataFrame(played, MATCHES), fixtures).collect()}
    ahead = chances(2.5, 0.5)
    lost = sum(p for d, p in ahead.items() if d < 0)
    want = sum(p for d, p in ahead.items() if d > 2) + ahead[2] / 2
    assert got[2] == pytest.approx(want, abs=0.015)
    # Team 3 reaches three points by winning, but from two goals down: it needs a win by five to pass.
    assert got[3] < lost / 2
