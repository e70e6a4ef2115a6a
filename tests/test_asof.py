"""Forecasts as they stood when requested, against a plain loop over earlier matches."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from test_backtest import result_chances

from matchflow.operators.asof import as_of
from matchflow.plans import jobs


def test_newest_earlier_row_wins(spark):
    """Across months, with equal times, and with keys that only one side has."""
    day = dt.datetime(2025, 1, 1)
    at = [day, day, day + dt.timedelta(days=40), day + dt.timedelta(days=41)]
    right = spark.createDataFrame([("a", at[0], 1), ("a", at[1], 2), ("a", at[2], 3), ("b", at[0], 4)], "k string, t timestamp, id long")
    asked = [("a", at[0], 0), ("a", at[0] + dt.timedelta(seconds=1), 1), ("a", at[2], 2), ("a", at[3], 3), ("a", at[3], 4), ("c", at[3], 5), ("b", day + dt.timedelta(days=900), 6)]
    left = spark.createDataFrame(asked, "k string, at timestamp, n long")
    got = {r.n: r.state and r.state.id for r in as_of(left, right, ["k"], "at", "t", "id").collect()}
    assert got == {0: None, 1: 2, 2: 2, 3: 3, 4: 3, 5: None, 6: 4}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stale_forecasts_equal_a_plain_loop(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.request_id: r for r in jobs.stale_forecasts(spark, root).collect()}
    today = {r.request_id: r for r in jobs.outcome_probabilities(spark, root).collect()}
    elo = {r.match_id: r for r in jobs.elo_ratings(spark, root).collect()}
    history = defaultdict(list)
    for m in jobs.finished_matches(spark, root).orderBy("kickoff_utc", "match_id").collect():
        if m.match_id in elo:
            history[m.home_team_id].append((m.kickoff_utc, m.match_id, m.home_goals, m.away_goals, elo[m.match_id].home_elo))
            history[m.away_team_id].append((m.kickoff_utc, m.match_id, m.away_goals, m.home_goals, elo[m.match_id].away_elo))
    requests = spark.read.parquet(f"{root}/forecast_requests.parquet").collect()
    assert len(got) == len(requests) > 0
    for r in requests:
        past = [[m for m in history[t] if m[0] < r.requested_at] for t in (r.home_team_id, r.away_team_id)]
        if all(past):
            (home_gf, home_ga), (away_gf, away_ga) = ([sum(m[i] for m in p[-5:]) / len(p[-5:]) for i in (2, 3)] for p in past)
            f = 1.0 if r.neutral else 1.10
            rates = max(0.15, home_gf * away_ga / 1.35) * f, max(0.15, away_gf * home_ga / 1.35) / f
        else:
            home, away = (p[-1][4] if p else 1500.0 for p in past)
            g = 10 ** ((home + (0 if r.neutral else 65) - away) / 800)
            rates = 1.35 * g, 1.35 / g
        row = got[r.request_id]
        assert (row.p_home, row.p_draw, row.p_away) == pytest.approx(result_chances(*rates), abs=1e-9)
        later = {m[1] for t in (r.home_team_id, r.away_team_id) for m in history[t] if m[0] >= r.requested_at}
        assert row.new_matches == len(later)
        now = today[r.request_id]
        assert row.shift == pytest.approx(max(abs(row[c] - now[c]) for c in ("p_home", "p_draw", "p_away")), abs=1e-8)
        assert later or row.shift == 0
