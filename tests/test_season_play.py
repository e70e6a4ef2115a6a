"""Playing out a season needs little more memory than its points and goal differences."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from matchflow.operators.season_forecast import REPEATS, _firsts


def test_memory_of_one_season():
    """A made-up league of 300 teams with one fixture."""
    n = 300
    teams = pa.array([{"team_id": i, "points": 10 * (i == 7), "goal_diff": 0} for i in range(n)])
    fixtures = pa.array([{"home_team_id": 1, "away_team_id": 2, "lam_home": 1.5, "lam_away": 1.0}])
    tracemalloc.start()
    firsts = _firsts(teams, fixtures, np.random.default_rng(0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert firsts[7] == firsts.sum() == REPEATS
    assert peak < 16 * n * REPEATS
