"""The newest record of each match and team gives the player rows, and records are moved between tasks only once."""

from __future__ import annotations

from datetime import datetime

from matchflow.operators.silver import player_match_stats
from matchflow.schemas import PLAYER_FEED


def record(batch, match, team, *players):
    """A made-up record; each player is (id, name, minutes), or (id, name) without a statistics element."""
    lines = [
        {
            "player": {"id": p[0], "name": p[1]},
            "statistics": [{"games": {"position": "M", "minutes": m}, "shots": {"on": " 2 "}} for m in p[2:]],
        }
        for p in players
    ]
    return {"batch": batch, "landed_at": datetime(2024, 1, batch), "fixture_id": match, "team": {"id": team}, "players": lines}


def test_player_rows_take_one_exchange(spark, capsys):
    feed = spark.createDataFrame(
        [
            record(1, 7, 1, (10, "Old", "90"), (11, "Gone", "5")),
            record(2, 7, 1, (10, "New", "45"), (0, None, "1")),
            record(1, 7, 2, (20, "Bench"), (0, None, "2")),
            record(1, 8, 1, (10, "Old", "90")),
            record(2, 8, 1),
        ],
        PLAYER_FEED,
    )
    players = player_match_stats(feed)
    rows = players.select("match_id", "player_id", "team_id", "player_name", "minutes", "shots_on").collect()
    assert sorted(map(tuple, rows)) == [(7, 0, 2, None, 2.0, 2.0), (7, 10, 1, "New", 45.0, 2.0), (7, 20, 2, "Bench", None, None)]
    capsys.readouterr()
    player_match_stats(feed).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
