"""Model constants and classification word lists.

These values define the ratings, form windows and goal model; changing
any of them changes every derived table, so they are parameters with
these defaults rather than literals scattered through the jobs.
"""

from __future__ import annotations

# Elo: starting rating, update factor K, home advantage (0 at a neutral venue), logistic scale.
ELO_START = 1500.0
ELO_K = 20.0
ELO_HOME_ADVANTAGE = 65
ELO_SCALE = 400.0

# History windows, counted in matches.
FORM_WINDOW = 5
SOS_WINDOW = 5
CORNER_WINDOW = 10
REFEREE_WINDOW = 20
TEAM_CARD_WINDOW = 5
PLAYER_WINDOW = 5
TOP_SHOOTER_MATCHES = 12

# Goal model: league mean goals per side, home factor (1 at a neutral venue), lowest rate.
MEAN_GOALS = 1.35
HOME_FACTOR = 1.10
MIN_GOAL_RATE = 0.15

# Competition importance: friendly 0, tournament 2, anything else 1.
IMPORTANCE = {"friendly": 0, "tournament": 2}
DEFAULT_IMPORTANCE = 1

# Points per result.
POINTS_WIN, POINTS_DRAW, POINTS_LOSS = 3, 1, 0

# Competition type from the lower-cased league name: the first rule with a hit wins.
COMPETITION_RULES = [
    ("qualifier", ["qualif"]),
    ("nations", ["nations league"]),
    ("friendly", ["friendl"]),
    (
        "tournament",
        [
            "world cup",
            "euro championship",
            "copa america",
            "copa américa",
            "africa cup",
            "asian cup",
            "gold cup",
            "confederations",
        ],
    ),
]
DEFAULT_COMPETITION = "league"
NEUTRAL_COMPETITIONS = ["tournament"]

# Statistic columns the silver pivot always carries.
CORE_STATISTICS = [
    "yellow_cards",
    "red_cards",
    "corner_kicks",
    "total_shots",
    "fouls",
    "shots_on_goal",
    "ball_possession",
]

# Statuses that count as a finished match.
FINISHED_STATUSES = ["FT"]

# Raw endpoints that carry per-fixture detail, in request order.
DETAIL_ENDPOINTS = ["fixtures_statistics", "fixtures_events"]
ALL_DETAIL_ENDPOINTS = [
    "fixtures_statistics",
    "fixtures_events",
    "fixtures_players",
    "fixtures_lineups",
    "odds",
]
CALL_BUDGET = 7000
SEASON_RANGE = (2018, 2026)

# Forecast serving rules.
SERVING_REST_DAYS = 5
SERVING_CORNER_WINDOW = 5
SERVING_SHOTS_WINDOW = 10
MISSING_SHOTS = 10.0
GOAL_LINES = [0.5, 1.5, 2.5, 3.5, 4.5]
CARD_LINES = [2.5, 3.5, 4.5, 5.5, 6.5]
CORNER_LINES = [7.5, 8.5, 9.5, 10.5, 11.5]
GOAL_CAP = 7
CARD_CAP = 10
CORNER_CAP = 16

# Count models: minimum rows and the held-out share.
MIN_TRAIN_ROWS = 200
MIN_PLAYER_ROWS = 500
TEST_FRACTION = 0.2

# Data-quality ranges.
ELO_RANGE = (800.0, 2400.0)

# Largest row count of a side that is broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000
