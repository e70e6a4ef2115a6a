"""Declared schemas of the raw feeds and helper tables.

Raw data is read with these schemas instead of inferring them, so a batch
with an unexpected shape fails loudly and nested column pruning reaches
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_team = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

LEAGUE_FEED = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField(
            "league",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("type", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "country",
            T.StructType([T.StructField("name", T.StringType()), T.StructField("code", T.StringType())]),
        ),
        T.StructField(
            "seasons",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("year", T.IntegerType()),
                        T.StructField("start", T.StringType()),
                        T.StructField("end", T.StringType()),
                        T.StructField("current", T.BooleanType()),
                    ]
                )
            ),
        ),
    ]
)

FIXTURE_RECORD = T.StructType(
    [
        T.StructField(
            "fixture",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("date", T.StringType()),
                    T.StructField("referee", T.StringType()),
                    T.StructField("status", T.StructType([T.StructField("short", T.StringType())])),
                ]
            ),
        ),
        T.StructField(
            "league",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("season", T.LongType())]),
        ),
        T.StructField(
            "teams",
            T.StructType([T.StructField("home", _team), T.StructField("away", _team)]),
        ),
        T.StructField(
            "goals",
            T.StructType([T.StructField("home", T.LongType()), T.StructField("away", T.LongType())]),
        ),
    ]
)

FIXTURE_FEED = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("request_key", T.StringType()),
        *FIXTURE_RECORD.fields,
    ]
)

STAT_FEED = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("fixture_id", T.LongType()),
        T.StructField("team", _team),
        T.StructField(
            "statistics",
            T.ArrayType(
                T.StructType([T.StructField("type", T.StringType()), T.StructField("value", T.StringType())])
            ),
        ),
    ]
)

EVENT_FEED = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("fixture_id", T.LongType()),
        T.StructField(
            "time",
            T.StructType([T.StructField("elapsed", T.LongType()), T.StructField("extra", T.LongType())]),
        ),
        T.StructField("team", _team),
        T.StructField("player", _team),
        T.StructField("assist", _team),
        T.StructField("type", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("comments", T.StringType()),
    ]
)


def _pair(a: str, b: str) -> T.StructType:
    return T.StructType([T.StructField(a, T.StringType()), T.StructField(b, T.StringType())])


PLAYER_STATISTICS = T.StructType(
    [
        T.StructField(
            "games",
            T.StructType(
                [
                    T.StructField("position", T.StringType()),
                    T.StructField("minutes", T.StringType()),
                    T.StructField("rating", T.StringType()),
                ]
            ),
        ),
        T.StructField("shots", _pair("total", "on")),
        T.StructField("goals", _pair("total", "assists")),
        T.StructField("passes", _pair("total", "accuracy")),
        T.StructField("cards", _pair("yellow", "red")),
    ]
)

PLAYER_FEED = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("fixture_id", T.LongType()),
        T.StructField("team", _team),
        T.StructField(
            "players",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("player", _team),
                        T.StructField("statistics", T.ArrayType(PLAYER_STATISTICS)),
                    ]
                )
            ),
        ),
    ]
)

API_PAGES = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("errors", T.StringType()),
        T.StructField(
            "paging",
            T.StructType([T.StructField("current", T.IntegerType()), T.StructField("total", T.IntegerType())]),
        ),
        T.StructField("response", T.ArrayType(T.StringType())),
    ]
)

LAND_MANIFEST = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

INGEST_SPECS = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("scope", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("match", T.StringType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fixture_id", T.LongType()),
        T.StructField("home_team_id", T.LongType()),
        T.StructField("away_team_id", T.LongType()),
        T.StructField("referee", T.StringType()),
        T.StructField("neutral", T.BooleanType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SHOT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fixture_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("is_home", T.BooleanType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_key", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("test_from", T.TimestampType()),
        T.StructField("test_to", T.TimestampType()),
        T.StructField(
            "params",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])),
        ),
    ]
)

FEEDS = {
    "league_feed": LEAGUE_FEED,
    "fixture_feed": FIXTURE_FEED,
    "stat_feed": STAT_FEED,
    "event_feed": EVENT_FEED,
    "player_feed": PLAYER_FEED,
    "api_pages": API_PAGES,
    "land_manifest": LAND_MANIFEST,
    "ingest_specs": INGEST_SPECS,
    "forecast_requests": FORECAST_REQUESTS,
    "shot_requests": SHOT_REQUESTS,
    "model_runs": MODEL_RUNS,
}
