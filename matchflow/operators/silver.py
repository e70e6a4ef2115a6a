"""Silver tables: typed, de-duplicated tables from the raw feeds.

Each raw feed lands every version of a record (a fixture first as
not-started, later as finished, sometimes corrected).  Versions collapse
with a grouped ``max`` over a struct ordered by (batch, landed_at, rest of
the row): the aggregate runs partially before the shuffle, so a record
landed thousands of times is reduced map-side instead of sending every
copy to one task, and the surviving row is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow import params
from matchflow.functions.text import parse_kickoff, parse_number, snake_case


def latest_version(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("batch", "landed_at")
) -> DataFrame:
    """One row per key: highest ``order`` first, ties broken by the rest of the row."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    version = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (
        df.groupBy(*keys)
        .agg(F.max(version).alias("_version"))
        .select(*[F.col(k) for k in keys], *[F.col(f"_version.{c}").alias(c) for c in [*order, *rest]])
    )


# ---------------------------------------------------------------- leagues


def league_catalog(league_feed: DataFrame) -> DataFrame:
    """One cleaned catalog row per league.

    The newest landing of each league wins.  A null type becomes '', a
    null or empty country name becomes 'World', and seasons become the
    sorted distinct non-null years ([] when the list is null).
    """
    latest = latest_version(league_feed.withColumn("league_id", F.col("league.id")), ["league_id"])
    years = F.filter(F.transform(F.col("seasons"), lambda s: s["year"]), lambda y: y.isNotNull())
    return latest.select(
        F.col("league_id"),
        F.col("league.name").alias("league_name"),
        F.coalesce(F.nullif(F.col("country.name"), F.lit("")), F.lit("World")).alias("country"),
        F.coalesce(F.col("league.type"), F.lit("")).alias("league_type"),
        F.coalesce(F.array_sort(F.array_distinct(years)), F.array().cast("array<int>")).alias("seasons"),
    )


def competition_type(name: Column) -> Column:
    """Competition type from a league name: first keyword hit wins, case-insensitive."""
    lowered = F.lower(name)
    expr = None
    for kind, words in params.COMPETITION_RULES:
        hit = None
        for w in words:
            cond = lowered.contains(w)
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(kind)) if expr is None else expr.when(hit, F.lit(kind))
    return expr.otherwise(F.lit(params.DEFAULT_COMPETITION))


def league_meta(catalog: DataFrame) -> DataFrame:
    """Competition type and neutral-venue flag per catalogued league."""
    kind = competition_type(F.col("league_name"))
    return catalog.select(
        "league_id",
        "league_name",
        kind.alias("competition_type"),
        kind.isin(*params.NEUTRAL_COMPETITIONS).alias("is_neutral"),
    )


# ---------------------------------------------------------------- fixtures


def flatten_fixtures(fixture_feed: DataFrame) -> DataFrame:
    """Flat fixture rows, one per landed row, every status and repeat kept."""
    return fixture_feed.select(
        "batch",
        "landed_at",
        F.col("fixture.id").alias("match_id"),
        F.col("fixture.date").alias("kickoff_text"),
        F.col("fixture.referee").alias("referee"),
        F.col("fixture.status.short").alias("status"),
        F.col("league.id").alias("league_id"),
        F.col("league.season").alias("season"),
        F.col("teams.home.id").alias("home_team_id"),
        F.col("teams.home.name").alias("home_team"),
        F.col("teams.away.id").alias("away_team_id"),
        F.col("teams.away.name").alias("away_team"),
        F.col("goals.home").alias("home_goals"),
        F.col("goals.away").alias("away_goals"),
    )


def latest_fixture_rows(fixture_feed: DataFrame) -> DataFrame:
    """The newest landed version of each fixture, of any status.

    De-duplication runs before any status filter, so a fixture landed as
    not-started and later as finished appears once, as finished.
    """
    return latest_version(flatten_fixtures(fixture_feed), ["match_id"])


def result_label(home_goals: Column, away_goals: Column) -> Column:
    """0 home win, 1 draw, otherwise 2 (so missing goals give 2)."""
    return (
        F.when(home_goals > away_goals, F.lit(0))
        .when(home_goals == away_goals, F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def finished_only(
    rows: DataFrame, statuses: Sequence[str] = tuple(params.FINISHED_STATUSES), keep: Sequence[str] = ()
) -> DataFrame:
    """Flat fixture rows of finished matches as rows of the ``matches`` table, with the columns ``keep`` beside them."""
    return rows.filter(F.col("status").isin(*statuses)).select(
        *keep,
        "match_id",
        parse_kickoff(F.col("kickoff_text")).alias("kickoff_utc"),
        "league_id",
        "season",
        "home_team_id",
        "home_team",
        "away_team_id",
        "away_team",
        "home_goals",
        "away_goals",
        "status",
        "referee",
        result_label(F.col("home_goals"), F.col("away_goals")).alias("result_1x2"),
    )


def finished_matches(
    fixture_feed: DataFrame, statuses: Sequence[str] = tuple(params.FINISHED_STATUSES)
) -> DataFrame:
    """The silver ``matches`` table: finished fixtures with UTC kickoff and label."""
    return finished_only(latest_fixture_rows(fixture_feed), statuses)


def gold_matches(matches: DataFrame) -> DataFrame:
    """Matches usable for features: known kickoff and both scores."""
    return matches.filter(
        F.col("kickoff_utc").isNotNull() & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    )


def fixture_ids(fixture_feed: DataFrame, league_id: int | None = None, season: int | None = None) -> DataFrame:
    """Sorted distinct fixture ids landed; the filter applies only when both are given."""
    df = fixture_feed
    if league_id is not None and season is not None:
        df = df.filter((F.col("league.id") == F.lit(league_id)) & (F.col("league.season") == F.lit(season)))
    return df.select(F.col("fixture.id").alias("match_id")).distinct().orderBy("match_id")


# ---------------------------------------------------------------- statistics


def _latest_team_records(feed: DataFrame) -> DataFrame:
    return latest_version(feed.withColumn("team_id", F.col("team.id")), ["fixture_id", "team_id"])


def statistics_long(stat_feed: DataFrame) -> DataFrame:
    """One cleaned row per (match, team, statistic) of the newest record."""
    latest = _latest_team_records(stat_feed)
    return latest.select(
        F.col("fixture_id").alias("match_id"),
        "team_id",
        F.col("team.name").alias("team_name"),
        F.posexplode("statistics").alias("pos", "stat"),
    ).select(
        "match_id",
        "team_id",
        "team_name",
        F.col("pos").cast("int").alias("pos"),
        snake_case(F.col("stat.type")).alias("name"),
        parse_number(F.col("stat.value")).alias("value"),
    )


def _last_named(stats: Column, name: str) -> Column:
    """Value of the last element named ``name`` in a cleaned statistics array."""
    return F.try_element_at(F.filter(stats, lambda e: e["name"] == F.lit(name)), F.lit(-1))["value"]


def match_statistics(stat_feed: DataFrame, names: Sequence[str] = tuple(params.CORE_STATISTICS)) -> DataFrame:
    """One row per (match, team) with one column per statistic name.

    Computed per record with array expressions, before the newest record is
    picked, so that only the named values are moved and not the lists of text:
    for each name, the last element carrying it wins, even when its value is
    null.  Teams with an empty list keep their row.
    """
    cleaned = F.transform(
        F.col("statistics"),
        lambda s: F.struct(snake_case(s["type"]).alias("name"), parse_number(s["value"]).alias("value")),
    )
    base = stat_feed.select(
        "batch",
        "landed_at",
        F.col("fixture_id").alias("match_id"),
        F.col("team.id").alias("team_id"),
        F.col("team.name").alias("team_name"),
        cleaned.alias("_s"),
    )
    pivoted = base.withColumns({n: _last_named(F.col("_s"), n) for n in names}).drop("_s")
    return latest_version(pivoted, ["match_id", "team_id"]).drop("batch", "landed_at")


# ---------------------------------------------------------------- events and players


def match_events(event_feed: DataFrame) -> DataFrame:
    """Flattened match events; every landed row kept, including repeats and player 0."""
    return event_feed.select(
        F.col("fixture_id").alias("match_id"),
        F.col("time.elapsed").alias("minute"),
        F.col("time.extra").alias("minute_extra"),
        F.col("team.id").alias("team_id"),
        F.col("team.name").alias("team_name"),
        F.col("player.id").alias("player_id"),
        F.col("player.name").alias("player_name"),
        F.col("assist.id").alias("assist_player_id"),
        "type",
        "detail",
    )


PLAYER_MEASURES = [
    ("minutes", ("games", "minutes")),
    ("rating", ("games", "rating")),
    ("shots_total", ("shots", "total")),
    ("shots_on", ("shots", "on")),
    ("goals_total", ("goals", "total")),
    ("goals_assists", ("goals", "assists")),
    ("passes_total", ("passes", "total")),
    ("passes_accuracy", ("passes", "accuracy")),
    ("cards_yellow", ("cards", "yellow")),
    ("cards_red", ("cards", "red")),
]


def player_match_stats(player_feed: DataFrame) -> DataFrame:
    """One row per (match, player) from each player's first statistics element.

    The newest record per (match, team) is exploded; an empty statistics
    list gives null measures.  A player listed by both teams keeps one
    row, so unidentified players (id 0) collapse to one row per match.

    Each record is reduced to the columns of this table and moved once, to
    the other records of its match: both choices are made there.
    """

    def line(p: Column) -> Column:
        s = F.try_element_at(p["statistics"], F.lit(1))
        measures = [parse_number(s[group][field]).alias(name) for name, (group, field) in PLAYER_MEASURES]
        return F.struct(
            p["player"]["id"].alias("player_id"),
            p["player"]["name"].alias("player_name"),
            s["games"]["position"].alias("position"),
            *measures,
        )

    records = player_feed.select(
        "batch",
        "landed_at",
        F.col("fixture_id").alias("match_id"),
        F.col("team.id").alias("team_id"),
        F.transform("players", line).alias("lines"),
    ).repartition("match_id")
    flat = latest_version(records, ["match_id", "team_id"]).select("match_id", "team_id", F.inline("lines"))
    rest = ["team_id", *[c for c in flat.columns if c not in ("match_id", "player_id", "team_id")]]
    return (
        flat.groupBy("match_id", "player_id")
        .agg(F.max(F.struct(*rest)).alias("_r"))
        .select("match_id", "player_id", *[F.col(f"_r.{c}").alias(c) for c in rest])
    )


# ---------------------------------------------------------------- team views


def team_matches(matches: DataFrame) -> DataFrame:
    """Two rows per gold match, one from each team's side, with points.

    Built with ``inline(array(home, away))`` so both sides come from one
    scan instead of a union of two.
    """
    gold = gold_matches(matches)

    def side(team, opp, is_home, gf, ga):
        return F.struct(
            F.col(team).alias("team_id"),
            F.col(opp).alias("opponent_id"),
            F.lit(is_home).alias("is_home"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
        )

    sides = gold.select(
        "match_id",
        "kickoff_utc",
        F.inline(
            F.array(
                side("home_team_id", "away_team_id", 1, "home_goals", "away_goals"),
                side("away_team_id", "home_team_id", 0, "away_goals", "home_goals"),
            )
        ),
    )
    points = (
        F.when(F.col("goals_for") > F.col("goals_against"), F.lit(params.POINTS_WIN))
        .when(F.col("goals_for") == F.col("goals_against"), F.lit(params.POINTS_DRAW))
        .otherwise(F.lit(params.POINTS_LOSS))
    )
    return sides.select(
        "match_id",
        "kickoff_utc",
        "team_id",
        "opponent_id",
        F.col("is_home").cast("int").alias("is_home"),
        "goals_for",
        "goals_against",
        points.cast("int").alias("points"),
    )


def team_directory(matches: DataFrame) -> DataFrame:
    """One display name per team id: the name used in its newest finished match."""
    sides = matches.select(
        "match_id",
        "kickoff_utc",
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("team_name")),
                F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("team_name")),
            )
        ),
    )
    return (
        sides.groupBy("team_id")
        .agg(F.max_by("team_name", F.struct("kickoff_utc", "match_id")).alias("team_name"))
        .orderBy("team_name", "team_id")
    )


# ---------------------------------------------------------------- quarantine


def detail_quarantine(stat_feed: DataFrame, player_feed: DataFrame, fixture_feed: DataFrame) -> DataFrame:
    """Detail rows that cannot be used, with the first reason that applies.

    Reasons in order: the fixture never landed ('unknown_fixture'), the
    team id is null ('no_team'), the list is null or empty ('empty').
    Known fixtures are a distinct id list joined by key, so the check
    is one shuffle on fixture id.
    """
    known = fixture_feed.select(F.col("fixture.id").alias("_known")).distinct()

    def check(feed: DataFrame, source: str, list_col: str) -> DataFrame:
        tagged = feed.select(
            F.lit(source).alias("source"),
            "fixture_id",
            "batch",
            F.col("team.id").alias("_team"),
            F.coalesce(F.size(list_col), F.lit(-1)).alias("_n"),
        )
        joined = tagged.join(known, tagged["fixture_id"] == known["_known"], "left")
        reason = (
            F.when(F.col("_known").isNull(), F.lit("unknown_fixture"))
            .when(F.col("_team").isNull(), F.lit("no_team"))
            .when(F.col("_n") <= 0, F.lit("empty"))
        )
        return joined.select("source", "fixture_id", "batch", reason.alias("reason")).filter(
            F.col("reason").isNotNull()
        )

    return check(stat_feed, "stat_feed", "statistics").unionByName(check(player_feed, "player_feed", "players"))
