"""Gold feature tables: leakage-free pre-match features.

Every feature of a match uses only matches earlier in (kickoff_utc,
match_id) order.  Per-team features are computed on ``team_matches``
(two rows per match) with the block-split history windows of
``matchflow.operators.history`` and folded back to one row per match with
a single conditional aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow import params
from matchflow.functions.text import blank_to_null
from matchflow.operators.history import month_block, prior_means, prior_totals
from matchflow.operators.ratings import elo_ratings, team_pools
from matchflow.operators.silver import gold_matches, team_matches

ORDER = ["kickoff_utc", "match_id"]


def _home_away(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Fold per-side rows (with is_home) to one row per match.

    ``cols`` maps output column to source; the output gets home_<name>
    and away_<name> for each.
    """
    aggs = []
    for out, src in cols.items():
        home_name, away_name = out.replace("{side}", "home"), out.replace("{side}", "away")
        aggs.append(F.max(F.when(F.col("is_home") == 1, F.col(src))).alias(home_name))
        aggs.append(F.max(F.when(F.col("is_home") == 0, F.col(src))).alias(away_name))
    return df.groupBy("match_id").agg(*aggs)


# ---------------------------------------------------------------- joins


def match_context(matches: DataFrame, league_meta: DataFrame | None = None) -> DataFrame:
    """Finished matches with a home score, plus neutral flag, importance and home advantage.

    The league dimension is small and fixed-size; the join is left to the
    optimizer, which broadcasts it when its measured size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    base = matches.filter(F.col("home_goals").isNotNull()).select("match_id", "league_id")
    if league_meta is None:
        joined = base.withColumn("competition_type", F.lit(None).cast("string")).withColumn(
            "is_neutral", F.lit(None).cast("boolean")
        )
    else:
        joined = base.join(league_meta.select("league_id", "competition_type", "is_neutral"), "league_id", "left")
    neutral = F.coalesce(F.col("is_neutral"), F.lit(False))
    importance = F.lit(params.DEFAULT_IMPORTANCE)
    for kind, value in params.IMPORTANCE.items():
        importance = F.when(F.col("competition_type") == kind, F.lit(value)).otherwise(importance)
    return joined.select(
        "match_id",
        "competition_type",
        neutral.alias("is_neutral"),
        importance.cast("int").alias("importance"),
        F.when(neutral, F.lit(0)).otherwise(F.lit(params.ELO_HOME_ADVANTAGE)).cast("int").alias("home_adv"),
    )


def match_cards(matches: DataFrame, stats: DataFrame) -> DataFrame:
    """Total yellow plus red cards per finished match over its team rows (nulls as 0).

    Statistics are aggregated to one row per match before the join.
    """
    per_match = stats.groupBy("match_id").agg(
        F.sum(F.coalesce(F.col("yellow_cards"), F.lit(0.0)) + F.coalesce(F.col("red_cards"), F.lit(0.0)))
        .cast("bigint")
        .alias("total_cards")
    )
    return matches.select("match_id").join(per_match, "match_id")


def match_sides(matches: DataFrame, stats: DataFrame, features: DataFrame | None) -> DataFrame:
    """Home and away corners and shots per finished match, where both corner counts exist.

    ``features`` supplies elo_diff per match_id (the Elo table or the
    match feature table); without it elo_diff is null.
    """
    s = stats.select("match_id", "team_id", "corner_kicks", "total_shots")
    home = s.select(
        "match_id",
        F.col("team_id").alias("home_team_id"),
        F.col("corner_kicks").alias("home_corners"),
        F.col("total_shots").alias("home_shots"),
    )
    away = s.select(
        "match_id",
        F.col("team_id").alias("away_team_id"),
        F.col("corner_kicks").alias("away_corners"),
        F.col("total_shots").alias("away_shots"),
    )
    joined = (
        matches.select("match_id", "home_team_id", "away_team_id")
        .join(home, ["match_id", "home_team_id"])
        .join(away, ["match_id", "away_team_id"])
        .filter(F.col("home_corners").isNotNull() & F.col("away_corners").isNotNull())
    )
    if features is not None:
        joined = joined.join(features.select("match_id", "elo_diff"), "match_id", "left")
    else:
        joined = joined.withColumn("elo_diff", F.lit(None).cast("double"))
    return joined.select(
        "match_id",
        "home_corners",
        "away_corners",
        "home_shots",
        "away_shots",
        (F.col("home_corners") + F.col("away_corners")).alias("total_corners"),
        "elo_diff",
    )


def player_appearances(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Player rows of finished matches with kickoff and side; unusable rows dropped."""
    m = matches.filter(F.col("home_goals").isNotNull() & F.col("kickoff_utc").isNotNull()).select(
        "match_id", "kickoff_utc", "home_team_id"
    )
    p = players.filter(
        F.col("shots_on").isNotNull() & F.col("player_id").isNotNull() & (F.col("player_id") != 0)
    )
    return p.join(m, "match_id").select(
        "match_id",
        "player_id",
        "kickoff_utc",
        F.when(F.col("team_id") == F.col("home_team_id"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("is_home"),
        "shots_on",
        "shots_total",
        "minutes",
    )


# ---------------------------------------------------------------- team features


def rest_days(matches: DataFrame) -> DataFrame:
    """Whole days since each side's previous gold match; null on a team's first."""
    tm = team_matches(matches).withColumn("_t", F.unix_micros("kickoff_utc").cast("double"))
    prev = prior_means(tm, ["team_id"], ORDER, 1, {"_prev": "_t"}, month_block(F.col("kickoff_utc")))
    days = F.floor((F.col("_t") - F.col("_prev")) / F.lit(86_400_000_000.0)).cast("bigint")
    per_side = prev.withColumn("rest", days)
    out = _home_away(per_side, {"rest_days_{side}": "rest"})
    return out.select("match_id", "rest_days_home", "rest_days_away")


def rolling_form(matches: DataFrame, n: int = params.FORM_WINDOW) -> DataFrame:
    """Each side's mean points, goals for and against over its ``n`` previous matches."""
    tm = team_matches(matches)
    hist = prior_means(
        tm,
        ["team_id"],
        ORDER,
        n,
        {"_pts": "points", "_gf": "goals_for", "_ga": "goals_against"},
        month_block(F.col("kickoff_utc")),
    )
    out = _home_away(hist, {"{side}_form_pts": "_pts", "{side}_gf": "_gf", "{side}_ga": "_ga"})
    return out.select(
        "match_id",
        "home_form_pts",
        "away_form_pts",
        (F.col("home_form_pts") - F.col("away_form_pts")).alias("form_pts_diff"),
        "home_gf",
        "home_ga",
        "away_gf",
        "away_ga",
    )


def h2h_prior(matches: DataFrame) -> DataFrame:
    """Home team's points per game over all earlier meetings of the pair, at either venue."""
    tm = team_matches(matches).filter(F.col("is_home") == 1)
    pair_rows = team_matches(matches).select("match_id", "kickoff_utc", "team_id", "opponent_id", "points", "is_home")
    totals = prior_totals(
        pair_rows,
        ["team_id", "opponent_id"],
        ORDER,
        {"_pts": "points"},
        F.year("kickoff_utc"),
        count_as="_n",
    )
    home = totals.filter(F.col("is_home") == 1)
    out = home.select(
        "match_id",
        F.when(F.col("_n") > 0, F.col("_pts") / F.col("_n")).alias("h2h_home_ppg"),
    )
    return tm.select("match_id").join(out, "match_id")


def h2h_current(matches: DataFrame) -> DataFrame:
    """Points per game of each team against each opponent over all gold meetings."""
    return (
        team_matches(matches)
        .groupBy("team_id", "opponent_id")
        .agg(F.avg("points").alias("ppg"), F.count(F.lit(1)).alias("n"))
    )


def team_rows_with_elo(matches: DataFrame, elo: DataFrame) -> DataFrame:
    """team_matches rows with the team's and the opponent's pre-match Elo."""
    tm = team_matches(matches)
    e = elo.select("match_id", "home_elo", "away_elo")
    return tm.join(e, "match_id").select(
        *tm.columns,
        F.when(F.col("is_home") == 1, F.col("home_elo")).otherwise(F.col("away_elo")).alias("elo"),
        F.when(F.col("is_home") == 1, F.col("away_elo")).otherwise(F.col("home_elo")).alias("opp_elo"),
    )


def strength_of_schedule(matches: DataFrame, elo: DataFrame, n: int = params.SOS_WINDOW) -> DataFrame:
    """Mean pre-match Elo of each side's ``n`` previous opponents."""
    rows = team_rows_with_elo(matches, elo)
    hist = prior_means(rows, ["team_id"], ORDER, n, {"_sos": "opp_elo"}, month_block(F.col("kickoff_utc")))
    return _home_away(hist, {"{side}_sos": "_sos"}).select("match_id", "home_sos", "away_sos")


def match_features(
    matches: DataFrame,
    league_meta: DataFrame | None,
    pools: DataFrame | None = None,
    elo: DataFrame | None = None,
) -> DataFrame:
    """The gold match feature table: 17 pre-match features and the label.

    Elo comes from the pooled fold; rest days (the previous kickoff),
    form and schedule strength share one history pass over team rows;
    head-to-head uses running totals per ordered pair.
    """
    gold = gold_matches(matches)
    context = match_context(matches, league_meta)
    if elo is None:
        if pools is None:
            pools = team_pools(matches)
        elo = elo_ratings(matches, context, pools)
    rows = team_rows_with_elo(matches, elo).withColumn("_t", F.unix_micros("kickoff_utc").cast("double"))
    block = month_block(F.col("kickoff_utc"))
    hist = prior_means(
        rows,
        ["team_id"],
        ORDER,
        params.FORM_WINDOW,
        {"_pts": "points", "_gf": "goals_for", "_ga": "goals_against", "_sos": "opp_elo"},
        block,
        lags={"_prev": "_t"},
    )
    if params.SOS_WINDOW != params.FORM_WINDOW:
        raise ValueError("form and schedule windows are computed in one pass")
    hist = hist.withColumn(
        "_rest", F.floor((F.col("_t") - F.col("_prev")) / F.lit(86_400_000_000.0)).cast("bigint")
    )
    per_match = _home_away(
        hist,
        {
            "rest_days_{side}": "_rest",
            "{side}_form_pts": "_pts",
            "{side}_gf": "_gf",
            "{side}_ga": "_ga",
            "{side}_sos": "_sos",
        },
    )
    h2h = h2h_prior(matches)
    out = (
        gold.select("match_id", "kickoff_utc", "league_id", "season", "home_team_id", "away_team_id", "result_1x2")
        .join(elo, "match_id")
        .join(per_match, "match_id")
        .join(h2h, "match_id", "left")
        .join(context.select("match_id", "is_neutral", "importance"), "match_id", "left")
    )
    return out.select(
        "match_id",
        "kickoff_utc",
        "league_id",
        "season",
        "home_team_id",
        "away_team_id",
        "home_elo",
        "away_elo",
        "elo_diff",
        "rest_days_home",
        "rest_days_away",
        "home_form_pts",
        "away_form_pts",
        (F.col("home_form_pts") - F.col("away_form_pts")).alias("form_pts_diff"),
        "home_gf",
        "home_ga",
        "away_gf",
        "away_ga",
        "h2h_home_ppg",
        F.coalesce(F.col("is_neutral"), F.lit(False)).cast("int").alias("is_neutral"),
        F.coalesce(F.col("importance"), F.lit(params.DEFAULT_IMPORTANCE)).cast("int").alias("importance"),
        "home_sos",
        "away_sos",
        "result_1x2",
    )


# ---------------------------------------------------------------- count features


def card_features(
    matches: DataFrame,
    stats: DataFrame,
    referee_window: int = params.REFEREE_WINDOW,
    team_window: int = params.TEAM_CARD_WINDOW,
) -> DataFrame:
    """Prior referee and team card means per gold match with statistics; label total_cards.

    Team history holds the match total, not the team's own cards.  Only
    named referees get a history; the referee window is block-split
    because a few referees take most matches.
    """
    cards = match_cards(matches, stats)
    gold = gold_matches(matches).join(cards, "match_id")
    base = gold.select("match_id", "kickoff_utc", "referee", "home_team_id", "away_team_id", "total_cards")
    named = base.filter(blank_to_null(F.col("referee")).isNotNull())
    ref = prior_means(
        named.select("match_id", "kickoff_utc", "referee", "total_cards"),
        ["referee"],
        ORDER,
        referee_window,
        {"ref_avg_cards": "total_cards"},
        month_block(F.col("kickoff_utc")),
    ).select("match_id", "ref_avg_cards")
    sides = base.select(
        "match_id",
        "kickoff_utc",
        "total_cards",
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.lit(1).alias("is_home")),
                F.struct(F.col("away_team_id").alias("team_id"), F.lit(0).alias("is_home")),
            )
        ),
    )
    team = prior_means(
        sides, ["team_id"], ORDER, team_window, {"_avg": "total_cards"}, month_block(F.col("kickoff_utc"))
    )
    team = _home_away(team, {"{side}_avg_cards": "_avg"})
    return (
        base.join(ref, "match_id", "left")
        .join(team, "match_id")
        .select(
            "match_id", "kickoff_utc", "referee", "ref_avg_cards", "home_avg_cards", "away_avg_cards", "total_cards"
        )
    )


def _last_nonnull_means(rows: DataFrame, key: str, value: str, n: int, out: str) -> DataFrame:
    """Mean of the ``n`` latest earlier non-null ``value``s per key, reaching back past nulls.

    With c the number of earlier non-null values and S(k) the running sum
    of the first k of them, the mean is (S(c) - S(c - n)) / min(c, n); the
    two S lookups are equi-joins on (key, k), which spread evenly.
    """
    block = month_block(F.col("kickoff_utc"))
    counted = prior_totals(rows, [key], ORDER, {"_before": value}, block, count_as="_c")
    present = counted.filter(F.col(value).isNotNull()).select(
        F.col(key), (F.col("_c") + 1).alias("_k"), (F.col("_before") + F.col(value)).alias("_s")
    )
    hi = present.select(F.col(key), F.col("_k").alias("_c"), F.col("_s").alias("_hi"))
    lo = present.select(F.col(key), (F.col("_k") + n).alias("_c"), F.col("_s").alias("_lo"))
    return (
        counted.join(hi, [key, "_c"], "left")
        .join(lo, [key, "_c"], "left")
        .withColumn(
            out,
            F.when(
                F.col("_c") > 0,
                (F.col("_hi") - F.coalesce(F.col("_lo"), F.lit(0.0))) / F.least(F.col("_c"), F.lit(n)),
            ),
        )
        .drop("_before", "_c", "_hi", "_lo")
    )


def corner_features(
    matches: DataFrame, stats: DataFrame, features: DataFrame | None, n: int = params.CORNER_WINDOW
) -> DataFrame:
    """Prior corner and shot means per side over match_sides rows; label total_corners."""
    sides_tbl = match_sides(matches, stats, features)
    gold = gold_matches(matches).select("match_id", "kickoff_utc", "home_team_id", "away_team_id")
    base = gold.join(sides_tbl, "match_id")
    rows = base.select(
        "match_id",
        "kickoff_utc",
        F.inline(
            F.array(
                F.struct(
                    F.col("home_team_id").alias("team_id"),
                    F.lit(1).alias("is_home"),
                    F.col("home_corners").alias("cf"),
                    F.col("away_corners").alias("ca"),
                    F.col("home_shots").alias("sf"),
                ),
                F.struct(
                    F.col("away_team_id").alias("team_id"),
                    F.lit(0).alias("is_home"),
                    F.col("away_corners").alias("cf"),
                    F.col("home_corners").alias("ca"),
                    F.col("away_shots").alias("sf"),
                ),
            )
        ),
    )
    hist = prior_means(rows, ["team_id"], ORDER, n, {"_cf": "cf", "_ca": "ca"}, month_block(F.col("kickoff_utc")))
    hist = _last_nonnull_means(hist, "team_id", "sf", n, "_sf")
    per_match = _home_away(
        hist, {"{side}_corners_for": "_cf", "{side}_corners_against": "_ca", "{side}_shots_for": "_sf"}
    )
    return base.join(per_match, "match_id").select(
        "match_id",
        "kickoff_utc",
        "home_corners_for",
        "home_corners_against",
        "away_corners_for",
        "away_corners_against",
        "home_shots_for",
        "away_shots_for",
        "elo_diff",
        "total_corners",
    )


def player_shot_features(players: DataFrame, matches: DataFrame, n: int = params.PLAYER_WINDOW) -> DataFrame:
    """Prior ``n``-appearance means of shots on target, shots and minutes per player (nulls as 0)."""
    apps = player_appearances(players, matches)
    filled = apps.select(
        "*",
        F.coalesce(F.col("shots_on"), F.lit(0.0)).alias("_on"),
        F.coalesce(F.col("shots_total"), F.lit(0.0)).alias("_tot"),
        F.coalesce(F.col("minutes"), F.lit(0.0)).alias("_min"),
    )
    hist = prior_means(
        filled,
        ["player_id"],
        ORDER,
        n,
        {"player_shots_on_avg": "_on", "player_shots_total_avg": "_tot", "player_minutes_avg": "_min"},
        month_block(F.col("kickoff_utc")),
    )
    return hist.select(
        "match_id",
        "player_id",
        "kickoff_utc",
        "is_home",
        "player_shots_on_avg",
        "player_shots_total_avg",
        "player_minutes_avg",
        "shots_on",
    )
