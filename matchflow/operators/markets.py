"""Batch forecasting: fixture features, goal rates and exact Poisson markets.

Where a single-fixture tool would run a dozen point queries per fixture,
these jobs compute each snapshot once (team, pair, referee, player) and
join them to the whole table of requested fixtures; every market is then
a projection over per-row array expressions, with no shuffle of its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow import params
from matchflow.functions import poisson as P
from matchflow.functions.text import blank_to_null


def _prefixed(df: DataFrame, key: str, new_key: str, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(F.col(key).alias(new_key), *[F.col(c).alias(f"{prefix}{c}") for c in cols])


def fixture_features(requests: DataFrame, snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """The 17 outcome features and the count-model inputs per requested fixture.

    ``snapshots`` holds latest_elo, recent_form, h2h_current, recent_sos,
    recent_cards, referee_card_average, recent_corners and recent_shots.
    Rest days are fixed, importance follows the neutral flag, unknown
    teams rate 1500 and missing history stays null.
    """
    r = requests.select("request_id", "home_team_id", "away_team_id", "referee", "neutral")
    elo = snapshots["latest_elo"]
    form = snapshots["recent_form"]
    sos = snapshots["recent_sos"]
    cards = snapshots["recent_cards"]
    corners = snapshots["recent_corners"]
    shots = snapshots["recent_shots"]
    h2h = snapshots["h2h_current"]
    ref = snapshots["referee_card_average"]
    out = r
    for side in ("home", "away"):
        key = f"{side}_team_id"
        out = (
            out.join(_prefixed(elo, "team_id", key, f"{side}_", ["elo"]), key, "left")
            .join(_prefixed(form, "team_id", key, f"{side}_", ["form_pts", "gf", "ga", "n"]), key, "left")
            .join(_prefixed(sos, "team_id", key, f"{side}_", ["sos"]), key, "left")
            .join(_prefixed(cards, "team_id", key, f"{side}_", ["avg_cards"]), key, "left")
            .join(
                _prefixed(corners, "team_id", key, f"{side}_", ["corners_for", "corners_against"]), key, "left"
            )
            .join(_prefixed(shots, "team_id", key, f"{side}_", ["shots_for"]), key, "left")
        )
    out = out.join(
        h2h.select(
            F.col("team_id").alias("home_team_id"),
            F.col("opponent_id").alias("away_team_id"),
            F.col("ppg").alias("h2h_home_ppg"),
        ),
        ["home_team_id", "away_team_id"],
        "left",
    )
    out = out.join(
        ref.select(F.col("referee").alias("_ref"), F.col("avg_cards").alias("ref_avg_cards")),
        blank_to_null(out["referee"]) == F.col("_ref"),
        "left",
    )
    home_elo = F.coalesce(F.col("home_elo"), F.lit(params.ELO_START))
    away_elo = F.coalesce(F.col("away_elo"), F.lit(params.ELO_START))
    return out.select(
        "request_id",
        home_elo.alias("home_elo"),
        away_elo.alias("away_elo"),
        (home_elo - away_elo).alias("elo_diff"),
        F.lit(params.SERVING_REST_DAYS).cast("int").alias("rest_days_home"),
        F.lit(params.SERVING_REST_DAYS).cast("int").alias("rest_days_away"),
        "home_form_pts",
        "away_form_pts",
        (F.col("home_form_pts") - F.col("away_form_pts")).alias("form_pts_diff"),
        "home_gf",
        "home_ga",
        "away_gf",
        "away_ga",
        "h2h_home_ppg",
        F.col("neutral").cast("int").alias("is_neutral"),
        F.when(F.col("neutral"), F.lit(2)).otherwise(F.lit(1)).cast("int").alias("importance"),
        "home_sos",
        "away_sos",
        "ref_avg_cards",
        F.col("home_avg_cards").alias("home_avg_cards"),
        F.col("away_avg_cards").alias("away_avg_cards"),
        "home_corners_for",
        "home_corners_against",
        "away_corners_for",
        "away_corners_against",
        "home_shots_for",
        "away_shots_for",
        # Carried for goal rates: whether each side has recent form at all.
        F.col("home_n").isNotNull().alias("_home_known"),
        F.col("away_n").isNotNull().alias("_away_known"),
    )


def goal_rate_inputs(requests: DataFrame, snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Only the fixture features goal rates read: Elo and recent attack and defence form.

    Reads two snapshots (latest_elo, recent_form) instead of all eight, so
    jobs that need only goal markets skip the card, corner, shot, schedule
    and head-to-head snapshots.
    """
    r = requests.select("request_id", "home_team_id", "away_team_id", "neutral")
    out = r
    for side in ("home", "away"):
        key = f"{side}_team_id"
        out = out.join(_prefixed(snapshots["latest_elo"], "team_id", key, f"{side}_", ["elo"]), key, "left").join(
            _prefixed(snapshots["recent_form"], "team_id", key, f"{side}_", ["gf", "ga", "n"]), key, "left"
        )
    return out.select(
        "request_id",
        F.coalesce(F.col("home_elo"), F.lit(params.ELO_START)).alias("home_elo"),
        F.coalesce(F.col("away_elo"), F.lit(params.ELO_START)).alias("away_elo"),
        F.col("neutral").cast("int").alias("is_neutral"),
        "home_gf",
        "home_ga",
        "away_gf",
        "away_ga",
        F.col("home_n").isNotNull().alias("_home_known"),
        F.col("away_n").isNotNull().alias("_away_known"),
    )


def goal_rate_columns() -> dict[str, Column]:
    """lam_home, lam_away and method over fixture-feature columns.

    Attack/defence strength when both teams have recent form, else Elo.
    """
    f = F.when(F.col("is_neutral") == 1, F.lit(1.0)).otherwise(F.lit(params.HOME_FACTOR))

    def v(c):
        return F.coalesce(F.col(c), F.lit(params.MEAN_GOALS))

    floor = F.lit(params.MIN_GOAL_RATE)
    s_home = F.greatest(floor, v("home_gf") * v("away_ga") / F.lit(params.MEAN_GOALS)) * f
    s_away = F.greatest(floor, v("away_gf") * v("home_ga") / F.lit(params.MEAN_GOALS)) / f
    adv = F.when(F.col("is_neutral") == 1, F.lit(0.0)).otherwise(F.lit(float(params.ELO_HOME_ADVANTAGE)))
    g = F.pow(F.lit(10.0), (F.col("home_elo") + adv - F.col("away_elo")) / F.lit(800.0))
    both = F.col("_home_known") & F.col("_away_known")
    return {
        "lam_home": F.when(both, s_home).otherwise(F.lit(params.MEAN_GOALS) * g),
        "lam_away": F.when(both, s_away).otherwise(F.lit(params.MEAN_GOALS) / g),
        "method": F.when(both, F.lit("strength")).otherwise(F.lit("elo")),
    }


def fixture_goal_rates(features: DataFrame) -> DataFrame:
    """Expected goals per side: attack/defence strength when both teams have form, else Elo."""
    return features.select("request_id", *[c.alias(n) for n, c in goal_rate_columns().items()])


def outcome_probabilities(rates: DataFrame) -> DataFrame:
    """Exact home/draw/away, over 2.5, both-teams-score and modal score per fixture."""
    return P.with_outcomes(rates.select("request_id", "lam_home", "lam_away"), "lam_home", "lam_away").drop(
        "lam_home", "lam_away"
    )


def line_label(line: Column) -> Column:
    """'over_2_5' for line 2.5."""
    return F.concat(F.lit("over_"), F.replace(line.cast("string"), F.lit("."), F.lit("_")))


def over_under(rates: DataFrame, lines: list[float] = params.GOAL_LINES) -> DataFrame:
    """P(total goals > line) per fixture and line."""
    total = F.col("lam_home") + F.col("lam_away")
    return rates.select(
        "request_id", total.alias("_lam"), F.explode(F.array(*[F.lit(float(x)) for x in lines])).alias("line")
    ).select("request_id", "line", line_label(F.col("line")).alias("label"), P.over_probability(F.col("_lam"), F.col("line")).alias("p_over"))


def count_distribution(rates: DataFrame, cap: int = params.GOAL_CAP) -> DataFrame:
    """Distribution of total goals: mass at 0..cap-1, a 'cap+' tail and the mode."""
    dist = P.count_distribution_array(F.col("lam_home") + F.col("lam_away"), cap)
    return (
        rates.select("request_id", dist.alias("_d"))
        .select("request_id", P.distribution_mode(F.col("_d")).alias("mode"), F.explode("_d").alias("_e"))
        .select(
            "request_id",
            F.col("_e.k").cast("int").alias("k"),
            F.col("_e.label").alias("label"),
            F.col("_e.p").alias("p"),
            "mode",
        )
    )


def scoreline_grid(rates: DataFrame, max_goals: int = 5) -> DataFrame:
    """P(home = i) * P(away = j) for i, j in 0..max_goals (not renormalised)."""
    ph = P.pmf_array(F.col("lam_home"), F.lit(max_goals))
    pa = P.pmf_array(F.col("lam_away"), F.lit(max_goals))
    return (
        rates.select("request_id", ph.alias("_ph"), pa.alias("_pa"))
        .select("request_id", "_pa", F.posexplode("_ph").alias("home_goals", "_x"))
        .select("request_id", "home_goals", "_x", F.posexplode("_pa").alias("away_goals", "_y"))
        .select(
            "request_id",
            F.col("home_goals").cast("int").alias("home_goals"),
            F.col("away_goals").cast("int").alias("away_goals"),
            (F.col("_x") * F.col("_y")).alias("p"),
        )
    )


def top_scores_array(lam_home: Column, lam_away: Column, k: int = 6, max_goals: int = 6) -> Column:
    """Array of (rank, score, p): the ``k`` likeliest scores on a 0..max_goals grid, ties in (i, j) order."""
    ph = P.pmf_array(lam_home, F.lit(max_goals))
    pa = P.pmf_array(lam_away, F.lit(max_goals))
    grid = F.flatten(
        F.transform(
            ph,
            lambda x, i: F.transform(
                pa,
                lambda y, j: F.struct(
                    (-F.round(x * y, 12)).alias("neg_p"), i.alias("i"), j.alias("j"), (x * y).alias("p")
                ),
            ),
        )
    )
    best = F.slice(F.array_sort(grid), 1, k)
    return F.transform(
        best,
        lambda e, r: F.struct(
            (r + 1).cast("int").alias("rank"),
            F.concat_ws("-", e["i"].cast("string"), e["j"].cast("string")).alias("score"),
            e["p"].alias("p"),
        ),
    )


def top_scorelines(rates: DataFrame, k: int = 6, max_goals: int = 6) -> DataFrame:
    """The ``k`` likeliest scores on a 0..max_goals grid; ties in (i, j) order."""
    best = top_scores_array(F.col("lam_home"), F.col("lam_away"), k, max_goals)
    return rates.select("request_id", F.inline(best))


def clean_sheet_btts(rates: DataFrame) -> DataFrame:
    """Clean-sheet probabilities of both sides and both-teams-score."""
    return rates.select(
        "request_id",
        F.exp(-F.col("lam_away")).alias("home_clean_sheet"),
        F.exp(-F.col("lam_home")).alias("away_clean_sheet"),
        ((F.lit(1.0) - F.exp(-F.col("lam_home"))) * (F.lit(1.0) - F.exp(-F.col("lam_away")))).alias("btts"),
    )


def double_chance(outcome: DataFrame) -> DataFrame:
    """1X, 12 and X2 from the 3-decimal result probabilities, and the headline pick."""
    h, d, a = (F.round(F.col(c), 3) for c in ("p_home", "p_draw", "p_away"))
    pick = (
        F.when((h >= d) & (h >= a), F.lit("home")).when(d >= a, F.lit("draw")).otherwise(F.lit("away"))
    )
    return outcome.select(
        "request_id",
        F.round(h + d, 3).alias("p_1x"),
        F.round(h + a, 3).alias("p_12"),
        F.round(d + a, 3).alias("p_x2"),
        pick.alias("pick"),
    )


def team_comparison(features: DataFrame) -> DataFrame:
    """Both sides' current strength figures, rounded for display."""
    two = ["home_form_pts", "away_form_pts", "home_gf", "away_gf", "home_ga", "away_ga", "home_sos", "away_sos"]
    return features.select(
        "request_id",
        F.round("home_elo", 0).alias("home_elo"),
        F.round("away_elo", 0).alias("away_elo"),
        *[F.round(c, 2).alias(c) for c in two],
        F.round("h2h_home_ppg", 2).alias("h2h_home_ppg"),
    )


def coefficient_map(coefs: DataFrame) -> dict[str, float]:
    """Collect a fitted coefficient table (feature, coef): one number per model feature."""
    return {r["feature"]: float(r["coef"] or 0.0) for r in coefs.select("feature", "coef").collect()}


def glm_rate(coefs: Mapping[str, float], inputs: Mapping[str, Column]) -> Column:
    """Log-link rate exp(b0 + Σ b·x) for the features the model carries."""
    linear = F.lit(coefs.get("intercept", 0.0))
    for name, coef in coefs.items():
        if name == "intercept":
            continue
        linear = linear + F.lit(coef) * inputs[name]
    return F.exp(linear)


def _line_markets(keyed: DataFrame, ok: Column, lam: Column, lines: list[float]) -> DataFrame:
    base = keyed.select(
        "request_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("no_history")).alias("status"),
        F.when(ok, lam).alias("lam"),
    )
    return base.select(
        "request_id", "status", "lam", F.explode(F.array(*[F.lit(float(x)) for x in lines])).alias("line")
    ).select(
        "request_id",
        "status",
        "lam",
        "line",
        F.when(F.col("lam").isNotNull(), P.over_probability(F.col("lam"), F.col("line"))).alias("p_over"),
    )


def _line_map(lam: Column, lines: list[float]) -> Column:
    """Map of line -> P(X > line) for X ~ Poisson(lam)."""
    return F.map_from_arrays(
        F.array(*[F.lit(float(x)) for x in lines]), F.array(*[P.over_probability(lam, F.lit(float(x))) for x in lines])
    )


def card_rate(coefs: Mapping[str, float]) -> tuple[Column, Column]:
    """(has history, rate) of the cards model over fixture-feature columns."""
    ok = F.col("home_avg_cards").isNotNull() & F.col("away_avg_cards").isNotNull()
    ref = F.coalesce(F.col("ref_avg_cards"), (F.col("home_avg_cards") + F.col("away_avg_cards")) / F.lit(2.0))
    lam = glm_rate(
        coefs,
        {"ref_avg_cards": ref, "home_avg_cards": F.col("home_avg_cards"), "away_avg_cards": F.col("away_avg_cards")},
    )
    return ok, lam


def corner_rate(coefs: Mapping[str, float]) -> tuple[Column, Column]:
    """(has history, rate) of the corners model over fixture-feature columns."""
    ok = (
        F.col("home_corners_for").isNotNull()
        & F.col("home_corners_against").isNotNull()
        & F.col("away_corners_for").isNotNull()
        & F.col("away_corners_against").isNotNull()
    )
    return ok, glm_rate(coefs, corner_inputs())


def likeliest_count(masses: Column) -> Column:
    """The count with the largest mass, to 12 decimals; the lowest one on ties."""
    rounded = F.transform(masses, lambda p: F.round(p, 12))
    return (F.array_position(rounded, F.array_max(rounded)) - 1).cast("int")


def forecast_report(
    features: DataFrame,
    card_coefs: Mapping[str, float] | None,
    corner_coefs: Mapping[str, float] | None,
    results: DataFrame | None = None,
) -> DataFrame:
    """One report row per requested fixture, every market as a column of that row.

    All sections are per-row expressions over the fixture features (maps
    for line markets, arrays for likeliest scores), so the whole report is
    narrow projections over one row per request: no explode, regroup or
    join back on the request id.  ``results`` (request_id, p_home, p_draw,
    p_away) replaces the result probabilities of the goal rates.
    """
    total = F.col("lam_home") + F.col("lam_away")
    rated = P.with_outcomes(features.withColumns(goal_rate_columns()), "lam_home", "lam_away")
    if results is not None:
        rated = rated.drop("p_home", "p_draw", "p_away").join(results, "request_id")
    staged = rated.withColumn("_dist", P.count_distribution_array(total, params.GOAL_CAP))
    h, d, a = (F.round(F.col(c), 3) for c in ("p_home", "p_draw", "p_away"))
    pick = F.when((h >= d) & (h >= a), F.lit("home")).when(d >= a, F.lit("draw")).otherwise(F.lit("away"))
    comparison = ["home_form_pts", "away_form_pts", "home_gf", "away_gf", "home_ga", "away_ga", "home_sos", "away_sos"]
    sections: dict[str, Column] = {
        "double_chance": F.struct(
            F.round(h + d, 3).alias("p_1x"), F.round(h + a, 3).alias("p_12"), F.round(d + a, 3).alias("p_x2"), pick.alias("pick")
        ),
        "clean_sheet": F.struct(
            F.exp(-F.col("lam_away")).alias("home"), F.exp(-F.col("lam_home")).alias("away")
        ),
        "goal_lines": _line_map(total, params.GOAL_LINES),
        "goal_counts": F.map_from_entries(F.transform(F.col("_dist"), lambda e: F.struct(e["label"], e["p"]))),
        "goal_mode": P.distribution_mode(F.col("_dist")),
        "top_scores": top_scores_array(F.col("lam_home"), F.col("lam_away")),
        "comparison": F.struct(
            F.round("home_elo", 0).alias("home_elo"),
            F.round("away_elo", 0).alias("away_elo"),
            *[F.round(c, 2).alias(c) for c in comparison],
            F.round("h2h_home_ppg", 2).alias("h2h_home_ppg"),
        ),
    }
    for name, coefs, rate, lines, cap in (
        ("cards", card_coefs, card_rate, params.CARD_LINES, params.CARD_CAP),
        ("corners", corner_coefs, corner_rate, params.CORNER_LINES, params.CORNER_CAP),
    ):
        if coefs is None:
            sections[name] = F.lit(None).cast("struct<lam:double,lines:map<double,double>,counts:map<string,double>,mode:int>")
            continue
        ok, lam = rate(coefs)
        staged = staged.withColumn(f"_{name}_lam", F.when(ok, lam))
        lam_col = F.col(f"_{name}_lam")
        staged = staged.withColumn(f"_{name}_masses", P.pmf_array(lam_col, F.lit(cap)))
        counts = F.map_from_entries(F.transform(P.count_distribution_array(lam_col, cap), lambda e: F.struct(e["label"], e["p"])))
        section = [lam_col.alias("lam"), _line_map(lam_col, lines).alias("lines"), counts.alias("counts")]
        sections[name] = F.when(lam_col.isNotNull(), F.struct(*section, likeliest_count(F.col(f"_{name}_masses")).alias("mode")))
    keep = ["request_id", "lam_home", "lam_away", "method", "p_home", "p_draw", "p_away", "p_over_2_5", "p_btts", "modal_score"]
    return staged.select(*keep, *[c.alias(n) for n, c in sections.items()])


def predict_cards(features: DataFrame, coefs: Mapping[str, float], lines: list[float] = params.CARD_LINES) -> DataFrame:
    """Card count markets per fixture from a cards coefficient table.

    Needs both teams' card history; an unknown referee takes the mean of
    the two team values.
    """
    ok, lam = card_rate(coefs)
    return _line_markets(features, ok, lam, lines)


CORNER_INPUTS = [
    "home_corners_for",
    "home_corners_against",
    "away_corners_for",
    "away_corners_against",
    "home_shots_for",
    "away_shots_for",
    "elo_diff",
]


def corner_inputs() -> dict[str, Column]:
    cols = {c: F.col(c) for c in CORNER_INPUTS}
    cols["home_shots_for"] = F.coalesce(F.col("home_shots_for"), F.lit(params.MISSING_SHOTS))
    cols["away_shots_for"] = F.coalesce(F.col("away_shots_for"), F.lit(params.MISSING_SHOTS))
    return cols


def predict_corners(
    features: DataFrame, coefs: Mapping[str, float], lines: list[float] = params.CORNER_LINES
) -> DataFrame:
    """Corner count markets per fixture; needs all four corner means, missing shots become 10."""
    ok, lam = corner_rate(coefs)
    return _line_markets(features, ok, lam, lines)


def card_corner_distributions(features: DataFrame, models: Mapping[str, Mapping[str, float] | None]) -> DataFrame:
    """Mass per count, the tail from the cap on and the likeliest count, per request and market.

    ``models`` holds the coefficients of 'cards' and 'corners'.  A market
    without a model, or a request without the history it needs, has no rows.
    """
    markets = []
    for name, rate, cap in (("cards", card_rate, params.CARD_CAP), ("corners", corner_rate, params.CORNER_CAP)):
        if models.get(name):
            ok, lam = rate(models[name])
            markets.append(F.struct(F.lit(name).alias("market"), F.lit(cap).alias("cap"), F.when(ok, lam).alias("lam")))
    schema = "array<struct<market:string,cap:int,lam:double>>"
    rates = features.select("request_id", F.inline(F.array(*markets).cast(schema))).where("lam IS NOT NULL")
    masses = rates.withColumn("masses", P.pmf_array(F.col("lam"), F.col("cap")))
    tail = F.greatest(F.lit(0.0), 1 - P.array_sum(F.slice("masses", 1, F.col("cap"))))
    at_cap = F.col("k") == F.col("cap")
    return (
        masses.select("*", likeliest_count(F.col("masses")).alias("mode"), tail.alias("tail"))
        .select("*", F.posexplode("masses").alias("k", "mass"))
        .select(
            "request_id",
            "market",
            "k",
            F.concat(F.col("k").cast("string"), F.when(at_cap, "+").otherwise("")).alias("label"),
            "lam",
            F.when(at_cap, F.col("tail")).otherwise(F.col("mass")).alias("p"),
            "mode",
        )
    )


def predict_player_shots(requests: DataFrame, recent: DataFrame, coefs: Mapping[str, float]) -> DataFrame:
    """Shots-on-target rate and P(>=1, 2, 3) per requested player; 'no_history' without history."""
    joined = requests.select("request_id", "player_id", F.col("is_home").cast("int").alias("is_home")).join(
        recent, "player_id", "left"
    )
    ok = F.col("n").isNotNull()
    lam = glm_rate(
        coefs,
        {
            "player_shots_on_avg": F.col("shots_on_avg"),
            "player_shots_total_avg": F.col("shots_total_avg"),
            "player_minutes_avg": F.col("minutes_avg"),
            "is_home": F.col("is_home").cast("double"),
        },
    )
    lam = F.when(ok, lam)
    return joined.select(
        "request_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("no_history")).alias("status"),
        lam.alias("lam"),
        *[F.when(ok, P.at_least(lam, k)).alias(f"p_{k}") for k in (1, 2, 3)],
        F.when(ok, F.col("shots_on_avg")).alias("recent_mean"),
    )


def predict_team_shooters(
    requests: DataFrame, shooters: DataFrame, recent: DataFrame, coefs: Mapping[str, float], per_side: int = 4
) -> DataFrame:
    """Each side's top shooters, scored like single players and ordered by rounded rate."""
    sides = requests.select(
        "request_id",
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.lit(1).alias("is_home")),
                F.struct(F.col("away_team_id").alias("team_id"), F.lit(0).alias("is_home")),
            )
        ),
    )
    top = shooters.filter(F.col("rank") <= per_side).select("team_id", "player_id")
    rows = sides.join(top, "team_id").join(recent, "player_id", "left")
    lam = glm_rate(
        coefs,
        {
            "player_shots_on_avg": F.col("shots_on_avg"),
            "player_shots_total_avg": F.col("shots_total_avg"),
            "player_minutes_avg": F.col("minutes_avg"),
            "is_home": F.col("is_home").cast("double"),
        },
    )
    scored = rows.filter(F.col("n").isNotNull()).select("request_id", "is_home", "player_id", lam.alias("lam"))
    w = Window.partitionBy("request_id", "is_home").orderBy(F.round("lam", 2).desc(), F.col("player_id").asc())
    return scored.select(
        "request_id",
        F.col("is_home").cast("int").alias("is_home"),
        F.row_number().over(w).cast("int").alias("rank"),
        "player_id",
        "lam",
        P.at_least(F.col("lam"), 1).alias("p_1"),
    )
