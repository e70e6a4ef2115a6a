"""Runnable jobs over a folder of raw feeds: ``job(spark, root) -> DataFrame``.

Each function reads the raw Parquet feeds under ``root`` and returns the
named table as a DataFrame.  Most are lazy plans; the whole-pipeline
jobs (silver, gold, refresh, landing, training) write their outputs to the
folder they are given, or to a fresh one under the session's shared
checkpoint folder, and return a small summary.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators import asof
from matchflow.operators import backtest as BT
from matchflow.operators import classifier as C
from matchflow.operators import features as FE
from matchflow.operators import ingest as I
from matchflow.operators import markets as MK
from matchflow.operators import quality as Q
from matchflow.operators import ratings as R
from matchflow.operators import reports as RP
from matchflow.operators import runs as RU
from matchflow.operators import silver as S
from matchflow.operators import snapshots as K
from matchflow.operators import season_forecast as SFC
from matchflow.operators import score_states as SST
from matchflow.operators import standings, strengths, upserts
from matchflow.operators import training as TR
from matchflow.plans.lake import Lake, fresh_folder
from matchflow.session import table_path
from matchflow.sources import feeds as SF
from matchflow.sources import landing as LD
from matchflow.sources.releases import publish, published, read_if_written
from matchflow.streaming import landing_stream as ST
from matchflow.streaming.live_form import update_live_form

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ silver


def league_catalog(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).catalog


def league_meta(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).league_meta


def flatten_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return S.flatten_fixtures(Lake(spark, root).feed("fixture_feed"))


def latest_fixture_rows(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_fixture_rows(Lake(spark, root).feed("fixture_feed"))


def finished_matches(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    if lake.feed("fixture_feed").isEmpty():
        raise ValueError(f"no fixtures landed under {root}")
    return lake.matches


def statistics_long(spark: SparkSession, root: str) -> DataFrame:
    return S.statistics_long(Lake(spark, root).feed("stat_feed"))


def match_statistics(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).stats


def match_events(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).events


def player_match_stats(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).players


def team_matches(spark: SparkSession, root: str) -> DataFrame:
    return S.team_matches(Lake(spark, root).matches)


def team_directory(spark: SparkSession, root: str) -> DataFrame:
    return S.team_directory(Lake(spark, root).matches)


def fixture_ids(spark: SparkSession, root: str) -> DataFrame:
    return S.fixture_ids(Lake(spark, root).feed("fixture_feed"))


def incremental_matches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the matches table in the folder ``out`` up to date and return the log of what every batch changed.

    A further run with the same folder reads only batches that landed since.
    """
    out = out or fresh_folder(spark, "matches")
    if upserts.update_matches(Lake(spark, root).feed("fixture_feed"), out) is None:
        return spark.createDataFrame([], "batch bigint, match_id bigint, change string, home_goals bigint, away_goals bigint")
    return upserts.change_log(spark, out).select("batch", "match_id", "change", "row.home_goals", "row.away_goals")


def detail_quarantine(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return S.detail_quarantine(lake.feed("stat_feed"), lake.feed("player_feed"), lake.feed("fixture_feed"))


# ------------------------------------------------------------------ gold


def team_pools(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).pools


def match_context(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).context


def season_table(spark: SparkSession, root: str) -> DataFrame:
    return standings.season_table(Lake(spark, root).matches)


def team_strengths(spark: SparkSession, root: str) -> DataFrame:
    """Attack and defence strength of every team per season."""
    lake = Lake(spark, root)
    return strengths.team_strengths(lake.matches, lake.context)


def elo_history(spark: SparkSession, root: str) -> DataFrame:
    """Each team's rating before and after every gold match."""
    lake = Lake(spark, root)
    return R.elo_history(lake.elo_full, lake.matches)


def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).elo


def rest_days(spark: SparkSession, root: str) -> DataFrame:
    return FE.rest_days(Lake(spark, root).matches)


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    return FE.rolling_form(Lake(spark, root).matches)


def h2h_prior(spark: SparkSession, root: str) -> DataFrame:
    return FE.h2h_prior(Lake(spark, root).matches)


def h2h_current(spark: SparkSession, root: str) -> DataFrame:
    return FE.h2h_current(Lake(spark, root).matches)


def strength_of_schedule(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return FE.strength_of_schedule(lake.matches, lake.elo)


def match_features(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).match_features


def match_cards(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return FE.match_cards(lake.matches, lake.stats)


def match_sides(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return FE.match_sides(lake.matches, lake.stats, lake.elo)


def player_appearances(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return FE.player_appearances(lake.players, lake.matches)


def card_features(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).card_features


def corner_features(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).corner_features


def player_shot_features(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).player_shot_features


# ------------------------------------------------------------------ snapshots and reports


def latest_elo(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).snapshots["latest_elo"]


def elo_ranking(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return K.elo_ranking(lake.snapshots["latest_elo"], S.team_directory(lake.matches))


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).snapshots["recent_form"]


def recent_sos(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).snapshots["recent_sos"]


def recent_cards(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).snapshots["recent_cards"]


def recent_corners(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).snapshots["recent_corners"]


def recent_shots(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).snapshots["recent_shots"]


def referee_card_average(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).snapshots["referee_card_average"]


def player_recent(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return K.player_recent(lake.players, lake.matches)


def top_shooters(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return K.top_shooters(lake.players, lake.matches)


def result_distribution(spark: SparkSession, root: str) -> DataFrame:
    return RP.result_distribution(Lake(spark, root).matches)


def goals_histogram(spark: SparkSession, root: str) -> DataFrame:
    return RP.goals_histogram(Lake(spark, root).matches)


def matches_per_season(spark: SparkSession, root: str) -> DataFrame:
    return RP.matches_per_season(Lake(spark, root).matches)


def match_stat_totals(spark: SparkSession, root: str) -> DataFrame:
    return RP.match_stat_totals(Lake(spark, root).stats)


def match_stat_profile(spark: SparkSession, root: str) -> DataFrame:
    return RP.match_stat_profile(RP.match_stat_totals(Lake(spark, root).stats))


def detail_coverage(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return RP.detail_coverage(
        lake.matches,
        {"match_statistics": lake.stats, "match_events": lake.events, "player_match_stats": lake.players},
    )


def leaders_goals(spark: SparkSession, root: str) -> DataFrame:
    return RP.leaders_total(Lake(spark, root).players, "goals_total")


def leaders_yellow_cards(spark: SparkSession, root: str) -> DataFrame:
    return RP.leaders_total(Lake(spark, root).players, "cards_yellow")


def leaders_shots_on(spark: SparkSession, root: str) -> DataFrame:
    return RP.leaders_mean(Lake(spark, root).players, "shots_on")


def leaders_rating(spark: SparkSession, root: str) -> DataFrame:
    return RP.leaders_mean(Lake(spark, root).players, "rating")


# ------------------------------------------------------------------ forecasts


def _features(lake: Lake) -> DataFrame:
    return MK.fixture_features(lake.feed("forecast_requests"), lake.snapshots)


def _rates(lake: Lake) -> DataFrame:
    return MK.fixture_goal_rates(MK.goal_rate_inputs(lake.feed("forecast_requests"), lake.snapshots))


def fixture_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(Lake(spark, root)).drop("_home_known", "_away_known")


def fixture_goal_rates(spark: SparkSession, root: str) -> DataFrame:
    return _rates(Lake(spark, root))


def outcome_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return MK.outcome_probabilities(_rates(Lake(spark, root)))


def season_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected final points and the chance of finishing first, for every team of an unfinished league season."""
    lake = Lake(spark, root)
    fixtures = SFC.remaining_fixtures(S.latest_fixture_rows(lake.feed("fixture_feed")), lake.league_meta, lake.snapshots)
    return SFC.season_forecast(lake.matches, lake.written("remaining_fixtures", fixtures))


def stale_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Requested forecasts as they stood when requested, and how far later matches have moved them."""
    lake = Lake(spark, root)
    today = MK.outcome_probabilities(_rates(lake))
    return asof.stale_forecasts(lake.feed("forecast_requests"), lake.matches, lake.elo, today)


def over_under(spark: SparkSession, root: str) -> DataFrame:
    return MK.over_under(_rates(Lake(spark, root)))


def count_distribution(spark: SparkSession, root: str) -> DataFrame:
    return MK.count_distribution(_rates(Lake(spark, root)))


def scoreline_grid(spark: SparkSession, root: str) -> DataFrame:
    return MK.scoreline_grid(_rates(Lake(spark, root)))


def top_scorelines(spark: SparkSession, root: str) -> DataFrame:
    return MK.top_scorelines(_rates(Lake(spark, root)))


def clean_sheet_btts(spark: SparkSession, root: str) -> DataFrame:
    return MK.clean_sheet_btts(_rates(Lake(spark, root)))


def team_comparison(spark: SparkSession, root: str) -> DataFrame:
    return MK.team_comparison(_features(Lake(spark, root)))


#: Each count model's training function and the feature table that it reads.
COUNT_MODELS = {
    "cards": (TR.cards_model, "card_features"),
    "corners": (TR.corners_model, "corner_features"),
    "player_shots": (TR.player_shots_model, "player_shot_features"),
}

OUTCOME_KEY = "outcome_1x2"
RUN_COLUMNS = ["run_id", "model_key", "run_at", "status", "metric", "score", "n_train"]


def _outcome(lake: Lake, model=None) -> DataFrame:
    """Result probabilities: calibrated classifier when given, else exact goal sums."""
    feats = _features(lake)
    if model is not None:
        scored = C.predict_proba(model, feats)
        return scored.select("request_id", "p_home", "p_draw", "p_away", F.lit("classifier").alias("method"))
    probs = MK.outcome_probabilities(MK.fixture_goal_rates(feats))
    return probs.select("request_id", "p_home", "p_draw", "p_away", F.lit("goal_model").alias("method"))


def _train_outcome(lake: Lake, folder: str) -> tuple[C.OutcomeModel | None, int]:
    """Fit the result model, save it in ``folder`` and append its run.

    Returns the model, None if there were too few matches, and its number of train rows.
   """
    spark = lake.spark
    model, prepared, _, n_train = C.fit_outcome_model(lake.match_features)
    run_id = int.from_bytes(os.urandom(7))
    loss = None
    if model is not None:
        scored = C.predict_proba(model, prepared.filter(F.col("split") == "test"), prepared=True)
        loss = C.classifier_metrics(scored).filter(F.col("metric") == "log_loss").first()["value"]
        C.save_model(spark, model, f"{folder}/{OUTCOME_KEY}-{run_id}")
        prepared.unpersist()
    run = spark.createDataFrame(
        [(run_id, OUTCOME_KEY, "skipped" if model is None else "ok", "log_loss", loss, n_train)],
        "run_id bigint, model_key string, status string, metric string, score double, n_train bigint",
    )
    run.withColumn("run_at", F.current_timestamp()).select(*RUN_COLUMNS).write.mode("append").parquet(f"{folder}/runs")
    return model, n_train


def champion_model(spark: SparkSession, models: str) -> C.OutcomeModel | None:
    """The best result model saved in the folder ``models``."""
    runs = read_if_written(spark, f"{models}/runs")
    best = runs and RU.champion_select(runs.where(F.col("model_key") == OUTCOME_KEY)).where("promoted").orderBy("score").first()
    return C.load_model(spark, f"{models}/{OUTCOME_KEY}-{best['run_id']}") if best else None


def predict_outcome(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Result probabilities of every requested fixture.

    They come from the best result model in the folder ``models``; it is
    trained, and saved there, only if there is none.
    """
    lake = Lake(spark, root)
    model = champion_model(spark, models) if models else None
    if model is None:
        model, _ = _train_outcome(lake, models or fresh_folder(spark, "outcome-model"))
    return _outcome(lake, model)


def double_chance(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Double chance from the final result probabilities: the classifier's when it can be fitted."""
    return MK.double_chance(predict_outcome(spark, root, models))


def _train_count_model(lake: Lake, name: str, folder: str) -> DataFrame:
    """Fit one count model and publish its coefficient table in ``folder``; a failed fit is recorded as skipped."""
    train, table = COUNT_MODELS[name]
    spark = lake.spark
    features = getattr(lake, table)
    try:
        fitted = train(features)
    except (Py4JJavaError, PySparkException, ArithmeticError) as failure:
        log.warning("the %s model could not be fitted: %s", name, failure)
        fitted = spark.createDataFrame([(name, "skipped", *[None] * 7)], TR.MODEL_OUTPUT)
    publish({name: fitted}, folder)
    return published(spark, folder, name)


def _coefficients(lake: Lake, name: str, models: str | None) -> dict[str, float] | None:
    """Coefficients saved in the folder ``models``; trained and saved there only if there are none.

    Without a folder the model is trained for this call.  None if it had too few rows.
    """
    saved = published(lake.spark, models, name) if models else None
    return _fitted(saved or _train_count_model(lake, name, models or fresh_folder(lake.spark, "count-models")))


def _fitted(models: DataFrame) -> dict[str, float] | None:
    rows = models.filter(F.col("status") == "ok")
    if rows.isEmpty():
        return None
    return MK.coefficient_map(rows)


def cards_model(spark: SparkSession, root: str) -> DataFrame:
    return TR.cards_model(Lake(spark, root).card_features)


def corners_model(spark: SparkSession, root: str) -> DataFrame:
    return TR.corners_model(Lake(spark, root).corner_features)


def player_shots_model(spark: SparkSession, root: str) -> DataFrame:
    return TR.player_shots_model(Lake(spark, root).player_shot_features)


def _no_model(lines: DataFrame) -> DataFrame:
    """Market rows when no model could be fitted: status 'no_model' and null values."""
    return lines.select(
        "request_id",
        F.lit("no_model").alias("status"),
        F.lit(None).cast("double").alias("lam"),
        "line",
        F.lit(None).cast("double").alias("p_over"),
    )


def predict_cards(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    lake = Lake(spark, root)
    coefs = _coefficients(lake, "cards", models)
    feats = _features(lake)
    if coefs is None:
        return _no_model(MK.predict_cards(feats, {}))
    return MK.predict_cards(feats, coefs)


def predict_corners(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    lake = Lake(spark, root)
    coefs = _coefficients(lake, "corners", models)
    feats = _features(lake)
    if coefs is None:
        return _no_model(MK.predict_corners(feats, {}))
    return MK.predict_corners(feats, coefs)


def card_corner_distributions(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Full card and corner count distributions per requested fixture, from saved models where there are any."""
    lake = Lake(spark, root)
    saved = {name: _coefficients(lake, name, models) for name in ("cards", "corners")}
    return MK.card_corner_distributions(_features(lake), saved)


def predict_player_shots(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    lake = Lake(spark, root)
    coefs = _coefficients(lake, "player_shots", models)
    recent = K.player_recent(lake.players, lake.matches)
    if coefs is None:
        # No fitted model: every request gets status 'no_model' and null values.
        rows = MK.predict_player_shots(lake.feed("shot_requests"), recent, {})
        return rows.select(
            "request_id",
            F.lit("no_model").alias("status"),
            *[F.lit(None).cast("double").alias(c) for c in ("lam", "p_1", "p_2", "p_3", "recent_mean")],
        )
    return MK.predict_player_shots(lake.feed("shot_requests"), recent, coefs)


def predict_team_shooters(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    lake = Lake(spark, root)
    coefs = _coefficients(lake, "player_shots", models)
    recent = K.player_recent(lake.players, lake.matches)
    shooters = K.top_shooters(lake.players, lake.matches)
    top = MK.predict_team_shooters(lake.feed("forecast_requests"), shooters, recent, coefs or {})
    if coefs is None:
        # No fitted model: the shooters keep their places (by player id) with null rates.
        top = top.withColumn("lam", F.lit(None).cast("double")).withColumn("p_1", F.lit(None).cast("double"))
    return top


def predict_matches(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Full forecast report: one row per requested fixture with every market as a column.

    The fixture-level sections are one narrow projection per request; only
    the likeliest shooters, a player-level table, are joined in.  With a result
    model in the folder ``models``, result and double chance are the model's.
    """
    lake = Lake(spark, root)
    feats = _features(lake)
    champion = champion_model(spark, models) if models else None
    results = champion and _outcome(lake, champion).drop("method")
    card_coefs, corner_coefs, player_coefs = (_coefficients(lake, name, models) for name in COUNT_MODELS)
    report = lake.feed("forecast_requests").select(
        "request_id", "fixture_id", "home_team_id", "away_team_id", "referee", "neutral"
    ).join(MK.forecast_report(feats, card_coefs, corner_coefs, results), "request_id")
    if player_coefs is None:
        return report.withColumn(
            "shooters",
            F.lit(None).cast("array<struct<is_home:int,rank:int,player_id:bigint,lam:double,p_1:double>>"),
        )
    recent = K.player_recent(lake.players, lake.matches)
    shooters = K.top_shooters(lake.players, lake.matches)
    top = MK.predict_team_shooters(lake.feed("forecast_requests"), shooters, recent, player_coefs)
    grouped = top.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("is_home", "rank", "player_id", "lam", "p_1"))).alias("shooters")
    )
    return report.join(grouped, "request_id", "left")


# ------------------------------------------------------------------ models and runs


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Scores by season of the goal forecast over all past matches."""
    lake = Lake(spark, root)
    return BT.forecast_backtest(BT.past_forecasts(lake.match_features), lake.matches)


def forecast_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How often results happened, by their forecast probability."""
    return BT.forecast_calibration(BT.past_forecasts(Lake(spark, root).match_features))


def temporal_folds(spark: SparkSession, root: str) -> DataFrame:
    return TR.temporal_folds(Lake(spark, root).match_features)


def champion_select(spark: SparkSession, root: str) -> DataFrame:
    return RU.champion_select(Lake(spark, root).feed("model_runs"))


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return RU.run_log(Lake(spark, root).feed("model_runs"))


def outcome_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit the calibrated result model and report its configuration and test metrics."""
    lake = Lake(spark, root)
    model, prepared, n, m = C.fit_outcome_model(lake.match_features)
    if model is None:
        return spark.createDataFrame([("status", None, "skipped")], "metric string, value double, detail string")
    test = prepared.filter(F.col("split") == "test")
    scored = C.predict_proba(model, test, prepared=True)
    depth, rate, trees = model.config
    metrics = C.classifier_metrics(scored).withColumn("detail", F.lit(None).cast("string"))
    tuned = [("tuning_log_loss", loss, f"fold {i}: depth {d}, rate {r}, up to {t} trees") for (d, r, t), i, loss in model.tuning]
    info = spark.createDataFrame(
        [("n_train", float(m), None), ("max_depth", float(depth), None), ("learning_rate", rate, None), ("trees", float(trees), None), *tuned],
        "metric string, value double, detail string",
    )
    return metrics.unionByName(info)


def classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    model, prepared, n, m = C.fit_outcome_model(lake.match_features)
    if model is None:
        return spark.createDataFrame([], "metric string, value double")
    scored = C.predict_proba(model, prepared.filter(F.col("split") == "test"), prepared=True)
    return C.classifier_metrics(scored)


def train_count_models(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Fit the three count models, publish their coefficient tables in the folder ``models`` and append their runs.

    Forecast jobs given the same folder read these tables instead of training.
    """
    lake = Lake(spark, root)
    out = models or fresh_folder(spark, "count-models")
    fitted = [_train_count_model(lake, name, out) for name in COUNT_MODELS]
    summary = TR.count_model_summary(reduce(DataFrame.unionByName, fitted))
    runs = summary.select(
        F.abs(F.xxhash64("model_key", F.current_timestamp())).alias("run_id"),
        "model_key",
        F.current_timestamp().alias("run_at"),
        "status",
        F.lit("mae").alias("metric"),
        F.col("test_mae").alias("score"),
        "n_train",
    )
    runs.write.mode("append").parquet(f"{out}/runs")
    return summary


def train_outcome_model(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Tune, fit and save the result model, append its run, and say which runs were promoted to champion.

    Runs are compared with those in the folder ``models``, from which forecast
    jobs load the champion; without a folder, with the ``model_runs`` feed.
    """
    lake = Lake(spark, root)
    out = models or fresh_folder(spark, "outcome-model")
    _train_outcome(lake, out)
    runs = spark.read.parquet(f"{out}/runs")
    if not models:
        runs = lake.feed("model_runs").select(*RUN_COLUMNS).unionByName(runs)
    return RU.champion_select(runs.where(F.col("model_key") == OUTCOME_KEY))


# ------------------------------------------------------------------ quality and pipeline jobs

SILVER_TABLES = ["matches", "league_meta", "match_statistics", "match_events", "player_match_stats"]
GOLD_TABLES = ["match_features", "card_features", "corner_features", "player_shot_features"]


def _silver_frames(lake: Lake) -> dict[str, DataFrame]:
    return {
        "matches": lake.matches,
        "league_meta": lake.league_meta,
        "match_statistics": lake.stats,
        "match_events": lake.events,
        "player_match_stats": lake.players,
    }


def silver_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw feeds to the five silver tables, which replace those published in the folder ``out``; returns row counts."""
    return publish(_silver_frames(Lake(spark, root)), out or fresh_folder(spark, "silver"))


def gold_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw feeds to the four gold tables, which replace those published in the folder ``out``; returns row counts."""
    lake = Lake(spark, root)
    return publish({name: getattr(lake, name) for name in GOLD_TABLES}, out or fresh_folder(spark, "gold"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return Q.quality_report(
        {
            "matches": lake.matches,
            "match_features": lake.match_features,
            "match_statistics": lake.stats,
            "card_features": lake.card_features,
        }
    )


def score_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return Q.score_reconciliation(lake.matches, lake.feed("event_feed"))


def score_states(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return SST.score_states(lake.matches, lake.feed("event_feed"))


def inplay_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How matches ended, by minute and lead."""
    lake = Lake(spark, root)
    return SST.inplay_outcomes(lake.written("score_states", SST.score_states(lake.matches, lake.feed("event_feed"))), lake.matches)


STAGE_SCHEMA = "stage string, status string, rows bigint"


def gated_refresh(spark: SparkSession, root: str, train: bool = False, out: str | None = None) -> DataFrame:
    """Silver, gate, gold, gate, then optional training; one status row per stage.

    Tables and models are published in the folder ``out``.  A closed gate
    publishes nothing, so the tables of the last good run stay current.
    """
    lake = Lake(spark, root)
    out = out or fresh_folder(spark, "refresh")
    done = []
    for stage, checked in (("silver", ("matches", "match_statistics")), ("gold", ("matches", "match_features", "card_features"))):
        tables = _silver_frames(lake) if stage == "silver" else {name: getattr(lake, name) for name in GOLD_TABLES}
        built = {"matches": lake.matches, **tables}
        if not Q.gate_is_open(Q.quality_report({name: built[name] for name in checked})):
            done += [(stage, "halted", None), (f"{stage}_gate", "halted", None)]
            break
        rows = publish(tables, out).agg(F.sum("rows")).first()[0]
        done += [(stage, "done", rows), (f"{stage}_gate", "done", None)]
    else:
        if train:
            for name in COUNT_MODELS:
                row = _train_count_model(lake, name, out).select("status", "n_train").first()
                done.append((f"{name}_model", "done" if row["status"] == "ok" else "skipped", row["n_train"]))
            try:
                model, n_train = _train_outcome(lake, out)
            except (Py4JJavaError, PySparkException, ArithmeticError) as failure:
                log.warning("the result model could not be fitted: %s", failure)
                model, n_train = None, None
            done.append(("outcome_model", "skipped" if model is None else "done", n_train))
    stages = ["silver", "silver_gate", "gold", "gold_gate", *[f"{name}_model" for name in COUNT_MODELS], "outcome_model"]
    reached = {stage for stage, _, _ in done}
    return spark.createDataFrame([*done, *[(s, "not_run", None) for s in stages if s not in reached]], STAGE_SCHEMA)


# ------------------------------------------------------------------ ingestion


def resolve_league_specs(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return I.resolve_league_specs(lake.feed("ingest_specs"), lake.catalog)


def _targets(lake: Lake) -> DataFrame:
    resolved = I.resolve_league_specs(lake.feed("ingest_specs"), lake.catalog)
    return I.ingest_targets(resolved, lake.catalog, lake.league_meta)


def ingest_targets(spark: SparkSession, root: str) -> DataFrame:
    return _targets(Lake(spark, root))


def season_requests(spark: SparkSession, root: str) -> DataFrame:
    """Team and standings requests still to make for the targeted league seasons."""
    lake = Lake(spark, root)
    return I.season_requests(_targets(lake), lake.feed("land_manifest"))


def backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return I.backfill_gaps(_targets(lake), lake.feed("fixture_feed"), lake.feed("land_manifest"))


def backfill_summary(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return I.backfill_summary(_targets(lake), lake.feed("fixture_feed"), lake.feed("land_manifest"))


def ingest_plan(spark: SparkSession, root: str) -> DataFrame:
    """Ordered requests still to fetch; specs that match no league are logged as warnings."""
    lake = Lake(spark, root)
    specs = lake.feed("ingest_specs")
    resolved = lake.written("resolved_specs", I.resolve_league_specs(specs, lake.catalog))
    unmatched = specs.join(resolved.where("league_id IS NULL"), "spec_id", "left_semi").orderBy("spec_id")
    for spec in unmatched.select("spec_id", "name", "country").toLocalIterator():
        log.warning("spec %s matches no league: %s (%s)", *spec)
    targets = I.ingest_targets(resolved, lake.catalog, lake.league_meta)
    return I.ingest_plan(targets, lake.feed("fixture_feed"), lake.feed("land_manifest"))


def response_pages(spark: SparkSession, root: str) -> DataFrame:
    return LD.response_pages(Lake(spark, root).feed("api_pages"))


def parse_fixture_records(spark: SparkSession, root: str) -> DataFrame:
    return LD.parse_fixture_records(LD.response_pages(Lake(spark, root).feed("api_pages")))


def land_raw_batches(spark: SparkSession, root: str, batch: int = 1, out: str | None = None) -> DataFrame:
    """Land every accepted request of the saved pages as batch ``batch`` in the folder ``out``."""
    pages = Lake(spark, root).feed("api_pages")
    out = out or fresh_folder(spark, "landing")
    return LD.land_raw_batch(LD.response_pages(pages), LD.accepted_requests(pages), out, batch)


def land_new_keys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the requests that neither the manifest feed nor earlier runs into the folder ``out`` have landed."""
    lake = Lake(spark, root)
    out = out or fresh_folder(spark, "landing")
    manifest = lake.feed("land_manifest").select("endpoint", "request_key", "batch", "rows")
    own = ST.landed_manifest(spark, out).select(*manifest.columns)
    landed = LD.land_new_keys(lake.feed("api_pages"), manifest.unionByName(own), out)
    return landed.select("endpoint", "request_key", "batch", "rows")


def stream_land_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    lake = Lake(spark, root)
    out = out or fresh_folder(spark, "stream-landing")
    return ST.stream_land_pages(spark, table_path(root, "api_pages"), lake.feed("land_manifest"), out)


def live_form(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Form guide of every team, brought up to date with the fixture rows that arrived since the last run into ``out``."""
    return update_live_form(spark, table_path(root, "fixture_feed"), out or fresh_folder(spark, "live-form"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return SF.table_row_counts(spark, root, ["fixture_feed", "stat_feed", "event_feed", "player_feed", "lineup_feed"])

