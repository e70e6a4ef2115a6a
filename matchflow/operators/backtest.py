"""How well the goal forecast would have done on past matches.

Every past match is forecast from its own pre-match features, so neither its
result nor any later match bears on the probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions import poisson as P
from matchflow.operators.markets import goal_rate_columns

#: The result labels 0, 1 and 2, and the probability column of each.
RESULTS = {"home": "p_home", "draw": "p_draw", "away": "p_away"}
LEAST_P = 1e-15


def past_forecasts(match_features: DataFrame) -> DataFrame:
    """(match_id, result_1x2, p_home, p_draw, p_away) of every feature row, from pre-match values only."""
    known = match_features.withColumns(
        {f"_{side}_known": F.col(f"{side}_gf").isNotNull() & F.col(f"{side}_ga").isNotNull() for side in ("home", "away")}
    )
    rates = known.select("match_id", "result_1x2", *[c.alias(n) for n, c in goal_rate_columns().items()])
    return P.with_outcomes(rates, "lam_home", "lam_away").select("match_id", "result_1x2", *RESULTS.values())


def forecast_backtest(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Log-loss, Brier score, accuracy and share of home wins for each season (a null season is one too)."""
    probabilities = [F.col(p) for p in RESULTS.values()]
    happened = [(F.col("result_1x2") == i).cast("double") for i in range(len(RESULTS))]
    home, draw, away = (F.round(p, 12) for p in probabilities)
    likeliest = F.when((home >= draw) & (home >= away), 0).when(draw >= away, 1).otherwise(2)
    actual = F.element_at(F.array(*probabilities), F.col("result_1x2") + 1)
    return (
        forecasts.join(matches.select("match_id", "season"), "match_id")
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg(-F.log(F.greatest(actual, F.lit(LEAST_P)))).alias("log_loss"),
            F.avg(sum(((p - y) * (p - y) for p, y in zip(probabilities, happened, strict=True)), F.lit(0.0))).alias("brier"),
            F.avg((likeliest == F.col("result_1x2")).cast("double")).alias("accuracy"),
            F.avg(happened[0]).alias("home_share"),
        )
    )


def forecast_calibration(forecasts: DataFrame) -> DataFrame:
    """Mean forecast probability and observed share per result, in ten bands of forecast probability."""
    each = F.array(
        *[
            F.struct(F.lit(name).alias("result"), F.round(p, 12).alias("p"), (F.col("result_1x2") == i).cast("double").alias("happened"))
            for i, (name, p) in enumerate(RESULTS.items())
        ]
    )
    band = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    return (
        forecasts.select(F.inline(each))
        .groupBy("result", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.avg("happened").alias("observed"))
    )
