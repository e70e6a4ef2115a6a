"""Overview reports and leaderboards.

All are exact grouped aggregates (partial aggregation before the
shuffle) or top-k queries that Spark runs as a distributed
take-ordered, so no step gathers a whole table in one place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def result_distribution(matches: DataFrame) -> DataFrame:
    """Match count per result label, plus a total row with a null label."""
    return (
        matches.rollup("result_1x2")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("result_1x2").cast("int").alias("result_1x2"), "n")
    )


def goals_histogram(matches: DataFrame, width: int = 1) -> DataFrame:
    """Finished matches per bin of total goals; bin_start = floor(total / width) * width."""
    total = F.col("home_goals") + F.col("away_goals")
    scored = matches.filter(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    return (
        scored.select((F.floor(total / F.lit(width)) * F.lit(width)).cast("bigint").alias("bin_start"))
        .groupBy("bin_start")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def matches_per_season(matches: DataFrame) -> DataFrame:
    """Finished match count per season (null included)."""
    return matches.groupBy("season").agg(F.count(F.lit(1)).alias("n"))


def match_stat_totals(stats: DataFrame) -> DataFrame:
    """Cards, corners and fouls per match over its team rows, nulls as 0."""

    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    return stats.groupBy("match_id").agg(
        F.sum(z("yellow_cards") + z("red_cards")).alias("cards"),
        F.sum(z("corner_kicks")).alias("corners"),
        F.sum(z("fouls")).alias("fouls"),
    )


def match_stat_profile(totals: DataFrame) -> DataFrame:
    """One 'mean' row (cards and corners to 2 decimals, fouls to 1) plus card and corner histograms."""
    mean = totals.agg(
        F.round(F.avg("cards"), 2).alias("avg_cards"),
        F.round(F.avg("corners"), 2).alias("avg_corners"),
        F.round(F.avg("fouls"), 1).alias("avg_fouls"),
    ).select(
        F.lit("mean").alias("measure"),
        F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("bigint").alias("n"),
        "avg_cards",
        "avg_corners",
        "avg_fouls",
    )
    hist = (
        totals.select(F.expr("stack(2, 'cards', cards, 'corners', corners) as (measure, value)"))
        .groupBy("measure", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "measure",
            F.col("value").cast("double").alias("value"),
            "n",
            *[F.lit(None).cast("double").alias(c) for c in ("avg_cards", "avg_corners", "avg_fouls")],
        )
    )
    return mean.unionByName(hist)


def detail_coverage(matches: DataFrame, details: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct matches per detail table and their share of finished matches (1 decimal).

    Each table is reduced to one count and the counts are combined with
    the match total by a join on a constant key of one-row frames.
    """
    total = matches.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    parts = None
    for name, df in details.items():
        one = df.agg(F.count_distinct("match_id").alias("matches")).select(
            F.lit(name).alias("table_name"), "matches"
        )
        parts = one if parts is None else parts.unionByName(one)
    joined = parts.withColumn("_k", F.lit(1)).join(total, "_k")
    return joined.select(
        "table_name",
        "matches",
        F.round(F.lit(100.0) * F.col("matches") / F.greatest(F.col("_total"), F.lit(1)), 1).alias("pct"),
    )


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def leaders_total(players: DataFrame, measure: str, n: int = 15) -> DataFrame:
    """Top ``n`` players by summed ``measure`` (nulls last, then player id); id 0 excluded."""
    agg = (
        players.filter(F.col("player_id") != 0)
        .groupBy("player_id")
        .agg(F.sum(measure).alias("total"), F.min("player_name").alias("player_name"))
    )
    ranked = _ranked(agg, [F.col("total").desc_nulls_last(), F.col("player_id").asc()], n)
    return ranked.select("rank", "player_id", "player_name", "total")


def leaders_mean(players: DataFrame, measure: str, n: int = 15, min_rows: int = 5) -> DataFrame:
    """Top ``n`` players by mean ``measure`` rounded to 2 decimals, over at least ``min_rows`` rows."""
    agg = (
        players.filter((F.col("player_id") != 0) & F.col(measure).isNotNull())
        .groupBy("player_id")
        .agg(
            F.round(F.avg(F.col(measure).cast("decimal(18,6)")), 2).cast("double").alias("mean"),
            F.count(F.lit(1)).alias("n"),
            F.min("player_name").alias("player_name"),
        )
        .filter(F.col("n") >= min_rows)
    )
    ranked = _ranked(agg, [F.col("mean").desc(), F.col("player_id").asc()], n)
    return ranked.select("rank", "player_id", "player_name", "mean", "n")
