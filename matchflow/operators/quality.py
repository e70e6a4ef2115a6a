"""Data-quality rules and the critical-rule gate.

All row-level rules on one table are fused into a single aggregate, so a
table is scanned once however many rules it carries.  The report is a
small DataFrame: one row per rule with its failing row (or key) count,
and ``gate_open`` repeated on every row.  When ``matches`` is empty only
that rule is reported.  Rules on an absent or empty optional table are
left out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow import params

REPORT_COLUMNS = ["rule", "table_name", "ok", "critical", "bad_count", "gate_open"]


def _rule(name: str, table: str, critical: bool, bad: Column) -> Column:
    return F.struct(
        F.lit(name).alias("rule"),
        F.lit(table).alias("table_name"),
        F.lit(critical).alias("critical"),
        bad.cast("bigint").alias("bad_count"),
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def _rules_from(agg: DataFrame, rules: list[Column]) -> DataFrame:
    return agg.select(F.explode(F.array(*rules)).alias("r")).select("r.*")


def _duplicate_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Rule row counting keys that occur more than once (keys, not surplus rows)."""
    dups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c")).agg(_count_if(F.col("_c") > 1).alias("_dups"))
    return _rules_from(dups, [_rule(f"unique_{key}", table, True, F.coalesce(F.col("_dups"), F.lit(0)))])


def quality_report(tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Run every applicable rule over ``tables`` and report the gate.

    ``tables`` may hold matches (required), match_features,
    match_statistics and card_features; None or a missing name means
    absent.  Each table contributes one fused aggregate plus, where
    needed, a duplicate-key or orphan count; the rule rows are joined to
    per-table row counts by table name.
    """
    matches = tables["matches"]
    lo, hi = params.ELO_RANGE
    counts = [matches.agg(F.count(F.lit(1)).alias("_rows")).select(F.lit("matches").alias("table_name"), "_rows")]
    m = matches.agg(
        F.count(F.lit(1)).alias("_rows"),
        _count_if(F.col("match_id").isNull()).alias("null_id"),
        _count_if(F.col("kickoff_utc").isNull()).alias("null_kick"),
        _count_if(~F.col("result_1x2").isin(0, 1, 2)).alias("bad_label"),
        _count_if((F.col("home_goals") < 0) | (F.col("away_goals") < 0)).alias("neg_goals"),
    )
    rules = [
        _rules_from(
            m,
            [
                _rule("non_empty", "matches", True, F.when(F.col("_rows") > 0, F.lit(0)).otherwise(F.lit(1))),
                _rule("not_null_match_id", "matches", True, F.coalesce(F.col("null_id"), F.lit(0))),
                _rule("not_null_kickoff_utc", "matches", False, F.coalesce(F.col("null_kick"), F.lit(0))),
                _rule("label_in_domain", "matches", True, F.coalesce(F.col("bad_label"), F.lit(0))),
                _rule("goals_non_negative", "matches", True, F.coalesce(F.col("neg_goals"), F.lit(0))),
            ],
        ),
        _duplicate_keys(matches, "match_id", "matches"),
    ]

    features = tables.get("match_features")
    if features is not None:
        counts.append(features.agg(F.count(F.lit(1)).alias("_rows")).select(F.lit("match_features").alias("table_name"), "_rows"))
        out_of_range = (F.col("home_elo") < lo) | (F.col("home_elo") > hi) | (F.col("away_elo") < lo) | (F.col("away_elo") > hi)
        rules.append(
            _rules_from(
                features.agg(_count_if(out_of_range).alias("bad_elo")),
                [_rule("elo_in_range", "match_features", True, F.coalesce(F.col("bad_elo"), F.lit(0)))],
            )
        )
        rules.append(_duplicate_keys(features, "match_id", "match_features"))
        orphans = features.select("match_id").join(matches.select("match_id"), "match_id", "left_anti")
        rules.append(
            _rules_from(
                orphans.agg(F.count(F.lit(1)).alias("_o")),
                [_rule("has_parent_match", "match_features", True, F.col("_o"))],
            )
        )

    stats = tables.get("match_statistics")
    if stats is not None:
        counts.append(stats.agg(F.count(F.lit(1)).alias("_rows")).select(F.lit("match_statistics").alias("table_name"), "_rows"))
        s = stats.agg(
            _count_if(F.col("corner_kicks") < 0).alias("neg_corners"),
            _count_if(F.col("yellow_cards") < 0).alias("neg_yellow"),
        )
        rules.append(
            _rules_from(
                s,
                [
                    _rule("corners_non_negative", "match_statistics", False, F.coalesce(F.col("neg_corners"), F.lit(0))),
                    _rule("yellow_cards_non_negative", "match_statistics", False, F.coalesce(F.col("neg_yellow"), F.lit(0))),
                ],
            )
        )

    cards = tables.get("card_features")
    if cards is not None:
        counts.append(cards.agg(F.count(F.lit(1)).alias("_rows")).select(F.lit("card_features").alias("table_name"), "_rows"))
        rules.append(
            _rules_from(
                cards.agg(_count_if(F.col("total_cards") < 0).alias("neg")),
                [_rule("total_cards_non_negative", "card_features", True, F.coalesce(F.col("neg"), F.lit(0)))],
            )
        )

    all_rules = rules[0]
    for r in rules[1:]:
        all_rules = all_rules.unionByName(r)
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)
    report = all_rules.join(all_counts, "table_name")
    # Optional tables with no rows are skipped; an empty matches table keeps only its emptiness rule.
    report = report.filter((F.col("_rows") > 0) | (F.col("rule") == "non_empty"))
    everything = Window.partitionBy(F.lit(1))
    matches_present = F.max(F.when(F.col("rule") == "non_empty", F.col("bad_count") == 0)).over(everything)
    report = report.withColumn("_present", matches_present).filter(
        F.col("_present") | (F.col("rule") == "non_empty")
    )
    report = report.withColumn("ok", F.col("bad_count") == 0)
    gate = F.min(F.when(F.col("critical"), F.col("ok")).otherwise(F.lit(True))).over(everything)
    return report.withColumn("gate_open", gate).select(*REPORT_COLUMNS)


def gate_is_open(report: DataFrame) -> bool:
    """Read whether the gate is open from a report (one small action)."""
    row = report.agg(F.min(F.col("gate_open").cast("int"))).collect()[0][0]
    return bool(row) if row is not None else False


def score_reconciliation(matches: DataFrame, event_feed: DataFrame) -> DataFrame:
    """Each match's score against the goals of its newest landed event list; ``difference`` 0 means they agree.

    A missed penalty is landed as a goal event but does not count.  Rows
    landed twice count once.  One grouping per landing and one per match
    count the goals, so no event is joined.
    """
    goal = (F.col("type") == "Goal") & ~F.col("detail").eqNullSafe("Missed Penalty")
    landings = (
        event_feed.distinct()
        .groupBy("fixture_id", "batch", "landed_at")
        .agg(F.count(F.when(goal, 1)).alias("goals"))
    )
    newest = landings.groupBy(F.col("fixture_id").alias("match_id")).agg(F.max(F.struct("batch", "landed_at", "goals")).alias("newest"))
    score = F.col("home_goals") + F.col("away_goals")
    return (
        matches.where(score.isNotNull())
        .join(newest, "match_id")
        .select(
            "match_id",
            score.alias("score_goals"),
            F.col("newest.goals").alias("event_goals"),
            (F.col("newest.goals") - score).alias("difference"),
        )
    )
