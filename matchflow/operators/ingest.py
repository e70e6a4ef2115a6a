"""Ingest planning: which league seasons and fixture details still need fetching.

The plan is a table of missing requests built with joins against the
catalog and the landing manifest; an outside fetcher works through it
and the landing jobs record the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow import params
from matchflow.operators.training import global_rank


def resolve_league_specs(
    specs: DataFrame, catalog: DataFrame, broadcast_rows: int = params.BROADCAST_MAX_ROWS
) -> DataFrame:
    """Match ingest specs to catalog leagues; a spec with no match gives one row with null league.

    A spec matches on the lower-cased name ('exact' equality or
    'contains'), and on the lower-cased country when the spec names one.
    'contains' is not an equality, so whichever side is within
    ``broadcast_rows`` (counted first) is broadcast and the other streams
    past it.  When neither is, exact specs use a shuffled equi-join on the
    name and only 'contains' specs fall back to a nested-loop join.
    """
    s = specs.select(
        "spec_id", "scope", F.lower("name").alias("_name"), F.lower("country").alias("_country"), "match"
    )
    c = catalog.select("league_id", "league_name", F.lower("league_name").alias("_lname"), F.lower("country").alias("_lcountry"))
    name_ok = F.when(F.col("match") == "exact", F.col("_lname") == F.col("_name")).otherwise(
        F.col("_lname").contains(F.col("_name"))
    )
    country_ok = F.col("_country").isNull() | (F.col("_lcountry") == F.col("_country"))
    cols = ["spec_id", "scope", "league_id", "league_name"]
    if s.count() <= broadcast_rows:
        matched = c.join(F.broadcast(s), name_ok & country_ok).select(*cols)
    elif c.count() <= broadcast_rows:
        matched = s.join(F.broadcast(c), name_ok & country_ok).select(*cols)
    else:
        exact = s.filter(F.col("match") == "exact")
        contains = s.filter(F.col("match") != "exact")
        matched = (
            c.join(exact, (F.col("_lname") == F.col("_name")) & country_ok)
            .select(*cols)
            .unionByName(c.join(contains, F.col("_lname").contains(F.col("_name")) & country_ok).select(*cols))
        )
    unmatched = specs.join(matched.select("spec_id").distinct(), "spec_id", "left_anti").select(
        "spec_id", "scope", F.lit(None).cast("bigint").alias("league_id"), F.lit(None).cast("string").alias("league_name")
    )
    return matched.unionByName(unmatched)


def ingest_targets(
    resolved: DataFrame,
    catalog: DataFrame,
    meta: DataFrame,
    scope: str = "all",
    years: tuple[int, int] = params.SEASON_RANGE,
) -> DataFrame:
    """(spec, league, season) for catalogued seasons in the inclusive year range.

    Friendlies get detail off.  Overlapping specs are kept as they are.
    """
    lo, hi = years
    r = resolved.filter(F.col("league_id").isNotNull())
    if scope != "all":
        r = r.filter(F.col("scope") == scope)
    seasons = catalog.select("league_id", F.explode("seasons").alias("season")).filter(
        F.col("season").between(lo, hi)
    )
    return (
        r.join(seasons, "league_id")
        .join(meta.select("league_id", "competition_type"), "league_id", "left")
        .select(
            "spec_id",
            "league_id",
            F.col("season").cast("int").alias("season"),
            "league_name",
            (F.coalesce(F.col("competition_type"), F.lit("")) != "friendly").alias("detail"),
        )
    )


def _target_fixtures(targets: DataFrame, fixture_feed: DataFrame) -> DataFrame:
    ids = fixture_feed.select(
        F.col("league.id").alias("league_id"), F.col("league.season").alias("_season"), F.col("fixture.id").alias("match_id")
    ).distinct()
    t = targets.filter(F.col("detail")).select("spec_id", "league_id", "season")
    return t.join(ids, (t["league_id"] == ids["league_id"]) & (t["season"].cast("bigint") == ids["_season"])).select(
        "spec_id", t["league_id"], "season", "match_id"
    )


def _gap_rows(
    targets: DataFrame, fixture_feed: DataFrame, manifest: DataFrame, endpoints: Sequence[str]
) -> DataFrame:
    pairs = _target_fixtures(targets, fixture_feed)
    eps = F.array(*[F.struct(F.lit(i).alias("ep_pos"), F.lit(e).alias("endpoint")) for i, e in enumerate(endpoints)])
    expanded = pairs.select("*", F.inline(eps)).withColumn(
        "request_key", F.concat(F.lit("fixture="), F.col("match_id").cast("string"))
    )
    # Overlapping specs target a fixture more than once: it is asked for at its first place only.
    first = expanded.groupBy("endpoint", "request_key").agg(F.min(F.struct(*GAP_ORDER)).alias("_first"))
    return _not_landed(first.select("endpoint", "request_key", "_first.*"), manifest)


def _not_landed(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Requests without a manifest row; one with no records counts as landed."""
    return requests.join(manifest.select("endpoint", "request_key").distinct(), ["endpoint", "request_key"], "left_anti")


GAP_ORDER = ["spec_id", "league_id", "season", "match_id", "ep_pos"]
SEASON_ENDPOINTS = ("teams", "standings")


def season_requests(targets: DataFrame, manifest: DataFrame, endpoints: Sequence[str] = SEASON_ENDPOINTS) -> DataFrame:
    """Requests still to make once per targeted league season, such as its teams and standings, in target order."""
    seasons = targets.groupBy("league_id", "season").agg(F.min("spec_id").alias("spec_id"))
    each = F.posexplode(F.array(*[F.lit(e) for e in endpoints])).alias("ep_pos", "endpoint")
    requests = seasons.select("*", each).withColumn("request_key", _season_key())
    ranked = global_rank(_not_landed(requests, manifest), ["spec_id", "league_id", "season", "ep_pos"])
    return ranked.select((F.col("rank") + 1).alias("rank"), "endpoint", "request_key")


def _season_key() -> Column:
    return F.concat(F.lit("league="), F.col("league_id").cast("string"), F.lit("&season="), F.col("season").cast("string"))


def backfill_gaps(
    targets: DataFrame,
    fixture_feed: DataFrame,
    manifest: DataFrame,
    endpoints: Sequence[str] = tuple(params.DETAIL_ENDPOINTS),
    budget: int = params.CALL_BUDGET,
) -> DataFrame:
    """Missing (fixture, endpoint) detail requests in target order, cut at the call budget.

    The cut is a distributed top-k (``orderBy().limit()``), so only
    ``budget`` rows ever reach one task.
    """
    gaps = _gap_rows(targets, fixture_feed, manifest, endpoints)
    top = gaps.orderBy(*GAP_ORDER).limit(budget)
    rank = F.row_number().over(Window.orderBy(*GAP_ORDER)).cast("bigint")
    return top.select(rank.alias("rank"), "match_id", "endpoint", "league_id", F.col("season").cast("int").alias("season"))


def backfill_summary(
    targets: DataFrame,
    fixture_feed: DataFrame,
    manifest: DataFrame,
    endpoints: Sequence[str] = tuple(params.DETAIL_ENDPOINTS),
    budget: int = params.CALL_BUDGET,
) -> DataFrame:
    """Per endpoint: detail targets, (target, fixture) pairs, full cost, new requests in budget, budget hit."""
    detail = targets.filter(F.col("detail"))
    n_targets = detail.agg(F.count(F.lit(1)).alias("targets"))
    n_fixtures = _target_fixtures(targets, fixture_feed).agg(F.count(F.lit(1)).alias("fixtures"))
    gaps = _gap_rows(targets, fixture_feed, manifest, endpoints)
    total_gaps = gaps.agg(F.count(F.lit(1)).alias("_gaps"))
    cut = backfill_gaps(targets, fixture_feed, manifest, endpoints, budget)
    per_ep = cut.groupBy("endpoint").agg(F.count(F.lit(1)).alias("new_requests"))
    names = detail.sparkSession.createDataFrame([(e,) for e in endpoints], "endpoint string")
    totals = n_targets.withColumn("_k", F.lit(1)).join(n_fixtures.withColumn("_k", F.lit(1)), "_k").join(
        total_gaps.withColumn("_k", F.lit(1)), "_k"
    )
    return (
        names.withColumn("_k", F.lit(1))
        .join(totals, "_k")
        .join(per_ep, "endpoint", "left")
        .select(
            "endpoint",
            F.col("targets").cast("bigint").alias("targets"),
            F.col("fixtures").cast("bigint").alias("fixtures"),
            (F.col("fixtures") * F.lit(len(endpoints))).cast("bigint").alias("full_cost"),
            F.coalesce(F.col("new_requests"), F.lit(0)).cast("bigint").alias("new_requests"),
            (F.col("_gaps") > F.lit(budget)).alias("budget_hit"),
        )
    )


def ingest_plan(
    targets: DataFrame,
    fixture_feed: DataFrame,
    manifest: DataFrame,
    endpoints: Sequence[str] = tuple(params.DETAIL_ENDPOINTS),
    budget: int = params.CALL_BUDGET,
) -> DataFrame:
    """Ordered requests still to fetch: missing league-season fixture lists, then detail gaps."""
    seasons = targets.groupBy("league_id", "season").agg(
        F.min(F.struct("spec_id", "league_id", "season")).alias("_first")
    )
    fixture_requests = seasons.select(
        F.lit(0).alias("_phase"),
        F.col("_first.spec_id").alias("spec_id"),
        "league_id",
        "season",
        F.lit(0).cast("bigint").alias("match_id"),
        F.lit(0).alias("ep_pos"),
        F.lit("fixtures").alias("endpoint"),
        _season_key().alias("request_key"),
    )
    fixture_requests = _not_landed(fixture_requests, manifest)
    details = _gap_rows(targets, fixture_feed, manifest, endpoints).select(
        F.lit(1).alias("_phase"), "spec_id", "league_id", "season", "match_id", "ep_pos", "endpoint", "request_key"
    )
    order = ["_phase", *GAP_ORDER]
    both = fixture_requests.unionByName(details)
    top = both.orderBy(*order).limit(budget)
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return top.select(rank.alias("rank"), "endpoint", "request_key")
