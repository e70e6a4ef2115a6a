"""Elo ratings, team pools and the features built on them, checked against plain Python loops.

The loops follow the definitions directly: matches in kickoff order, one
rating per team, one union-find over the teams.
"""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from matchflow.operators import ratings
from matchflow.plans import jobs
from matchflow.plans.lake import Lake

FOLDERS = ["sf0.001", "odd"]


def gold_rows(spark, root) -> pd.DataFrame:
    m = jobs.finished_matches(spark, root).toPandas()
    ctx = jobs.match_context(spark, root).toPandas()[["match_id", "home_adv"]]
    gold = m.dropna(subset=["kickoff_utc", "home_goals", "away_goals"]).merge(ctx, on="match_id", how="left")
    return gold.sort_values(["kickoff_utc", "match_id"]).reset_index(drop=True)


def brute_elo(gold: pd.DataFrame) -> dict[int, tuple[float, float]]:
    ratings: dict[int, float] = {}
    pre = {}
    for row in gold.itertuples():
        h, a = int(row.home_team_id), int(row.away_team_id)
        rh, ra = ratings.get(h, 1500.0), ratings.get(a, 1500.0)
        adv = 65.0 if pd.isna(row.home_adv) else float(row.home_adv)
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh - adv) / 400.0))
        score = 1.0 if row.home_goals > row.away_goals else 0.5 if row.home_goals == row.away_goals else 0.0
        pre[int(row.match_id)] = (rh, ra)
        ratings[h] = rh + 20.0 * (score - expected)
        ratings[a] = ra - 20.0 * (score - expected)
    return pre


@pytest.mark.parametrize("folder", FOLDERS)
def test_elo_matches_sequential_loop(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    gold = gold_rows(spark, root)
    want = brute_elo(gold)
    got = jobs.elo_ratings(spark, root).toPandas()
    assert len(got) == len(want) == len(gold)
    for row in got.itertuples():
        h, a = want[int(row.match_id)]
        assert math.isclose(row.home_elo, h, abs_tol=1e-9)
        assert math.isclose(row.away_elo, a, abs_tol=1e-9)
        assert math.isclose(row.elo_diff, h - a, abs_tol=1e-9)


def test_giant_pool_in_stretches(spark, small, tmp_path, monkeypatch):
    """Teams that all belong to one pool, rated in stretches of 60 matches: the ratings are those of one long fold."""
    gold = gold_rows(spark, small)
    # Made up for the test: a few teams play all matches, so that every stretch builds on the ones before.
    for side, shift in (("home", 0), ("away", 1)):
        gold[f"{side}_team_id"] = [(i * i + shift * (1 + i % 5)) % 11 for i in range(len(gold))]
    gold = gold[gold.home_team_id != gold.away_team_id]
    matches = spark.createDataFrame(gold[["match_id", "kickoff_utc", "home_team_id", "away_team_id", "home_goals", "away_goals", "result_1x2"]])
    context = spark.createDataFrame(gold[["match_id", "home_adv"]])
    largest = []
    fold = ratings._fold_pools

    def watched(narrow, *settings):
        largest.append(narrow.count())
        return fold(narrow, *settings)

    monkeypatch.setattr(ratings, "_fold_pools", watched)
    got = ratings.elo_ratings(matches, context, folder=str(tmp_path / "elo"), giant_pool=100, stretch=60)
    want = brute_elo(gold)
    assert {r.match_id: (r.home_elo, r.away_elo) for r in got.collect()} == want
    assert sum(largest) == len(gold) and max(largest) == 60


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_elo_is_last_pre_match_rating_and_sum_law(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    gold = gold_rows(spark, root)
    pre = brute_elo(gold)
    last: dict[int, float] = {}
    for row in gold.itertuples():
        h, a = pre[int(row.match_id)]
        last[int(row.home_team_id)] = h
        last[int(row.away_team_id)] = a
    got = jobs.latest_elo(spark, root).toPandas()
    assert dict(zip(got.team_id.astype(int), got.elo)) == pytest.approx(last, abs=1e-9)
    # Every update moves points from one side to the other, so post-match ratings keep the total.
    post = Lake(spark, root).elo_full.toPandas().merge(gold[["match_id", "kickoff_utc", "home_team_id", "away_team_id"]])
    post = post.sort_values(["kickoff_utc", "match_id"])
    final: dict[int, float] = {}
    for row in post.itertuples():
        final[int(row.home_team_id)], final[int(row.away_team_id)] = row.home_elo_post, row.away_elo_post
    assert sum(final.values()) == pytest.approx(1500.0 * len(final), abs=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_team_pools_match_union_find(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    gold = gold_rows(spark, root)
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in gold.itertuples():
        a, b = find(int(row.home_team_id)), find(int(row.away_team_id))
        if a != b:
            parent[max(a, b)] = min(a, b)
    members: dict[int, list[int]] = {}
    for t in list(parent):
        members.setdefault(find(t), []).append(t)
    want = {t: min(ts) for ts in members.values() for t in ts}
    got = jobs.team_pools(spark, root).toPandas()
    assert dict(zip(got.team_id.astype(int), got.pool_id.astype(int))) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_strength_of_schedule_matches_loop(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    gold = gold_rows(spark, root)
    pre = brute_elo(gold)
    seen: dict[int, list[float]] = {}
    want = {}
    for row in gold.itertuples():
        h, a = int(row.home_team_id), int(row.away_team_id)
        rh, ra = pre[int(row.match_id)]
        hist_h, hist_a = seen.get(h, [])[-5:], seen.get(a, [])[-5:]
        want[int(row.match_id)] = (
            sum(hist_h) / len(hist_h) if hist_h else None,
            sum(hist_a) / len(hist_a) if hist_a else None,
        )
        seen.setdefault(h, []).append(ra)
        seen.setdefault(a, []).append(rh)
    got = jobs.strength_of_schedule(spark, root).toPandas()
    assert len(got) == len(want)
    for row in got.itertuples():
        wh, wa = want[int(row.match_id)]
        for g, w in ((row.home_sos, wh), (row.away_sos, wa)):
            assert (w is None and pd.isna(g)) or math.isclose(g, w, abs_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_elo_ranking_orders_latest_ratings(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    gold = gold_rows(spark, root)
    pre = brute_elo(gold)
    last: dict[int, float] = {}
    for row in gold.itertuples():
        h, a = pre[int(row.match_id)]
        last[int(row.home_team_id)], last[int(row.away_team_id)] = h, a
    names = {int(r.team_id): r.team_name for r in jobs.team_directory(spark, root).collect()}
    order = sorted(last, key=lambda t: (-round(last[t], 9), t))[:20]
    got = jobs.elo_ranking(spark, root).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(order) + 1))
    assert [int(r.team_id) for r in got] == order
    assert [r.team_name for r in got] == [names.get(t) for t in order]
    for r in got:
        assert r.elo == pytest.approx(last[int(r.team_id)], abs=1e-9)
