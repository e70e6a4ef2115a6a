"""Count markets from fixed coefficient tables, checked against the formula in plain Python.

lam = exp(b0 + Σ b·x) over the fixture features, P(X > line) = 1 − P(X ≤ floor(line)).
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from matchflow.operators import markets as MK
from matchflow.operators.snapshots import player_recent
from matchflow.plans import jobs
from matchflow.plans.lake import Lake

CARD_COEFS = {"intercept": 0.4, "ref_avg_cards": 0.06, "home_avg_cards": 0.08, "away_avg_cards": 0.07}
CORNER_COEFS = {
    "intercept": 1.2,
    "home_corners_for": 0.05,
    "home_corners_against": 0.02,
    "away_corners_for": 0.04,
    "away_corners_against": 0.01,
    "home_shots_for": 0.01,
    "away_shots_for": 0.012,
    "elo_diff": 0.0004,
}


def p_over(lam: float, line: float) -> float:
    k = math.floor(line)
    return 1.0 - sum(math.exp(-lam) * lam**i / math.factorial(i) for i in range(k + 1))


@pytest.fixture(scope="module")
def features(spark, medium):
    return jobs._features(Lake(spark, medium)).cache()


def test_card_markets(features):
    feats = {r.request_id: r for r in features.collect()}
    got = MK.predict_cards(features, CARD_COEFS).collect()
    assert len(got) == 5 * len(feats)
    for row in got:
        f = feats[row.request_id]
        if f.home_avg_cards is None or f.away_avg_cards is None:
            assert row.status == "no_history" and row.lam is None and row.p_over is None
            continue
        ref = f.ref_avg_cards if f.ref_avg_cards is not None else (f.home_avg_cards + f.away_avg_cards) / 2
        lam = math.exp(0.4 + 0.06 * ref + 0.08 * f.home_avg_cards + 0.07 * f.away_avg_cards)
        assert row.status == "ok"
        assert row.lam == pytest.approx(lam, rel=1e-12)
        assert row.p_over == pytest.approx(p_over(lam, row.line), abs=1e-12)


def test_corner_markets(features):
    feats = {r.request_id: r for r in features.collect()}
    got = MK.predict_corners(features, CORNER_COEFS).collect()
    for row in got:
        f = feats[row.request_id]
        needed = [f.home_corners_for, f.home_corners_against, f.away_corners_for, f.away_corners_against]
        if any(v is None for v in needed):
            assert row.status == "no_history" and row.lam is None
            continue
        x = dict(f.asDict())
        x["home_shots_for"] = 10.0 if x["home_shots_for"] is None else x["home_shots_for"]
        x["away_shots_for"] = 10.0 if x["away_shots_for"] is None else x["away_shots_for"]
        lam = math.exp(CORNER_COEFS["intercept"] + sum(c * x[k] for k, c in CORNER_COEFS.items() if k != "intercept"))
        assert row.lam == pytest.approx(lam, rel=1e-12)
        assert row.p_over == pytest.approx(p_over(lam, row.line), abs=1e-12)


def test_report_matches_single_markets(features):
    report = {r.request_id: r for r in MK.forecast_report(features, CARD_COEFS, CORNER_COEFS).collect()}
    cards = MK.predict_cards(features, CARD_COEFS).collect()
    for row in cards:
        section = report[row.request_id].cards
        if row.lam is None:
            assert section is None
        else:
            assert section["lam"] == pytest.approx(row.lam, rel=1e-12)
            assert section["lines"][row.line] == pytest.approx(row.p_over, abs=1e-12)
    counts = defaultdict(dict)
    for row in MK.card_corner_distributions(features, {"cards": CARD_COEFS, "corners": CORNER_COEFS}).collect():
        counts[row.request_id, row.market][row.label] = row.p
        assert report[row.request_id][row.market]["mode"] == row.mode
    for (request, market), distribution in counts.items():
        assert report[request][market]["counts"] == pytest.approx(distribution, abs=1e-12)
    assert sum(r[m] is not None for r in report.values() for m in ("cards", "corners")) == len(counts) > 0
    rates = {r.request_id: r for r in MK.outcome_probabilities(MK.fixture_goal_rates(features)).collect()}
    for rid, r in report.items():
        assert r.p_home == pytest.approx(rates[rid].p_home, abs=1e-12)
        assert r.modal_score == rates[rid].modal_score


PLAYER_COEFS = {
    "intercept": -0.9,
    "player_shots_on_avg": 0.35,
    "player_shots_total_avg": 0.05,
    "player_minutes_avg": 0.002,
    "is_home": 0.08,
}


def test_player_shot_markets(spark, medium):
    lake = Lake(spark, medium)
    recent = player_recent(lake.players, lake.matches)
    requests = lake.feed("shot_requests")
    history = {r.player_id: r for r in recent.collect()}
    asked = {r.request_id: r for r in requests.collect()}
    got = MK.predict_player_shots(requests, recent, PLAYER_COEFS).collect()
    assert len(got) == len(asked)
    for row in got:
        req = asked[row.request_id]
        h = history.get(req.player_id)
        if h is None:
            assert row.status == "no_history" and row.lam is None and row.p_1 is None
            continue
        lam = math.exp(
            -0.9 + 0.35 * h.shots_on_avg + 0.05 * h.shots_total_avg + 0.002 * h.minutes_avg + 0.08 * float(req.is_home)
        )
        assert row.lam == pytest.approx(lam, rel=1e-12)
        assert row.recent_mean == pytest.approx(h.shots_on_avg)
        for k, p in ((1, row.p_1), (2, row.p_2), (3, row.p_3)):
            assert p == pytest.approx(p_over(lam, k - 0.5), abs=1e-12)
