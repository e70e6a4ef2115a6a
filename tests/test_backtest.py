"""Past forecasts, count distributions, rating histories and forced landings against values worked out apart."""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict

import pytest
from test_landing import page, pages_df

from matchflow.operators import backtest as BT
from matchflow.operators import markets as MK
from matchflow.plans import jobs
from matchflow.schemas import LAND_MANIFEST
from matchflow.sources import landing as LD


def mass(lam, k):
    return math.exp(-lam) * lam**k / math.factorial(k)


def result_chances(lam_home, lam_away):
    home, away = ([mass(lam, k) for k in range(60)] for lam in (lam_home, lam_away))
    win = sum(h * sum(away[:i]) for i, h in enumerate(home))
    draw = sum(h * a for h, a in zip(home, away, strict=True))
    return win, draw, 1 - win - draw


FEATURES = "match_id long, result_1x2 int, is_neutral int, home_elo double, away_elo double, home_gf double, home_ga double, away_gf double, away_ga double"


def test_backtest_and_calibration(spark):
    rows = [
        (1, 0, 1, 1500.0, 1500.0, 2.0, 1.0, 1.0, 1.5),  # both teams known, neutral
        (2, 1, 0, 1600.0, 1500.0, None, None, 1.0, 1.0),  # a newcomer: ratings decide
        (3, 2, 1, 1500.0, 1500.0, None, None, None, None),
    ]
    ratio = 10 ** ((1600 + 65 - 1500) / 800)
    chances = [
        result_chances(2.0 * 1.5 / 1.35, 1.0 * 1.0 / 1.35),
        result_chances(1.35 * ratio, 1.35 / ratio),
        result_chances(1.35, 1.35),
    ]
    forecasts = BT.past_forecasts(spark.createDataFrame(rows, FEATURES))
    for got, want in zip(forecasts.orderBy("match_id").collect(), chances, strict=True):
        assert (got.p_home, got.p_draw, got.p_away) == pytest.approx(want, abs=1e-9)

    matches = spark.createDataFrame([(1, 2020), (2, 2020), (3, None)], "match_id long, season long")
    scores = {r.season: r for r in BT.forecast_backtest(forecasts, matches).collect()}
    assert {s: r.matches for s, r in scores.items()} == {2020: 2, None: 1}
    assert scores[2020].log_loss == pytest.approx(-(math.log(chances[0][0]) + math.log(chances[1][1])) / 2)
    assert scores[None].brier == pytest.approx(chances[2][0] ** 2 + chances[2][1] ** 2 + (1 - chances[2][2]) ** 2)
    # Match 1's favourite won, match 2's did not; in match 3 home and away are level, and home goes first.
    assert (scores[2020].accuracy, scores[2020].home_share, scores[None].accuracy) == (0.5, 0.5, 0.0)

    bands = defaultdict(list)
    for chance, (_, result, *_) in zip(chances, rows, strict=True):
        for i, name in enumerate(("home", "draw", "away")):
            bands[name, int(chance[i] * 10)].append((chance[i], result == i))
    got = {(r.result, r.band): (r.n, r.mean_p, r.observed) for r in BT.forecast_calibration(forecasts).collect()}
    assert got.keys() == bands.keys()
    for key, held in bands.items():
        n = len(held)
        assert got[key] == pytest.approx((n, sum(p for p, _ in held) / n, sum(y for _, y in held) / n))


def test_card_distribution_has_full_mass_and_lowest_mode(spark):
    features = spark.createDataFrame([(1, 3.0, 2.0, 2.0), (2, 3.0, None, 2.0)], "request_id long, ref_avg_cards double, home_avg_cards double, away_avg_cards double")
    coefs = {"intercept": math.log(4.0), "ref_avg_cards": 0.0, "home_avg_cards": 0.0, "away_avg_cards": 0.0}
    rows = MK.card_corner_distributions(features, {"cards": coefs, "corners": None}).orderBy("k").collect()
    assert [(r.request_id, r.market, r.label) for r in rows] == [(1, "cards", str(k) if k < 10 else "10+") for k in range(11)]
    assert [r.p for r in rows[:10]] == pytest.approx([mass(4.0, k) for k in range(10)])
    assert sum(r.p for r in rows) == pytest.approx(1.0)
    assert {r["mode"] for r in rows} == {3}  # at rate 4, three and four are equally likely


def test_elo_history_is_one_chain_per_team(spark, small):
    rows = jobs.elo_history(spark, small).orderBy("kickoff_utc", "match_id").collect()
    assert rows
    last, change = {}, defaultdict(float)
    for r in rows:
        assert r.elo_before == last.get(r.team_id, 1500.0)
        last[r.team_id] = r.elo_after
        change[r.match_id] += r.elo_after - r.elo_before
    assert max(map(abs, change.values())) < 1e-9


def test_forced_landing_replaces_earlier_records(spark):
    out = tempfile.mkdtemp(prefix="landing-")
    LD.land_new_keys(pages_df(spark), spark.createDataFrame([], LAND_MANIFEST), out)
    manifest = spark.read.parquet(os.path.join(out, "manifest"))
    newer = [page("fixtures", "league=1&season=2020", 1, 1, ['{"r":9}'])]
    assert LD.land_new_keys(pages_df(spark, newer), manifest, out, force=True).first().batch == 2
    assert [r.record for r in LD.read_landed(spark, out).collect()] == ['{"r":9}']
