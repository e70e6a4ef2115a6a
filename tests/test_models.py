"""Count models satisfy the Poisson likelihood equations on their own train rows.

At the unpenalised maximum-likelihood fit with a log link and an
intercept, Σ x·λ = Σ x·y over the train rows for every feature and for
the constant.  The split and imputation are rebuilt here in pandas from
their definitions, so the test also checks them.
"""

from __future__ import annotations

import numpy as np
import pytest

from matchflow.operators import training as TR
from matchflow.plans.lake import Lake


@pytest.fixture(scope="module")
def lake(spark, medium):
    return Lake(spark, medium)


def check_score_equations(table, fitted, features, target, required, order):
    coefs = {r["feature"]: r["coef"] for r in fitted.collect()}
    rows = fitted.first()
    assert rows["status"] == "ok"
    df = table.toPandas().dropna(subset=[target, *required]).sort_values(list(order)).reset_index(drop=True)
    n = len(df)
    m = int(n * 0.8 + 1e-9)
    assert (rows["n_train"], rows["n_test"]) == (m, n - m)
    train = df.iloc[:m].copy()
    test = df.iloc[m:].copy()
    for c in features:
        mean = train[c].astype(float).mean()
        fill = 0.0 if np.isnan(mean) else mean
        train[c] = train[c].astype(float).fillna(fill)
        test[c] = test[c].astype(float).fillna(fill)
    x = train[features].to_numpy(float)
    y = train[target].to_numpy(float)
    lam = np.exp(coefs["intercept"] + x @ np.array([coefs[f] for f in features]))
    assert lam.sum() == pytest.approx(y.sum(), rel=1e-5)
    for i, f in enumerate(features):
        assert (x[:, i] * lam).sum() == pytest.approx((x[:, i] * y).sum(), rel=1e-4, abs=1e-6), f
    pred = np.exp(coefs["intercept"] + test[features].to_numpy(float) @ np.array([coefs[f] for f in features]))
    assert rows["test_mae"] == pytest.approx(round(float(np.abs(pred - test[target].to_numpy(float)).mean()), 4), abs=1e-4)
    assert rows["train_mean"] == pytest.approx(round(float(y.mean()), 3))


def test_cards_model_score_equations(lake):
    table = lake.card_features
    fitted = TR.cards_model(table)
    check_score_equations(table, fitted, TR.CARD_FEATURES, "total_cards", ["ref_avg_cards"], ["kickoff_utc", "match_id"])


def test_player_shots_model_score_equations(lake):
    table = lake.player_shot_features
    fitted = TR.player_shots_model(table)
    check_score_equations(
        table, fitted, TR.PLAYER_FEATURES, "shots_on", ["player_shots_on_avg"], ["kickoff_utc", "match_id", "player_id"]
    )
