"""Column expressions: number and name cleaning, kickoff parsing, Poisson masses."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from matchflow.functions import poisson as P
from matchflow.functions.text import parse_kickoff, parse_number, snake_case


def test_parse_number(spark):
    values = ["82%", "7.3", "12", "1e3", "NaN", "", None, " 12 ", "-3", "+4.5", "5%%", ".5", "12d", "1_000"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [82.0, 7.3, 12.0, None, None, None, None, 12.0, -3.0, 4.5, None, 0.5, None, None]


def test_parse_number_scans_each_text_once(spark):
    plan = spark.createDataFrame([("82%",)], "v string").select(parse_number(F.col("v")).alias("n"))._jdf.queryExecution().toString()
    last = plan[plan.index("== Optimized Logical Plan ==") : plan.index("== Physical Plan ==")]
    assert last.count("regexp_extract") == 1 and "RLIKE" not in last


def test_snake_case(spark):
    df = spark.createDataFrame([("Shots on Goal",), ("Passes %",), ("  Ball Possession ",), ("expected_goals",)], "v string")
    got = [r[0] for r in df.select(snake_case(F.col("v"))).collect()]
    assert got == ["shots_on_goal", "passes", "ball_possession", "expected_goals"]


def test_parse_kickoff(spark):
    texts = [
        "2023-11-18T22:00:00+02:00",
        "2026-10-02T19:00:00+0000",
        "2024-01-01T00:30:00Z",
        "2026-06-14T12:30",
        "TBA",
        None,
        "2026-11-19T10:30:00-03:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_kickoff(F.col("t")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == [
        "2023-11-18 20:00:00",
        "2026-10-02 19:00:00",
        "2024-01-01 00:30:00",
        None,
        None,
        None,
        "2026-11-19 13:30:00",
    ]


def _rates(spark, pairs):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "request_id long, lam_home double, lam_away double")


def test_outcome_known_answers(spark):
    df = _rates(spark, [(1.5, 1.0), (1.5, 1.2), (1.0, 1.0), (40.0, 0.3)])
    rows = P.with_outcomes(df, "lam_home", "lam_away").orderBy("request_id").collect()
    assert rows[0]["p_home"] == pytest.approx(0.487946, abs=1e-6)
    assert rows[0]["p_draw"] == pytest.approx(0.259847, abs=1e-6)
    assert rows[0]["p_away"] == pytest.approx(0.252207, abs=1e-6)
    for r in rows:
        assert r["p_home"] + r["p_draw"] + r["p_away"] == pytest.approx(1.0, abs=1e-12)
    assert rows[1]["p_btts"] == pytest.approx(0.543, abs=5e-4)
    # Integer rates have two modes; the lowest count wins.
    assert rows[2]["modal_score"] == "0-0"
    assert rows[1]["modal_score"] == "1-1"


def test_over_lines_and_distribution(spark):
    df = spark.createDataFrame([(2.7,), (4.2,)], "lam double")
    got = df.select(
        *[P.over_probability(F.col("lam"), F.lit(x)).alias(f"o{i}") for i, x in enumerate([0.5, 1.5, 2.5, 3.5, 4.5])]
    ).collect()
    assert [round(v, 3) for v in got[0]] == [0.933, 0.751, 0.506, 0.286, 0.137]
    cards = df.select(
        *[P.over_probability(F.col("lam"), F.lit(x)).alias(f"o{i}") for i, x in enumerate([2.5, 3.5, 4.5, 5.5, 6.5])]
    ).collect()
    assert [round(v, 3) for v in cards[1]] == [0.790, 0.605, 0.410, 0.247, 0.133]
    dist = df.select(F.inline(P.count_distribution_array(F.col("lam"), 7))).filter(F.col("k") >= 0).collect()
    first = [round(r["p"], 3) for r in dist[:8]]
    assert first == [0.067, 0.181, 0.245, 0.220, 0.149, 0.080, 0.036, 0.021]
    assert dist[7]["label"] == "7+"


def test_pmf_matches_closed_form(spark):
    df = spark.createDataFrame([(0.13,), (3.0,), (250.0,)], "lam double")
    rows = df.select("lam", P.pmf_array(F.col("lam"), P.support_bound(F.col("lam"))).alias("p")).collect()
    for r in rows:
        lam = r["lam"]
        for k in (0, 1, 5):
            expect = math.exp(k * math.log(lam) - lam - math.lgamma(k + 1))
            assert r["p"][k] == pytest.approx(expect, rel=1e-9, abs=1e-300)
        assert sum(r["p"]) == pytest.approx(1.0, abs=1e-12)


def test_mode_takes_the_lowest_count_on_a_tie(spark):
    """At a rate of 4, counts 3 and 4 are equally likely."""
    rows = spark.createDataFrame([(4.0,), (2.0,), (2.5,)], "lam double")
    dist = rows.select(P.count_distribution_array(F.col("lam"), 10).alias("dist"))
    assert [r[0] for r in dist.select(P.distribution_mode(F.col("dist"))).collect()] == [3, 1, 2]


def test_result_probabilities_take_elements_only_of_finished_arrays(spark, capsys):
    """An array built where one of its elements is taken would be built anew in every step of a sum."""
    rates = spark.range(3).select((F.col("id") + 0.5).alias("home"), (F.col("id") + 1.5).alias("away"))
    P.with_outcomes(rates, "home", "away").select("p_home", "p_draw", "p_away").explain()
    plan = capsys.readouterr().out
    assert "aggregate(" in plan
    assert not re.search(r"element_at\((transform|slice|aggregate)\(", plan)


def test_result_probabilities_walk_the_counts_once(spark, capsys):
    """Home wins, draws and away wins come from one walk, and common counts need no sum of logarithms."""
    rates = spark.range(3).select((F.col("id") + 0.5).alias("home"), (F.col("id") + 1.5).alias("away"))
    P.with_outcomes(rates, "home", "away").select("p_home", "p_draw", "p_away").explain()
    assert capsys.readouterr().out.count("zip_with(") == 1
    for count in (0, 1, 99, 100, 101, 150):
        assert spark.range(1).select(F.element_at(P.log_factorials(F.lit(count)), -1)).first()[0] == pytest.approx(math.lgamma(count + 1))
