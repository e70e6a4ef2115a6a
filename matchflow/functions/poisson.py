"""Exact Poisson probabilities as Spark column expressions.

Goal, card, corner and shot markets all come from Poisson counts.  The
masses are built per row with array expressions (no UDF, no shuffle):
``ln k!`` comes from a table, or for counts beyond it is accumulated over
``sequence(1, K)`` because Spark has no log-gamma, and each mass is ``exp(k ln λ - λ - ln k!)`` so large rates
do not underflow.  The support bound ``K = ceil(λ + 8√λ + 10)`` leaves a
tail far below 1e-12 for every rate, so sums over it are exact to that
tolerance.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ln k! for the counts that nearly all rates need.
LOG_FACTORIALS = list(accumulate((math.log(k) for k in range(1, 101)), initial=0.0))


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def support_bound(lam: Column) -> Column:
    """Largest count worth summing for rate ``lam``."""
    return F.ceil(lam + F.lit(8.0) * F.sqrt(lam) + F.lit(10.0)).cast("int")


def log_factorials(upper: Column) -> Column:
    """Array of ln k! for k = 0..upper."""
    # sequence(1, 0) counts down to [1, 0], so k = 0 needs an explicit empty range.
    steps = F.when(upper >= 1, F.sequence(F.lit(1), upper)).otherwise(F.array().cast("array<int>"))
    added_up = F.aggregate(
        steps,
        F.array(F.lit(0.0)),
        lambda acc, k: F.concat(acc, F.array(F.element_at(acc, -1) + F.log(k.cast("double")))),
    )
    known = F.slice(F.lit(LOG_FACTORIALS), 1, F.greatest(upper, F.lit(0)) + 1)
    return F.when(upper < len(LOG_FACTORIALS), known).otherwise(added_up)


def pmf_array(lam: Column, upper) -> Column:
    """Array of P(X = k) for k = 0..upper, X ~ Poisson(lam)."""
    upper = _col(upper)
    return F.transform(
        log_factorials(upper),
        lambda lf, k: F.when(
            lam > 0, F.exp(k.cast("double") * F.log(lam) - lam - lf)
        ).otherwise(F.when(k == 0, F.lit(1.0)).otherwise(F.lit(0.0))),
    )


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def cdf(lam: Column, k) -> Column:
    """P(X <= k) for X ~ Poisson(lam); 0 for negative k."""
    k = _col(k)
    return F.when(k < 0, F.lit(0.0)).otherwise(array_sum(pmf_array(lam, k)))


def over_probability(lam: Column, line) -> Column:
    """P(X > line) = 1 - P(X <= floor(line))."""
    return F.lit(1.0) - cdf(lam, F.floor(_col(line)).cast("int"))


def at_least(lam: Column, k: int) -> Column:
    """P(X >= k)."""
    return F.lit(1.0) - cdf(lam, F.lit(k - 1))


def with_outcomes(df: DataFrame, lam_home: str, lam_away: str) -> DataFrame:
    """Add exact result, over 2.5, both-teams-score and modal-score columns.

    Home and away goals are independent Poissons.  P(H > A) is summed as
    ``Σ_i P(H=i)·P(A<i)`` over each side's support bound, in one walk over both
    sides' masses.  The mass arrays are only ever arguments of array functions: the
    optimizer may move an array that is used once into a lambda that names
    it, and every step would then build it anew.
    """
    extra = ["_ph", "_pa", "_sums"]
    staged = df.withColumns(
        {
            "_ph": pmf_array(F.col(lam_home), support_bound(F.col(lam_home))),
            "_pa": pmf_array(F.col(lam_away), support_bound(F.col(lam_away))),
        }
    )
    ph, pa = F.col("_ph"), F.col("_pa")
    both = F.zip_with(ph, pa, lambda x, y: F.struct(F.coalesce(x, F.lit(0.0)).alias("h"), F.coalesce(y, F.lit(0.0)).alias("a")))
    sums = F.aggregate(
        both,
        F.struct(*[F.lit(0.0).alias(c) for c in ("home", "draw", "away", "h_below", "a_below")]),
        lambda acc, p: F.struct(
            (acc["home"] + p["h"] * acc["a_below"]).alias("home"),
            (acc["draw"] + p["h"] * p["a"]).alias("draw"),
            (acc["away"] + p["a"] * acc["h_below"]).alias("away"),
            (acc["h_below"] + p["h"]).alias("h_below"),
            (acc["a_below"] + p["a"]).alias("a_below"),
        ),
    )
    staged = staged.withColumn("_sums", sums)
    p_home, p_draw, p_away = (F.col(f"_sums.{c}") for c in ("home", "draw", "away"))
    home, away = F.col(lam_home), F.col(lam_away)
    p_over = F.lit(1.0) - cdf(home + away, F.lit(2))
    p_btts = (F.lit(1.0) - F.exp(-home)) * (F.lit(1.0) - F.exp(-away))
    grid = F.flatten(
        F.transform(
            ph,
            lambda x, i: F.transform(
                pa,
                lambda y, j: F.struct(
                    F.round(x * y, 12).alias("p"), (-i).alias("ni"), (-j).alias("nj")
                ),
            ),
        )
    )
    best = F.array_max(grid)
    modal = F.concat_ws("-", (-best["ni"]).cast("string"), (-best["nj"]).cast("string"))
    return staged.withColumns(
        {
            "p_home": p_home,
            "p_draw": p_draw,
            "p_away": p_away,
            "p_over_2_5": p_over,
            "p_btts": p_btts,
            "modal_score": modal,
        }
    ).drop(*extra)


def count_distribution_array(lam: Column, cap: int) -> Column:
    """Array of (k, label, p) for k = 0..cap-1 plus a non-negative 'cap+' tail."""
    masses = pmf_array(lam, F.lit(cap - 1))
    head = F.transform(
        masses, lambda p, k: F.struct(k.alias("k"), k.cast("string").alias("label"), p.alias("p"))
    )
    tail = F.struct(
        F.lit(cap).alias("k"),
        F.lit(f"{cap}+").alias("label"),
        F.greatest(F.lit(0.0), F.lit(1.0) - array_sum(masses)).alias("p"),
    )
    return F.concat(head, F.array(tail))


def distribution_mode(dist: Column) -> Column:
    """The k with the largest p in a count distribution, lowest k on ties (to 12 decimals)."""
    best = F.array_max(
        F.transform(dist, lambda e: F.named_struct(F.lit("p"), F.round(e["p"], 12), F.lit("nk"), F.lit(0) - e["k"]))
    )
    return (F.lit(0) - best["nk"]).cast("int")
