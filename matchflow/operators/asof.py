"""What was known at a given time: as-of joins of requests with team histories.

For every row on the left, the join finds the newest row on the right with the
same key and an earlier time.  Both sides are laid out in time and the newest
state is carried forward, so nothing is compared pair by pair.  As in the
history windows, a key's rows are cut into blocks of time whose last states are
carried over, so one very busy team does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow import params
from matchflow.operators.history import month_block, prior_means, prior_totals
from matchflow.operators.markets import fixture_goal_rates, outcome_probabilities
from matchflow.operators.silver import team_matches
from matchflow.session import cut_lineage

ORDER = ["kickoff_utc", "match_id"]


def as_of(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, right_time: str, right_id: str) -> DataFrame:
    """Every row of ``left`` with ``state``: the other columns of its newest row of ``right`` before ``time``, or null.

    Rows of ``right`` at exactly that time are not known yet; of rows with equal
    times the highest ``right_id`` is the newest.
    """
    values = [c for c in right.columns if c not in keys]
    block = [*keys, "_blk"]
    known = right.select(*keys, F.col(right_time).alias("_t"), F.lit(1).alias("_side"), F.col(right_id).alias("_id"), F.struct(*values).alias("_state"))
    asked = left.select(*keys, F.col(time).alias("_t"), F.lit(0).alias("_side"), F.struct(*left.columns).alias("_row"))
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("_blk", month_block(F.col("_t")))
    newest = F.max_by("_state", F.when(F.col("_side") == 1, F.struct("_t", "_id")))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = both.groupBy(*block).agg(newest.alias("_newest")).select(*block, F.last("_newest", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy(*block).orderBy("_t", "_side", "_id").rowsBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("_found", F.last("_state", ignorenulls=True).over(inside)).where("_side = 0")
    return found.join(blocks, block).select("_row.*", F.coalesce("_found", "_carried").alias("state"))


def team_states(matches: DataFrame, rated: DataFrame) -> DataFrame:
    """Per team and gold match, what is known once it is played: recent form, pre-match Elo and matches so far."""
    rows = team_matches(matches)
    elo = rated.select("match_id", "home_elo", "away_elo")
    rows = rows.join(elo, "match_id").withColumn("elo", F.when(F.col("is_home") == 1, F.col("home_elo")).otherwise(F.col("away_elo")))
    before = {"_gf": "goals_for", "_ga": "goals_against"}
    rows = prior_means(rows, ["team_id"], ORDER, params.FORM_WINDOW - 1, before, month_block(F.col("kickoff_utc")), count_as="_n")
    rows = prior_totals(rows, ["team_id"], ORDER, {"_total": "goals_for"}, month_block(F.col("kickoff_utc")), count_as="_seen")
    # Goals are whole numbers, so the earlier matches' sum comes back exactly from their mean.
    form = [
        ((F.round(F.coalesce(F.col(mean) * F.col("_n"), F.lit(0.0))) + F.col(goals)) / (F.col("_n") + 1)).alias(name)
        for name, mean, goals in (("gf", "_gf", "goals_for"), ("ga", "_ga", "goals_against"))
    ]
    return rows.select("team_id", *ORDER, *form, "elo", (F.col("_seen") + 1).alias("seen"))


def stale_forecasts(requests: DataFrame, matches: DataFrame, rated: DataFrame, today: DataFrame) -> DataFrame:
    """Each requested forecast as it stood at ``requested_at``, and how far later matches have moved it.

    ``rated`` has the pre-match Elo of every gold match, ``today`` the current
    result probabilities by request.  ``new_matches`` counts the gold matches of
    either team from ``requested_at`` on; ``shift`` is the largest change of the
    three probabilities, to 9 decimals.
    """
    states = cut_lineage(team_states(matches, rated))
    totals = states.groupBy("team_id").agg(F.max("seen").alias("all"))
    pair = [F.least("team_id", "opponent_id").alias("low_id"), F.greatest("team_id", "opponent_id").alias("high_id")]
    met = team_matches(matches).where("is_home = 1").select(*pair, *ORDER, F.lit(1).alias("one"))
    met = prior_totals(met, ["low_id", "high_id"], ORDER, {"_total": "one"}, month_block(F.col("kickoff_utc")), count_as="_seen")
    met = met.select("low_id", "high_id", *ORDER, (F.col("_seen") + 1).alias("seen"))

    out = requests.select("request_id", "home_team_id", "away_team_id", "neutral", "requested_at")
    for side in ("home", "away"):
        out = as_of(out.withColumn("team_id", F.col(f"{side}_team_id")), states, ["team_id"], "requested_at", *ORDER)
        out = out.join(totals, "team_id", "left").withColumns(
            {
                **{f"{side}_{c}": F.col(f"state.{c}") for c in ("gf", "ga")},
                f"{side}_elo": F.coalesce("state.elo", F.lit(params.ELO_START)),
                f"_{side}_known": F.col("state").isNotNull(),
                f"_{side}_new": F.coalesce("all", F.lit(0)) - F.coalesce("state.seen", F.lit(0)),
            }
        ).drop("state", "all", "team_id")
    teams = {"low_id": F.least("home_team_id", "away_team_id"), "high_id": F.greatest("home_team_id", "away_team_id")}
    out = as_of(out.withColumns(teams), met, ["low_id", "high_id"], "requested_at", *ORDER)
    out = out.join(met.groupBy("low_id", "high_id").agg(F.max("seen").alias("all")), ["low_id", "high_id"], "left")
    both = F.coalesce("all", F.lit(0)) - F.coalesce("state.seen", F.lit(0))
    out = out.select("*", (F.col("_home_new") + F.col("_away_new") - both).cast("bigint").alias("new_matches"), F.col("neutral").cast("int").alias("is_neutral"))

    chances = ["p_home", "p_draw", "p_away"]
    then = outcome_probabilities(fixture_goal_rates(out)).select("request_id", *chances)
    now = today.select("request_id", *[F.col(c).alias(f"_{c}") for c in chances])
    shift = F.round(F.greatest(*[F.abs(F.col(c) - F.col(f"_{c}")) for c in chances]), 9)
    return then.join(now, "request_id").join(out.select("request_id", "new_matches"), "request_id").select(
        "request_id", *chances, "new_matches", shift.alias("shift")
    )
