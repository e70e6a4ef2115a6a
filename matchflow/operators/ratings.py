"""Team pools and Elo ratings.

Elo is not a window function: every update reads the opponent's current
rating, so a match couples two teams' histories.  Only teams that never
meet, directly or through others, are independent.  The job therefore

1. finds connected pools of teams over the distinct team pairs, then
2. hash-partitions a narrow projection of the matches by pool, sorts
   each partition by (pool, kickoff, match_id) and folds it with
   ``mapInArrow``.  The fold streams Arrow batches and keeps one number
   per team, so memory is bounded by the number of teams, not matches.

A pool with very many matches is not given to one task.  Its matches are cut
into stretches of time that are rated one after the other.  Within a short
stretch most teams meet few others, so the pool falls into many small ones that
are folded side by side; each stretch's result is written before the next
begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow import params
from matchflow.operators.components import connected_components
from matchflow.operators.silver import gold_matches
from matchflow.operators.training import global_rank

#: Matches of a pool above which it is rated in stretches, and matches in each stretch.
GIANT_POOL = 5_000_000
STRETCH = 1_000_000


def team_pools(matches: DataFrame) -> DataFrame:
    """(team_id, pool_id): pool_id is the smallest team id in the team's connected pool.

    Teams are linked by every gold match (known kickoff, both scores).
    """
    pairs = gold_matches(matches).select("home_team_id", "away_team_id").distinct()
    linked = connected_components(pairs, "home_team_id", "away_team_id")
    return linked.select(F.col("node").alias("team_id"), F.col("component").alias("pool_id"))


ELO_OUTPUT = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("home_elo", T.DoubleType()),
        T.StructField("away_elo", T.DoubleType()),
        T.StructField("home_elo_post", T.DoubleType()),
        T.StructField("away_elo_post", T.DoubleType()),
    ]
)


def _elo_fold(start: float, k: float, scale: float):
    """Build a self-contained fold over Arrow batches sorted by (pool, kickoff, match_id).

    Teams begin with ``start``, or with the ratings in the columns ``home_start`` and ``away_start``.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratings: dict[int, float] = {}
        for batch in batches:
            cols = batch.to_pydict()
            ids = cols["match_id"]
            homes, aways = cols["home_team_id"], cols["away_team_id"]
            results, advs = cols["result_1x2"], cols["home_adv"]
            for team, rating in ((homes, cols.get("home_start", ())), (aways, cols.get("away_start", ()))):
                for t, r in zip(team, rating):
                    ratings.setdefault(t, r)
            pre_h, pre_a, post_h, post_a = [], [], [], []
            for i in range(len(ids)):
                h, a = homes[i], aways[i]
                rh = ratings.get(h, start)
                ra = ratings.get(a, start)
                expected = 1.0 / (1.0 + 10.0 ** ((ra - rh - advs[i]) / scale))
                r = results[i]
                score = 1.0 if r == 0 else (0.5 if r == 1 else 0.0)
                delta = k * (score - expected)
                pre_h.append(rh)
                pre_a.append(ra)
                ratings[h] = rh + delta
                ratings[a] = ra - delta
                post_h.append(rh + delta)
                post_a.append(ra - delta)
            yield pa.RecordBatch.from_pydict(
                {
                    "match_id": pa.array(ids, pa.int64()),
                    "home_elo": pa.array(pre_h, pa.float64()),
                    "away_elo": pa.array(pre_a, pa.float64()),
                    "home_elo_post": pa.array(post_h, pa.float64()),
                    "away_elo_post": pa.array(post_a, pa.float64()),
                }
            )

    return fold


def _fold_pools(narrow: DataFrame, start: float, k: float, scale: float) -> DataFrame:
    """Ratings of all matches, each pool in one task and in kickoff order."""
    started = [c for c in ("home_start", "away_start") if c in narrow.columns]
    return (
        narrow.repartition("pool_id")
        .sortWithinPartitions("pool_id", "kickoff_utc", "match_id")
        .select("match_id", "home_team_id", "away_team_id", "result_1x2", "home_adv", *started)
        .mapInArrow(_elo_fold(start, k, scale), ELO_OUTPUT)
    )


def rate_in_stretches(narrow: DataFrame, folder: str, start: float, k: float, scale: float, stretch: int = STRETCH) -> DataFrame:
    """The same ratings as one fold over all matches, ``stretch`` matches at a time, written under the new folder ``folder``."""
    spark = narrow.sparkSession
    ranked = global_rank(narrow, ["kickoff_utc", "match_id"])
    ranked.withColumn("stretch", F.expr(f"rank div {stretch}")).drop("rank", "pool_id").write.partitionBy("stretch").parquet(f"{folder}/matches")
    every = spark.read.parquet(f"{folder}/matches")
    last = every.agg(F.max("stretch")).first()[0]
    ratings = spark.createDataFrame([], "team_id bigint, rating double")
    for i in range(last + 1):
        part = every.where(F.col("stretch") == i)
        linked = connected_components(part.select("home_team_id", "away_team_id").distinct(), "home_team_id", "away_team_id")
        pools = linked.select(F.col("node").alias("home_team_id"), F.col("component").alias("pool_id"))
        started = part.join(pools, "home_team_id", "left").withColumn("pool_id", F.coalesce("pool_id", "home_team_id"))
        for side in ("home", "away"):
            known = ratings.select(F.col("team_id").alias(f"{side}_team_id"), F.col("rating").alias(f"{side}_start"))
            started = started.join(known, f"{side}_team_id", "left").fillna(start, [f"{side}_start"])
        _fold_pools(started, start, k, scale).write.parquet(f"{folder}/rated/stretch={i}")
        rated = spark.read.parquet(f"{folder}/rated/stretch={i}").join(part, "match_id")
        sides = [F.struct(F.col(f"{side}_team_id").alias("team_id"), F.col(f"{side}_elo_post").alias("rating")) for side in ("home", "away")]
        played = rated.select("kickoff_utc", "match_id", F.inline(F.array(*sides))).groupBy("team_id").agg(
            F.max_by("rating", F.struct("kickoff_utc", "match_id")).alias("rating")
        )
        played.unionByName(ratings.join(played, "team_id", "left_anti")).write.parquet(f"{folder}/ratings/after={i}")
        ratings = spark.read.parquet(f"{folder}/ratings/after={i}")
    return spark.read.schema(ELO_OUTPUT).parquet(*[f"{folder}/rated/stretch={i}" for i in range(last + 1)])


def elo_ratings(
    matches: DataFrame,
    context: DataFrame,
    pools: DataFrame | None = None,
    start: float = params.ELO_START,
    k: float = params.ELO_K,
    scale: float = params.ELO_SCALE,
    with_post: bool = False,
    folder: str | None = None,
    giant_pool: int = GIANT_POOL,
    stretch: int = STRETCH,
) -> DataFrame:
    """Pre-match Elo per gold match: (match_id, home_elo, away_elo, elo_diff).

    ``context`` supplies home_adv per match (0 at neutral venues).  With
    ``with_post`` the ratings after the match are added.  Pools of more than
    ``giant_pool`` matches are rated in stretches, whose results are written
    under the new folder ``folder``; without one every pool is a single task.
    """
    gold = gold_matches(matches)
    if pools is None:
        pools = team_pools(matches)
    narrow = (
        gold.select("match_id", "kickoff_utc", "home_team_id", "away_team_id", "result_1x2")
        .join(context.select("match_id", "home_adv"), "match_id", "left")
        .withColumn("home_adv", F.coalesce(F.col("home_adv"), F.lit(params.ELO_HOME_ADVANTAGE)).cast("double"))
        .join(pools.withColumnRenamed("team_id", "home_team_id"), "home_team_id")
    )
    giants = None
    if folder and matches.count() > giant_pool:
        giants = narrow.groupBy("pool_id").count().where(F.col("count") > giant_pool).select("pool_id")
    if giants is None or giants.isEmpty():
        folded = _fold_pools(narrow, start, k, scale)
    else:
        folded = _fold_pools(narrow.join(giants, "pool_id", "left_anti"), start, k, scale).unionByName(
            rate_in_stretches(narrow.join(giants, "pool_id", "left_semi"), folder, start, k, scale, stretch)
        )
    cols = [
        "match_id",
        "home_elo",
        "away_elo",
        (F.col("home_elo") - F.col("away_elo")).alias("elo_diff"),
    ]
    if with_post:
        cols += ["home_elo_post", "away_elo_post"]
    return folded.select(*cols)


def elo_history(rated: DataFrame, matches: DataFrame) -> DataFrame:
    """Each team's rating before and after every gold match: two rows per match.

    ``rated`` is the result of ``elo_ratings`` with the ratings after the match.
    """
    sides = F.array(
        *[
            F.struct(
                F.lit(is_home).alias("is_home"),
                F.col(f"{side}_team_id").alias("team_id"),
                "kickoff_utc",
                F.col(f"{side}_elo").alias("elo_before"),
                F.col(f"{side}_elo_post").alias("elo_after"),
            )
            for is_home, side in ((1, "home"), (0, "away"))
        ]
    )
    teams = matches.select("match_id", "kickoff_utc", "home_team_id", "away_team_id")
    return rated.join(teams, "match_id").select("match_id", F.inline(sides))
