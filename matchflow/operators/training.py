"""Time-ordered splits and Poisson count models.

Rows are ranked globally by (kickoff_utc, match_id) without a
single-partition window: the frame is range-partitioned and sorted, each
partition's row count is summed into an offset (one number per
partition, so the offset table is tiny and broadcast), and a row's rank
is its partition offset plus its position inside the partition.  Train
is the first floor(0.8 n) ranks; walk-forward folds expand over train.

Count models are unpenalised log-link Poisson GLMs fitted with MLlib's
``GeneralizedLinearRegression`` (IRLS, distributed normal equations).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow import params

_INDEX_BITS = 33


def global_rank(df: DataFrame, order: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Add a 0-based global rank by ``order`` (which must be unique), computed in parallel.

    The sorted frame is persisted so the offsets and the ranks come from
    the same partitioning.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_mid"), _INDEX_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    )
    ordered = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna({"_off": 0})
    ranked = ordered.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_off") + F.col("_pos")).cast("bigint")
    )
    return ranked.drop("_mid", "_part", "_pos", "_off")


def train_size(n: int, test_fraction: float = params.TEST_FRACTION) -> int:
    """Rows in the train part: floor(n * (1 - test_fraction))."""
    return int(n * (1.0 - test_fraction) + 1e-9)


def temporal_split(df: DataFrame, order: Sequence[str], test_fraction: float = params.TEST_FRACTION):
    """Return (ranked frame with a 'split' column, n, n_train)."""
    ranked = global_rank(df, order)
    n = ranked.count()
    m = train_size(n, test_fraction)
    out = ranked.withColumn("split", F.when(F.col("rank") < m, F.lit("train")).otherwise(F.lit("test")))
    return out, n, m


def temporal_folds(
    features: DataFrame, k: int = 4, test_fraction: float = params.TEST_FRACTION
) -> DataFrame:
    """(match_id, split, fold, role) with expanding walk-forward folds over the train part.

    With m train rows and t = m div (k+1), fold i validates on ranks
    [m-(k-i)t, m-(k-i)t+t) and trains on all earlier ranks.  Test rows get
    one row with a null fold.
    """
    ranked, n, m = temporal_split(features.select("match_id", "kickoff_utc"), ["kickoff_utc", "match_id"], test_fraction)
    t = m // (k + 1)
    train = ranked.filter(F.col("split") == "train")
    with_folds = train.select("match_id", "split", "rank", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    start = F.lit(m) - (F.lit(k) - F.col("fold")) * F.lit(t)
    role = F.when(F.col("rank") < start, F.lit("train")).when(F.col("rank") < start + F.lit(t), F.lit("valid"))
    folds = with_folds.select("match_id", "split", F.col("fold").cast("int").alias("fold"), role.alias("role")).filter(
        F.col("role").isNotNull()
    )
    test = ranked.filter(F.col("split") == "test").select(
        "match_id", "split", F.lit(None).cast("int").alias("fold"), F.lit(None).cast("string").alias("role")
    )
    return folds.unionByName(test)


def train_means(train: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Mean of each feature on train rows, 0 for an all-null column (one small aggregate)."""
    row = train.agg(*[F.avg(c).alias(c) for c in features]).collect()[0]
    return {c: (float(row[c]) if row[c] is not None else 0.0) for c in features}


def impute(df: DataFrame, means: dict[str, float]) -> DataFrame:
    """Fill nulls of each feature with its train mean."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) if c in means else F.col(c) for c in df.columns]
    )


MODEL_OUTPUT = T.StructType(
    [
        T.StructField("model_key", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("test_mae", T.DoubleType()),
        T.StructField("baseline_mae", T.DoubleType()),
        T.StructField("train_mean", T.DoubleType()),
    ]
)


def poisson_fit(
    df: DataFrame,
    model_key: str,
    features: Sequence[str],
    target: str,
    required: Sequence[str],
    order: Sequence[str] = ("kickoff_utc", "match_id"),
    min_rows: int = params.MIN_TRAIN_ROWS,
    test_fraction: float = params.TEST_FRACTION,
) -> DataFrame:
    """Fit a log-link Poisson GLM with intercept on a time-ordered split.

    Rows with a null target or required feature are dropped; fewer than
    ``min_rows`` gives one 'skipped' row.  Remaining nulls take the train
    mean.  Returns one row per feature plus 'intercept', each carrying
    the split sizes, test MAE, the MAE of always predicting the train
    mean of the target, and that mean.
    """
    spark = df.sparkSession
    features = list(features)
    clean = df.filter(F.col(target).isNotNull())
    for c in required:
        clean = clean.filter(F.col(c).isNotNull())
    cols = list(dict.fromkeys([*order, *features, target]))
    ranked, n, m = temporal_split(clean.select(*cols), list(order), test_fraction)
    if n < min_rows:
        return spark.createDataFrame(
            [(model_key, "skipped", None, None, m, n - m, None, None, None)], MODEL_OUTPUT
        )
    train = ranked.filter(F.col("split") == "train")
    means = train_means(train, features)
    ranked = impute(ranked, means)
    assembled = VectorAssembler(inputCols=features, outputCol="_x").transform(
        ranked.withColumn(target, F.col(target).cast("double"))
    )
    train_vec = assembled.filter(F.col("split") == "train")
    glm = GeneralizedLinearRegression(
        family="poisson", link="log", featuresCol="_x", labelCol=target, regParam=0.0, maxIter=100, tol=1e-10
    )
    model = glm.fit(train_vec)
    y_mean = train.agg(F.avg(F.col(target).cast("double"))).collect()[0][0]
    scored = model.transform(assembled.filter(F.col("split") == "test"))
    mae = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col(target))).alias("mae"),
        F.avg(F.abs(F.lit(y_mean) - F.col(target))).alias("base"),
    ).collect()[0]
    coefs = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())
    ]
    rows = [
        (
            model_key,
            "ok",
            f,
            c,
            m,
            n - m,
            round(mae["mae"], 4) if mae["mae"] is not None else None,
            round(mae["base"], 4) if mae["base"] is not None else None,
            round(y_mean, 3),
        )
        for f, c in coefs
    ]
    return spark.createDataFrame(rows, MODEL_OUTPUT)


CARD_FEATURES = ["ref_avg_cards", "home_avg_cards", "away_avg_cards"]
CORNER_FEATURES = [
    "home_corners_for",
    "home_corners_against",
    "away_corners_for",
    "away_corners_against",
    "home_shots_for",
    "away_shots_for",
    "elo_diff",
]
PLAYER_FEATURES = ["player_shots_on_avg", "player_shots_total_avg", "player_minutes_avg", "is_home"]


def cards_model(card_features: DataFrame, min_rows: int = params.MIN_TRAIN_ROWS) -> DataFrame:
    """Poisson model of total match cards on referee and team card means."""
    return poisson_fit(card_features, "cards", CARD_FEATURES, "total_cards", ["ref_avg_cards"], min_rows=min_rows)


def corners_model(corner_features: DataFrame, min_rows: int = params.MIN_TRAIN_ROWS) -> DataFrame:
    """Poisson model of total corners on corner, shot and Elo features."""
    return poisson_fit(
        corner_features,
        "corners",
        CORNER_FEATURES,
        "total_corners",
        ["home_corners_for", "away_corners_for", "home_shots_for"],
        min_rows=min_rows,
    )


def player_shots_model(features: DataFrame, min_rows: int = params.MIN_PLAYER_ROWS) -> DataFrame:
    """Poisson model of a player's shots on target; ordered by kickoff, match and player."""
    return poisson_fit(
        features.withColumn("is_home", F.col("is_home").cast("double")),
        "player_shots",
        PLAYER_FEATURES,
        "shots_on",
        ["player_shots_on_avg"],
        order=("kickoff_utc", "match_id", "player_id"),
        min_rows=min_rows,
    )


def count_model_summary(models: DataFrame) -> DataFrame:
    """One row per model: status, split sizes, test and baseline MAE and their gap."""
    return models.groupBy("model_key").agg(
        F.first("status").alias("status"),
        F.first("n_train").alias("n_train"),
        F.first("n_test").alias("n_test"),
        F.first("test_mae").alias("test_mae"),
        F.first("baseline_mae").alias("baseline_mae"),
        F.round(F.first("baseline_mae") - F.first("test_mae"), 4).alias("gain"),
    )


def empty_models(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MODEL_OUTPUT)
