"""Leakage-free history windows that stay parallel when one key is huge.

A feature for a match may only use earlier matches of the same entity
(team, referee, player, pair of teams).  The obvious plan is a window
``partitionBy(entity).orderBy(kickoff, match_id).rowsBetween(-n, -1)``,
but that sends every row of an entity to one task: a referee who takes a
third of all matches would then be a third of the job in a single task.

Both helpers here work on time blocks (calendar months by default):

* ``prior_means`` (bounded frames): a key with more than ``split_rows``
  rows is cut into segments of whole blocks, about that large.  Each
  segment also receives a *halo*, the last ``n`` rows of the segments
  before it, so its window sees exactly the rows a per-entity window would;
  halo rows are dropped afterwards.  All other keys are one segment: a plain
  window without copies.
* ``prior_totals`` (unbounded frames): per-block sums are prefix-summed
  over the (small) table of blocks and added to a within-block running
  sum.

A hot entity thus spreads over as many tasks as it has segments or blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that a single task may sort for a window.
SPLIT_ROWS = 100_000


def month_block(ts: Column) -> Column:
    """Calendar month of a timestamp as one integer (year * 12 + month)."""
    return F.year(ts) * F.lit(12) + F.month(ts)


def _segments(df: DataFrame, keys: Sequence[str], split_rows: int) -> DataFrame:
    """(keys, _blk, _seg) of the keys with more than ``split_rows`` rows; segments count up from 0."""
    counts = df.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    own = Window.partitionBy(*keys)
    before = F.sum("_n").over(own.orderBy("_blk")) - F.col("_n")
    sized = counts.select(*keys, "_blk", F.sum("_n").over(own).alias("_all"), F.floor(before / split_rows).alias("_part"))
    split = sized.where(F.col("_all") > split_rows)
    return split.select(*keys, "_blk", (F.dense_rank().over(own.orderBy("_part")) - 1).alias("_seg"))


def _with_halos(blocks: DataFrame, segments: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, inputs: Sequence[str]) -> DataFrame:
    """All rows with their segment, and before each segment after a key's first the rows its windows reach back to."""
    part = [*keys, "_seg"]
    d = blocks.join(segments, [*keys, "_blk"], "left").drop("_blk").withColumn("_halo", F.lit(False))

    # A segment may hold fewer than n rows, but not none: the n segments before one always suffice.
    last = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    tails = d.where("_seg is not null").select(*part, *order, *inputs).withColumn("_r", F.row_number().over(last))
    halo = (
        tails.where(F.col("_r") <= n)
        .drop("_r")
        .withColumn("_seg", F.explode(F.sequence(F.col("_seg") + 1, F.col("_seg") + n)))
        .join(segments.select(*part).distinct(), part, "left_semi")
        .withColumn("_halo", F.lit(True))
    )
    carried = [c for c in d.columns if c not in halo.columns]
    halo = halo.select(*halo.columns, *[F.lit(None).cast(d.schema[c].dataType).alias(c) for c in carried])
    return d.unionByName(halo)


def prior_means(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    values: dict[str, str],
    block: Column,
    count_as: str | None = None,
    lags: dict[str, str] | None = None,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Add ``out = mean(value)`` over the ``n`` latest earlier rows of the same key.

    ``values`` maps output column to input column.  Nulls are skipped as
    ``avg`` skips them; an empty history gives null.  ``count_as`` names
    an optional column with the number of earlier rows used.  ``lags``
    maps output column to input column for the value of the one previous
    row (null on the first), computed in the same pass.  Rows must be
    unique on ``keys + order``.
    """
    keys, order = list(keys), list(order)
    lags = lags or {}
    inputs = sorted((set(values.values()) | set(lags.values())) - set(keys) - set(order))
    part = [*keys, "_seg"]
    blocks = df.withColumn("_blk", block)
    segments = _segments(blocks, keys, split_rows)
    if segments.isEmpty():
        both = df.withColumns({"_seg": F.lit(0), "_halo": F.lit(False)})
    else:
        both = _with_halos(blocks, segments, keys, order, n, inputs)

    frame = Window.partitionBy(*part).orderBy(*order).rowsBetween(-n, -1)
    out = both
    for name, src in values.items():
        out = out.withColumn(name, F.avg(src).over(frame))
    if count_as:
        out = out.withColumn(count_as, F.count(F.lit(1)).over(frame))
    ordered = Window.partitionBy(*part).orderBy(*order)
    for name, src in lags.items():
        out = out.withColumn(name, F.lag(src, 1).over(ordered))
    return out.filter(~F.col("_halo")).drop("_halo", "_seg")


def prior_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, str],
    block: Column,
    count_as: str = "prior_n",
) -> DataFrame:
    """Add running sums over *all* earlier rows of the same key.

    ``values`` maps output column to input column (nulls add 0);
    ``count_as`` receives the number of earlier rows with a non-null
    value of the first input.  Rows must be unique on ``keys + order``.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn("_blk", block)
    part = [*keys, "_blk"]
    first = next(iter(values.values()))
    sums = {f"_bs_{o}": F.sum(F.coalesce(F.col(src).cast("double"), F.lit(0.0))) for o, src in values.items()}
    block_totals = d.groupBy(*part).agg(
        *[e.alias(k) for k, e in sums.items()], F.count(first).alias("_bs_n")
    )
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        *part,
        *[F.coalesce(F.sum(k).over(before), F.lit(0.0)).alias(k.replace("_bs_", "_off_")) for k in sums],
        F.coalesce(F.sum("_bs_n").over(before), F.lit(0)).alias("_off_n"),
    )
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = d.join(offsets, part, "left")
    for o, src in values.items():
        out = out.withColumn(
            o,
            F.col(f"_off_{o}")
            + F.coalesce(F.sum(F.coalesce(F.col(src).cast("double"), F.lit(0.0))).over(within), F.lit(0.0)),
        )
    out = out.withColumn(count_as, F.col("_off_n") + F.count(first).over(within))
    drop = [c for c in out.columns if c.startswith("_off_")] + ["_blk"]
    return out.drop(*drop)
