"""History windows split by time block equal plain per-key windows.

The input has one hot key holding most rows across many months, keys
with gaps of empty months, a key with a single row and null values.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchflow.operators.history import month_block, prior_means, prior_totals
from matchflow.operators.ingest import resolve_league_specs
from matchflow.operators.silver import league_catalog
from matchflow.sources.feeds import read_feed


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = []
    start = dt.datetime(2020, 1, 1)
    for i in range(3000):
        key = 1 if i % 3 else rng.choice([2, 3, 4])
        ts = start + dt.timedelta(hours=rng.randrange(0, 24 * 700))
        value = None if rng.random() < 0.1 else float(rng.randrange(0, 9))
        data.append((key, ts, i, value))
    data.append((5, start, 10_000, 4.0))
    # Key 6 plays in months 1 and 9 only: its history crosses empty months.
    data += [(6, dt.datetime(2020, 1, 3 + d), 20_000 + d, float(d)) for d in range(4)]
    data += [(6, dt.datetime(2020, 9, 3 + d), 20_100 + d, float(10 + d)) for d in range(4)]
    return spark.createDataFrame(data, "key long, ts timestamp, id long, v double")


@pytest.mark.parametrize("split_rows", [3, 100, 100_000])
def test_prior_means_equal_plain_window(spark, rows, split_rows):
    got = prior_means(
        rows, ["key"], ["ts", "id"], 5, {"m": "v"}, month_block(F.col("ts")), count_as="c", lags={"p": "id"}, split_rows=split_rows
    )
    w = Window.partitionBy("key").orderBy("ts", "id").rowsBetween(-5, -1)
    prev = F.lag("id", 1).over(Window.partitionBy("key").orderBy("ts", "id"))
    want = rows.withColumn("m", F.avg("v").over(w)).withColumn("c", F.count(F.lit(1)).over(w)).withColumn("p", prev)
    a = {r.id: (r.m, r.c, r.p) for r in got.collect()}
    b = {r.id: (r.m, r.c, r.p) for r in want.collect()}
    assert a.keys() == b.keys()
    for k in b:
        assert a[k][1:] == b[k][1:]
        assert (a[k][0] is None and b[k][0] is None) or a[k][0] == pytest.approx(b[k][0], abs=1e-12)


def test_prior_totals_equal_plain_window(spark, rows):
    got = prior_totals(rows, ["key"], ["ts", "id"], {"s": "v"}, month_block(F.col("ts")), count_as="n")
    w = Window.partitionBy("key").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.withColumn("s", F.coalesce(F.sum(F.coalesce("v", F.lit(0.0))).over(w), F.lit(0.0))).withColumn(
        "n", F.count("v").over(w)
    )
    a = {r.id: (r.s, r.n) for r in got.collect()}
    b = {r.id: (r.s, r.n) for r in want.collect()}
    assert a.keys() == b.keys()
    for k in b:
        assert a[k][0] == pytest.approx(b[k][0], abs=1e-9)
        assert a[k][1] == b[k][1]


def test_spec_resolution_without_broadcast_matches(spark, small):
    specs = read_feed(spark, small, "ingest_specs")
    catalog = league_catalog(read_feed(spark, small, "league_feed"))
    key = ["spec_id", "league_id"]
    default = sorted(tuple(r) for r in resolve_league_specs(specs, catalog).select(*key).collect())
    shuffled = sorted(tuple(r) for r in resolve_league_specs(specs, catalog, broadcast_rows=0).select(*key).collect())
    assert default == shuffled
