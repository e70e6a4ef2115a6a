"""The streamed form guide does not depend on the order of arrival, and survives a stop."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from test_upserts import VERSIONS, landed

from matchflow.operators import silver
from matchflow.schemas import FIXTURE_FEED
from matchflow.streaming import live_form


def rows(df):
    return sorted(map(tuple, df.select("team_id", "form", "unbeaten", "last_kickoff").collect()))


def test_late_corrected_and_withdrawn_results(spark, small, monkeypatch):
    feed = spark.read.schema(FIXTURE_FEED).parquet(f"{small}/fixture_feed.parquet")
    # Made-up versions beside the landed ones: corrections, a withdrawn result and repeated rows.
    feed = feed.unionByName(spark.createDataFrame([*VERSIONS, landed(7, 1, "CANC", None, None)], FIXTURE_FEED))
    path, folder = (tempfile.mkdtemp(prefix="form-") for _ in range(2))
    parts = feed.withColumn("part", F.abs(F.xxhash64("batch", "fixture.id")) % 3).persist()
    for part in (2, 0):  # newer versions can arrive before older ones
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(path)
    first = live_form.update_live_form(spark, path, folder, files_per_trigger=1)
    assert rows(first) == rows(live_form.form_guide(silver.finished_matches(parts.where("part <> 1").drop("part"))))

    parts.where("part = 1").drop("part").coalesce(1).write.mode("append").parquet(path)
    publish = live_form.publish

    def stopped(frames, folder):
        publish(frames, folder)
        raise OSError("stopped after the release")

    with monkeypatch.context() as patch:
        patch.setattr(live_form, "publish", stopped)
        with pytest.raises(Exception, match="stopped after the release"):
            live_form.update_live_form(spark, path, folder)
    last = live_form.update_live_form(spark, path, folder)
    assert rows(last) == rows(live_form.form_guide(silver.finished_matches(feed)))
    assert rows(live_form.update_live_form(spark, path, folder)) == rows(last)
