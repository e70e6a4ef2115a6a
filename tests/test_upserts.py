"""The matches table after every batch equals a full rebuild, in one run or many."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from matchflow.operators import silver, upserts
from matchflow.schemas import FIXTURE_FEED

T0 = dt.datetime(2026, 1, 1)


def landed(batch, match, status, home, away, hours=0, referee=None, league=1):
    """A made-up version of a fixture."""
    teams = ((match * 10, "Home"), (match * 10 + 1, "Away"))
    fixture = (match, "2026-01-01T15:00:00+00:00", referee, (status,))
    return batch, T0 + dt.timedelta(hours=hours), f"league={league}&season=2025", fixture, (league, 2025), teams, (home, away)


VERSIONS = [
    landed(1, 1, "NS", None, None),
    landed(2, 1, "FT", 1, 0),
    landed(2, 1, "FT", 1, 0),  # repeated
    landed(3, 1, "FT", 1, 0, hours=5),  # lands again without a change
    landed(5, 1, "FT", 1, 1),  # corrected
    landed(2, 2, "FT", 0, 0, hours=1),
    landed(2, 2, "FT", 3, 0, hours=2),  # the later one of a batch counts
    landed(4, 2, "ABD", 3, 0),  # no longer finished
    landed(6, 2, "FT", 3, 1),
    landed(5, 3, "FT", None, None, referee="A"),
    landed(6, 3, "FT", None, None, referee="a"),  # text is compared exactly
    landed(6, 4, "PST", None, None),
]
LOG = [
    (2, 1, "added", 1, 0),
    (2, 2, "added", 3, 0),
    (4, 2, "removed", None, None),
    (5, 1, "changed", 1, 1),
    (5, 3, "added", None, None),
    (6, 2, "added", 3, 1),
    (6, 3, "changed", None, None),
]


def rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=str)


def log(spark, folder):
    changes = upserts.change_log(spark, folder)
    return sorted(map(tuple, changes.select("batch", "match_id", "change", "row.home_goals", "row.away_goals").collect()), key=str)


@pytest.mark.parametrize("stops", [[None], [1, 2, 3, 4, 5, 6], [3, None]])
def test_table_after_every_batch(spark, stops):
    feed = spark.createDataFrame(VERSIONS, FIXTURE_FEED)
    folder = tempfile.mkdtemp(prefix="upserts-")
    for stop in stops:
        last = upserts.update_matches(feed, folder, stop)
        current = upserts.published(spark, folder, upserts.TABLE)
        assert last == (stop or 6)
        assert rows(current) == rows(silver.finished_matches(feed.where(f"batch <= {last}")))
    assert log(spark, folder) == sorted(LOG, key=str)
    for batch in (2, 4, 5):
        assert rows(upserts.matches_as_of(spark, folder, batch)) == rows(silver.finished_matches(feed.where(f"batch <= {batch}")))
    # Nothing new has landed: neither table nor log changes.
    assert upserts.update_matches(feed, folder) == 6
    assert log(spark, folder) == sorted(LOG, key=str)


def test_nothing_landed_yet(spark):
    folder = tempfile.mkdtemp(prefix="upserts-")
    assert upserts.update_matches(spark.createDataFrame([], FIXTURE_FEED), folder) is None
    assert upserts.change_log(spark, folder) is None


def test_a_stopped_run_is_done_again(spark, monkeypatch):
    """A run that fails while it publishes leaves no trace that a reader sees."""
    feed = spark.createDataFrame(VERSIONS, FIXTURE_FEED)
    folder = tempfile.mkdtemp(prefix="upserts-")
    upserts.update_matches(feed, folder, 3)
    before = log(spark, folder)

    def fail(frames, folder):
        frames[upserts.CHANGES].write.parquet(f"{folder}/release-broken/{upserts.CHANGES}.parquet")
        raise OSError("the disk is full")

    with monkeypatch.context() as patch:
        patch.setattr(upserts, "publish", fail)
        with pytest.raises(OSError, match="full"):
            upserts.update_matches(feed, folder)
    assert log(spark, folder) == before
    upserts.update_matches(feed, folder)
    assert log(spark, folder) == sorted(LOG, key=str)
