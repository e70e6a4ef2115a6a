"""Derived tables over one folder of raw feeds.

A ``Lake`` names every derived table once (silver, gold, snapshots).
The silver and gold tables are written once as Parquet under a fresh
folder of the shared work root and read back: later jobs then start from
short plans over real tables (with row-count statistics for join
planning) instead of re-deriving, and re-planning, the whole lineage,
and a lost executor costs a re-read rather than a recomputation from
the raw feeds.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators import features as FE
from matchflow.operators import ratings as R
from matchflow.operators import silver as S
from matchflow.operators import snapshots as K
from matchflow.session import checkpoint_root, configured_checkpoint_dir, ensure_checkpoint_dir
from matchflow.sources.feeds import read_feed


def work_root(spark: SparkSession) -> str:
    """Folder for job outputs: the session's shared ``spark.checkpoint.dir``.

    In local mode (one machine) an unset setting is filled with a fresh
    temporary folder; on a cluster it must be configured.
    """
    configured = configured_checkpoint_dir(spark)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="matchflow-")
    return checkpoint_root(spark) if configured == configured_checkpoint_dir(spark) else ensure_checkpoint_dir(spark, configured)


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the work root for one run."""
    root = work_root(spark).rstrip("/")
    return os.path.join(root, f"{label}-{os.urandom(6).hex()}")


class Lake:
    """Derived tables of one raw-feed folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._folder: str | None = None

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name)

    def written(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table that a job reads more than once beside those of this lake, and read it back."""
        return self._table(name, df)

    def _table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once as table ``name`` of this lake and read it back."""
        if self._folder is None:
            self._folder = fresh_folder(self.spark, "lake")
        path = os.path.join(self._folder, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # ---- silver
    @cached_property
    def matches(self) -> DataFrame:
        return self._table("matches", S.finished_matches(self.feed("fixture_feed")))

    @cached_property
    def catalog(self) -> DataFrame:
        return S.league_catalog(self.feed("league_feed"))

    @cached_property
    def league_meta(self) -> DataFrame:
        return self._table("league_meta", S.league_meta(self.catalog))

    @cached_property
    def stats(self) -> DataFrame:
        return self._table("stats", S.match_statistics(self.feed("stat_feed")))

    @cached_property
    def players(self) -> DataFrame:
        return self._table("players", S.player_match_stats(self.feed("player_feed")))

    @cached_property
    def events(self) -> DataFrame:
        return S.match_events(self.feed("event_feed"))

    # ---- gold
    @cached_property
    def context(self) -> DataFrame:
        return FE.match_context(self.matches, self.league_meta)

    @cached_property
    def pools(self) -> DataFrame:
        return self._table("pools", R.team_pools(self.matches))

    @cached_property
    def elo_full(self) -> DataFrame:
        return self._table("elo", R.elo_ratings(self.matches, self.context, self.pools, with_post=True, folder=fresh_folder(self.spark, "elo")))

    @cached_property
    def elo(self) -> DataFrame:
        return self.elo_full.select("match_id", "home_elo", "away_elo", "elo_diff")

    @cached_property
    def match_features(self) -> DataFrame:
        return self._table("match_features", FE.match_features(self.matches, self.league_meta, elo=self.elo))

    @cached_property
    def card_features(self) -> DataFrame:
        return self._table("card_features", FE.card_features(self.matches, self.stats))

    @cached_property
    def corner_features(self) -> DataFrame:
        # elo_diff of match_features is the Elo table's (same gold matches), so the
        # full feature table is not built just for it.
        return self._table("corner_features", FE.corner_features(self.matches, self.stats, self.elo))

    @cached_property
    def player_shot_features(self) -> DataFrame:
        return self._table("player_shot_features", FE.player_shot_features(self.players, self.matches))

    @cached_property
    def rated_matches(self) -> DataFrame:
        """Gold matches with both sides' pre-match Elo: what rating snapshots read."""
        return self.matches.select("match_id", "kickoff_utc", "home_team_id", "away_team_id").join(
            self.elo.select("match_id", "home_elo", "away_elo"), "match_id"
        )

    # ---- snapshots
    @cached_property
    def snapshots(self) -> Mapping[str, DataFrame]:
        """Current per-team, pair and referee snapshots, each written on first use."""
        builders = {
            "latest_elo": lambda: K.latest_elo(self.rated_matches),
            "recent_form": lambda: K.recent_form(self.matches),
            "h2h_current": lambda: FE.h2h_current(self.matches),
            "recent_sos": lambda: K.recent_sos(self.rated_matches),
            "recent_cards": lambda: K.recent_cards(self.matches, self.stats),
            "referee_card_average": lambda: K.referee_card_average(self.matches, self.stats),
            "recent_corners": lambda: K.recent_corners(self.matches, self.stats),
            "recent_shots": lambda: K.recent_shots(self.matches, self.stats),
        }
        return _OnDemand(builders, self._table)


class _OnDemand(Mapping):
    """Read-only mapping that builds and writes each table the first time it is read."""

    def __init__(self, builders, write):
        self._builders = builders
        self._write = write
        self._done: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._done:
            self._done[name] = self._write(name, self._builders[name]())
        return self._done[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)
