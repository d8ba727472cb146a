"""Access to the landed feed tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Feeds:
    """The landed tables of one folder (``<base>/<name>.parquet``).

    Each table is read lazily once per instance, so one plan that uses a
    table in several branches shares a single scan definition and Catalyst
    prunes columns and pushes filters per branch.

    ``stored`` holds dimensions of a warehouse written earlier
    (``player_dim``, ``team_dim``); the live season is merged into these
    instead of the archive's. ``landed`` holds tables to be read in place of
    the folder's, such as those that had landed by an earlier time.
    """

    def __init__(self, spark: SparkSession, base: str, live_season: str = "2025-26",
                 stored: dict[str, DataFrame] | None = None, landed: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.live_season = live_season
        self.stored = stored or {}
        self.landed = landed or {}
        self._cache: dict[str, DataFrame] = dict(self.landed)
        self.memo: dict[str, object] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.base}/{name}.parquet")
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "base", "memo", "live_season", "stored", "landed"):
            raise AttributeError(name)
        return self.table(name)

    def over(self, stored: dict[str, DataFrame]) -> Feeds:
        """The same feeds, merged into the given stored dimensions."""
        return Feeds(self.spark, self.base, self.live_season, stored, self.landed)

    def with_landed(self, landed: dict[str, DataFrame]) -> Feeds:
        """The same feeds with other rows in the given tables."""
        return Feeds(self.spark, self.base, self.live_season, self.stored, {**self.landed, **landed})

    @property
    def live_year(self) -> int:
        """Start year of the live season ('2025-26' gives 2025)."""
        return int(self.live_season[:4])

    def once(self, key: str, build):
        """Build a derived table once per instance and reuse it."""
        if key not in self.memo:
            self.memo[key] = build()
        return self.memo[key]
