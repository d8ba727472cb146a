"""Forecast of each player's points in the next gameweek.

A player's expected points start from their mean over earlier gameweeks, drawn
towards the mean of their position while there are few. How far recent points
and recent minutes move that value is fitted on earlier gameweeks only: every
gameweek has its own coefficients, solved from running sums of products. So no
later result can change a forecast, and a past gameweek's forecast is what
would have been said at the time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.plan import staged
from touchline.plans import refresh
from touchline.sources.tables import Feeds

# Rows that a position's mean counts for beside the player's own, and gameweeks of recent form.
PRIOR_ROWS, RECENT = 5, 5
SIGNS = ["one", "form", "played"]
PAIRS = [(a, b) for i, a in enumerate(SIGNS) for b in SIGNS[i:]]
# Strength with which coefficients are held at zero, in rows.
RIDGE = 50.0


def _even(value: Column) -> Column:
    """Rounded to 1/1024, so that sums are exact and don't depend on the order of rows."""
    return F.round(value * 1024) / 1024


def _earlier(points: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Mean points of each group of ``keys`` before every gameweek of its competition."""
    weekly = points.groupBy(*keys, "gw_id").agg(F.sum("points").alias("s"), F.count("points").alias("n"))
    before = Window.partitionBy(*keys).orderBy("gw_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each gameweek
    return weekly.select(*keys, "gw_id", F.try_divide(F.sum("s").over(before), F.sum("n").over(before)).alias(name))


def with_signs(fact: DataFrame) -> DataFrame:
    """The gameweeks of ``fact``, and the next one of each competition for the
    players of its last, with what was known before each."""
    rows = fact.where("gw_id is not null and player_id is not null").select(
        "comp_id", "gw_id", "player_id", F.coalesce("position_id", F.lit(0)).alias("position_id"), F.col("total_points").alias("points"), "minutes")
    last = rows.groupBy("comp_id").agg(F.max("gw_id").alias("gw_id"))
    upcoming = rows.join(last, ["comp_id", "gw_id"]).withColumns(
        {"gw_id": F.col("gw_id") + 1, "points": F.lit(None).cast("bigint"), "minutes": F.lit(None).cast("bigint")})
    rows = staged(rows.unionByName(upcoming.select(*rows.columns)))
    own = Window.partitionBy("comp_id", "player_id").orderBy("gw_id")  # a player's gameweeks: some hundred rows
    before, recent = own.rowsBetween(Window.unboundedPreceding, -1), own.rowsBetween(-RECENT, -1)
    known = rows.join(_earlier(rows, ["comp_id", "position_id"], "position_mean"), ["comp_id", "position_id", "gw_id"]).join(
        _earlier(rows, ["comp_id"], "all_mean"), ["comp_id", "gw_id"])
    prior = F.coalesce("position_mean", "all_mean")
    base = (F.coalesce(F.sum("points").over(before), F.lit(0)) + PRIOR_ROWS * prior) / (F.count("points").over(before) + PRIOR_ROWS)
    return known.withColumns({
        "plain_mean": F.coalesce(F.avg("points").over(before), F.col("all_mean")), "base": _even(base), "one": F.lit(1.0),
        "form": _even(F.coalesce(F.avg("points").over(recent), prior) - base),
        "played": _even(F.coalesce(F.avg("minutes").over(recent), F.lit(45.0)) / 90)})


def _coefficients(rows: DataFrame) -> DataFrame:
    """For each competition and gameweek the weights of :data:`SIGNS`, fitted on its earlier gameweeks."""
    rest = F.col("points") - F.col("base")
    products = [F.sum(F.when(rest.isNotNull(), F.col(a) * F.col(b))).alias(f"{a}_{b}") for a, b in PAIRS]
    weekly = rows.groupBy("comp_id", "gw_id").agg(*products, *[F.sum(F.col(a) * rest).alias(f"{a}_rest") for a in SIGNS])
    before = Window.partitionBy("comp_id").orderBy("gw_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each gameweek
    names = [c for c in weekly.columns if c not in ("comp_id", "gw_id")]
    sums = weekly.select("comp_id", "gw_id", *[F.coalesce(F.sum(c).over(before), F.lit(0.0)).alias(c) for c in names])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            square = np.empty((len(batch), len(SIGNS), len(SIGNS)))
            for a, b in PAIRS:
                i, j = SIGNS.index(a), SIGNS.index(b)
                square[:, i, j] = square[:, j, i] = batch[f"{a}_{b}"]
            right = batch[[f"{a}_rest" for a in SIGNS]].to_numpy()[:, :, None]
            found = np.linalg.solve(square + RIDGE * np.eye(len(SIGNS)), right)[:, :, 0]
            yield batch[["comp_id", "gw_id"]].assign(**{f"w_{a}": found[:, i] for i, a in enumerate(SIGNS)})

    return sums.mapInPandas(solve, "comp_id bigint, gw_id bigint, " + ", ".join(f"w_{a} double" for a in SIGNS))


def forecast(fact: DataFrame) -> DataFrame:
    """``comp_id, gw_id, player_id, predicted, plain_mean, actual`` of all
    gameweeks of ``fact`` and the next one.

    ``plain_mean`` is the player's mean before the gameweek, or the
    competition's for a new player. Both are null only where no earlier row of
    the competition has points. Rows without a gameweek or player have no forecast.
    """
    rows = staged(with_signs(fact))
    moved = sum((F.col(f"w_{a}") * F.col(a) for a in SIGNS), F.col("base"))
    return rows.join(_coefficients(rows), ["comp_id", "gw_id"]).select(
        "comp_id", "gw_id", "player_id", F.round(moved, 6).alias("predicted"), "plain_mean", F.col("points").alias("actual"))


def live_forecast(feeds: Feeds) -> DataFrame:
    """The forecast of the live season's gameweeks and the next one."""
    return forecast(refresh.refresh_season(feeds)).where(F.col("gw_id") >= feeds.live_year * 100)


def forecast_error(found: DataFrame) -> DataFrame:
    """Root mean squared error of the forecast and of the plain mean, by competition."""
    both = found.where("predicted is not null and actual is not null")
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual"), 2)))
    return both.groupBy("comp_id").agg(F.count("*").alias("rows"), error("predicted").alias("error"), error("plain_mean").alias("plain_error"))
