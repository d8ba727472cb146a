"""The points forecast sees earlier gameweeks only and beats the plain mean."""

import random

from pyspark.sql import functions as F

from touchline.plans import forecast

SCHEMA = "comp_id bigint, gw_id bigint, player_id bigint, position_id bigint, total_points bigint, minutes bigint"


def _made_up_fact(seed=1):
    """Made-up players whose form drifts; some join late or have no points yet."""
    rng, rows = random.Random(seed), []
    for comp in (1, 2):
        for player in range(60):
            level = rng.uniform(0, 6)
            for week in range(rng.choice([0, 0, 20]), 38):
                level = max(0.0, level + rng.gauss(0, 0.7))
                rows.append((comp, 202501 + week, player, player % 4 + 1 if player else None, round(rng.gauss(level, 1.5)), rng.choice([0, 90])))
    return [*rows, (1, None, 3, 1, 5, 90), (3, 202501, 1, 1, None, None)]


def _found(spark, rows):
    return {(r.comp_id, r.gw_id, r.player_id): r for r in forecast.forecast(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}


def test_later_points_change_no_earlier_forecast(spark):
    rows = _made_up_fact()
    found = _found(spark, rows)
    changed = [(*r[:4], 40, r[5]) if r[1] and r[1] >= 202520 else r for r in rows]
    other = _found(spark, changed)
    assert {k: r.predicted for k, r in found.items() if k[1] <= 202520} == {k: r.predicted for k, r in other.items() if k[1] <= 202520}
    assert any(found[k].predicted != other[k].predicted for k in found if k[1] > 202520)


def test_rows_and_errors(spark):
    rows = _made_up_fact()
    found = _found(spark, rows)
    weeks = {(c, g, p) for c, g, p, *_ in rows if g}
    ahead = {(c, 202539, p) for c, g, p in weeks if g == 202538} | {(3, 202502, 1)}
    assert found.keys() == weeks | ahead and all(found[k].actual is None for k in ahead)
    assert {k for k, r in found.items() if r.predicted is None} == {k for k in found if k[1] == 202501 or k[0] == 3}
    table = spark.createDataFrame(rows, SCHEMA)
    for r in forecast.forecast_error(forecast.forecast(table)).collect():
        assert r.rows > 1000 and r.error < r.plain_error
    assert forecast.forecast(table.where(F.lit(False))).count() == 0
