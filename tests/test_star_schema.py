"""The star schema as a whole: unique keys and valid foreign keys."""

from pyspark.sql import functions as F

from touchline.plans import warehouse
from touchline.sources.tables import Feeds

KEYS = {
    "player_dim": ["comp_id", "player_id"],
    "team_dim": ["comp_id", "team_id"],
    "position_dim": ["position_id"],
    "season_dim": ["comp_id", "gw_id"],
    "gameweek_fact": ["comp_id", "gw_id", "player_id"],
    "player_match_fact": ["comp_id", "match_id", "player_id"],
    "team_match_fact": ["comp_id", "match_id"],
}


def test_keys_unique_and_references_resolve(spark, data_dir):
    t = warehouse.warehouse_tables(Feeds(spark, f"{data_dir}/odd"))
    for name, key in KEYS.items():
        df = t[name]
        assert df.count() == df.select(*key).distinct().count(), name
    players = t["player_dim"].select("comp_id", "player_id")
    teams = t["team_dim"].select("comp_id", "team_id")
    for fact in ("gameweek_fact", "player_match_fact"):
        f = t[fact]
        assert f.join(players, ["comp_id", "player_id"], "left_anti").count() == 0, fact
        assert f.where(F.col("team_id").isNotNull()).join(teams, ["comp_id", "team_id"], "left_anti").count() == 0
    positions = t["position_dim"].select("position_id")
    assert t["gameweek_fact"].where("position_id IS NOT NULL").join(positions, "position_id", "left_anti").count() == 0
