"""Writing the warehouse: re-runs, also after a stop, leave the same tables, a
refresh replaces only its season, and the CSV export reads back whole."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from touchline.plans import backup, detail, history, refresh, warehouse
from touchline.sources import store
from touchline.sources.tables import Feeds


def _rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


def _stored(spark, root):
    tables = [*warehouse.FACTS, "player_dim", "team_dim", "position_dim", "season_dim", "fixture_dim"]
    return {name: _rows(warehouse.stored_table(spark, root, name)) for name in tables}


def test_refresh_replaces_only_the_live_season(spark, data_dir):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    root = tempfile.mkdtemp(prefix="wh-")
    warehouse.store_history(feeds, root)
    hist = _rows(history.build_history(feeds))
    assert _rows(warehouse.stored_table(spark, root, "gameweek_fact").drop("season_year")) == hist
    for _ in range(2):
        warehouse.store_season(Feeds(spark, feeds.base), root)
        fact = warehouse.stored_table(spark, root, "gameweek_fact")
        assert _rows(fact.drop("season_year")) == _rows(refresh.refresh_season(feeds))
        earlier = fact.where("season_year <> 2025").select(*history.HISTORY_FACT_COLUMNS)
        assert _rows(earlier) == hist
    seasons = {p for p in os.listdir(f"{root}/gameweek_fact/version=00000003") if p.startswith("season_year=")}
    assert seasons == {"season_year=2025"}


def test_stored_fact_keeps_rows_without_a_gameweek(spark, data_dir):
    feeds = Feeds(spark, f"{data_dir}/odd")
    root = tempfile.mkdtemp(prefix="wh-")
    warehouse.store_season(feeds, root)
    fact = warehouse.stored_table(spark, root, "gameweek_fact")
    assert fact.where("gw_id IS NULL").count() > 0
    assert _rows(fact.drop("season_year")) == _rows(refresh.refresh_season(feeds))


def test_stopped_writes_leave_the_same_tables(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    whole, root = tempfile.mkdtemp(prefix="wh-"), tempfile.mkdtemp(prefix="wh-")
    warehouse.store_warehouse(Feeds(spark, folder), whole)
    want = _stored(spark, whole)
    publish = store.publish

    def stopping_at(table):
        def write(df, path, partition_by=None):
            version = publish(df, path, partition_by)
            if path.endswith(table):  # stopped before this version was complete
                last = max(v for v in os.listdir(path) if v.startswith("version="))
                os.remove(f"{path}/{last}/_SUCCESS")
                raise InterruptedError(table)
            return version
        return write

    for table in ("team_dim", "gameweek_fact"):  # a first write, then a later one
        monkeypatch.setattr(store, "publish", stopping_at(table))
        with pytest.raises(InterruptedError):
            warehouse.store_warehouse(Feeds(spark, folder), root)
        if table == "team_dim":
            assert warehouse.stored_table(spark, root, "player_dim") is None
        else:  # readers still see the whole set of the run before
            assert _stored(spark, root) == want
        monkeypatch.setattr(store, "publish", publish)
        warehouse.store_warehouse(Feeds(spark, folder), root)
        assert _stored(spark, root) == want


def test_csv_export_reads_back(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    tables = warehouse.warehouse_tables(Feeds(spark, folder))
    out = tempfile.mkdtemp(prefix="csv-")
    counts = {r.table_name: r.rows for r in warehouse.export_csv(Feeds(spark, folder), out).collect()}
    for name, df in tables.items():
        assert counts[name] == df.count(), name
    back = spark.read.option("header", True).option("escape", '"').csv(os.path.join(out, "player_dim"))
    assert back.columns == tables["player_dim"].columns
    text = tables["player_dim"].select(*[F.col(c).cast("string") for c in back.columns])
    assert _rows(back) == _rows(text)
    assert store.exists(spark, os.path.join(out, "team_dim"))


def test_tables_written_together_count_together(spark):
    root, row = tempfile.mkdtemp(prefix="wh-"), lambda *r: spark.createDataFrame([r], "k int, year int")
    tables = lambda: store.TableSet(spark, root, {"fact": "year"})
    first = tables()
    first.write("dim", row(1, 0))
    first.write("fact", row(1, 2020))
    assert tables().read("dim") is None and first.read("dim").first().k == 1
    first.commit()
    stopped, second = tables(), tables()
    stopped.write("fact", row(7, 2022))
    stopped.write("dim", row(7, 0))
    second.write("fact", row(2, 2021))
    assert _rows(tables().read("fact")) == [(1, 2020)] and _rows(tables().read("dim")) == [(1, 0)]
    second.commit()
    assert _rows(tables().read("fact")) == [(1, 2020), (2, 2021)] and _rows(tables().read("dim")) == [(1, 0)]


def test_audit_counts_repeats_and_orphans(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    tables = warehouse.open_warehouse(spark, root)
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    tables.write("player_dim", frame([(1, 1), (1, 2), (2, 3)], "comp_id bigint, player_id bigint"))
    tables.write("team_dim", frame([(1, 1), (1, 1)], "comp_id bigint, team_id bigint"))
    tables.write("position_dim", frame([(1,)], "position_id bigint"))
    tables.write("season_dim", frame([(1, 202007), (1, 202101)], "comp_id bigint, gw_id bigint"))
    tables.write("fixture_dim", frame([(1, 20200102, 202007, 1, 5, 2020)],
                                      "comp_id bigint, match_id bigint, gw_id bigint, home_team_id bigint, away_team_id bigint, season_year int"))
    fact = [(1, 202007, 1, 20200102, 1, 1), (1, 202007, 1, 20200102, 1, 1), (1, 202101, 3, None, None, 1), (1, None, 2, 20200102, None, None),
            (1, None, 2, None, None, 9), (2, None, 3, None, 1, None)]
    tables.write("gameweek_fact", frame([(*r, 0) for r in fact], "comp_id bigint, gw_id bigint, player_id bigint, match_id bigint, "
                                        "team_id bigint, position_id bigint, season_year int"))
    tables.commit()
    assert set(map(tuple, warehouse.audit(spark, root).collect())) == {
        ("player_dim", "none", 3, 0, 0), ("team_dim", "none", 2, 1, 0), ("position_dim", "none", 1, 0, 0),
        ("season_dim", "2020-21", 1, 0, 0), ("season_dim", "2021-22", 1, 0, 0), ("fixture_dim", "2020-21", 1, 0, 1),
        ("gameweek_fact", "2020-21", 3, 1, 0), ("gameweek_fact", "2021-22", 1, 0, 1), ("gameweek_fact", "none", 2, 0, 2)}


def test_reconciled_player_matches_come_with_their_reports(spark, data_dir):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    root = tempfile.mkdtemp(prefix="wh-")
    warehouse.store_player_matches(feeds, root)
    fact = warehouse.stored_table(spark, root, "player_match_fact")
    assert _rows(fact.drop("season_year")) == _rows(backup.reconcile_player_matches(feeds))
    for name, rows in (("player_match_profile", detail.null_zero_profile(feeds)),
                       ("page_parse_errors", backup.page_parse_errors(feeds)),
                       ("unmapped_team_names", backup.unmapped_team_names(feeds)),
                       ("unmatched_page_players", backup.unmatched_page_players(feeds))):
        assert _rows(warehouse.stored_table(spark, root, name)) == _rows(rows), name
