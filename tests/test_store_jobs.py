"""Store, landing and export jobs against SQL, and their rerun behaviour."""

import os
import tempfile

import pytest

from touchline.plans import store_jobs as SJ
from touchline.sources import store


def _out():
    return tempfile.mkdtemp(prefix="store-test-")


def test_write_match_data(spark, odd_dir, compare):
    out = _out()
    compare(SJ.write_match_data(spark, odd_dir, out), odd_dir, SJ.STORED_ACTIONS_SQL, ["game_id", "action_id"])
    again = SJ.write_match_data(spark, odd_dir, out)
    compare(again, odd_dir, SJ.STORED_ACTIONS_SQL, ["game_id", "action_id"])
    games = spark.read.parquet(f"{out}/games")
    assert games.count() == games.distinct().count()
    assert any(n.startswith("competition_id=") for n in os.listdir(f"{out}/actions"))


def test_read_match_data(spark, sf_dir, compare):
    compare(SJ.read_match_data(spark, sf_dir, out_dir=_out()), sf_dir, SJ.BUSIEST_SEASON_ACTIONS_SQL,
            ["game_id", "action_id"])


def test_land_raw_events_and_rerun(spark, odd_dir, compare):
    out = _out()
    compare(SJ.land_raw_events(spark, odd_dir, out), odd_dir, SJ.LANDED_EVENTS_SQL, ["id"])
    compare(SJ.land_raw_events(spark, odd_dir, out), odd_dir, SJ.LANDED_EVENTS_SQL, ["id"])
    bad = SJ.quarantined_events(spark, odd_dir, out)
    assert bad.where("failed_rule IS NULL").count() == 0
    assert bad.count() > 0


def test_export_report_csv(spark, sf_dir, compare):
    out = _out()
    compare(SJ.export_report_csv(spark, sf_dir, out), sf_dir, SJ.EXPORTED_LEAGUE_TABLE_SQL,
            ["competition_id", "season_id", "team_id"])
    first = next(f for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    with open(os.path.join(out, first), encoding="utf-8") as fh:
        assert fh.readline().strip() == "competition_id,season_id,team_id,position,played,wins,draws,losses,gf,ga,gd,points"


def test_extract_dimensions(spark, odd_dir, compare):
    compare(SJ.extract_dimensions(spark, odd_dir, _out()), odd_dir, SJ.EVENT_PLAYER_DIMENSION_SQL, ["player_id"])


def test_extract_appearances_shape(spark, sf_dir):
    apps = SJ.extract_appearances(spark, sf_dir).toPandas()
    assert len(apps) > 0
    assert not apps.duplicated(["game_id", "player_id"]).any()
    assert (apps.minutes_played >= 0).all()
    starters = apps[apps.is_starter].groupby(["game_id", "team_id"]).size()
    assert (starters <= 11).all()


def test_a_stopped_upsert_leaves_every_game_old_and_can_be_repeated(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "games"), "game_id long, action_id long, note string"
    rows = lambda: sorted(map(tuple, store.read_game_store(spark, path).collect()), key=str)
    old = [(1, 0, "old"), (1, 1, "old"), (2, 0, "old"), (None, 5, "old")]
    store.write_game_store(spark.createDataFrame(old, schema), path)
    delivery = spark.createDataFrame([(1, 0, "new"), (3, 0, "new")], schema)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, "publish_version", stop)  # everything is written, nothing is switched
        with pytest.raises(KeyboardInterrupt):
            store.replace_games(spark, path, delivery)
    assert rows() == sorted(old, key=str)
    for _ in range(2):
        store.replace_games(spark, path, delivery)
        assert rows() == sorted([(1, 0, "new"), (2, 0, "old"), (3, 0, "new"), (None, 5, "old")], key=str)
