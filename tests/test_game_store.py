"""A store of game versions: whole games old or new, stops, and merges."""

import pytest

from touchline.sources import store

SCHEMA = "game_id long, action_id long, value int"


def test_versions_merge_and_survive_a_stop(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    rows = lambda: sorted(map(tuple, store.read_game_store(spark, path).collect()), key=str)
    frame = lambda *found: spark.createDataFrame(found, SCHEMA)
    double = lambda df: df.selectExpr("game_id", "action_id", "2 * value AS value")
    store.write_game_store(frame((1, 0, 1), (1, 1, 1), (2, 0, 1), (None, 0, 1)), path)
    store.revalue_games(spark, path, frame((1, 0, 5)), double)
    want = [(1, 0, 10), (2, 0, 1), (None, 0, 1)]
    assert rows() == want
    # a run stopped before its version is published changes nothing
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "publish_version", lambda *args: 1 / 0)
        for job in (lambda: store.merge_versions(spark, path), lambda: store.revalue_games(spark, path, frame((2, 0, 9)), double)):
            with pytest.raises(ZeroDivisionError):
                job()
    assert rows() == want
    store.merge_versions(spark, path)
    assert rows() == want and store._current_versions(spark, path) == [2]
    store.revalue_games(spark, path, frame((2, 0, 9), (3, 0, 4)), double)
    assert rows() == [(1, 0, 10), (2, 0, 18), (3, 0, 8), (None, 0, 1)]
