"""Name selection, profiling side outputs and small helpers."""

import pytest
from pyspark.sql import functions as F

from touchline.functions import clock
from touchline.plans import action_tables as A
from touchline.plans import match_tables as M


def test_unknown_names_fail_and_name_them(spark, sf_dir):
    with pytest.raises(M.UnknownNameError, match="No Such League"):
        M.select_games(spark, sf_dir, competition_names=["No Such League"])
    with pytest.raises(M.UnknownNameError, match="1999/2000"):
        M.select_games(spark, sf_dir, season_names=["1999/2000"])


def test_names_compare_exactly(spark, sf_dir):
    name = spark.read.parquet(f"{sf_dir}/competitions.parquet").first()["competition_name"]
    with pytest.raises(M.UnknownNameError):
        M.select_games(spark, sf_dir, competition_names=[name.upper() + " "])
    games = M.select_games(spark, sf_dir, competition_names=[name], season_names=None).toPandas()
    assert set(games.competition_name) <= {name}


def test_selected_seasons_with_games(spark, sf_dir):
    sel = M.competitions_with_games(spark, sf_dir).toPandas()
    games = spark.read.parquet(f"{sf_dir}/games.parquet").toPandas()
    have = set(zip(games.competition_id, games.season_id))
    assert all((c, s) in have for c, s in zip(sel.competition_id, sel.season_id))
    assert (sel.season_name == "2015/2016").all()


def test_rows_with_missing_match_profile(spark, odd_dir):
    rows = A.rows_with_missing(spark, odd_dir)
    prof = A.profile_table(spark, odd_dir).toPandas().set_index("column_name")
    assert rows.where(F.col("player_id").isNull()).count() == prof.loc["player_id", "n_missing"]
    assert rows.count() >= prof.n_missing.max()
    assert prof.loc["game_id", "n_missing"] == 0


def test_phase_edges(spark):
    df = spark.createDataFrame([(m,) for m in (0, 1, 15, 16, 45, 46, 90, 91, 120, 121)], "minute int")
    got = [r[0] for r in df.select(clock.match_phase()).collect()]
    assert got == [None, "0-15", "0-15", "16-30", "31-45", "46-60", "76-90", "91+", "91+", None]
    low = [r[0] for r in df.select(clock.match_phase(include_lowest=True)).collect()]
    assert low[0] == "0-15"
