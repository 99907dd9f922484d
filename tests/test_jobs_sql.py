"""Library jobs against their SQL statements, on the scaled tables and on the
small tables with nulls, copies and repeated keys."""

import pytest

from touchline.plans import action_tables as A
from touchline.plans import match_tables as M
from touchline.plans import shot_metrics as S
from touchline.plans import model_jobs as MJ
from touchline.plans import state_tables as G

CASES = [
    (M.enrich_games, M.ENRICH_GAMES_SQL, ["game_id"]),
    (M.fixture_list, M.FIXTURE_LIST_SQL, ["game_id"]),
    (M.team_game_rows, M.TEAM_GAME_ROWS_SQL, ["game_id", "is_home"]),
    (M.league_table, M.LEAGUE_TABLE_SQL, ["competition_id", "season_id", "team_id"]),
    (M.select_games, M.SELECT_GAMES_SQL, ["game_id"]),
    (M.search_players, M.SEARCH_PLAYERS_SQL, ["player_id"]),
    (M.position_group, M.POSITION_GROUP_SQL, ["game_id", "player_id", "position_group"]),
    (M.minutes_from_lineups, M.MINUTES_FROM_LINEUPS_SQL, ["player_id"]),
    (M.minutes_from_actions, M.MINUTES_FROM_ACTIONS_SQL, ["player_id"]),
    (M.player_first_metadata, M.PLAYER_FIRST_METADATA_SQL, ["player_id"]),
    (M.enrich_actions, M.ENRICH_ACTIONS_SQL, ["game_id", "action_id"]),
    (M.attach_xg, M.ATTACH_XG_SQL, ["game_id", "action_id"]),
    (M.team_xg_table, M.TEAM_XG_TABLE_SQL, ["competition_id", "season_id", "team_id"]),
    (A.action_geometry, A.ACTION_GEOMETRY_SQL, ["game_id", "action_id"]),
    (A.match_clock, A.MATCH_CLOCK_SQL, ["game_id", "action_id"]),
    (A.situation_type, A.SITUATION_TYPE_SQL, ["game_id", "action_id"]),
    (A.shot_features, A.SHOT_FEATURES_SQL, ["game_id", "action_id"]),
    (A.binary_outcome, A.BINARY_OUTCOME_SQL, ["game_id", "action_id"]),
    (A.success_model_frame, A.SUCCESS_MODEL_FRAME_SQL, ["game_id", "action_id"]),
    (A.outcome_distribution, A.OUTCOME_DISTRIBUTION_SQL, ["type_id", "result_id"]),
    (A.profile_table, A.PROFILE_TABLE_SQL, ["column_name"]),
    (A.location_grid, A.LOCATION_GRID_SQL, ["x_bin", "y_bin"]),
    (A.goals_by_phase, A.GOALS_BY_PHASE_SQL, ["phase"]),
    (A.action_before_goal, A.ACTION_BEFORE_GOAL_SQL, ["type_id"]),
    (A.goal_buildup, A.GOAL_BUILDUP_SQL, ["game_id", "offset"]),
    (A.find_goals, A.FIND_GOALS_SQL, ["game_id", "action_id"]),
    (A.counterfactual_results, A.COUNTERFACTUAL_RESULTS_SQL, ["scenario", "game_id", "action_id"]),
    (A.restrict_to_split, A.RESTRICT_TO_SPLIT_SQL, ["mode", "game_id", "action_id"]),
    (G.game_states, G.GAME_STATES_SQL, ["game_id", "action_id"]),
    (G.state_deltas, G.STATE_DELTAS_SQL, ["game_id", "action_id"]),
    (G.location_polar_features, G.LOCATION_POLAR_FEATURES_SQL, ["game_id", "action_id"]),
    (G.indicator_features, G.INDICATOR_FEATURES_SQL, ["game_id", "action_id"]),
    (G.running_score, G.RUNNING_SCORE_SQL, ["game_id", "action_id"]),
    (G.vaep_labels, G.VAEP_LABELS_SQL, ["game_id", "action_id"]),
    (G.override_result_features, G.OVERRIDE_RESULT_FEATURES_SQL, ["scenario", "game_id", "action_id"]),
    (S.brier_score, S.BRIER_SCORE_SQL, ["type_id"]),
    (S.log_loss, S.LOG_LOSS_SQL, ["type_id"]),
    (S.roc_auc, S.ROC_AUC_SQL, ["type_id"]),
    (S.normalized_metrics, S.NORMALIZED_METRICS_SQL, ["type_id"]),
    (S.roc_curve, S.ROC_CURVE_SQL, ["threshold"]),
    (S.classification_report, S.CLASSIFICATION_REPORT_SQL, ["type_id"]),
    (S.dummy_baselines, S.DUMMY_BASELINES_SQL, ["strategy"]),
    (MJ.encode_categories, MJ.ENCODE_CATEGORIES_SQL, ["column_name", "code"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_sql(spark, sf_dir, odd_dir, compare, job, sql, keys, which):
    d = sf_dir if which == "sf" else odd_dir
    compare(job(spark, d), d, sql, keys, tol=1e-9)
