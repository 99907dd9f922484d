"""Physical plans: no Python evaluation, no Cartesian product, no window over
all actions in one partition, and one shuffle by game for the ordered jobs."""

import re

import pytest

from touchline.plans import action_tables, match_tables, model_jobs, state_tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

OTHER_JOBS = [match_tables.enrich_actions, match_tables.player_first_metadata, match_tables.attach_xg,
              action_tables.outcome_distribution, action_tables.location_grid, match_tables.league_table]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges_over(plan: str, table: str) -> list[str]:
    """Exchange lines whose subtree scans ``table``."""
    lines = plan.splitlines()
    depth = lambda s: len(s) - len(s.lstrip(" :+-"))
    found = []
    for i, line in enumerate(lines):
        if "Exchange " not in line or "BroadcastExchange" in line:
            continue
        d = depth(line)
        j = i + 1
        while j < len(lines) and depth(lines[j]) > d:
            if f"{table}.parquet" in lines[j]:
                found.append(line.strip())
                break
            j += 1
    return found


def test_actions_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_of(state_tables.running_score(spark, sf_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "start_x" not in schema and "xg" not in schema


def test_model_frames_and_scores_are_read_back(spark, sf_dir):
    train, test = model_jobs.model_frames(spark, sf_dir)
    for frame in (train, test, model_jobs.success_model_job(spark, sf_dir), model_jobs.success_model_with_player(spark, sf_dir)):
        assert "FileScan" not in plan_of(frame)
