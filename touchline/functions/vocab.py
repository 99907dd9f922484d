"""Vocabularies of the action table and lookups from id to name.

Lookups are literal arrays indexed inside the expression, so naming an action
needs no join and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action type names, indexed by type_id 0..22.
ACTION_TYPES = [
    "pass", "cross", "throw_in", "freekick_crossed", "freekick_short",
    "corner_crossed", "corner_short", "take_on", "foul", "tackle",
    "interception", "shot", "shot_penalty", "shot_freekick", "keeper_save",
    "keeper_claim", "keeper_punch", "keeper_pick_up", "clearance", "bad_touch",
    "non_action", "dribble", "goalkick",
]

# Result names, indexed by result_id 0..5.
RESULTS = ["fail", "success", "offside", "owngoal", "yellow_card", "red_card"]

# Body part names, indexed by bodypart_id 0..5.
BODYPARTS = ["foot", "head", "other", "head/other", "foot_left", "foot_right"]

# Extra atomic action types, indexed from type_id 23.
ATOMIC_EXTRA_TYPES = ["receival", "out", "offside", "goal", "owngoal",
                      "yellow_card", "red_card", "corner", "freekick"]
ATOMIC_TYPES = ACTION_TYPES + ATOMIC_EXTRA_TYPES

SHOT_TYPES = (11, 12, 13)
PASS_LIKE_TYPES = (0, 1, 2, 3, 4, 5, 6, 18, 22)
TYPE = {name: i for i, name in enumerate(ACTION_TYPES)}
ATOMIC_TYPE = {name: i for i, name in enumerate(ATOMIC_TYPES)}
RESULT = {name: i for i, name in enumerate(RESULTS)}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(names: list[str], id_col) -> Column:
    """Name for an id from a literal vocabulary; NULL for NULL or unknown ids."""
    idx = _col(id_col)
    arr = F.array(*[F.lit(n) for n in names])
    return F.when((idx >= 0) & (idx < len(names)),
                  F.element_at(arr, (idx + 1).cast("int")))


def type_name(id_col="type_id") -> Column:
    return lookup(ACTION_TYPES, id_col)


def atomic_type_name(id_col="type_id") -> Column:
    return lookup(ATOMIC_TYPES, id_col)


def result_name(id_col="result_id") -> Column:
    return lookup(RESULTS, id_col)


def bodypart_name(id_col="bodypart_id") -> Column:
    return lookup(BODYPARTS, id_col)


def sql_lookup(names: list[str], id_expr: str) -> str:
    """The same lookup as a portable SQL CASE expression (used by test SQL)."""
    arms = " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(names))
    return f"(CASE {id_expr} {arms} END)"
