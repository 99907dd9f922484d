"""Pitch geometry as column expressions (105 x 68 m pitch, goals at y = 34)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PITCH_LENGTH = 105.0
PITCH_WIDTH = 68.0
GOAL_Y = 34.0
HALF_GOAL_WIDTH = 3.66


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def length(dx, dy) -> Column:
    dx, dy = _col(dx), _col(dy)
    return F.sqrt(dx * dx + dy * dy)


def action_distance(sx="start_x", sy="start_y", ex="end_x", ey="end_y") -> Column:
    """Euclidean length of an action, for every type."""
    return length(_col(ex) - _col(sx), _col(ey) - _col(sy))


def goal_side(x="start_x", field_length: float = PITCH_LENGTH) -> Column:
    """'left' on the half with x < length / 2, else 'right'."""
    return F.when(_col(x) < field_length / 2, F.lit("left")).otherwise(F.lit("right"))


def distance_to_goal(side="goal_side", ex="end_x", ey="end_y",
                     field_length: float = PITCH_LENGTH, goal_y: float = GOAL_Y) -> Column:
    """Distance from the end point to the goal centre of the named side."""
    gx = F.when(_col(side) == "left", F.lit(0.0)).otherwise(F.lit(field_length))
    return length(_col(ex) - gx, _col(ey) - goal_y)


def shot_angle_centered(side="goal_side", sx="start_x", sy="start_y", type_id="type_id",
                        shot_type: int = 11, field_length: float = PITCH_LENGTH,
                        goal_y: float = GOAL_Y) -> Column:
    """Angle in degrees to the goal centre line, only for plain shots."""
    dx = F.when(_col(side) == "right", field_length - _col(sx)).otherwise(_col(sx))
    angle = F.degrees(F.atan2(goal_y - _col(sy), dx))
    return F.when(_col(type_id) == shot_type, angle)


def polar_to_goal(x, y, field_length: float = PITCH_LENGTH, goal_y: float = GOAL_Y):
    """(distance, angle in radians) from a point to the right-hand goal centre."""
    gx = F.abs(field_length - _col(x))
    gy = F.abs(goal_y - _col(y))
    return length(gx, gy), F.atan2(gy, gx)


def mirror_x(x, field_length: float = PITCH_LENGTH) -> Column:
    return field_length - _col(x)


def mirror_y(y, field_width: float = PITCH_WIDTH) -> Column:
    return field_width - _col(y)
