"""Match clock: minute, fifteen-minute phase and clock labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Right-closed phase edges in minutes and their labels.
PHASE_EDGES = [0, 15, 30, 45, 60, 75, 90, 120]
PHASE_LABELS = ["0-15", "16-30", "31-45", "46-60", "61-75", "76-90", "91+"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_minute(period="period_id", seconds="time_seconds") -> Column:
    """45 x (period - 1) + whole minutes of the period; stoppage time overlaps."""
    return (45 * (_col(period) - 1) + F.floor(_col(seconds) / 60)).cast("int")


def match_phase(minute="minute", include_lowest: bool = False) -> Column:
    """Right-closed bins of the minute; minute 0 (unless include_lowest) and > 120 get NULL."""
    m = _col(minute)
    expr = None
    for i, label in enumerate(PHASE_LABELS):
        lo, hi = PHASE_EDGES[i], PHASE_EDGES[i + 1]
        cond = ((m >= lo) if (include_lowest and i == 0) else (m > lo)) & (m <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def phase_order(phase="phase") -> Column:
    p = _col(phase)
    expr = None
    for i, label in enumerate(PHASE_LABELS):
        expr = F.when(p == label, F.lit(i + 1)) if expr is None else expr.when(p == label, F.lit(i + 1))
    return expr


def clock_label(seconds="time_seconds") -> Column:
    """'<m>m<s>s' with whole minutes and seconds of the period, no padding."""
    s = _col(seconds)
    return F.format_string("%dm%ds", F.floor(s / 60).cast("long"),
                           F.pmod(F.floor(s), F.lit(60)).cast("long"))


def goal_caption(date="game_date", home="home_team_name", home_score="home_score", away_score="away_score",
                 away="away_team_name", minute="minute") -> Column:
    """'<date> <home> <h>-<a> <away> <minute + 1>'' for a goal picture or table; NULL if a part is missing."""
    number = lambda c: _col(c).cast("long").cast("string")
    return F.concat(F.date_format(_col(date), "yyyy-MM-dd HH:mm:ss"), F.lit(" "), _col(home), F.lit(" "), number(home_score),
                    F.lit("-"), number(away_score), F.lit(" "), _col(away), F.lit(" "), (_col(minute) + 1).cast("string"), F.lit("'"))


def action_label(game="game_id", action="action_id") -> Column:
    """'<game>_<action>', a readable id for display (the key stays the two columns)."""
    return F.concat_ws("_", _col(game).cast("string"), _col(action).cast("string"))
