"""Size-checked broadcasts.

A join side is hinted for broadcast only after its rows are counted, with
the count stopping one row past the bound; a larger side is returned as it
is, so the planner shuffles both sides (or adaptive execution broadcasts at
run time if the side turns out small in bytes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Rows a hinted broadcast may hold: rule tables, state lists, report
# calendars and user id lists are far below it.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_if_short(df: DataFrame, rows: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Like :func:`broadcast_if_small` for a frame whose row count is already known,
    such as one built from a user's list on the driver."""
    return F.broadcast(df) if rows <= max_rows else df
