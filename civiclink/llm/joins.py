"""Joins against tables whose size is known only at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table of a few narrow columns with at most this many rows takes some megabytes.
BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, marked for broadcast if it has at most ``rows`` rows; larger ones join by shuffle."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
