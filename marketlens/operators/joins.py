"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows we ship to every executor for a lookup table.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The rows are counted on ``bound`` when given: a frame with at least as
    many rows as ``df`` (for example the stored table that ``df``
    deduplicates), whose count Parquet answers from file footers alone.
    Beyond the bound the frame is returned unmarked and the planner chooses
    a shuffled join, so the plan stays valid whatever the table grows to.
    """
    counted = df if bound is None else bound
    return F.broadcast(df) if counted.count() <= max_rows else df
