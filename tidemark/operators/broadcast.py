"""Broadcast a join side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, but it has to compute them: if
    ``df`` aggregates a large table, that table is read once more.  This pays where
    it saves the other side a shuffle.  Beyond the bound no hint is given and Spark
    picks a shuffle join (or adaptive execution converts it at run time from
    measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
