"""Change points of interval coverage, per key, by sweeping signed events.

``change_points`` reports, for every key and every bucket where some
interval starts or ends, how many intervals (or distinct items) are open
just before and just after it.  Overlap detection, islands of continuous
coverage and point-in-time counts all follow from those two numbers.

Events are summed per (key, bucket) with a map-side partial aggregate
before they are shuffled, so the per-key window that runs the sweep holds
at most one row per distinct bucket of the key -- bounded by the calendar,
not by how many intervals a key owns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid_intervals(
    intervals: DataFrame, keys: Sequence[str], cover_from: Column, cover_to: Column, item: Column | None = None
) -> DataFrame:
    """Rows as (keys, _from, _to, _item) with a start and a non-empty period; ``_to`` null is open."""
    iv = intervals.select(
        *keys,
        cover_from.alias("_from"),
        cover_to.alias("_to"),
        (item if item is not None else F.lit(None).cast("string")).alias("_item"),
    )
    return iv.filter(F.col("_from").isNotNull() & (F.col("_to").isNull() | (F.col("_to") > F.col("_from"))))


def item_transitions(iv: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """+1 where an item's coverage opens and -1 where it closes, per (keys, bucket).

    Several rows of one item (versions, repeats) may overlap; the item is
    counted once while any of them is open.  The window is partitioned by
    (keys, item), which holds at most two rows per bucket of one item.
    """
    keys = list(keys)
    items = iv.filter(F.col("_item").isNotNull())
    events = items.select(*keys, "_item", F.col("_from").alias(bucket), F.lit(1).alias("_d")).unionByName(
        items.filter(F.col("_to").isNotNull()).select(*keys, "_item", F.col("_to").alias(bucket), F.lit(-1).alias("_d"))
    )
    per_item = events.groupBy(*keys, "_item", bucket).agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(*keys, "_item").orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    opened = per_item.select(*keys, bucket, "_d", F.sum("_d").over(w).alias("_open"))
    return opened.select(
        *keys,
        bucket,
        ((F.col("_open") > 0).cast("int") - ((F.col("_open") - F.col("_d")) > 0).cast("int")).alias("_d"),
    ).filter(F.col("_d") != 0)


def change_points(
    intervals: DataFrame,
    keys: Sequence[str],
    cover_from: Column,
    cover_to: Column,
    item: Column | None = None,
    bucket: str = "bucket",
) -> DataFrame:
    """Per key and change bucket: ``open_before`` and ``open_after``.

    Counts intervals, or distinct non-null items when ``item`` is given.
    Every bucket where an interval starts appears, even when the net change
    there is zero (one period ends as the next begins).
    """
    keys = list(keys)
    iv = valid_intervals(intervals, keys, cover_from, cover_to, item)
    if item is None:
        events = iv.select(*keys, F.col("_from").alias(bucket), F.lit(1).alias("_d")).unionByName(
            iv.filter(F.col("_to").isNotNull()).select(*keys, F.col("_to").alias(bucket), F.lit(-1).alias("_d"))
        )
    else:
        starts = iv.select(*keys, F.col("_from").alias(bucket), F.lit(0).alias("_d"))
        events = item_transitions(iv, keys, bucket).unionByName(starts)
    per = events.groupBy(*keys, bucket).agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    return per.select(*keys, bucket, F.sum("_d").over(w).alias("open_after"), "_d").select(
        *keys, bucket, (F.col("open_after") - F.col("_d")).alias("open_before"), "open_after"
    )
