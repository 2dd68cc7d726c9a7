"""Interval coverage on a dense calendar grid, by signed deltas and running sums.

Question answered: for every (key, bucket) of a grid, which interval rows
cover the bucket?  A row covers buckets ``cover_from <= b < cover_to``
(``cover_to`` null means open for ever).  The operator returns, per grid row,
the summed value of the covering rows, how many rows cover it and how many
distinct items (for example subscription ids) cover it.

Why not a range join?  Joining the grid to the intervals on the key with an
inequality tests every (interval, bucket) pair of a key inside one task, so a
key holding a large share of the intervals (a reseller with many seats) turns
one task into the whole job.  Here each interval emits only two events,
``+value`` where it starts and ``-value`` where it ends.  Events are
pre-aggregated per (key, bucket) with a map-side partial aggregate, so a hot
key shrinks to at most one row per bucket before it is shuffled, and a
running sum per key over the grid turns the events back into coverage.  Cost
is O(intervals + grid) whatever the key distribution.

Distinct items need care: two versions of one item may overlap, and a plain
+1/-1 would count that item twice.  Per (key, item) the events are summed
into a running "open rows" count, and only its 0 -> positive and
positive -> 0 transitions are kept as +1/-1.  That window is partitioned by
(key, item), so each partition holds at most two rows per bucket.

Two forms:

* :func:`interval_coverage` fills a given (small) grid: grid rows and events
  share one window per key.
* :func:`coverage_segments` returns only the runs of buckets over which
  coverage is constant, for grids too large to shuffle (accounts x months):
  the caller expands each run in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.intervals import item_transitions


def interval_coverage(
    grid: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    bucket: str,
    cover_from: Column,
    cover_to: Column,
    value: Column,
    item: Column,
    last_bucket=None,
) -> DataFrame:
    """Add ``covered_value``, ``covered_rows`` and ``covered_items`` to each grid row.

    ``grid`` holds one row per (``keys``, ``bucket``).  ``intervals`` rows are
    matched to grid rows on ``keys`` (a null key is a value of its own, as in
    ``GROUP BY``; drop null keys beforehand when they must match nothing).
    ``last_bucket`` (a literal) lets events after the grid's end be dropped
    early instead of being shuffled.
    """
    keys = list(keys)
    iv = intervals.select(
        *keys,
        cover_from.alias("_from"),
        cover_to.alias("_to"),
        F.coalesce(value, F.lit(0)).alias("_value"),
        item.alias("_item"),
    ).filter(F.col("_from").isNotNull() & (F.col("_to").isNull() | (F.col("_to") > F.col("_from"))))
    if last_bucket is not None:
        iv = iv.filter(F.col("_from") <= F.lit(last_bucket))

    def in_range(c: str) -> Column:
        ok = F.col(c).isNotNull()
        return ok & (F.col(c) <= F.lit(last_bucket)) if last_bucket is not None else ok

    starts = iv.select(
        *keys, F.col("_from").alias(bucket), F.col("_value").alias("d_value"),
        F.lit(1).alias("d_rows"), F.lit(0).alias("d_items"),
    )
    ends = iv.filter(in_range("_to")).select(
        *keys, F.col("_to").alias(bucket), (-F.col("_value")).alias("d_value"),
        F.lit(-1).alias("d_rows"), F.lit(0).alias("d_items"),
    )

    # Distinct items: transitions of each item's open-row count.
    transitions = item_transitions(iv, keys, bucket).select(
        *keys,
        bucket,
        F.lit(0).cast(iv.schema["_value"].dataType).alias("d_value"),
        F.lit(0).alias("d_rows"),
        F.col("_d").alias("d_items"),
    )

    events = (
        starts.unionByName(ends)
        .unionByName(transitions)
        .groupBy(*keys, bucket)
        .agg(
            F.sum("d_value").alias("d_value"),
            F.sum("d_rows").alias("d_rows"),
            F.sum("d_items").alias("d_items"),
        )
        .withColumn("_is_grid", F.lit(False))
    )

    grid_cols = grid.columns
    combined = grid.withColumn("_is_grid", F.lit(True)).unionByName(events, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(bucket).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return combined.select(
        *grid_cols,
        "_is_grid",
        F.coalesce(F.sum("d_value").over(w), F.lit(0)).alias("covered_value"),
        F.coalesce(F.sum("d_rows").over(w), F.lit(0)).cast("long").alias("covered_rows"),
        F.coalesce(F.sum("d_items").over(w), F.lit(0)).cast("long").alias("covered_items"),
    ).filter(F.col("_is_grid")).drop("_is_grid")


def coverage_segments(
    keys: DataFrame,
    intervals: DataFrame,
    key_cols: Sequence[str],
    cover_from: Column,
    cover_to: Column,
    value: Column,
    item: Column,
    first_bucket,
    last_bucket,
) -> DataFrame:
    """Per key, the maximal runs of months over which coverage is constant.

    Returns ``key_cols`` plus ``seg_start`` (a month), ``seg_months`` (its
    length), ``covered_value``, ``covered_rows``, ``covered_items``, and for
    the month-over-month comparisons: ``prev_value`` and ``prev_months`` of
    the previous run, ``positive_before`` (some earlier run had value > 0)
    and ``positive_before_last`` (the same, ignoring the previous run).

    Every key of ``keys`` gets a run starting at ``first_bucket``; runs end
    after ``last_bucket``.  Only change points are shuffled and sorted (at
    most one per key plus two per interval), so expanding the runs into the
    dense key x month grid afterwards is a narrow ``explode`` with no shuffle.
    """
    key_cols = list(key_cols)
    iv = intervals.select(
        *key_cols,
        cover_from.alias("_from"),
        cover_to.alias("_to"),
        F.coalesce(value, F.lit(0)).alias("_value"),
        item.alias("_item"),
    ).filter(F.col("_from").isNotNull() & (F.col("_to").isNull() | (F.col("_to") > F.col("_from"))))
    iv = iv.filter(F.col("_from") <= F.lit(last_bucket))
    vtype = iv.schema["_value"].dataType
    in_range = F.col("_to").isNotNull() & (F.col("_to") <= F.lit(last_bucket))
    b = "_bucket"
    parts = [
        keys.select(*key_cols, F.lit(first_bucket).alias(b), F.lit(0).cast(vtype).alias("d_value"),
                    F.lit(0).alias("d_rows"), F.lit(0).alias("d_items")),
        iv.select(*key_cols, F.col("_from").alias(b), F.col("_value").alias("d_value"),
                  F.lit(1).alias("d_rows"), F.lit(0).alias("d_items")),
        iv.filter(in_range).select(*key_cols, F.col("_to").alias(b), (-F.col("_value")).alias("d_value"),
                                   F.lit(-1).alias("d_rows"), F.lit(0).alias("d_items")),
        item_transitions(iv, key_cols, b).filter(F.col(b) <= F.lit(last_bucket)).select(
            *key_cols, b, F.lit(0).cast(vtype).alias("d_value"), F.lit(0).alias("d_rows"), F.col("_d").alias("d_items")
        ),
    ]
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    # Events combine map-side first (a hot key shrinks to one row per month),
    # then the change points are spread by key over an explicit partition
    # count: the windows below reuse that partitioning, and adaptive execution
    # does not pack an explicitly sized repartition into a few tasks -- which
    # matters because the caller multiplies each run by its length.
    n = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changes = events.groupBy(*key_cols, b).agg(
        F.sum("d_value").alias("d_value"), F.sum("d_rows").alias("d_rows"), F.sum("d_items").alias("d_items")
    ).repartition(n, *key_cols)
    w = Window.partitionBy(*key_cols).orderBy(b)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    after_last = F.add_months(F.lit(last_bucket), 1)
    seg = changes.select(
        *key_cols,
        F.col(b).alias("seg_start"),
        F.sum("d_value").over(running).alias("covered_value"),
        F.sum("d_rows").over(running).cast("long").alias("covered_rows"),
        F.sum("d_items").over(running).cast("long").alias("covered_items"),
        F.months_between(F.coalesce(F.lead(b).over(w), after_last), F.col(b)).cast("int").alias("seg_months"),
    )
    positive = (F.col("covered_value") > 0).cast("int")
    ws = Window.partitionBy(*key_cols).orderBy("seg_start")
    return seg.select(
        "*",
        F.lag("covered_value").over(ws).alias("prev_value"),
        F.lag("seg_months").over(ws).alias("prev_months"),
        F.coalesce(F.max(positive).over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("boolean")
        .alias("positive_before"),
        F.coalesce(F.max(positive).over(ws.rowsBetween(Window.unboundedPreceding, -2)), F.lit(0)).cast("boolean")
        .alias("positive_before_last"),
    )
