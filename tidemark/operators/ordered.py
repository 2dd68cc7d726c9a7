"""Exact positions within groups, without putting a whole group in one task.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task.  When one group holds a large share of the rows (a reseller account
with a third of all subscriptions or invoices) that task does most of the
job.  ``group_ranks`` gives the same exact 1-based positions, split up:

1. range-partition on (group, order) columns, so a hot group's rows are
   spread over several consecutive partitions in order, and write that
   assignment once (Parquet in the shared folder) so every later step sees
   the same pieces;
2. number the rows inside each (partition, group) piece -- a piece is never
   larger than one range partition;
3. count rows per (partition, group) piece and turn the counts into offsets
   with a running sum over pieces (at most one row per partition a group
   touches);
4. add the offset of its piece to each row's local position.

Positions turn ordered questions into equi-joins on (group, position):
"next row" is position + 1 and a median is the middle position(s).  Those
joins hash on the position too, so a hot group spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.settings import cut_lineage

RANK = "_rank"
GROUP_SIZE = "_group_size"


def null_safe_keys(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition equating ``cols`` with null equal to null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def group_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_rank`` (1-based position by ``order_cols``) and ``_group_size`` per group.

    ``order_cols`` should make the order total (end with a unique id) when
    the positions must be reproducible.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    # Range bounds come from sampling rows whose order after a shuffle can
    # vary, so the partition ids are written once (Parquet in the shared
    # folder) and both branches below read the same assignment.
    ranged = cut_lineage(
        df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order_cols).withColumn(
            "_pid", F.spark_partition_id()
        )
    )
    piece = ["_pid", *group_cols]
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(*piece).orderBy(*order_cols)))
    counts = ranged.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(*group_cols).orderBy("_pid")
    offsets = counts.select(
        *piece,
        F.coalesce(F.sum("_n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*group_cols)).alias(GROUP_SIZE),
    )
    o = offsets.alias("_o")
    joined = local.join(o, null_safe_keys(local, o, piece))
    keep = [local[c] for c in df.columns]
    return joined.select(
        *keep,
        (local["_local"] + o["_offset"]).cast("long").alias(RANK),
        o[GROUP_SIZE].cast("long").alias(GROUP_SIZE),
    )


def consecutive_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    carry: Sequence[str],
) -> DataFrame:
    """Each row paired with the next row of its group.

    Returns ``group_cols`` plus ``prev_<c>`` and ``next_<c>`` for each ``c`` in
    ``carry``; a group of n rows yields n - 1 pairs.
    """
    ranked = group_ranks(df, group_cols, order_cols).select(*group_cols, *carry, RANK)
    a = ranked.select(*group_cols, *[F.col(c).alias(f"prev_{c}") for c in carry], (F.col(RANK) + 1).alias("_pos"))
    b = ranked.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        *[F.col(c).alias(f"next_{c}") for c in carry],
        F.col(RANK).alias("_pos_b"),
    )
    cond = reduce(
        lambda x, y: x & y,
        [a[c].eqNullSafe(b[f"_g_{c}"]) for c in group_cols] + [a["_pos"] == b["_pos_b"]],
    )
    return a.join(b, cond).select(
        *[a[c] for c in group_cols], *[a[f"prev_{c}"] for c in carry], *[b[f"next_{c}"] for c in carry]
    )


def group_median(df: DataFrame, group_cols: Sequence[str], value: str, tiebreak: Sequence[str]) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the two middle ones.

    Null values are ignored.  Returns ``group_cols`` plus ``median`` (the
    average of two decimals keeps the decimal type, widened).
    """
    vals = df.filter(F.col(value).isNotNull())
    ranked = group_ranks(vals, group_cols, [value, *tiebreak])
    n = F.col(GROUP_SIZE)
    lo = F.floor((n + 1) / 2)
    hi = F.ceil((n + 1) / 2)
    middle = ranked.filter((F.col(RANK) == lo) | (F.col(RANK) == hi))
    return middle.groupBy(*group_cols).agg(F.avg(value).alias("median"), F.first(GROUP_SIZE).alias("n"))
