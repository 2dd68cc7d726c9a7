"""Per-account sequences of subscriptions: overlaps, islands and plan changes.

These questions are ordered per account, and one reseller account may own a
large share of all subscriptions.  None of them sorts a whole account in one
task: overlaps and islands sweep pre-aggregated change points (bounded by
distinct dates), and consecutive pairs come from skew-safe group positions
(see :mod:`tidemark.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import monthly_amount
from tidemark.operators.intervals import change_points
from tidemark.operators.ordered import consecutive_pairs


def _periods(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.filter(F.col("account_id").isNotNull() & F.col("start_date").isNotNull())


def overlapping_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Accounts where two different subscription ids are open on the same day.

    Periods are [start, end); back-to-back periods do not overlap, and rows
    of one id (repeats, versions) are counted once.
    """
    cp = change_points(
        _periods(subscriptions), ["account_id"], F.col("start_date"), F.col("end_date"),
        item=F.col("subscription_id"),
    )
    return cp.filter(F.col("open_after") >= 2).select("account_id").distinct()


def account_activity_islands(subscriptions: DataFrame) -> DataFrame:
    """Continuous coverage periods per account, merging overlapping and touching periods."""
    periods = _periods(subscriptions)
    cp = change_points(periods, ["account_id"], F.col("start_date"), F.col("end_date"), bucket="day")
    opens = (F.col("open_before") == 0) & (F.col("open_after") > 0)
    closes = (F.col("open_before") > 0) & (F.col("open_after") == 0)
    w = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    numbered = cp.select("account_id", "day", opens.alias("_opens"), closes.alias("_closes"),
                         F.sum(opens.cast("int")).over(w).alias("island_no"))
    islands = numbered.groupBy("account_id", "island_no").agg(
        F.min(F.when(F.col("_opens"), F.col("day"))).alias("island_start"),
        F.max(F.when(F.col("_closes"), F.col("day"))).alias("island_end"),
    )
    # Each period starts on a change point of its own island: an equi-join on
    # (account, start day) places it, spreading a large account over its days.
    valid = periods.filter(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    placed = valid.select("account_id", F.col("start_date").alias("day"), "subscription_id").join(
        numbered.select("account_id", "day", "island_no"), ["account_id", "day"]
    )
    counts = placed.groupBy("account_id", "island_no").agg(F.count_distinct("subscription_id").alias("subscription_count"))
    return islands.join(counts, ["account_id", "island_no"], "left").select(
        "account_id", "island_start", "island_end",
        F.coalesce(F.col("subscription_count"), F.lit(0)).cast("long").alias("subscription_count"),
    )


def _latest_periods(latest_subscriptions: DataFrame) -> DataFrame:
    return _periods(latest_subscriptions).select(
        "account_id", "subscription_id",
        F.lower(F.col("plan_name")).alias("plan"),
        monthly_amount(F.col("plan_price"), F.lower(F.col("plan_interval"))).alias("mrr"),
        "start_date", "end_date",
    )


def subscription_pairs(latest_subscriptions: DataFrame) -> DataFrame:
    """Consecutive subscriptions per account, ordered by start date then id."""
    return consecutive_pairs(
        _latest_periods(latest_subscriptions),
        ["account_id"],
        ["start_date", "subscription_id"],
        carry=["subscription_id", "plan", "mrr", "start_date", "end_date"],
    )


def plan_transition_matrix(latest_subscriptions: DataFrame) -> DataFrame:
    """Counts of consecutive subscription pairs by plan before and after."""
    pairs = subscription_pairs(latest_subscriptions)
    return pairs.groupBy(F.col("prev_plan").alias("from_plan"), F.col("next_plan").alias("to_plan")).agg(
        F.count(F.lit(1)).alias("transition_count"), F.count_distinct("account_id").alias("account_count")
    )


def subscription_change_events(latest_subscriptions: DataFrame) -> DataFrame:
    """One event per consecutive pair: upgrade/downgrade/lateral and overlap/back-to-back/gap."""
    p = subscription_pairs(latest_subscriptions)
    change = (
        F.when(F.col("prev_mrr").isNull() | F.col("next_mrr").isNull(), F.lit(None).cast("string"))
        .when(F.col("next_mrr") > F.col("prev_mrr"), "upgrade")
        .when(F.col("next_mrr") < F.col("prev_mrr"), "downgrade")
        .otherwise("lateral")
    )
    link = (
        F.when(F.col("prev_end_date").isNull() | (F.col("prev_end_date") > F.col("next_start_date")), "overlap")
        .when(F.col("prev_end_date") == F.col("next_start_date"), "back_to_back")
        .otherwise("gap")
    )
    return p.select(
        "account_id",
        F.col("prev_subscription_id").alias("from_subscription_id"),
        F.col("next_subscription_id").alias("to_subscription_id"),
        change.alias("change_type"),
        link.alias("link_type"),
        F.when(link == "gap", F.datediff("next_start_date", "prev_end_date")).cast("int").alias("gap_days"),
    )
