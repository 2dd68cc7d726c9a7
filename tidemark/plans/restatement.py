"""Revenue of closed months, as it was known at their close and as it is known now.

Two time axes meet here.  A loaded version is known from its load until a newer version
of its subscription replaces it, and its subscription runs from its start to its end.
Both are measured on the last day of a month, so a version counts in exactly the months
in which the two intervals overlap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import MRR_TYPE, month_start, monthly_amount
from tidemark.plans.timeline import MonthCalendar, month_spine


def month_close_restatement(raw_subscriptions: DataFrame, cal: MonthCalendar, as_of: dt.date) -> DataFrame:
    """Per closed month: revenue known at its close, revenue known on ``as_of``, and how many accounts differ.

    Every version adds its revenue where it starts to count and takes it back where it stops.
    These changes are summed to one row per account and month before any account is put
    in order, so an account with very many subscriptions has no more rows than months.
    """
    versions = raw_subscriptions.where(F.to_date("loaded_at") <= F.lit(as_of)).dropDuplicates(
        ["subscription_id", "loaded_at"]
    ).select(
        "account_id", "start_date", "end_date",
        F.coalesce(monthly_amount(F.col("plan_price"), F.lower("plan_interval")), F.lit(0)).cast(MRR_TYPE).alias("mrr"),
        F.to_date("loaded_at").alias("known_from"),
        F.to_date(F.lead("loaded_at").over(Window.partitionBy("subscription_id").orderBy("loaded_at"))).alias("known_to"),
    ).where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull())

    def steps(rows: DataFrame, first, last, amount: str) -> DataFrame:
        """The months in which the rows' revenue starts (+) and stops (-) to count in ``amount``."""
        ranges = rows.select("account_id", "mrr", month_start(first).alias("first"), month_start(last).alias("last")).where(
            F.col("last").isNull() | (F.col("last") > F.col("first"))
        )
        ends = F.array(
            F.struct(F.col("first").alias("month"), F.col("mrr").alias(amount)),
            F.struct(F.col("last").alias("month"), (-F.col("mrr")).cast(MRR_TYPE).alias(amount)),
        )
        return ranges.select("account_id", F.inline(ends)).where("month IS NOT NULL")

    start, end = F.col("start_date"), F.col("end_date")
    at_close = steps(versions, F.greatest(start, "known_from"), F.least(end, "known_to"), "at_close")
    now = steps(versions.where("known_to IS NULL"), start, end, "now")
    changes = at_close.unionByName(now, allowMissingColumns=True).groupBy("account_id", "month").agg(
        F.coalesce(F.sum("at_close"), F.lit(0)).alias("at_close"), F.coalesce(F.sum("now"), F.lit(0)).alias("now")
    )
    by_month = Window.partitionBy("account_id").orderBy("month")
    differs = (F.sum(F.col("now") - F.col("at_close")).over(by_month) != 0).cast("int")
    flagged = changes.withColumn("differs", differs)
    before = F.coalesce(F.lag("differs").over(by_month), F.lit(0))
    monthly = flagged.withColumn("restated", F.col("differs") - before).groupBy("month").agg(
        F.sum("at_close").alias("at_close"), F.sum("now").alias("now"), F.sum("restated").alias("restated")
    )
    # One row per calendar month is left to add up.
    so_far = Window.orderBy("month_start")
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0))
    return (
        month_spine(raw_subscriptions.sparkSession, cal).where(F.col("month_end") < F.lit(as_of))
        .join(monthly, F.col("month_start") == F.col("month"), "left")
        .select(
            "month_start", total("at_close").cast(MRR_TYPE).alias("mrr_at_close"), total("now").cast(MRR_TYPE).alias("mrr_now"),
            total("restated").cast("long").alias("restated_accounts"),
        )
        .select(
            "month_start", "mrr_at_close", "mrr_now",
            (F.col("mrr_now") - F.col("mrr_at_close")).cast(MRR_TYPE).alias("restatement"), "restated_accounts",
        )
    )
