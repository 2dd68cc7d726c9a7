"""How long subscriptions last, and which of their billing dates were missed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import month_start


def _months(since: Column, until: Column) -> Column:
    """Calendar months between two dates, days ignored."""
    return (F.year(until) - F.year(since)) * 12 + F.month(until) - F.month(since)


def plan_survival_curve(latest_subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """The share of each plan's subscriptions that survives every month after the start.

    The product-limit estimate: the rate falls in each month by the share of subscriptions
    still under observation that ended in it.  Subscriptions that run on count as observed
    up to ``as_of`` and never as ended, so they don't bias the rate.  All subscriptions are
    first counted by plan and life; what follows works on these few counts.
    """
    ended = F.coalesce(F.col("end_date") <= F.lit(as_of), F.lit(False))
    lives = latest_subscriptions.where(
        (F.col("start_date") <= F.lit(as_of)) & (F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    ).select(
        F.lower("plan_name").alias("plan_name"), ended.alias("_ended"),
        _months(F.col("start_date"), F.when(ended, F.col("end_date")).otherwise(F.lit(as_of))).alias("life"),
    )
    counts = lives.groupBy("plan_name", "life").agg(F.count("*").alias("_all"), F.count_if("_ended").alias("ended"))
    plan = Window.partitionBy("plan_name").orderBy("life")
    at_risk = F.sum("_all").over(plan.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    first = F.coalesce(F.lag("life").over(plan) + 1, F.lit(0))
    spans = counts.select("plan_name", "life", "ended", at_risk.alias("at_risk"), first.alias("_first"))
    # A month that is no subscription's life has the same number at risk as the next that is.
    months = spans.withColumn("months_since_start", F.explode(F.sequence("_first", "life"))).withColumn(
        "ended", F.when(F.col("months_since_start") == F.col("life"), F.col("ended")).otherwise(0)
    )
    by_month = Window.partitionBy("plan_name").orderBy("months_since_start").rowsBetween(Window.unboundedPreceding, 0)
    kept = 1 - F.col("ended").cast("double") / F.col("at_risk")
    return months.select(
        "plan_name", "months_since_start", "at_risk", "ended", F.product(kept).over(by_month).alias("survival_rate")
    )


def unbilled_periods(latest_subscriptions: DataFrame, latest_invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Billing dates up to ``as_of`` in whose month a subscription got no invoice.

    Due dates are counted from the start date, not from one another, so a plan that starts
    on the 31st falls due on the last day of shorter months and on the 31st again after
    them.  They meet the invoices on subscription and month.
    """
    step = F.when(F.lower("plan_interval") == "monthly", 1).when(F.lower("plan_interval") == "annual", 12)
    last = F.least(F.lit(as_of), F.date_sub("end_date", 1))
    due = (
        latest_subscriptions.withColumn("_step", step)
        .where(F.col("_step").isNotNull() & (F.col("start_date") <= last))
        .withColumn("_after", F.explode(F.sequence(F.lit(0), _months(F.col("start_date"), last), F.col("_step"))))
        .withColumn("due_date", F.expr("add_months(start_date, _after)"))
        .where(F.col("due_date") <= last)
    )
    billed = latest_invoices.where(F.col("invoice_date").isNotNull()).select(
        F.col("subscription_id").alias("_billed"), month_start(F.col("invoice_date")).alias("_month")
    ).distinct()
    same = (F.col("subscription_id") == F.col("_billed")) & (month_start(F.col("due_date")) == F.col("_month"))
    return due.join(billed, same, "left_anti").select(
        "subscription_id", "due_date", "account_id", F.col("plan_price").alias("unbilled_usd")
    )
