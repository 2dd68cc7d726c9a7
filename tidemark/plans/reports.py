"""Revenue reports over the subscription and account-month facts.

Reports read marts only.  Aggregations are written so Spark can combine
map-side (sums, counts, ``bool_or``) before any shuffle, and joins happen
after aggregation, on one row per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import MRR_TYPE, round_pct
from tidemark.plans.timeline import MOVING_CATEGORIES, MonthCalendar, month_totals

TOTAL_LABEL = "TOTAL"
NET_LABEL = "net_mrr_change"


def _mrr_sum(c) -> F.Column:
    return F.sum(c).cast(MRR_TYPE)


def current_mrr_by_plan(fct_subscription: DataFrame) -> DataFrame:
    """MRR and number of active subscriptions per plan, largest MRR first."""
    return (
        fct_subscription.filter(F.col("is_active"))
        .groupBy("plan_name")
        .agg(_mrr_sum("mrr_amount").alias("mrr"), F.count(F.lit(1)).alias("active_subscription_count"))
        .orderBy(F.desc_nulls_last("mrr"), F.asc_nulls_last("plan_name"))
    )


def current_mrr_with_total(fct_subscription: DataFrame) -> DataFrame:
    """The plan report plus a ``TOTAL`` row, from one ``rollup`` pass.

    The total is labelled with ``grouping()``, not ``coalesce``, so a null
    plan stays its own row.  With no active subscription there is no row at all.
    """
    rolled = (
        fct_subscription.filter(F.col("is_active"))
        .rollup("plan_name")
        .agg(
            _mrr_sum("mrr_amount").alias("mrr"),
            F.count(F.lit(1)).alias("active_subscription_count"),
            F.grouping("plan_name").alias("_is_total"),
        )
    )
    return rolled.select(
        F.when(F.col("_is_total") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("plan_name")).alias("plan_name"),
        "mrr",
        "active_subscription_count",
        "_is_total",
    ).orderBy("_is_total", F.desc_nulls_last("mrr"), F.asc_nulls_last("plan_name")).drop("_is_total")


def account_current_mrr(fct_subscription: DataFrame) -> DataFrame:
    """Per account (null included): current MRR, active and total subscription counts."""
    zero = F.lit(0).cast(MRR_TYPE)
    return fct_subscription.groupBy("account_id").agg(
        F.coalesce(_mrr_sum(F.when(F.col("is_active"), F.col("mrr_amount"))), zero).alias("current_mrr"),
        F.count_if(F.col("is_active")).alias("active_subscription_count"),
        F.count(F.lit(1)).alias("subscription_count"),
    )


def top_accounts_by_mrr(account_mrr: DataFrame, top_n: int = 100) -> DataFrame:
    """The ``top_n`` accounts by current MRR (ties by id); a top-k report."""
    return ranked_top(account_mrr.filter(F.col("account_id").isNotNull()), "current_mrr", top_n).select(
        "rank", "account_id", "current_mrr"
    )


def ranked_top(per_account: DataFrame, measure: str, top_n: int) -> DataFrame:
    """The ``top_n`` rows by ``measure`` descending, ties by ``account_id``, with a gap-free ``rank``.

    ``orderBy(...).limit(n)`` plans as a TakeOrderedAndProject: every task
    keeps only its own best ``n`` rows, so at most ``n`` rows per task are
    ever shuffled, and the final numbering runs over those ``n`` rows.
    """
    order = [F.desc(measure), F.asc("account_id")]
    top = per_account.orderBy(*order).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *per_account.columns)


def mrr_movement_by_month(fct_mrr: DataFrame) -> DataFrame:
    """Signed change per moving category and month, plus a net row per month.

    One grouping-sets aggregate produces both levels from a single scan;
    ``grouping()`` labels the net rows.  Retained and no-activity rows are
    left out of both, so quiet months have no rows.
    """
    moving = fct_mrr.filter(F.col("mrr_movement_category").isin(MOVING_CATEGORIES))
    agg = moving.groupingSets(
        [["month_start", "mrr_movement_category"], ["month_start"]],
        "month_start",
        "mrr_movement_category",
    ).agg(
        _mrr_sum("mrr_change").alias("mrr_amount"),
        F.grouping("mrr_movement_category").alias("_is_net"),
    )
    return agg.select(
        "month_start",
        F.when(F.col("_is_net") == 1, F.lit(NET_LABEL)).otherwise(F.col("mrr_movement_category")).alias(
            "mrr_movement_category"
        ),
        "mrr_amount",
    ).orderBy("month_start", "mrr_movement_category")


def mrr_retention_rate(changes: DataFrame, cal: MonthCalendar) -> DataFrame:
    """Month-over-month net MRR retention (expansion included, new revenue excluded).

    ``changes`` are the fact's rows for the first month of each constant run.
    """
    kept_change = F.when(F.col("previous_mrr") > 0, F.col("mrr_change"))
    monthly = month_totals(changes, cal, {"kept_change": kept_change}).select(
        "month_start",
        (F.col("previous_paying_mrr") + F.col("kept_change")).cast(MRR_TYPE).alias("retained_mrr_this_month"),
        F.col("previous_mrr").alias("total_mrr_last_month"),
    )
    return monthly.select(
        "month_start",
        "retained_mrr_this_month",
        "total_mrr_last_month",
        round_pct(F.col("retained_mrr_this_month"), F.col("total_mrr_last_month")).alias("mrr_retention_rate_pct"),
    ).orderBy("month_start")


def failed_invoice_accounts(fct_invoice: DataFrame, fct_subscription: DataFrame, as_of: dt.date) -> DataFrame:
    """Accounts with a failed invoice since three calendar months before ``as_of`` (no upper bound).

    Failed accounts are de-duplicated and active MRR is aggregated per
    account before the two meet, so the join is one row per account on each
    side however many invoices a single account holds.
    """
    cutoff = F.add_months(F.lit(as_of), -3)
    failed = (
        fct_invoice.filter((F.col("invoice_status") == "failed") & (F.col("invoice_date") >= cutoff))
        .select("account_id")
        .distinct()
    )
    active = (
        fct_subscription.filter(F.col("is_active"))
        .groupBy("account_id")
        .agg(_mrr_sum("mrr_amount").alias("_mrr"), F.count(F.lit(1)).alias("_n"))
    )
    zero = F.lit(0).cast(MRR_TYPE)
    return (
        failed.join(active, "account_id", "left")
        .select(
            "account_id",
            F.coalesce(F.col("_mrr"), zero).alias("current_mrr"),
            F.coalesce(F.col("_n") > 0, F.lit(False)).alias("has_active_subscription"),
        )
        .orderBy(F.desc("current_mrr"), F.asc_nulls_first("account_id"))
    )


def failed_invoice_summary(failed_accounts: DataFrame) -> DataFrame:
    """One row: accounts in the failed-invoice report, how many are active, and their MRR."""
    return failed_accounts.agg(
        F.count(F.lit(1)).alias("account_count"),
        F.count_if(F.col("has_active_subscription")).alias("active_account_count"),
        F.coalesce(_mrr_sum("current_mrr"), F.lit(0).cast(MRR_TYPE)).alias("current_mrr"),
    )


def subscription_closure_profile(subscriptions: DataFrame) -> DataFrame:
    """Subscription rows counted by whether they carry an end date and a cancellation time."""
    return subscriptions.groupBy(
        F.col("end_date").isNotNull().alias("has_end_date"),
        F.col("cancelled_at").isNotNull().alias("has_cancelled_at"),
    ).agg(F.count(F.lit(1)).alias("subscription_count"))
