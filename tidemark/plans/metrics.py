"""Monthly SaaS metrics derived from the account-month fact.

Functions that take ``changes`` read only the fact's rows for the first month
of each run of constant revenue, with the run's length as ``run_months``.  They
carry totals on from month to month, so their work grows with the changes of
revenue, not with accounts times months.  Windows per account are bounded by the
calendar length, whatever the account's size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import MRR_TYPE, month_start, round_pct
from tidemark.operators.coverage import interval_coverage
from tidemark.plans.timeline import (
    MonthCalendar,
    key_month_grid,
    month_totals,
    revenue_steps,
    run_covers,
    running_totals,
)

UNKNOWN_COUNTRY = "UNKNOWN"


def _zero() -> Column:
    return F.lit(0).cast(MRR_TYPE)


def _msum(c: Column) -> Column:
    return F.coalesce(F.sum(c).cast(MRR_TYPE), _zero())


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _cat(name: str) -> Column:
    return F.col("mrr_movement_category") == name


def mrr_bridge(changes: DataFrame, cal: MonthCalendar) -> DataFrame:
    """Opening to closing MRR per month through the five movements (plus other change)."""
    chg = F.col("mrr_change")
    flows = {
        "new_mrr": F.when(_cat("new"), chg),
        "reactivated_mrr": F.when(_cat("reactivated"), chg),
        "expansion_mrr": F.when(_cat("expansion"), chg),
        "contraction_mrr": F.when(_cat("contraction"), chg),
        "churned_mrr": F.when(_cat("churned"), chg),
        "other_change": F.when(F.col("mrr_movement_category").isin("retained", "no_activity"), chg),
    }
    return month_totals(changes, cal, flows).select(
        "month_start",
        F.col("previous_mrr").alias("opening_mrr"),
        *(F.col(name).cast(MRR_TYPE).alias(name) for name in flows),
        F.col("mrr").alias("closing_mrr"),
    ).orderBy("month_start")


def quick_ratio_by_month(bridge: DataFrame) -> DataFrame:
    """Gained MRR (new, reactivated, expansion) over lost MRR (contraction, churn)."""
    gained = (F.col("new_mrr") + F.col("reactivated_mrr") + F.col("expansion_mrr")).cast(MRR_TYPE)
    lost = (-(F.col("contraction_mrr") + F.col("churned_mrr"))).cast(MRR_TYPE)
    sides = bridge.select("month_start", gained.alias("gained_mrr"), lost.alias("lost_mrr"))
    return sides.select(
        "month_start", "gained_mrr", "lost_mrr", _ratio(F.col("gained_mrr"), F.col("lost_mrr")).alias("quick_ratio")
    ).orderBy("month_start")


def logo_churn_by_month(changes: DataFrame, cal: MonthCalendar) -> DataFrame:
    """Paying-account counts per month and the account churn rate."""
    flows = {f"{name}_accounts": _cat(name).cast("long") for name in ("new", "reactivated", "churned")}
    agg = month_totals(changes, cal, flows).select(
        "month_start", F.col("previous_paying_accounts").alias("accounts_start"), *flows,
        F.col("paying_accounts").alias("accounts_end"),
    )
    return agg.select(
        "*", _ratio(F.col("churned_accounts"), F.col("accounts_start")).alias("churn_rate")
    ).orderBy("month_start")


def gross_mrr_retention(changes: DataFrame, cal: MonthCalendar) -> DataFrame:
    """Last month's MRR kept this month, capped per account at last month's value."""
    lost = F.when(F.col("previous_mrr") > 0, F.least(F.col("mrr_change"), _zero()))
    agg = month_totals(changes, cal, {"lost": lost}).select(
        "month_start", (F.col("previous_paying_mrr") + F.col("lost")).cast(MRR_TYPE).alias("kept_mrr"),
        F.col("previous_paying_mrr").alias("opening_mrr"),
    )
    return agg.select(
        "month_start", "kept_mrr", "opening_mrr",
        round_pct(F.col("kept_mrr"), F.col("opening_mrr")).alias("gross_retention_pct"),
    ).orderBy("month_start")


def annual_net_retention(changes: DataFrame, cal: MonthCalendar) -> DataFrame:
    """Revenue now from accounts paying twelve months earlier, against their revenue then.

    An account's part in both sums changes only where its revenue changes, or did so a
    year before.  Months start with the thirteenth of the calendar.
    """
    nothing = F.lit(None).cast(MRR_TYPE)
    a_year_on = F.add_months("month_start", 12)
    points = changes.select("account_id", "month_start", F.col("current_mrr").alias("_now"), nothing.alias("_base")).unionByName(
        changes.where(a_year_on <= F.lit(cal.last)).select(
            "account_id", a_year_on.alias("month_start"), nothing.alias("_now"), F.col("current_mrr").alias("_base")
        )
    ).groupBy("account_id", "month_start").agg(F.max("_now").alias("_now"), F.max("_base").alias("_base"))
    w = Window.partitionBy("account_id").orderBy("month_start")
    known = points.select(
        "account_id", "month_start",
        F.last("_now", ignorenulls=True).over(w).alias("_now"), F.last("_base", ignorenulls=True).over(w).alias("_base"),
    )
    paid = lambda name: F.when(F.col("_base") > 0, F.col(name)).otherwise(_zero())
    parts = known.select("account_id", "month_start", paid("_base").alias("_base"), paid("_now").alias("_now"))
    step = lambda name: F.col(name) - F.coalesce(F.lag(name).over(w), _zero())
    steps = parts.select("month_start", step("_base").alias("_base"), step("_now").alias("_now"))
    totals = running_totals(steps, cal, [], {"base_mrr": F.col("_base"), "retained_mrr": F.col("_now")})
    return totals.where(F.col("month_start") >= F.add_months(F.lit(cal.first).cast("date"), 12)).select(
        "month_start", F.col("base_mrr").cast(MRR_TYPE).alias("base_mrr"),
        F.col("retained_mrr").cast(MRR_TYPE).alias("retained_mrr"),
        round_pct(F.col("retained_mrr").cast(MRR_TYPE), F.col("base_mrr").cast(MRR_TYPE)).alias("net_retention_pct"),
    ).orderBy("month_start")


def cohort_mrr_retention(changes: DataFrame, cal: MonthCalendar) -> DataFrame:
    """Paying accounts and MRR of each first-paying-month cohort, month by month."""
    first_paying = F.min(F.when(F.col("current_mrr") > 0, F.col("month_start"))).over(Window.partitionBy("account_id"))
    since_joining = changes.withColumn("cohort_month", first_paying).where("month_start >= cohort_month")
    joined = (F.col("month_start") == F.col("cohort_month")).cast("long")
    totals = running_totals(since_joining, cal, ["cohort_month"], {"cohort_accounts": joined} | revenue_steps())
    return totals.select(
        "cohort_month",
        F.months_between("month_start", "cohort_month").cast("int").alias("months_since"),
        "cohort_accounts", "paying_accounts", F.col("paying_mrr").cast(MRR_TYPE).alias("mrr"),
    ).orderBy("cohort_month", "months_since")


def arpa_by_month(changes: DataFrame, cal: MonthCalendar) -> DataFrame:
    """Average MRR per paying account."""
    return month_totals(changes, cal, {}).select(
        "month_start", "paying_accounts", "paying_mrr",
        _ratio(F.col("paying_mrr"), F.col("paying_accounts")).alias("arpa"),
    ).orderBy("month_start")


def account_tenure(changes: DataFrame, as_of: dt.date) -> DataFrame:
    """Per account: paying span, months paid, churns, win-backs and MRR in the run month."""
    paying = F.col("current_mrr") > 0
    last_month = F.add_months("month_start", F.col("run_months") - 1)
    return changes.groupBy("account_id").agg(
        F.min(F.when(paying, F.col("month_start"))).alias("first_paying_month"),
        F.max(F.when(paying, last_month)).alias("last_paying_month"),
        paying_months().alias("paying_months"),
        F.count_if(_cat("churned")).alias("churn_count"),
        F.count_if(_cat("reactivated")).alias("reactivation_count"),
        revenue_in(F.lit(as_of.replace(day=1))).alias("current_mrr"),
    )


def paying_months() -> Column:
    """Aggregate over an account's runs of constant revenue: months with revenue above 0."""
    return F.sum(F.when(F.col("current_mrr") > 0, F.col("run_months")).otherwise(0)).cast("long")


def revenue_in(month: Column) -> Column:
    """Aggregate over an account's runs of constant revenue: its revenue in ``month``."""
    return F.max(F.when(run_covers(month), F.col("current_mrr"))).cast(MRR_TYPE)


def account_country(stg_accounts: DataFrame) -> DataFrame:
    """One country per account id: the smallest non-null upper-cased value among its rows."""
    return stg_accounts.groupBy("account_id").agg(F.min("country_code").alias("country_code"))


def mrr_by_country_month(changes: DataFrame, stg_accounts: DataFrame, cal: MonthCalendar) -> DataFrame:
    """MRR and paying accounts per account country and month.

    Countries are reduced to one row per account before the join, so repeated
    account rows never multiply revenue.
    """
    located = changes.join(account_country(stg_accounts), "account_id", "left").withColumn(
        "country_code", F.coalesce(F.col("country_code"), F.lit(UNKNOWN_COUNTRY))
    )
    return running_totals(located, cal, ["country_code"], revenue_steps()).select(
        "month_start", "country_code", F.col("mrr").cast(MRR_TYPE).alias("mrr"), "paying_accounts"
    ).orderBy("month_start", "country_code")


def mrr_by_plan_month(fct_subscription: DataFrame, cal: MonthCalendar) -> DataFrame:
    """Month-end MRR and distinct covering subscriptions per plan and month."""
    subs = fct_subscription.filter(F.col("account_id").isNotNull())
    if cal.empty:
        return subs.filter(F.lit(False)).select(
            F.lit(None).cast("date").alias("month_start"), "plan_name",
            F.lit(None).cast(MRR_TYPE).alias("mrr"), F.lit(None).cast("long").alias("subscription_count"),
        )
    grid = key_month_grid(subs.select("plan_name").distinct(), cal).drop("month_end")
    covered = interval_coverage(
        grid, subs, keys=["plan_name"], bucket="month_start",
        cover_from=month_start(F.col("start_date")), cover_to=month_start(F.col("end_date")),
        value=F.col("mrr_amount"), item=F.col("subscription_id"), last_bucket=cal.last,
    )
    return covered.filter(F.col("covered_rows") > 0).select(
        "month_start", "plan_name",
        F.col("covered_value").cast(MRR_TYPE).alias("mrr"),
        F.col("covered_items").alias("subscription_count"),
    ).orderBy("month_start", "plan_name")


def daily_total_mrr(spark: SparkSession, fct_subscription: DataFrame, cal: MonthCalendar, as_of: dt.date) -> DataFrame:
    """Total MRR in force on every day from the first calendar month through ``as_of``.

    One series, so the final running sum runs in a single window partition;
    its input is pre-aggregated to at most one row per day, so that
    partition is bounded by the calendar, not by the data.
    """
    subs = fct_subscription.filter(F.col("account_id").isNotNull())
    if cal.empty:
        return spark.createDataFrame([], "day date, mrr decimal(18,6), subscription_count bigint")
    n_days = (as_of - cal.first).days + 1
    grid = spark.range(n_days).select(
        F.lit(0).alias("_series"), F.date_add(F.lit(cal.first), F.col("id").cast("int")).alias("day")
    )
    covered = interval_coverage(
        grid, subs.withColumn("_series", F.lit(0)), keys=["_series"], bucket="day",
        cover_from=F.col("start_date"), cover_to=F.col("end_date"),
        value=F.col("mrr_amount"), item=F.col("subscription_id"), last_bucket=as_of,
    )
    return covered.select(
        "day", F.col("covered_value").cast(MRR_TYPE).alias("mrr"), F.col("covered_items").alias("subscription_count")
    ).orderBy("day")


def revenue_at_risk_by_month(fct_invoice: DataFrame, changes: DataFrame) -> DataFrame:
    """Per invoice month: accounts with a failed invoice, the invoices, their value and the accounts' MRR.

    Failed invoices are first reduced to one row per (account, month), so a
    heavy account adds one row per month, not one per invoice.  Each such row
    then finds the account's run of constant revenue that holds its month.
    """
    failed = fct_invoice.filter(
        F.col("is_failed") & F.col("account_id").isNotNull() & F.col("invoice_date").isNotNull()
    )
    per_account = failed.groupBy("account_id", month_start(F.col("invoice_date")).alias("_month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount_usd").alias("_usd")
    )
    runs = changes.select(F.col("account_id").alias("_account"), "month_start", "run_months", "current_mrr")
    in_force = (F.col("account_id") == F.col("_account")) & run_covers(F.col("_month"))
    return per_account.join(runs, in_force, "left").groupBy(F.col("_month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("failed_accounts"),
        F.sum("_n").cast("long").alias("failed_invoices"),
        F.coalesce(F.sum("_usd"), F.lit(0)).cast("decimal(38,12)").alias("failed_usd"),
        _msum(F.col("current_mrr")).alias("at_risk_mrr"),
    ).orderBy("month_start")


def billed_vs_mrr_by_account_month(fct_invoice: DataFrame, fct_mrr: DataFrame, cal: MonthCalendar) -> DataFrame:
    """Invoiced US dollars against month-end MRR per account and month.

    The two sides are unioned and summed per (account, month) rather than
    full-outer-joined: invoices combine map-side first, so an account with
    many invoices contributes at most one row per month and task.
    """
    usd_type = "decimal(38,12)"
    mrr_side = fct_mrr.filter(F.col("current_mrr") != 0).select(
        "account_id", "month_start", F.col("current_mrr").alias("_mrr"), F.lit(None).cast(usd_type).alias("_usd")
    )
    inv = fct_invoice.filter(F.col("account_id").isNotNull() & F.col("invoice_date").isNotNull()).select(
        "account_id", month_start(F.col("invoice_date")).alias("month_start"), "amount_usd"
    )
    if cal.empty:
        inv = inv.filter(F.lit(False))
    else:
        inv = inv.filter(F.col("month_start").between(F.lit(cal.first), F.lit(cal.last)))
    inv_side = inv.select(
        "account_id", "month_start", F.lit(None).cast(MRR_TYPE).alias("_mrr"), F.col("amount_usd").cast(usd_type).alias("_usd")
    )
    agg = mrr_side.unionByName(inv_side).groupBy("account_id", "month_start").agg(
        _msum(F.col("_mrr")).alias("current_mrr"),
        F.coalesce(F.sum("_usd"), F.lit(0)).cast(usd_type).alias("billed_usd"),
    )
    return agg.select(
        "account_id", "month_start", "current_mrr", "billed_usd",
        (F.col("billed_usd") - F.col("current_mrr")).cast(usd_type).alias("difference"),
    )


def account_status_mismatch(stg_accounts: DataFrame, account_mrr: DataFrame) -> DataFrame:
    """Accounts whose recorded status contradicts their subscriptions."""
    pairs = stg_accounts.select("account_id", "account_status").distinct()
    joined = pairs.join(account_mrr.filter(F.col("account_id").isNotNull()), "account_id", "left").select(
        "account_id", "account_status",
        F.coalesce(F.col("current_mrr"), _zero()).alias("current_mrr"),
        F.coalesce(F.col("active_subscription_count"), F.lit(0)).alias("_active"),
    )
    mismatch = (
        F.when((F.col("account_status") == "cancelled") & (F.col("current_mrr") > 0), "cancelled_but_paying")
        .when((F.col("account_status") == "active") & (F.col("_active") == 0), "active_without_subscription")
    )
    return joined.select("account_id", "account_status", "current_mrr", mismatch.alias("mismatch")).filter(
        F.col("mismatch").isNotNull()
    )


def markov_active_projection(changes: DataFrame, as_of: dt.date, horizon: int = 12) -> DataFrame:
    """Project paying and idle account counts ``horizon`` months ahead.

    Transition rates come from the twelve months ending at the run month; the
    projection applies them step by step with ``aggregate`` over a sequence,
    all inside one tiny row, so nothing is collected.
    """
    run_month = F.lit(as_of.replace(day=1))
    window_start = F.add_months(run_month, -11)
    after_run = F.add_months("month_start", F.col("run_months"))
    # A run's first month may change whether the account pays; its other months can't.
    recent = changes.where(after_run > window_start).select(
        (F.col("current_mrr") > 0).alias("_pays"), (F.col("previous_mrr") > 0).alias("_paid"),
        (F.col("month_start") >= window_start).cast("long").alias("_first"),
        F.months_between(after_run, F.greatest("month_start", window_start)).cast("long").alias("_months"),
        run_covers(run_month).alias("_now"),
    )
    pays, paid, first, others = F.col("_pays"), F.col("_paid"), F.col("_first"), F.col("_months") - F.col("_first")
    total = lambda when, months: F.sum(F.when(when, months).otherwise(0))
    stats = recent.agg(
        _ratio(total(paid & pays, first) + total(pays, others), total(paid, first) + total(pays, others)).alias("p_stay"),
        _ratio(total(~paid & pays, first), total(~paid, first) + total(~pays, others)).alias("p_join"),
        F.count_if(F.col("_now") & pays).cast("double").alias("paying_0"),
        F.count_if("_now").cast("double").alias("total"),
    )
    steps = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    projected = F.aggregate(
        F.sequence(F.lit(1), F.col("months_ahead")),
        F.col("paying_0"),
        lambda acc, _: F.col("p_stay") * acc + F.col("p_join") * (F.col("total") - acc),
    )
    return steps.select(
        F.col("months_ahead").cast("int").alias("months_ahead"),
        projected.alias("expected_paying"),
        (F.col("total") - projected).alias("expected_idle"),
    ).orderBy("months_ahead")


def involuntary_churn_by_month(changes: DataFrame, latest_invoices: DataFrame) -> DataFrame:
    """Churned accounts and revenue per month, and the part that follows a failed, still unpaid invoice.

    An invoice counts if it is dated from three calendar months before the month's last day
    up to that day.  Of all failed invoices of an account and month only the latest can
    matter, so this one is kept and handed to the up to four months that it may explain.
    Accounts and months then meet as equal keys.
    """
    churned = changes.where(_cat("churned")).select("account_id", "month_start", "previous_mrr")
    latest = latest_invoices.where((F.lower("status") == "failed") & F.col("account_id").isNotNull()).groupBy(
        F.col("account_id").alias("_account"), F.trunc("invoice_date", "MM").alias("_dated")
    ).agg(F.max("invoice_date").alias("_latest"))
    explained = latest.select(
        "_account", "_latest", F.explode(F.sequence("_dated", F.add_months("_dated", 3), F.expr("INTERVAL 1 MONTH"))).alias("_month")
    ).where(F.col("_latest") >= F.add_months(F.last_day("_month"), -3)).select("_account", "_month").distinct()
    joined = churned.join(
        explained, (F.col("account_id") == F.col("_account")) & (F.col("month_start") == F.col("_month")), "left"
    )
    failed = F.col("_account").isNotNull()
    return joined.groupBy("month_start").agg(
        F.count("*").alias("churned_accounts"), F.count_if(failed).alias("involuntary_accounts"),
        _msum(F.col("previous_mrr")).alias("churned_mrr"),
        _msum(F.when(failed, F.col("previous_mrr"))).alias("involuntary_mrr"),
    )
