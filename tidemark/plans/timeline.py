"""Month-end snapshots: calendar, account grid, monthly MRR and movements.

The calendar runs from the month of the earliest subscription start through
the month of the run date.  Its two bounds are resolved once per run with a
one-row aggregate, so every grid is generated from literals (an ``explode``
of a month sequence) rather than by joining to a calendar table.

Month-end MRR per account is piecewise constant, so it is computed on its
change points only -- O(accounts + subscriptions) rows, shuffled once by
account -- and the dense account x month rows are produced by expanding
each constant run in place.  The dense rows stay partitioned by account for
whatever per-account work follows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import MRR_TYPE, month_start
from tidemark.operators.coverage import coverage_segments

SPINE_SCHEMA = T.StructType([
    T.StructField("month_start", T.DateType()),
    T.StructField("month_end", T.DateType()),
])

MOVEMENT_CATEGORIES = ["new", "reactivated", "expansion", "contraction", "churned", "retained", "no_activity"]
MOVING_CATEGORIES = ["new", "reactivated", "expansion", "contraction", "churned"]
FACT_COLUMNS = [
    "account_id", "month_start", "month_end", "current_mrr", "previous_mrr", "mrr_change",
    "mrr_movement_category",
]


@dataclass(frozen=True)
class MonthCalendar:
    """First and last month (first days) of the run's calendar; both None when empty."""

    first: dt.date | None
    last: dt.date | None

    @property
    def empty(self) -> bool:
        return self.first is None

    @property
    def n_months(self) -> int:
        if self.empty:
            return 0
        return (self.last.year - self.first.year) * 12 + self.last.month - self.first.month + 1

    def months(self) -> Column:
        """Array of every month start of the calendar, as a literal sequence."""
        return F.sequence(F.lit(self.first), F.lit(self.last), F.expr("INTERVAL 1 MONTH"))

    def month_index(self, d: Column) -> Column:
        """Months since the first calendar month (0 for the first)."""
        return (
            (F.year(d) - F.lit(self.first.year)) * 12 + F.month(d) - F.lit(self.first.month)
        ).cast("int")


def month_calendar(subscriptions: DataFrame, as_of: dt.date) -> MonthCalendar:
    """Resolve the calendar bounds: earliest non-null start month to the run month.

    Empty when there is no start date or the first month is after the run
    month.  A single stray early start date lengthens the calendar for every
    account; that is intended.
    """
    lo = subscriptions.agg(F.min("start_date").alias("lo")).first()["lo"]
    last = as_of.replace(day=1)
    if lo is None or lo.replace(day=1) > last:
        return MonthCalendar(None, None)
    return MonthCalendar(lo.replace(day=1), last)


def month_spine(spark: SparkSession, cal: MonthCalendar) -> DataFrame:
    """One row per calendar month: ``month_start`` and ``month_end``."""
    if cal.empty:
        return spark.createDataFrame([], SPINE_SCHEMA)
    return spark.range(cal.n_months).select(
        F.add_months(F.lit(cal.first), F.col("id").cast("int")).alias("month_start")
    ).select("month_start", F.last_day("month_start").alias("month_end"))


def key_month_grid(keys: DataFrame, cal: MonthCalendar) -> DataFrame:
    """Every row of ``keys`` times every calendar month (``month_start``, ``month_end``)."""
    if cal.empty:
        return keys.filter(F.lit(False)).select(
            "*", F.lit(None).cast("date").alias("month_start"), F.lit(None).cast("date").alias("month_end")
        )
    return keys.select("*", F.explode(cal.months()).alias("month_start")).withColumn(
        "month_end", F.last_day("month_start")
    )


def account_months(subscriptions: DataFrame, cal: MonthCalendar) -> DataFrame:
    """Every distinct subscription ``account_id`` (null included) times every calendar month.

    Generated per account by an ``explode`` of the calendar; the distinct
    accounts are spread over an explicit partition count first, since each
    one turns into a row per month.
    """
    n = int(subscriptions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    accounts = subscriptions.select("account_id").distinct().repartition(n, "account_id")
    return key_month_grid(accounts, cal).select("account_id", "month_start", "month_end")


def account_mrr_segments(fct_subscription: DataFrame, cal: MonthCalendar) -> DataFrame:
    """Per account, the runs of months over which its month-end MRR is constant.

    A subscription row covers a month when it starts on or before the month's
    last day and its end is null or after that day, i.e. when
    ``month(start) <= month < month(end)``.  A null account matches nothing
    but still has its run of zeros.
    """
    return coverage_segments(
        fct_subscription.select("account_id").distinct(),
        fct_subscription.filter(F.col("account_id").isNotNull()),
        ["account_id"],
        cover_from=month_start(F.col("start_date")),
        cover_to=month_start(F.col("end_date")),
        value=F.col("mrr_amount"),
        item=F.col("subscription_id"),
        first_bucket=cal.first,
        last_bucket=cal.last,
    )


def _expand_months(segments: DataFrame) -> DataFrame:
    """One row per month of each run, with ``_k`` its offset in the run (a narrow explode)."""
    months = F.sequence(
        F.col("seg_start"), F.add_months(F.col("seg_start"), F.col("seg_months") - 1), F.expr("INTERVAL 1 MONTH")
    )
    return segments.select("*", F.posexplode(months).alias("_k", "month_start"))


STATE_COLUMNS = [
    "account_id", "month_start", "month_end", "total_mrr", "active_subscription_count", "previous_mrr", "earlier",
]


def account_month_state(fct_subscription: DataFrame, cal: MonthCalendar, run_starts: bool = False) -> DataFrame:
    """Everything known per account and month end, from which the grid, the
    snapshot and the movement fact are projections.

    With ``run_starts`` only the first month of each constant run is returned, with
    the run's length as ``run_months``.  In every other month the account's revenue
    is that of the month before.

    Built from constant runs rather than windows over the dense grid: inside
    a run last month's value is the run's own; at a run's first month it is
    the previous run's.  "Earlier" (some month two or more back had MRR above
    0) follows from the run bookkeeping, so the dense rows are generated by an
    ``explode`` and never shuffled or sorted.
    """
    if cal.empty:
        schema = (
            "account_id string, month_start date, month_end date, total_mrr decimal(18,6), "
            "active_subscription_count bigint, previous_mrr decimal(18,6), earlier boolean"
        )
        return fct_subscription.sparkSession.createDataFrame([], schema + (", run_months int" if run_starts else ""))
    runs = account_mrr_segments(fct_subscription, cal)
    if run_starts:
        rows = runs.withColumn("_k", F.lit(0)).withColumn("month_start", F.col("seg_start"))
    else:
        rows = _expand_months(runs)
    k = F.col("_k")
    value = F.col("covered_value").cast(MRR_TYPE)
    zero = F.lit(0).cast(MRR_TYPE)
    prev_run = F.coalesce(F.col("prev_value").cast(MRR_TYPE), zero)
    earlier = (
        F.when(k >= 2, (value > 0) | F.col("positive_before"))
        .when(k == 1, F.col("positive_before"))
        .otherwise(F.col("positive_before_last") | ((prev_run > 0) & (F.coalesce(F.col("prev_months"), F.lit(0)) >= 2)))
    )
    return rows.select(
        "account_id",
        "month_start",
        F.last_day("month_start").alias("month_end"),
        value.alias("total_mrr"),
        F.col("covered_items").alias("active_subscription_count"),
        F.when(k >= 1, value).otherwise(prev_run).alias("previous_mrr"),
        earlier.alias("earlier"),
        *([F.col("seg_months").alias("run_months")] if run_starts else []),
    )


def account_monthly_mrr(fct_subscription: DataFrame, cal: MonthCalendar, state: DataFrame | None = None) -> DataFrame:
    """Month-end snapshot per account and month.

    ``total_mrr`` sums covering ``mrr_amount`` (repeats each time);
    ``active_subscription_count`` counts distinct covering subscription ids.
    """
    state = state if state is not None else account_month_state(fct_subscription, cal)
    return state.select("account_id", "month_start", "month_end", "total_mrr", "active_subscription_count")


def movement_category(cur: Column, prev: Column, earlier: Column) -> Column:
    """Seven-way movement label; the first matching rule wins and comparisons are exact."""
    return (
        F.when((cur > 0) & (prev == 0) & ~earlier, "new")
        .when((cur > 0) & (prev == 0) & earlier, "reactivated")
        .when((prev > 0) & (cur > prev), "expansion")
        .when((cur > 0) & (cur < prev), "contraction")
        .when((cur == 0) & (prev > 0), "churned")
        .when((prev > 0) & (cur == prev), "retained")
        .otherwise("no_activity")
    )


def fct_account_monthly_mrr(
    fct_subscription: DataFrame, cal: MonthCalendar, state: DataFrame | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Account-month fact: month-end MRR, last month's MRR, the change and its category.

    ``keep`` names further state columns to carry (such as the subscription count).
    """
    state = state if state is not None else account_month_state(fct_subscription, cal)
    return state.select(
        "account_id", "month_start", "month_end",
        F.col("total_mrr").alias("current_mrr"),
        "previous_mrr",
        (F.col("total_mrr") - F.col("previous_mrr")).cast(MRR_TYPE).alias("mrr_change"),
        movement_category(F.col("total_mrr"), F.col("previous_mrr"), F.col("earlier")).alias("mrr_movement_category"),
        *keep,
    )


def revenue_steps() -> dict[str, Column]:
    """What a run of constant revenue adds to all revenue, to that of accounts above 0, and to their number."""
    cur, prev, zero = F.col("current_mrr"), F.col("previous_mrr"), F.lit(0).cast(MRR_TYPE)
    return {
        "mrr": cur - prev,
        "paying_mrr": F.greatest(cur, zero) - F.greatest(prev, zero),
        "paying_accounts": (cur > 0).cast("long") - (prev > 0).cast("long"),
    }


def run_covers(month: Column) -> Column:
    """True for the run of constant revenue that holds ``month``."""
    return (F.col("month_start") <= month) & (F.add_months("month_start", F.col("run_months")) > month)


def running_totals(changes: DataFrame, cal: MonthCalendar, keys: list[str], steps: dict[str, Column]) -> DataFrame:
    """Sums of ``steps`` up to each month, for every month from a key's first change to the calendar's last.

    Changes are first summed to one row per key and month.  A total then stands until
    the key's next change, so no window holds more rows than the calendar has months.
    """
    monthly = changes.groupBy(*keys, "month_start").agg(*(F.sum(step).alias(name) for name, step in steps.items()))
    by_key = Window.partitionBy(*keys, F.lit(0)).orderBy("month_start")
    after_last = F.add_months(F.lit(cal.last).cast("date"), 1)
    held = monthly.select(
        *keys, F.col("month_start").alias("_from"),
        F.add_months(F.coalesce(F.lead("month_start").over(by_key), after_last), -1).alias("_to"),
        *(F.sum(name).over(by_key).alias(name) for name in steps),
    )
    months = F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))
    return held.select(*keys, F.explode(months).alias("month_start"), *steps)


def month_totals(changes: DataFrame, cal: MonthCalendar, flows: dict[str, Column]) -> DataFrame:
    """Revenue of all accounts per calendar month, from the months in which it changes.

    ``changes`` holds the fact's rows for the first month of each constant run.
    Returns ``month_start``; ``mrr``, ``paying_mrr`` and ``paying_accounts`` (of
    accounts above 0) at the month's end, the same with ``previous_`` for the
    month before; and each of ``flows`` summed over the month's changes (0 in a
    month without any).  Changes are first summed to one row per month, which then
    counts in that month and all later ones, so no step orders all rows in one task.
    """
    steps = revenue_steps()
    kinds = {"mrr": MRR_TYPE, "paying_mrr": MRR_TYPE, "paying_accounts": "long"}
    monthly = changes.groupBy(F.col("month_start").alias("_changed")).agg(
        *(F.sum(step).alias(name) for name, step in steps.items()),
        *(F.sum(flow).alias(name) for name, flow in flows.items()),
    )
    later = F.sequence("_changed", F.lit(cal.last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    now = F.col("_changed") == F.col("month_start")
    total = lambda name, when: F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))
    return monthly.withColumn("month_start", F.explode(later)).groupBy("month_start").agg(
        *(total(name, F.lit(True)).cast(kinds[name]).alias(name) for name in steps),
        *(total(name, ~now).cast(kinds[name]).alias(f"previous_{name}") for name in steps),
        *(total(name, now).alias(name) for name in flows),
    )
