"""The account-month fact equals a direct month-by-month evaluation of its rules on random histories.

The subscriptions are made up for the test: random periods over two years,
with open ends, same-month ends, repeats, versions, null accounts and
negative or missing prices.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.functions import MRR_TYPE
from tidemark.plans import jobs, marts, metrics, reports, staging, timeline
from tidemark.sources.schemas import RAW_SUBSCRIPTIONS

AS_OF = dt.date(2024, 12, 20)


def random_subscriptions(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(rng.randint(30, 80)):
        account = rng.choice(["A", "B", "C", "D", None])
        start = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 700))
        end = None if rng.random() < 0.35 else start + dt.timedelta(days=rng.randint(-10, 300))
        price = rng.choice([Decimal("10"), Decimal("25.5"), Decimal("120"), Decimal("-4"), Decimal("0"), None])
        interval = rng.choice(["monthly", "annual", "weekly"])
        row = (f"S{i % 50}", account, "pro", interval, price, start, end, None, dt.datetime(2024, 1, 1))
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    return rows


def months(first, last):
    out, m = [], first
    while m <= last:
        out.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def month_end(m):
    nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def monthly(price, interval):
    if price is None:
        return None
    if interval == "monthly":
        return price
    if interval == "annual":
        return (price / 12).quantize(Decimal("0.000001"), rounding="ROUND_HALF_UP")
    return None


def expected_fact(rows):
    starts = [r[5] for r in rows if r[5] is not None]
    grid = months(min(starts).replace(day=1), AS_OF.replace(day=1))
    accounts = {r[1] for r in rows}
    out = {}
    for a in accounts:
        history = []
        for m in grid:
            e = month_end(m)
            cover = [r for r in rows if a is not None and r[1] == a and r[5] <= e and (r[6] is None or r[6] > e)]
            history.append(sum((monthly(r[4], r[3]) or Decimal(0)) for r in cover))
        for i, m in enumerate(grid):
            cur = history[i]
            prev = history[i - 1] if i else Decimal(0)
            earlier = any(v > 0 for v in history[: max(i - 1, 0)])
            if cur > 0 and prev == 0 and not earlier:
                cat = "new"
            elif cur > 0 and prev == 0:
                cat = "reactivated"
            elif prev > 0 and cur > prev:
                cat = "expansion"
            elif 0 < cur < prev:
                cat = "contraction"
            elif cur == 0 and prev > 0:
                cat = "churned"
            elif prev > 0 and cur == prev:
                cat = "retained"
            else:
                cat = "no_activity"
            out[(a, m)] = (cur, prev, cat)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_fact_matches_rules(spark, seed):
    rows = random_subscriptions(seed)
    raw = spark.createDataFrame(rows, RAW_SUBSCRIPTIONS)
    fct_sub = marts.fct_subscription(staging.stg_subscriptions(raw))
    fact = timeline.fct_account_monthly_mrr(fct_sub, timeline.month_calendar(raw, AS_OF)).collect()
    got = {(r.account_id, r.month_start): (r.current_mrr, r.previous_mrr, r.mrr_movement_category) for r in fact}
    assert got == expected_fact(rows)


def movement_by_windows(monthly):
    """The movement fact from the dense monthly snapshot, with one window per account."""
    w = Window.partitionBy("account_id").orderBy("month_start")
    cur, prev = F.col("total_mrr"), F.coalesce(F.lag("total_mrr").over(w), F.lit(0)).cast(MRR_TYPE)
    highest = F.max("total_mrr").over(w.rowsBetween(Window.unboundedPreceding, -2))
    staged = monthly.withColumn("_prev", prev).withColumn("_earlier", F.coalesce(highest > 0, F.lit(False)))
    return staged.select(
        "account_id", "month_start", "month_end", cur.alias("current_mrr"), F.col("_prev").alias("previous_mrr"),
        (cur - F.col("_prev")).cast(MRR_TYPE).alias("mrr_change"),
        timeline.movement_category(cur, F.col("_prev"), F.col("_earlier")).alias("mrr_movement_category"),
    )


def test_window_formulation_equals_run_based_fact(spark):
    inp = jobs.Inputs(spark, data_dir("sf0.001"))
    by_windows = movement_by_windows(inp.account_monthly_mrr)
    by_runs = inp.fct_account_monthly_mrr
    assert by_windows.exceptAll(by_runs).count() == 0
    assert by_runs.exceptAll(by_windows).count() == 0


@pytest.mark.parametrize("seed", [6, 7])
def test_month_totals_equal_sums_over_all_accounts(spark, seed):
    raw = spark.createDataFrame(random_subscriptions(seed), RAW_SUBSCRIPTIONS)
    fct_sub = marts.fct_subscription(staging.stg_subscriptions(raw))
    cal = timeline.month_calendar(raw, AS_OF)
    months = {}
    for row in timeline.fct_account_monthly_mrr(fct_sub, cal).collect():
        months.setdefault(row.month_start, []).append((row.current_mrr, row.previous_mrr))
    starts = timeline.account_month_state(fct_sub, cal, run_starts=True)
    changes = timeline.fct_account_monthly_mrr(fct_sub, cal, starts)

    got = {r.month_start: r for r in timeline.month_totals(changes, cal, {}).collect()}
    retention = {r.month_start: r for r in reports.mrr_retention_rate(changes, cal).collect()}
    gross = {r.month_start: r for r in metrics.gross_mrr_retention(changes, cal).collect()}
    assert got.keys() == retention.keys() == gross.keys() == months.keys()
    for month, pairs in months.items():
        assert got[month].mrr == sum(cur for cur, _ in pairs)
        assert got[month].previous_mrr == sum(prev for _, prev in pairs)
        assert got[month].paying_accounts == sum(cur > 0 for cur, _ in pairs)
        assert got[month].previous_paying_mrr == sum(prev for _, prev in pairs if prev > 0)
        assert retention[month].retained_mrr_this_month == sum(cur for cur, prev in pairs if prev > 0)
        assert gross[month].kept_mrr == sum(min(cur, prev) for cur, prev in pairs if prev > 0)
