"""Recognised revenue, billing dates and survival against plain loops over made-up subscriptions."""

import calendar
import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tidemark.plans import lifetimes, recognition, restatement
from tidemark.plans.timeline import MonthCalendar

CENT = Decimal("0.000000000001")


def later(day: dt.date, months: int) -> dt.date:
    """So many months after ``day``, or the month's last day if it is shorter."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def test_daily_recognition_over_leap_days(spark):
    invoices = [
        ("i1", "s1", Decimal("366"), "USD", dt.date(2024, 2, 29)), ("i2", "s1", Decimal("-100"), "eur", dt.date(2023, 3, 1)),
        ("i3", "s1", Decimal("50"), "CHF", dt.date(2024, 2, 28)), ("i4", "monthly", Decimal("9"), "USD", dt.date(2024, 1, 1)),
        ("i5", "s2", None, "USD", dt.date(2030, 1, 1)), ("i6", "s1", Decimal("70"), "EUR", None),
        ("i7", "s2", Decimal("100"), "EUR", dt.date(2023, 3, 1)),
    ]
    # Two rates on one day: the smallest amount counts, for the credit at the highest rate.
    rates = {"EUR": [Decimal("1.1"), Decimal("1.2")]}
    found = recognition.revenue_recognition_schedule(
        spark.createDataFrame(invoices, "invoice_id string, subscription_id string, amount decimal(12,6), currency string, invoice_date date"),
        spark.createDataFrame([("s1", "ANNUAL"), ("s2", "annual"), ("monthly", "monthly"), ("s3", None)], "subscription_id string, plan_interval string"),
        spark.createDataFrame([(dt.date(2023, 3, 1), "EUR", rate) for rate in rates["EUR"]], "rate_date date, currency string, rate_to_usd decimal(12,6)"),
    ).collect()
    expected = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for _, subscription, amount, currency, start in invoices:
        if start is None or subscription == "monthly":
            continue
        end, usd = later(start, 12), None
        if currency == "USD":
            usd = amount
        elif currency.upper() in rates:
            usd = min(amount * rate for rate in rates[currency.upper()])
        share = (usd / (end - start).days).quantize(CENT, ROUND_HALF_UP) if usd is not None else 0
        for k in range((end - start).days):
            day = expected[start + dt.timedelta(days=k)]
            day[0] += 1
            day[1] += usd is None
            day[2] += share
            day[3] += share * ((end - start).days - 1 - k)
    assert {row[0]: list(row[1:]) for row in found} == dict(expected)


def test_missed_billing_dates(spark):
    as_of = dt.date(2025, 3, 30)
    plans = [
        ("a", dt.date(2024, 10, 31), None, "monthly"), ("b", dt.date(2024, 1, 30), dt.date(2024, 5, 30), "Monthly"),
        ("c", dt.date(2020, 2, 29), None, "annual"), ("d", dt.date(2025, 4, 1), None, "monthly"), ("e", None, None, "monthly"),
        ("f", dt.date(2024, 1, 1), None, "weekly"), ("g", dt.date(2024, 1, 29), dt.date(2024, 1, 29), "monthly"),
    ]
    invoices = [("a", dt.date(2024, 11, 2)), ("a", dt.date(2025, 2, 1)), ("b", dt.date(2024, 2, 1)), ("c", dt.date(2022, 2, 1)), ("a", None)]
    found = lifetimes.unbilled_periods(
        spark.createDataFrame([(*plan, "x", Decimal(1)) for plan in plans], "subscription_id string, start_date date, end_date date, plan_interval string, account_id string, plan_price decimal(12,6)"),
        spark.createDataFrame(invoices, "subscription_id string, invoice_date date"), as_of,
    ).collect()
    billed = {(plan, day.year, day.month) for plan, day in invoices if day}
    expected = set()
    for plan, start, end, interval in plans:
        step = {"monthly": 1, "annual": 12}.get(interval.lower())
        months = 0
        while start and step and later(start, months) <= as_of and (end is None or later(start, months) < end):
            due = later(start, months)
            if (plan, due.year, due.month) not in billed:
                expected.add((plan, due))
            months += step
    assert {(row.subscription_id, row.due_date) for row in found} == expected and len(found) == len(expected)


def test_survival_with_gaps_and_down_to_zero(spark):
    day = dt.date
    lives = [
        ("a", day(2025, 1, 31), day(2025, 2, 1)), ("a", day(2025, 1, 1), None), ("a", day(2024, 6, 1), day(2024, 12, 31)),
        ("b", day(2025, 1, 1), day(2025, 5, 1)), ("b", day(2025, 1, 1), day(2025, 3, 2)), (None, day(2025, 6, 1), day(2025, 9, 1)),
        ("b", day(2025, 1, 1), day(2025, 1, 1)), ("b", None, None), ("b", day(2025, 7, 1), None),
    ]
    rows = spark.createDataFrame(lives, "plan_name string, start_date date, end_date date")
    found = {(r[0], r[1]): tuple(r[2:4]) + (pytest.approx(r[4]),) for r in lifetimes.plan_survival_curve(rows, day(2025, 6, 15)).collect()}
    expected = {}
    for plan in ("a", "b", None):
        known = []
        for name, start, end in lives:
            if name == plan and start and start <= day(2025, 6, 15) and (end is None or end > start):
                ended = end is not None and end <= day(2025, 6, 15)
                last = end if ended else day(2025, 6, 15)
                known.append(((last.year - start.year) * 12 + last.month - start.month, ended))
        rate = 1.0
        for month in range(max(life for life, _ in known) + 1):
            at_risk, gone = sum(life >= month for life, _ in known), sum(life == month and ended for life, ended in known)
            rate *= 1 - gone / at_risk
            expected[plan, month] = (at_risk, gone, rate)
    assert found == expected
    assert expected["b", 4][2] == 0


def test_later_loads_never_change_revenue_at_close(spark):
    day, at = dt.date, dt.datetime
    schema = "subscription_id string, account_id string, plan_price decimal(12,6), plan_interval string, start_date date, end_date date, loaded_at timestamp_ntz"
    rows = [
        ("s", "a", Decimal(10), "monthly", day(2025, 1, 5), None, at(2025, 1, 31, 23, 59)),
        ("s", "a", Decimal(10), "monthly", day(2025, 1, 5), None, at(2025, 1, 31, 23, 59)),
        ("t", "b", Decimal(12), "annual", day(2025, 1, 5), None, at(2025, 2, 1)),
        ("s", "a", Decimal(30), "monthly", day(2025, 1, 5), day(2025, 3, 1), at(2025, 3, 10)),
    ]
    cal = MonthCalendar(day(2025, 1, 1), day(2025, 5, 1))
    report = lambda count: {
        row.month_start.month: tuple(row[1:]) for row in restatement.month_close_restatement(
            spark.createDataFrame(rows[:count], schema), cal, day(2025, 5, 15)
        ).collect()
    }
    assert report(4) == {1: (10, 31, 21, 2), 2: (11, 31, 20, 1), 3: (1, 1, 0, 0), 4: (1, 1, 0, 0)}
    assert report(3)[1][0] == report(4)[1][0] and report(3)[2][0] == report(4)[2][0]
