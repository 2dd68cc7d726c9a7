"""The models find patterns that the tests plant in made-up billing histories."""

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.plans import modeling

AS_OF = dt.date(2024, 12, 15)
MONTHS = [dt.date(2024, month, 1) for month in range(1, 13)]


def test_accounts_with_failed_payments_are_likelier_to_churn(spark):
    """In the made-up history, a failed invoice comes before almost every churn and few other months."""
    fact, invoices = [], []
    for number in range(120):
        account, last = f"A{number}", number % 11 if number % 3 == 0 else 11
        before = Decimal(0)
        for place, month in enumerate(MONTHS):
            now = Decimal(100 if place <= last else 0)
            fact.append((account, month, now, before))
            before = now
        failed = [last] if last < 11 else [number % 11] if number % 10 == 1 else []
        failed += [11] if number % 6 == 5 else []
        invoices += [(account, MONTHS[place], True) for place in failed]
    scores = modeling.churn_propensity(
        spark.createDataFrame(fact, "account_id string, month_start date, current_mrr decimal(18,6), previous_mrr decimal(18,6)"),
        spark.createDataFrame(invoices, "account_id string, invoice_date date, is_failed boolean"),
        AS_OF,
    ).collect()
    paying = {row[0] for row in fact if row[1] == MONTHS[-1] and row[2] > 0}
    at_risk = {row[0] for row in invoices if row[1] == MONTHS[-1] and row[0] in paying}
    assert {row.account_id for row in scores} == paying and 0 < len(at_risk) < len(paying)
    risky = [row.churn_probability for row in scores if row.account_id in at_risk]
    others = [row.churn_probability for row in scores if row.account_id not in at_risk]
    assert min(risky) > 0.5 > 0.1 > max(others)


def test_churn_is_the_same_from_runs_of_constant_revenue(spark):
    """The made-up accounts pay from the first month or later, stop, come back, change their plan and fail to pay."""
    fact, runs, invoices = [], [], []
    for number in range(60):
        account, before = f"A{number}", Decimal(0)
        level = lambda place: Decimal(0 if (place + number) % 7 == 3 else 100 + 50 * ((place + number) // 5 % 3))
        for place, month in enumerate(MONTHS):
            now = level(place)
            fact.append((account, month, now, before))
            if place == 0 or now != before:
                runs.append((account, month, now, before, 0))
            runs[-1] = (*runs[-1][:4], runs[-1][4] + 1)
            before = now
            if (place * number) % 4 == 1:
                invoices.append((account, month, True))
    columns = "account_id string, month_start date, current_mrr decimal(18,6), previous_mrr decimal(18,6)"
    failed = spark.createDataFrame(invoices, "account_id string, invoice_date date, is_failed boolean")
    whole, short = (
        {row.account_id: row.churn_probability for row in modeling.churn_propensity(table, failed, AS_OF).collect()}
        for table in (spark.createDataFrame(fact, columns), spark.createDataFrame(runs, columns + ", run_months int"))
    )
    assert len(runs) < len(fact) and len(set(whole.values())) > 10
    assert short == pytest.approx(whole, rel=1e-6)


def test_segments_tell_clearly_different_accounts_apart(spark):
    small = [(f"S{n}", Decimal(50 + n), Decimal(50 + n), 3 + n % 2, 3, 0) for n in range(20)]
    large = [(f"L{n}", Decimal(9000 + n), Decimal(4500), 60 + n % 3, 0, 3) for n in range(20)]
    features = spark.createDataFrame(
        small + large,
        "account_id string, mrr_now decimal(18,6), mrr_3m_ago decimal(18,6), paying_months long, failed_90d long, paid_90d long",
    )
    found = {row.account_id: row.segment for row in modeling.account_segments(features, k=2).collect()}
    assert len(found) == 40
    assert {found[row[0]] for row in small}.isdisjoint({found[row[0]] for row in large})


def test_forecast_goes_on_at_a_steady_rate(spark):
    levels = [Decimal(str(round(1000 * 1.02**step, 6))) for step in range(13)]
    bridge = spark.createDataFrame(
        list(zip(MONTHS, levels, levels[1:])), "month_start date, opening_mrr decimal(18,6), closing_mrr decimal(18,6)"
    )
    rows = modeling.mrr_forecast(bridge, AS_OF).collect()
    assert [row.month_start for row in rows] == [dt.date(2025, month, 1) for month in range(1, 13)]
    for ahead, row in enumerate(rows, 1):
        expected = 1000 * 1.02 ** (12 + ahead)
        assert row.forecast_mrr == pytest.approx(expected, rel=1e-6)
        assert row.forecast_low <= row.forecast_mrr <= row.forecast_high
