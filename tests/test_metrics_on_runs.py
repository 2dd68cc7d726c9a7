"""Metrics computed from runs of constant revenue equal plain loops over every account and month."""

import datetime as dt
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tidemark.plans import jobs
from tidemark.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="module")
def months(spark):
    """Revenue by account and month, from the fact with a row for each."""
    revenue = defaultdict(dict)
    for row in jobs.fct_account_monthly_mrr(spark, data_dir("sf0.001")).collect():
        revenue[row.account_id][row.month_start] = row.current_mrr
    return revenue


def test_annual_retention_equals_a_loop_over_all_months(spark, months):
    base, kept = defaultdict(int), defaultdict(int)
    for by_month in months.values():
        for month, now in by_month.items():
            then = by_month.get(month.replace(year=month.year - 1))
            if then is not None:
                base[month] += max(then, 0)
                kept[month] += now if then > 0 else 0
    found = jobs.annual_net_retention(spark, data_dir("sf0.001")).collect()
    assert {r.month_start: (r.base_mrr, r.retained_mrr) for r in found} == {m: (base[m], kept[m]) for m in base}


def test_tenure_equals_a_loop_over_all_months(spark, months):
    for row in jobs.account_tenure(spark, data_dir("sf0.001")).collect():
        paid = [month for month, now in months[row.account_id].items() if now > 0]
        assert row.paying_months == len(paid)
        assert (row.first_paying_month, row.last_paying_month) == (min(paid, default=None), max(paid, default=None))
        assert row.current_mrr == months[row.account_id][dt.date(2025, 12, 1)]


def test_no_subscriptions_give_no_months(spark, scratch):
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{table}.parquet")
    for metric in (
        jobs.annual_net_retention, jobs.cohort_mrr_retention, jobs.account_tenure, jobs.mrr_by_country_month,
        jobs.revenue_at_risk_by_month, jobs.account_features,
    ):
        assert metric(spark, scratch).collect() == []
    assert all(row.expected_paying is None for row in jobs.markov_active_projection(spark, scratch).collect())
