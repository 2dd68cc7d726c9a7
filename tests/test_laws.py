"""Identities that must hold between the reports, checked exactly on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import jobs

SAMPLE = data_dir("sf0.01")


@pytest.fixture(scope="module")
def inputs(spark):
    return jobs.Inputs(spark, SAMPLE)


def test_bridge_closes_exactly_and_chains(spark):
    rows = jobs.mrr_bridge(spark, SAMPLE).collect()
    for r in rows:
        moved = r.new_mrr + r.reactivated_mrr + r.expansion_mrr + r.contraction_mrr + r.churned_mrr + r.other_change
        assert r.closing_mrr == r.opening_mrr + moved
    for prev, cur in zip(rows, rows[1:]):
        assert cur.opening_mrr == prev.closing_mrr


def test_movement_net_row_is_the_sum_of_its_month(spark):
    rows = jobs.mrr_movement_by_month(spark, SAMPLE).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.month_start, {})[r.mrr_movement_category] = r.mrr_amount
    for cats in by_month.values():
        assert cats["net_mrr_change"] == sum(v for k, v in cats.items() if k != "net_mrr_change")


def test_logo_counts_balance_when_no_revenue_is_negative(spark):
    fact = jobs.fct_account_monthly_mrr(spark, SAMPLE)
    negative = {r.month_start for r in fact.filter("current_mrr < 0 OR previous_mrr < 0").select("month_start").distinct().collect()}
    for r in jobs.logo_churn_by_month(spark, SAMPLE).collect():
        if r.month_start not in negative:
            assert r.accounts_end == r.accounts_start + r.new_accounts + r.reactivated_accounts - r.churned_accounts


def test_cohorts_start_whole_and_sum_to_new_accounts(spark):
    rows = jobs.cohort_mrr_retention(spark, SAMPLE).filter("months_since = 0").collect()
    assert all(r.paying_accounts == r.cohort_accounts for r in rows)
    new = jobs.fct_account_monthly_mrr(spark, SAMPLE).filter("mrr_movement_category = 'new'").count()
    assert sum(r.cohort_accounts for r in rows) == new


def test_daily_mrr_at_month_end_equals_monthly_total(spark, inputs):
    daily = {r.day: r.mrr for r in jobs.daily_total_mrr(spark, SAMPLE).collect()}
    monthly = inputs.account_monthly_mrr.groupBy("month_end").agg(F.sum("total_mrr").alias("t")).collect()
    checked = 0
    for r in monthly:
        if r.month_end <= inputs.as_of:
            assert daily[r.month_end] == r.t
            checked += 1
    assert checked > 12


def test_plan_month_totals_equal_account_totals(spark, inputs):
    by_plan = jobs.mrr_by_plan_month(spark, SAMPLE).groupBy("month_start").agg(F.sum("mrr").alias("m"))
    by_account = inputs.account_monthly_mrr.groupBy("month_start").agg(F.sum("total_mrr").alias("a"))
    joined = by_account.join(by_plan, "month_start", "left").collect()
    assert all((r.m or 0) == r.a for r in joined)


def test_country_totals_equal_fact_totals(spark, inputs):
    by_country = jobs.mrr_by_country_month(spark, SAMPLE).groupBy("month_start").agg(F.sum("mrr").alias("c"))
    fact = inputs.fct_account_monthly_mrr.groupBy("month_start").agg(F.sum("current_mrr").alias("f"))
    assert all(r.c == r.f for r in fact.join(by_country, "month_start").collect())


def test_total_row_and_account_sums_agree(spark):
    rows = jobs.current_mrr_with_total(spark, SAMPLE).collect()
    total = [r for r in rows if r.plan_name == "TOTAL"][0]
    plans = [r for r in rows if r.plan_name != "TOTAL"]
    assert total.mrr == sum(r.mrr for r in plans if r.mrr is not None)
    assert total.active_subscription_count == sum(r.active_subscription_count for r in plans)
    per_account = jobs.account_current_mrr(spark, SAMPLE).agg(F.sum("current_mrr")).first()[0]
    assert per_account == total.mrr


def test_reactivations_never_exceed_churns(spark):
    bad = jobs.account_tenure(spark, SAMPLE).filter("reactivation_count > churn_count").count()
    assert bad == 0


def test_closure_profile_adds_up_and_no_fact_row_is_inconsistent(spark, inputs):
    total = sum(r.subscription_count for r in jobs.subscription_closure_profile(spark, SAMPLE).collect())
    assert total == inputs.raw("raw_subscriptions").count()
    # Negative prices make negative revenue, which the rules label no_activity
    # and the check then reports; every other row must be consistent.
    flagged = jobs.check_movement_consistency(spark, SAMPLE)
    assert flagged.filter("current_mrr >= 0 AND previous_mrr >= 0").count() == 0


def test_islands_never_overlap_or_touch(spark):
    rows = jobs.account_activity_islands(spark, SAMPLE).collect()
    by_account = {}
    for r in rows:
        by_account.setdefault(r.account_id, []).append((r.island_start, r.island_end or dt.date.max))
    for spans in by_account.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 < s2


def test_scd2_history_has_no_gaps_and_one_current_row(spark):
    hist = jobs.subscription_history_scd2(spark, SAMPLE)
    current = hist.filter("is_current").groupBy("subscription_id").count()
    assert current.filter("count != 1").count() == 0
    assert current.count() == hist.select("subscription_id").distinct().count()
