"""Every query with a fixed answer equals its reference SQL, run by DuckDB on the same tables."""

import pytest

from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck_connection, duck_rows, rows_of
from tidemark.plans import jobs
from tidemark.plans.reference_sql import REFERENCE_SQL, reference_sql
from tidemark.settings import DEFAULT_RUN_DATE

# The dense account-month grid of the repeated-rows sample is large; these
# queries cover its chain there, the rest run on the smallest sample.
ODD_SAMPLE = [
    "fct_account_monthly_mrr", "mrr_movement_by_month", "mrr_retention_rate", "current_mrr_with_total",
    "failed_invoice_accounts", "invoice_usd", "overlapping_subscriptions", "account_activity_islands",
    "subscription_change_events", "fx_asof_conversion", "invoice_amount_outliers", "check_unique",
    "invoice_validation_quarantine", "payment_latency_stats", "daily_billings_stream", "live_mrr_by_plan_stream",
    "receivables_roll_forward", "cohort_lifetime_value", "repair_broken_keys",
    "annual_net_retention", "cohort_mrr_retention", "account_tenure", "mrr_by_country_month",
    "markov_active_projection", "revenue_at_risk_by_month", "account_features",
]

_connections = {}


def _con(name):
    if name not in _connections:
        _connections[name] = duck_connection(data_dir(name))
    return _connections[name]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_on_smallest_sample(spark, name):
    actual = rows_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    expected = duck_rows(_con("sf0.001"), reference_sql(name, DEFAULT_RUN_DATE))
    assert_same_rows(actual, expected, name)


@pytest.mark.parametrize("name", ODD_SAMPLE)
def test_matches_reference_on_repeated_rows_sample(spark, name):
    actual = rows_of(getattr(jobs, name)(spark, data_dir("odd")))
    expected = duck_rows(_con("odd"), reference_sql(name, DEFAULT_RUN_DATE))
    assert_same_rows(actual, expected, name)
