"""One account holding a third of all subscriptions and invoices, mixed with odd rows.

All rows are made up for the test.  The skew-sensitive queries must still
equal their reference SQL.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.helpers import assert_same_rows, duck_connection, duck_rows, rows_of
from tidemark.plans import jobs
from tidemark.plans.reference_sql import reference_sql
from tidemark.sources.schemas import RAW_SCHEMAS

AS_OF = dt.date(2025, 12, 15)
HOT = "ACC-HOT"


def make_tables(seed=17):
    rng = random.Random(seed)
    accounts = [(f"ACC-{i:04d}", f"Company {i}", rng.choice(["us", "GB", None]), dt.datetime(2019, 1, 1),
                 rng.choice(["active", "Cancelled ", "trial", None])) for i in range(60)]
    accounts.append((HOT, "Reseller", "de", dt.datetime(2019, 1, 1), "active"))
    subs = []
    for i in range(900):
        account = HOT if i % 3 == 0 else rng.choice([f"ACC-{rng.randint(0, 59):04d}", None, "acc-0001"])
        start = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 1700))
        end = None if rng.random() < 0.4 else start + dt.timedelta(days=rng.randint(-5, 500))
        plan = rng.choice(["starter", "pro", "enterprise", "Pro ", None])
        interval = rng.choice(["monthly", "annual", "Monthly", "weekly"])
        price = Decimal(rng.choice(["29", "99", "1188", "0", "-5", "1000.01"]))
        cancelled = None if end is None or rng.random() < 0.5 else dt.datetime.combine(end, dt.time())
        loaded = dt.datetime.combine(start, dt.time(3))
        subs.append((f"SUB-{i:05d}", account, plan, interval, price, start, end, cancelled, loaded))
        if rng.random() < 0.1:
            subs.append(subs[-1])
        if rng.random() < 0.1 and end is not None:
            subs.append((f"SUB-{i:05d}", account, plan, interval, price, start, None, None, loaded - dt.timedelta(days=1)))
    invoices = []
    for i in range(6000):
        sub = subs[rng.randrange(len(subs))]
        account = HOT if i % 3 == 0 else sub[1]
        day = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 1790))
        status = rng.choice(["paid", "paid", "failed", "pending", "Paid ", None])
        currency = rng.choice(["USD", "eur", "GBP", "SEK", None])
        loaded = dt.datetime.combine(day, dt.time(5)) + dt.timedelta(days=rng.choice([0, 1, 9, 40]))
        paid_at = loaded if status == "paid" else None
        invoices.append((f"INV-{i:06d}", account, sub[0], Decimal(rng.choice(["49", "99", "1188", "0", "-10", "12.34"])),
                         currency, status, day, paid_at, loaded))
        if rng.random() < 0.05:
            invoices.append(invoices[-1])
    rates = []
    for n in range(1800):
        day = dt.date(2021, 1, 1) + dt.timedelta(days=n)
        for cur, base in [("EUR", "1.1"), ("GBP", "1.3")]:
            if rng.random() < 0.97:
                rates.append((day, cur if rng.random() < 0.95 else cur.lower(), Decimal(base)))
    return {"raw_accounts": accounts, "raw_subscriptions": subs, "raw_invoices": invoices, "raw_exchange_rates": rates}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    for name, rows in make_tables().items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


QUERIES = [
    "fct_account_monthly_mrr", "account_monthly_mrr", "mrr_movement_by_month", "failed_invoice_accounts",
    "overlapping_subscriptions", "account_activity_islands", "plan_transition_matrix", "subscription_change_events",
    "invoice_amount_outliers", "payment_latency_stats", "billed_vs_mrr_by_account_month", "revenue_at_risk_by_month",
    "top_accounts_by_billings", "check_relationships", "invoice_validation_quarantine", "fx_asof_conversion",
    "failed_payment_alerts_stream", "live_mrr_by_plan_stream", "subscription_latest_merge", "mrr_by_plan_month",
    "daily_total_mrr",
]


@pytest.mark.parametrize("name", QUERIES)
def test_hot_account_results_match_reference(spark, skewed_dir, name):
    actual = rows_of(getattr(jobs, name)(spark, skewed_dir, as_of=AS_OF))
    expected = duck_rows(duck_connection(skewed_dir), reference_sql(name, AS_OF))
    assert_same_rows(actual, expected, name)
