"""A hand-built billing history whose every answer is known, covering the month-end rules.

All accounts, subscriptions and invoices below are made up for the test.
Run date 2024-06-15; months January to June 2024.
"""

import datetime as dt
import glob
import os
from decimal import Decimal as D

import pytest
from pyspark import SparkConf

from tidemark.plans import jobs
from tidemark.settings import table_root
from tidemark.sources.schemas import RAW_SCHEMAS

AS_OF = dt.date(2024, 6, 15)
LOADED = dt.datetime(2024, 6, 15, 1, 0, 0)
d = dt.date


def ts(y, m, day):
    return dt.datetime(y, m, day)


ACCOUNTS = [(f"A{i}", f"Account {i}", "us", ts(2023, 12, 1), "active") for i in range(1, 8)]
SUBSCRIPTIONS = [
    ("S01", "A1", "starter", "monthly", D("299"), d(2024, 1, 10), d(2024, 3, 5), None),
    ("S02", "A1", "pro", "monthly", D("499"), d(2024, 3, 5), d(2024, 5, 20), None),
    ("S03", "A1", "Starter", "MONTHLY", D("299"), d(2024, 5, 20), None, None),
    ("S04", "A2", "enterprise", "annual", D("11988"), d(2024, 1, 31), d(2024, 2, 29), ts(2024, 2, 20)),
    ("S05", "A2", "pro", "annual", D("4990"), d(2024, 3, 15), None, None),
    ("S06", "A3", "pro", "monthly", D("499"), d(2024, 2, 3), d(2024, 2, 20), None),
    ("S07", "A3", "starter", "monthly", D("299"), d(2024, 4, 1), d(2024, 9, 1), None),
    ("S08", "A4", "pro", "monthly", D("499"), d(2024, 2, 1), None, ts(2024, 4, 10)),
    ("S09", "A4", "starter", "monthly", D("299"), d(2024, 3, 1), None, None),
    ("S10", "A5", "pro", "weekly", D("100"), d(2024, 1, 5), None, None),
    ("S11", "A6", "enterprise", "monthly", D("999"), d(2024, 7, 1), None, None),
]
RATES = [
    (d(2024, 3, 14), "eur", D("1.08")),
    (d(2024, 4, 1), "AUD", D("0.65")),
    (d(2024, 5, 31), "GBP", D("1.27")),
    (d(2024, 3, 15), "USD", D("2.0")),
]
INVOICES = [
    ("I1", "A1", "S02", D("299"), "usd", "failed", d(2024, 3, 15), None),
    ("I2", "A2", "S04", D("100"), "EUR", "FAILED", d(2024, 3, 14), None),
    ("I3", "A3", "S07", D("200"), "gbp", "failed", d(2024, 3, 15), None),
    ("I4", "A1", "S03", D("299"), "GBP", "failed", d(2024, 6, 1), None),
    ("I5", "A4", "S09", D("50"), "AUD", "paid", d(2024, 4, 1), ts(2024, 4, 2)),
    ("I6", "A6", "S11", D("999"), "USD", "failed", d(2024, 7, 1), None),
    ("I7", "A9", "S99", D("0"), None, "void", d(2024, 5, 1), None),
]


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    tables = {
        "raw_accounts": ACCOUNTS,
        "raw_subscriptions": [row + (LOADED,) for row in SUBSCRIPTIONS],
        "raw_invoices": [row + (LOADED,) for row in INVOICES],
        "raw_exchange_rates": RATES,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def run(spark, edge_dir, name):
    return getattr(jobs, name)(spark, edge_dir, as_of=AS_OF)


MONTHS = [d(2024, m, 1) for m in range(1, 7)]
MATRIX = {
    "A1": [("299", "new"), ("299", "retained"), ("499", "expansion"), ("499", "retained"),
           ("299", "contraction"), ("299", "retained")],
    "A2": [("999", "new"), ("0", "churned"), ("415.833333", "reactivated"), ("415.833333", "retained"),
           ("415.833333", "retained"), ("415.833333", "retained")],
    "A3": [("0", "no_activity")] * 3 + [("299", "new"), ("299", "retained"), ("299", "retained")],
    "A4": [("0", "no_activity"), ("499", "new"), ("798", "expansion"), ("798", "retained"),
           ("798", "retained"), ("798", "retained")],
    "A5": [("0", "no_activity")] * 6,
    "A6": [("0", "no_activity")] * 6,
}


def test_movement_matrix(spark, edge_dir):
    rows = run(spark, edge_dir, "fct_account_monthly_mrr").collect()
    assert len(rows) == 36
    got = {(r.account_id, r.month_start): (r.current_mrr, r.mrr_movement_category) for r in rows}
    for account, cells in MATRIX.items():
        for month, (mrr, category) in zip(MONTHS, cells):
            assert got[(account, month)] == (D(mrr), category), (account, month)


def test_subscription_counts_include_null_mrr(spark, edge_dir):
    rows = {(r.account_id, r.month_start): r for r in run(spark, edge_dir, "account_monthly_mrr").collect()}
    assert rows[("A5", d(2024, 3, 1))].active_subscription_count == 1
    assert rows[("A5", d(2024, 3, 1))].total_mrr == 0
    assert rows[("A4", d(2024, 3, 1))].active_subscription_count == 2
    assert rows[("A3", d(2024, 2, 1))].active_subscription_count == 0


def test_movement_report_and_retention(spark, edge_dir):
    q2 = {(r.month_start, r.mrr_movement_category): r.mrr_amount for r in run(spark, edge_dir, "mrr_movement_by_month").collect()}
    assert len(q2) == 12
    assert q2[(d(2024, 2, 1), "churned")] == D("-999")
    assert q2[(d(2024, 2, 1), "net_mrr_change")] == D("-500")
    assert q2[(d(2024, 3, 1), "net_mrr_change")] == D("914.833333")
    assert q2[(d(2024, 5, 1), "contraction")] == D("-200")
    assert not any(m == d(2024, 6, 1) for m, _ in q2)
    q4 = {r.month_start: r for r in run(spark, edge_dir, "mrr_retention_rate").collect()}
    assert q4[d(2024, 1, 1)].mrr_retention_rate_pct is None
    assert q4[d(2024, 2, 1)].mrr_retention_rate_pct == D("23.04")
    assert q4[d(2024, 3, 1)].mrr_retention_rate_pct == D("162.53")
    assert q4[d(2024, 4, 1)].mrr_retention_rate_pct == D("100.00")
    assert q4[d(2024, 5, 1)].mrr_retention_rate_pct == D("90.06")
    assert q4[d(2024, 5, 1)].retained_mrr_this_month == D("1811.833333")


def test_plan_reports(spark, edge_dir):
    q1 = [(r.plan_name, r.mrr, r.active_subscription_count) for r in run(spark, edge_dir, "current_mrr_by_plan").collect()]
    assert q1 == [("enterprise", D("999"), 1), ("starter", D("598"), 2), ("pro", D("415.833333"), 2)]
    q5 = [(r.plan_name, r.mrr, r.active_subscription_count) for r in run(spark, edge_dir, "current_mrr_with_total").collect()]
    assert q5[-1] == ("TOTAL", D("2012.833333"), 5)


def test_failed_invoice_reports(spark, edge_dir):
    q3 = [tuple(r) for r in run(spark, edge_dir, "failed_invoice_accounts").collect()]
    assert q3 == [("A6", D("999"), True), ("A1", D("299"), True), ("A3", D("0"), False)]
    q6 = run(spark, edge_dir, "failed_invoice_summary").collect()[0]
    assert (q6.account_count, q6.active_account_count, q6.current_mrr) == (3, 2, D("1298"))


def test_currency_conversion(spark, edge_dir):
    rows = {r.invoice_id: r for r in run(spark, edge_dir, "invoice_usd").collect()}
    assert (rows["I1"].amount_usd, rows["I1"].is_missing_fx_rate) == (D("299"), False)
    assert (rows["I2"].amount_usd, rows["I2"].is_missing_fx_rate) == (D("108"), False)
    assert (rows["I3"].amount_usd, rows["I3"].is_missing_fx_rate) == (None, True)
    assert (rows["I4"].amount_usd, rows["I4"].is_missing_fx_rate) == (None, True)
    assert (rows["I5"].amount_usd, rows["I5"].is_missing_fx_rate) == (D("32.5"), False)
    assert (rows["I7"].amount_usd, rows["I7"].is_missing_fx_rate) == (None, None)


def test_closure_profile_and_overlaps(spark, edge_dir):
    q7 = {(r.has_end_date, r.has_cancelled_at): r.subscription_count
          for r in run(spark, edge_dir, "subscription_closure_profile").collect()}
    assert q7 == {(False, False): 5, (True, False): 4, (False, True): 1, (True, True): 1}
    assert [r.account_id for r in run(spark, edge_dir, "overlapping_subscriptions").collect()] == ["A4"]


def test_quality_report_warns_on_eleven_checks(spark, edge_dir):
    report = run(spark, edge_dir, "run_quality_checks").collect()
    assert len(report) == 65
    warned = {(r.kind, r.relation, r.column_name) for r in report if r.status == "warn"}
    assert warned == {
        ("accepted_values", "stg_subscriptions", "plan_interval"),
        ("not_null", "int_subscription_priced", "mrr_amount"),
        ("not_null", "stg_invoices", "currency"),
        ("accepted_values", "stg_invoices", "invoice_status"),
        ("accepted_range", "stg_invoices", "amount"),
        ("relationships", "stg_invoices", "account_id"),
        ("relationships", "stg_invoices", "subscription_id"),
        ("relationships", "int_invoice_usd", "account_id"),
        ("relationships", "int_invoice_usd", "subscription_id"),
        ("accepted_values", "int_invoice_usd", "is_missing_fx_rate"),
        ("reconciliation", "fct_account_monthly_mrr", "current_mrr"),
    }
    rec = run(spark, edge_dir, "check_mrr_reconciliation").collect()[0]
    assert (rec.fact_mrr, rec.subscription_mrr, rec.status) == (D("1811.833333"), D("2810.833333"), "warn")


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session as on a cluster that names a shared folder but no warehouse; returns the shared folder."""
    get = type(spark.conf).get
    unset = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, *default: unset.get(key) or get(self, key, *default))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    return get(spark.conf, "spark.checkpoint.dir")


@pytest.mark.parametrize("job", [
    "check_movement_consistency",
    "store_fct_account_monthly_mrr",
    "store_dim_account",
    "store_fct_invoice",
    "store_fct_subscription",
    "full_refresh",
    "incremental_fact_refresh",
    "invoice_validation_quarantine",
    "publish_tables",
    "quality_report",
    "run_quality_checks",
    "store_subscription_history",
    "repair_broken_keys",
    "subscription_validation_quarantine",
])
def test_tables_go_to_the_shared_folder_of_a_cluster_without_a_warehouse(spark, edge_dir, cluster, job):
    spark.sql("DROP TABLE IF EXISTS tidemark.fct_account_monthly_mrr")
    builds = f"{cluster}/tables/tidemark/**/v=*"
    before = set(glob.glob(builds, recursive=True))
    getattr(jobs, job)(spark, edge_dir).collect()
    assert set(glob.glob(builds, recursive=True)) > before


@pytest.mark.parametrize("job", [
    "store_fct_account_monthly_mrr",
    "store_dim_account",
    "store_fct_invoice",
    "store_fct_subscription",
    "full_refresh",
    "incremental_fact_refresh",
    "invoice_validation_quarantine",
    "publish_tables",
    "quality_report",
    "run_quality_checks",
    "store_subscription_history",
    "repair_broken_keys",
    "subscription_validation_quarantine",
])
def test_tables_go_to_the_shared_folder_of_executors_on_the_same_machine(spark, edge_dir, cluster, monkeypatch, job):
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[3,4,10240]")
    builds = f"{cluster}/tables/tidemark/**/v=*"
    before = set(glob.glob(builds, recursive=True))
    getattr(jobs, job)(spark, edge_dir)
    assert set(glob.glob(builds, recursive=True)) > before


def test_an_unset_warehouse_is_known_after_a_change_of_folder(spark, cluster, monkeypatch, tmp_path):
    monkeypatch.chdir(tmp_path)
    assert not table_root(spark, "tidemark").startswith(cluster)  # a set warehouse is kept
    monkeypatch.setattr(spark.sparkContext, "getConf", lambda: SparkConf(loadDefaults=False))
    assert table_root(spark, "tidemark") == f"{cluster}/tables/tidemark"


def test_full_refresh_stores_marts_and_report(spark, edge_dir, scratch):
    counts = {r.mart: r.row_count for r in jobs.full_refresh(spark, edge_dir, as_of=AS_OF, root=scratch).collect()}
    assert counts == {"dim_account": 7, "fct_subscription": 11, "fct_invoice": 7, "fct_account_monthly_mrr": 36}
    again = {r.mart: r.row_count for r in jobs.full_refresh(spark, edge_dir, as_of=AS_OF, root=scratch).collect()}
    assert again == counts
    assert spark.table("tidemark.quality_report").count() == 65
    comment = [r for r in spark.sql("DESCRIBE TABLE EXTENDED tidemark.fct_subscription").collect()
               if r.col_name == "mrr_amount"][0].comment
    assert "per month" in comment
    fact = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED tidemark.fct_account_monthly_mrr").collect()}
    assert fact["Bucket Columns"] == "[`account_id`]"
