"""Approximate and sampled queries stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import jobs
from tidemark.sources.raw import read_raw

SAMPLE = data_dir("sf0.01")


def test_billed_accounts_estimate_within_five_percent_and_exact_when_small(spark):
    raw = read_raw(spark, SAMPLE, "raw_invoices")
    paid = raw.filter((F.lower("status") == "paid") & F.col("account_id").isNotNull() & F.col("invoice_date").isNotNull())
    exact = {r.m: r.n for r in paid.groupBy(F.trunc("invoice_date", "MM").alias("m")).agg(F.count_distinct("account_id").alias("n")).collect()}
    est = {r.month_start: r.accounts_estimate for r in jobs.approx_billed_accounts_by_month(spark, SAMPLE).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert est[month] == n
        assert abs(est[month] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    raw = read_raw(spark, SAMPLE, "raw_invoices").filter(F.col("amount").isNotNull() & F.col("currency").isNotNull())
    values = {}
    for r in raw.select(F.upper("currency").alias("c"), F.col("amount").cast("double").alias("a")).collect():
        values.setdefault(r.c, []).append(r.a)
    for row in jobs.approx_invoice_amount_quantiles(spark, SAMPLE).collect():
        xs = sorted(values[row.currency])
        n = len(xs)
        assert row.n_rows == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            lo, hi = max(0, math.floor((q - 0.01) * n) - 1), min(n - 1, math.ceil((q + 0.01) * n))
            assert v in xs[lo:hi + 1], (row.currency, q)


def test_heavy_accounts_found_with_bounded_error(spark):
    raw = read_raw(spark, SAMPLE, "raw_invoices").filter(F.col("account_id").isNotNull())
    counts = {r.account_id: r.n for r in raw.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    got = {r.account_id: r.count_estimate for r in jobs.approx_heavy_invoiced_accounts(spark, SAMPLE).collect()}
    for account, c in counts.items():
        if c >= 0.01 * n:
            assert account in got
        if c < 0.009 * n:
            assert account not in got
    for account, est in got.items():
        assert abs(est - counts[account]) <= 0.001 * n


def test_stratified_sample_sizes_and_repeatability(spark):
    raw = read_raw(spark, SAMPLE, "raw_invoices")
    strata = raw.select(F.upper("currency").alias("currency"), F.lower("status").alias("invoice_status"), "invoice_id", "loaded_at").distinct()
    sizes = {(r.currency, r.invoice_status): r.n for r in strata.groupBy("currency", "invoice_status").agg(F.count(F.lit(1)).alias("n")).collect()}
    first = jobs.sampled_invoice_audit(spark, SAMPLE, seed=7).collect()
    got = {}
    for r in first:
        got[(r.currency, r.invoice_status)] = got.get((r.currency, r.invoice_status), 0) + 1
    assert got == {k: min(50, v) for k, v in sizes.items()}
    assert len({(r.invoice_id, r.loaded_at) for r in first}) == len(first)
    again = jobs.sampled_invoice_audit(spark, SAMPLE, seed=7).collect()
    assert set(map(tuple, again)) == set(map(tuple, first))
    other = jobs.sampled_invoice_audit(spark, SAMPLE, seed=8).collect()
    assert set(map(tuple, other)) != set(map(tuple, first))
