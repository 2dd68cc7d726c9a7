"""Each kind of check catches a fault injected into otherwise unchanged tables.

The sample tables are already dirty, so each test compares a check's result
before and after damaging a few rows on purpose; the damage is made up for
the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import marts, quality, staging, timeline
from tidemark.sources.raw import read_raw

SAMPLE = data_dir("sf0.001")
AS_OF = dt.date(2025, 12, 15)


def raw(spark, table):
    return read_raw(spark, SAMPLE, table)


def staged(spark, subs=None, invoices=None, accounts=None, rates=None):
    subs = subs if subs is not None else raw(spark, "raw_subscriptions")
    return {
        "stg_accounts": staging.stg_accounts(accounts if accounts is not None else raw(spark, "raw_accounts")),
        "stg_subscriptions": staging.stg_subscriptions(subs),
        "stg_invoices": staging.stg_invoices(invoices if invoices is not None else raw(spark, "raw_invoices")),
        "stg_exchange_rates": staging.stg_exchange_rates(rates if rates is not None else raw(spark, "raw_exchange_rates")),
    }


def failures(report, relation, column):
    return report.filter((F.col("relation") == relation) & (F.col("column_name") == column)).first().failures


def test_not_null_catches_missing_start_dates(spark):
    subs = raw(spark, "raw_subscriptions")
    damaged = subs.withColumn("start_date", F.when(F.crc32("subscription_id") % 7 == 0, None).otherwise(F.col("start_date")))
    before = failures(quality.check_not_null(staged(spark)), "stg_subscriptions", "start_date")
    after = failures(quality.check_not_null(staged(spark, subs=damaged)), "stg_subscriptions", "start_date")
    assert after > before


def test_unique_catches_a_repeated_subscription(spark):
    subs = raw(spark, "raw_subscriptions")
    one = subs.filter(F.col("subscription_id").isNotNull()).limit(1)
    found = quality.check_unique(staged(spark, subs=subs.unionByName(one)))
    value = one.first().subscription_id
    assert found.filter((F.col("column_name") == "subscription_id") & (F.col("value") == value)).count() == 1


def test_accepted_values_catch_an_unknown_interval(spark):
    subs = raw(spark, "raw_subscriptions").withColumn(
        "plan_interval", F.when(F.crc32("subscription_id") % 5 == 0, F.lit("fortnightly")).otherwise(F.col("plan_interval"))
    )
    found = quality.check_accepted_values(staged(spark, subs=subs))
    assert found.filter(F.col("value") == "fortnightly").count() == 1


def test_relationships_catch_a_removed_account(spark):
    accounts = raw(spark, "raw_accounts")
    victim = raw(spark, "raw_subscriptions").filter(F.col("account_id").isNotNull()).first().account_id
    before = failures(quality.check_relationships(staged(spark)), "stg_subscriptions", "account_id")
    damaged = staged(spark, accounts=accounts.filter(F.col("account_id") != victim))
    after = failures(quality.check_relationships(damaged), "stg_subscriptions", "account_id")
    assert after > before


def test_range_catches_zero_prices(spark):
    subs = raw(spark, "raw_subscriptions")
    damaged = subs.withColumn("plan_price", F.when(F.crc32("subscription_id") % 3 == 0, F.lit(0).cast("decimal(12,6)")).otherwise(F.col("plan_price")))

    def count(s):
        rel = staged(spark, subs=s)
        stg = rel["stg_subscriptions"]
        return quality.check_accepted_range({
            **rel,
            "fct_subscription": marts.fct_subscription(stg),
            "invoice_usd": marts.invoice_usd(rel["stg_invoices"], rel["stg_exchange_rates"]),
            "account_monthly_mrr": timeline.account_monthly_mrr(marts.fct_subscription(stg), timeline.month_calendar(s, AS_OF)),
        })

    assert failures(count(damaged), "stg_subscriptions", "plan_price") > failures(count(subs), "stg_subscriptions", "plan_price")


def test_unique_combination_catches_a_repeated_rate(spark):
    rates = raw(spark, "raw_exchange_rates")
    row = rates.filter(F.col("rate_date").isNotNull() & F.col("currency").isNotNull()).orderBy("rate_date", "currency").limit(1)
    before = quality.check_unique_combination(staging.stg_exchange_rates(rates)).count()
    after = quality.check_unique_combination(staging.stg_exchange_rates(rates.unionByName(row))).count()
    assert after >= before and after >= 1


def test_consistency_catches_relabelled_churn(spark):
    subs = raw(spark, "raw_subscriptions")
    fct = timeline.fct_account_monthly_mrr(marts.fct_subscription(staging.stg_subscriptions(subs)), timeline.month_calendar(subs, AS_OF))
    damaged = fct.withColumn(
        "mrr_movement_category",
        F.when(F.col("mrr_movement_category") == "churned", "retained").otherwise(F.col("mrr_movement_category")),
    )
    assert quality.check_movement_consistency(damaged).count() > quality.check_movement_consistency(fct).count()


def test_reconciliation_warns_when_subscriptions_outrun_the_fact(spark):
    subs = raw(spark, "raw_subscriptions")
    fct_sub = marts.fct_subscription(staging.stg_subscriptions(subs))
    fct = timeline.fct_account_monthly_mrr(fct_sub, timeline.month_calendar(subs, AS_OF))
    future = fct_sub.limit(50).withColumn("start_date", F.lit(dt.date(2026, 6, 1))).withColumn("end_date", F.lit(None).cast("date"))
    rec = quality.check_mrr_reconciliation(fct, fct_sub.unionByName(future), AS_OF).first()
    assert rec.status == "warn"
