"""Conformed entities and the account, subscription and invoice marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import monthly_amount, to_usd
from tidemark.operators.broadcast import broadcast_if_small

# Exchange rates are one row per day and currency, so their size is bounded
# by the calendar; beyond this many rows the lookup becomes a shuffle join.
MAX_BROADCAST_RATE_ROWS = 2_000_000

ACCOUNT_COLUMNS = ["account_id", "account_name", "country_code", "account_created_at", "account_status"]
SUBSCRIPTION_COLUMNS = [
    "subscription_id", "account_id", "plan_name", "plan_interval", "plan_price",
    "mrr_amount", "start_date", "end_date", "cancelled_at", "is_active",
]
INVOICE_USD_COLUMNS = [
    "invoice_id", "account_id", "subscription_id", "amount", "amount_usd", "currency",
    "invoice_status", "invoice_date", "paid_at", "is_missing_fx_rate",
]
FCT_INVOICE_COLUMNS = [
    "invoice_id", "account_id", "subscription_id", "amount", "currency", "amount_usd",
    "invoice_status", "invoice_date", "paid_at", "is_failed",
]


def int_account(stg_accounts: DataFrame) -> DataFrame:
    return stg_accounts.select(*ACCOUNT_COLUMNS)


def dim_account(stg_accounts: DataFrame) -> DataFrame:
    """Account dimension: one row per raw account row, country and status case-folded."""
    return int_account(stg_accounts)


def subscription_priced(stg_subscriptions: DataFrame) -> DataFrame:
    """Adds ``mrr_amount`` and ``is_active`` (no end date and never cancelled; reads no clock)."""
    return stg_subscriptions.select(
        "subscription_id", "account_id", "plan_name", "plan_interval", "plan_price",
        monthly_amount(F.col("plan_price"), F.col("plan_interval")).alias("mrr_amount"),
        "start_date", "end_date", "cancelled_at",
        (F.col("end_date").isNull() & F.col("cancelled_at").isNull()).alias("is_active"),
    )


def fct_subscription(stg_subscriptions: DataFrame) -> DataFrame:
    return subscription_priced(stg_subscriptions).select(*SUBSCRIPTION_COLUMNS)


def invoice_usd(stg_invoices: DataFrame, stg_exchange_rates: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Invoices converted to US dollars at the exact invoice-day rate.

    Left join on (currency, rate_date = invoice_date) with "currency is not
    USD" inside the join condition, so USD invoices keep their row and a USD
    rate row can never apply.  A repeated rate pair repeats the invoice.  A
    missing rate leaves ``amount_usd`` null and sets ``is_missing_fx_rate``;
    a null currency leaves the flag null.
    """
    rates = stg_exchange_rates.select(
        F.col("rate_date").alias("_rate_date"),
        F.col("currency").alias("_rate_currency"),
        "rate_to_usd",
        F.lit(True).alias("_rate_found"),
    )
    rates = broadcast_if_small(rates, MAX_BROADCAST_RATE_ROWS)
    inv = stg_invoices
    joined = inv.join(
        rates,
        (inv["currency"] == rates["_rate_currency"])
        & (inv["invoice_date"] == rates["_rate_date"])
        & (inv["currency"] != F.lit("USD")),
        "left",
    )
    return joined.select(
        "invoice_id", "account_id", "subscription_id", "amount",
        to_usd(F.col("amount"), F.col("currency"), F.col("rate_to_usd")).alias("amount_usd"),
        "currency", "invoice_status", "invoice_date", "paid_at",
        F.when(F.col("currency").isNull(), F.lit(None).cast("boolean"))
        .otherwise((F.col("currency") != F.lit("USD")) & F.col("_rate_found").isNull())
        .alias("is_missing_fx_rate"),
        *carry,
    )


def fct_invoice(invoice_usd_df: DataFrame) -> DataFrame:
    """Invoice fact: drops the missing-rate flag and adds ``is_failed``."""
    return invoice_usd_df.select(
        "invoice_id", "account_id", "subscription_id", "amount", "currency", "amount_usd",
        "invoice_status", "invoice_date", "paid_at",
        (F.col("invoice_status") == F.lit("failed")).alias("is_failed"),
    )
