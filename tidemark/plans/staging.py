"""Staging: one row out per raw row, with names settled and case folded.

No row is dropped, trimmed or de-duplicated here; repeats, versions and bad
values flow on so the quality checks can report them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import fold_lower, fold_upper
from tidemark.sources.schemas import MONEY


def stg_accounts(raw_accounts: DataFrame) -> DataFrame:
    return raw_accounts.select(
        "account_id",
        "account_name",
        fold_upper(F.col("country")).alias("country_code"),
        F.col("created_at").alias("account_created_at"),
        fold_lower(F.col("status")).alias("account_status"),
    )


def stg_subscriptions(raw_subscriptions: DataFrame) -> DataFrame:
    return raw_subscriptions.select(
        "subscription_id",
        "account_id",
        fold_lower(F.col("plan_name")).alias("plan_name"),
        fold_lower(F.col("plan_interval")).alias("plan_interval"),
        F.col("plan_price").cast(MONEY).alias("plan_price"),
        "start_date",
        "end_date",
        "cancelled_at",
    )


def stg_invoices(raw_invoices: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Staged invoices; ``carry`` names raw columns to keep as they are (such as ``loaded_at``)."""
    return raw_invoices.select(
        "invoice_id",
        "account_id",
        "subscription_id",
        F.col("amount").cast(MONEY).alias("amount"),
        fold_upper(F.col("currency")).alias("currency"),
        fold_lower(F.col("status")).alias("invoice_status"),
        "invoice_date",
        "paid_at",
        *carry,
    )


def stg_exchange_rates(raw_exchange_rates: DataFrame) -> DataFrame:
    return raw_exchange_rates.select(
        "rate_date",
        fold_upper(F.col("currency")).alias("currency"),
        F.col("rate_to_usd").cast(MONEY).alias("rate_to_usd"),
    )
