"""Versioned raw rows: newest version per key, version history, and load diagnostics.

Raw subscription and invoice rows arrive as versions stamped with
``loaded_at``; exact repeats share (id, ``loaded_at``).  "Newest wins" is a
``max_by`` aggregate per id: it combines map-side, so repeated copies of a
hot id collapse before the shuffle, and it is independent of arrival order,
batching and replays -- the property the incremental merges rely on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import month_start

DAY_MICROS = 86_400_000_000
DELAY_BUCKETS = ["under_1d", "1d_7d", "7d_30d", "30d_plus"]
AGING_BUCKETS = ["0_30", "31_60", "61_90", "91_plus"]


def latest_versions(rows: DataFrame, key: str, version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (all columns unchanged)."""
    cols = rows.columns
    packed = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
    return packed.select(*[F.col("_row")[c].alias(c) for c in cols])


def subscription_history_scd2(raw_subscriptions: DataFrame) -> DataFrame:
    """Each loaded version with the load-time interval during which it was current.

    Exact repeats collapse first, so the per-subscription window holds one
    row per distinct version.
    """
    versions = raw_subscriptions.dropDuplicates(["subscription_id", "loaded_at"])
    w = Window.partitionBy("subscription_id").orderBy("loaded_at")
    valid_to = F.lead("loaded_at").over(w)
    return versions.select(
        "subscription_id", "account_id", "plan_name", "plan_interval", "plan_price",
        "start_date", "end_date", "cancelled_at",
        F.col("loaded_at").alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def duplicate_invoice_report(raw_invoices: DataFrame) -> DataFrame:
    """Invoice ids present in two or more raw rows: rows, versions, repeats and the newest status."""
    agg = raw_invoices.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("loaded_at").alias("version_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max_by("status", "loaded_at").alias("latest_status"),
    ).filter(F.col("row_count") >= 2)
    return agg.select(
        "invoice_id", "row_count", "version_count",
        (F.col("row_count") - F.col("version_count")).alias("exact_repeat_count"),
        "first_loaded_at", "last_loaded_at", "latest_status",
    )


def _micros_since_midnight_of(d: Column, ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", d.cast("timestamp_ntz"), ts)


def late_invoice_report(raw_invoices: DataFrame) -> DataFrame:
    """Raw invoice rows per invoice month by arrival delay (load time minus invoice-day midnight)."""
    delay = _micros_since_midnight_of(F.col("invoice_date"), F.col("loaded_at"))
    bucket = (
        F.when(delay < DAY_MICROS, "under_1d")
        .when(delay < 7 * DAY_MICROS, "1d_7d")
        .when(delay < 30 * DAY_MICROS, "7d_30d")
        .otherwise("30d_plus")
    )
    order = F.array_position(F.array(*[F.lit(b) for b in DELAY_BUCKETS]), F.col("delay_bucket"))
    return (
        raw_invoices.filter(F.col("invoice_date").isNotNull())
        .groupBy(month_start(F.col("invoice_date")).alias("month_start"), bucket.alias("delay_bucket"))
        .agg(F.count(F.lit(1)).alias("invoice_count"))
        .orderBy("month_start", order)
    )


def receivables_aging(latest_invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Unpaid (pending or failed) invoices dated up to ``as_of`` by age bucket and status."""
    status = F.lower(F.col("status"))
    age = F.datediff(F.lit(as_of), F.col("invoice_date"))
    bucket = F.when(age <= 30, "0_30").when(age <= 60, "31_60").when(age <= 90, "61_90").otherwise("91_plus")
    return (
        latest_invoices.filter(status.isin("pending", "failed") & (F.col("invoice_date") <= F.lit(as_of)))
        .groupBy(bucket.alias("aging_bucket"), status.alias("invoice_status"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.count_distinct("account_id").alias("account_count"))
    )


def failed_payment_rate_by_month(raw_invoices: DataFrame) -> DataFrame:
    """Share of invoice ids per invoice month (of their newest row) that ever failed."""
    per_id = raw_invoices.groupBy("invoice_id").agg(
        F.max_by("invoice_date", "loaded_at").alias("_date"),
        F.bool_or(F.lower(F.col("status")) == "failed").alias("_failed"),
    ).filter(F.col("_date").isNotNull())
    agg = per_id.groupBy(month_start(F.col("_date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.count_if(F.coalesce(F.col("_failed"), F.lit(False))).alias("failed_count"),
    )
    return agg.select(
        "month_start", "invoice_count", "failed_count",
        (F.col("failed_count").cast("double") / F.col("invoice_count").cast("double")).alias("failed_rate"),
    ).orderBy("month_start")


def dunning_recovery(raw_invoices: DataFrame) -> DataFrame:
    """Failed invoices per month of their first failure, and how many were paid later."""
    status = F.lower(F.col("status"))
    failed = (status == "failed") & F.col("invoice_date").isNotNull()
    per_id = raw_invoices.groupBy("invoice_id").agg(
        F.min(F.when(failed, F.struct(F.col("loaded_at").alias("at"), F.col("invoice_date").alias("d")))).alias("_first"),
        F.max(F.when(status == "paid", F.col("loaded_at"))).alias("_last_paid"),
    ).filter(F.col("_first").isNotNull())
    recovered = F.coalesce(F.col("_last_paid") > F.col("_first.at"), F.lit(False))
    agg = per_id.groupBy(month_start(F.col("_first.d")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("failed_invoices"),
        F.count_if(recovered).alias("recovered_invoices"),
    )
    return agg.select(
        "month_start", "failed_invoices", "recovered_invoices",
        (F.col("recovered_invoices").cast("double") / F.col("failed_invoices").cast("double")).alias("recovery_rate"),
    ).orderBy("month_start")


def payment_latency_rows(latest_invoices: DataFrame) -> DataFrame:
    """Paid invoices with their payment latency in days (double) and invoice month."""
    micros = _micros_since_midnight_of(F.col("invoice_date"), F.col("paid_at"))
    return latest_invoices.filter(
        (F.lower(F.col("status")) == "paid")
        & F.col("invoice_date").isNotNull()
        & F.col("paid_at").isNotNull()
        & (micros >= 0)
    ).select(
        "invoice_id",
        month_start(F.col("invoice_date")).alias("month_start"),
        (micros.cast("double") / F.lit(float(DAY_MICROS))).alias("latency_days"),
    )
