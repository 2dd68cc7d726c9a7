"""Revenue of annual plans, recognised day by day over the year that an invoice pays for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import AMOUNT_USD_TYPE
from tidemark.functions.money import USD_TOTAL_TYPE
from tidemark.operators.broadcast import broadcast_if_small
from tidemark.plans.marts import MAX_BROADCAST_RATE_ROWS

EPOCH = "DATE'1970-01-01'"


def smallest_usd(invoices: DataFrame, stg_exchange_rates: DataFrame) -> DataFrame:
    """Add ``amount_usd`` at the invoice day's rate, without ever repeating an invoice.

    ``invoices`` has raw columns.  Where a day has several rates the smallest amount counts,
    which is at the highest rate for a credit.  Null without a rate.
    """
    rates = stg_exchange_rates.groupBy(F.col("currency").alias("_currency"), F.col("rate_date").alias("_day")).agg(
        F.min("rate_to_usd").alias("_low"), F.max("rate_to_usd").alias("_high")
    )
    currency = F.upper("currency")
    usd = lambda rate: (F.col("amount") * F.col(rate)).cast(AMOUNT_USD_TYPE)
    return (
        invoices.join(
            broadcast_if_small(rates, MAX_BROADCAST_RATE_ROWS),
            (currency == F.col("_currency")) & (F.col("invoice_date") == F.col("_day")) & (currency != "USD"), "left",
        )
        .withColumn(
            "amount_usd",
            F.when(currency == "USD", F.col("amount").cast(AMOUNT_USD_TYPE)).otherwise(F.least(usd("_low"), usd("_high"))),
        )
        .drop("_currency", "_day", "_low", "_high")
    )


def revenue_recognition_schedule(
    latest_invoices: DataFrame, latest_subscriptions: DataFrame, stg_exchange_rates: DataFrame
) -> DataFrame:
    """Per day, the recognised revenue of annual plans and the balance still deferred.

    An invoice serves from its date to the day before the same date a year later, in equal
    daily shares.  Instead of a row per invoice and day, each invoice gives one event where it
    starts and one where it ends.  Two running sums over the days with events then tell the
    rest: the shares in force, which are recognised each day, and each share times its last
    day, which less the current day times the shares is what is still deferred.
    """
    annual = latest_subscriptions.where(F.lower("plan_interval") == "annual").select("subscription_id")
    served = smallest_usd(
        latest_invoices.where(F.col("invoice_date").isNotNull()).join(annual, "subscription_id", "left_semi"),
        stg_exchange_rates,
    ).withColumn("_end", F.add_months("invoice_date", 12))
    share = F.round(F.col("amount_usd") / F.datediff("_end", "invoice_date"), 12).cast("decimal(24,12)")
    last_day = F.datediff("_end", F.expr(EPOCH)) - 1
    # Both amounts are cast before they change sign: a product with a sign would lose decimals.
    shares = F.coalesce(F.col("_share"), F.lit(0)).cast("decimal(26,12)")
    weighted = F.coalesce(F.col("_share") * last_day, F.lit(0)).cast(USD_TOTAL_TYPE)
    unconverted = F.col("amount_usd").isNull().cast("int")
    event = lambda day, signed: F.struct(
        F.col(day).alias("day"), signed(F.lit(1)).alias("invoices"), signed(unconverted).alias("unconverted"),
        signed(shares).alias("shares"), signed(weighted).alias("weighted"),
    )
    events = served.withColumn("_share", share).select(
        F.inline(F.array(event("invoice_date", lambda c: c), event("_end", lambda c: -c)))
    )
    sums = ["invoices", "unconverted", "shares", "weighted"]
    days = events.groupBy("day").agg(*(F.sum(name).alias(name) for name in sums))
    # At most one row per calendar day is left, so one task can run the sums.
    in_order = Window.orderBy("day")
    running = days.select(
        "day", F.lead("day").over(in_order).alias("_next"), *(F.sum(name).over(in_order).alias(name) for name in sums)
    ).where("invoices > 0")
    today = F.datediff("service_date", F.expr(EPOCH))
    recognized = F.col("shares").cast("decimal(26,12)")
    return running.withColumn("service_date", F.explode(F.sequence("day", F.date_sub("_next", 1)))).select(
        "service_date", F.col("invoices").alias("invoice_count"), F.col("unconverted").alias("unconverted_count"),
        recognized.cast(USD_TOTAL_TYPE).alias("recognized_usd"),
        # One digit is left free for the difference, which keeps all twelve decimals.
        (F.col("weighted").cast("decimal(37,12)") - recognized * today).cast(USD_TOTAL_TYPE).alias("deferred_usd"),
    )
