"""What customers owe and have paid, in US dollars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import month_start
from tidemark.functions.money import USD_TOTAL_TYPE
from tidemark.operators.broadcast import broadcast_if_small
from tidemark.plans.billing import usable_rates
from tidemark.plans.marts import MAX_BROADCAST_RATE_ROWS
from tidemark.plans.recognition import smallest_usd

# Times a rate of decimal(12,6) this gives decimal(38,12), which keeps every digit.
BALANCE_TYPE = "decimal(25,6)"


def receivables_roll_forward(latest_invoices: DataFrame, stg_exchange_rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly ledger of receivables: opening balance, invoiced, collected, currency gain and closing balance.

    An invoice enters the ledger on its date and leaves it on the day it is paid.  Both events
    are summed per currency and day in the invoice's own currency, so everything after that
    works on a few rows per day.  The balance is revalued at the latest rate known on each
    month's last day (``as_of`` ends the last month); what this changes is the currency gain.
    An invoice without a rate on its date is only counted.
    """
    end = F.lit(as_of)
    status = F.lower("status")
    rates = usable_rates(stg_exchange_rates)
    since = rates.groupBy(F.col("currency").alias("_currency")).agg(F.min("rate_date").alias("_since"))
    invoices = latest_invoices.where(
        F.col("amount").isNotNull() & (F.col("invoice_date") <= end) & status.isin("paid", "pending", "failed")
    ).select(
        F.upper("currency").alias("currency"), "amount", "invoice_date",
        F.when(status == "paid", F.greatest(F.col("paid_at").cast("date"), "invoice_date")).alias("_settled"),
    )
    converted = F.coalesce((F.col("currency") == "USD") | (F.col("invoice_date") >= F.col("_since")), F.lit(False))
    amount = F.when(converted, F.col("amount"))
    event = lambda day, invoiced, collected, unconverted: F.struct(
        F.col(day).alias("day"), invoiced.alias("invoiced"), collected.alias("collected"), unconverted.alias("unconverted")
    )
    none = F.lit(None).cast("decimal(12,6)")
    events = (
        invoices.join(
            broadcast_if_small(since, MAX_BROADCAST_RATE_ROWS), F.col("currency") == F.col("_currency"), "left"
        )
        .select("currency", F.inline(F.array(
            event("invoice_date", amount, none, (~converted).cast("int")),
            event("_settled", none, amount, F.lit(0)),
        )))
        .where(F.col("day") <= end)
    )
    days = events.groupBy("currency", "day").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).cast(BALANCE_TYPE).alias(name) for name in ("invoiced", "collected")),
        F.sum("unconverted").alias("unconverted"),
    )
    closings = (
        days.groupBy("currency").agg(F.min("day").alias("_first"))
        .select("currency", F.explode(F.sequence(month_start(F.col("_first")), month_start(end), F.expr("INTERVAL 1 MONTH"))).alias("day"))
        .select("currency", F.least(F.last_day("day"), end).alias("day"), F.lit(True).alias("closes"))
    )
    timeline = days.withColumn("entry", F.lit(True)).unionByName(
        closings.withColumn("entry", F.lit(True)), allowMissingColumns=True
    ).unionByName(
        rates.select("currency", F.col("rate_date").alias("day"), "rate_to_usd"), allowMissingColumns=True
    )
    # All rows of one day see each other's amounts and rate; a currency has a few rows per day.
    so_far = Window.partitionBy("currency").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rate = F.when(F.col("currency") == "USD", F.lit(1).cast("decimal(12,6)")).otherwise(
        F.last("rate_to_usd", ignorenulls=True).over(so_far)
    )
    balance = F.sum("invoiced").over(so_far) - F.coalesce(F.sum("collected").over(so_far), F.lit(0))
    valued = timeline.withColumn("_rate", rate).withColumn("_balance", balance.cast(BALANCE_TYPE)).where("entry")
    total = lambda value: F.coalesce(F.sum(value * F.col("_rate")), F.lit(0)).cast(USD_TOTAL_TYPE)
    months = valued.groupBy(month_start(F.col("day")).alias("month_start")).agg(
        total(F.col("invoiced")).alias("invoiced_usd"), total(F.col("collected")).alias("collected_usd"),
        total(F.when(F.col("closes"), F.col("_balance"))).alias("closing_usd"),
        F.coalesce(F.sum("unconverted"), F.lit(0)).alias("unconverted_count"),
    )
    # One row per calendar month is left, so one task can look at the month before.
    opening = F.coalesce(F.lag("closing_usd").over(Window.orderBy("month_start")), F.lit(0)).cast(USD_TOTAL_TYPE)
    # One digit is left free for each sum, which keeps all twelve decimals.
    part = lambda name: F.col(name).cast("decimal(35,12)")
    gain = part("closing_usd") - part("opening_usd") - part("invoiced_usd") + part("collected_usd")
    return months.withColumn("opening_usd", opening).select(
        "month_start", "opening_usd", "invoiced_usd", "collected_usd",
        gain.cast(USD_TOTAL_TYPE).alias("fx_gain_usd"), "closing_usd", "unconverted_count",
    )


def cohort_lifetime_value(
    raw_accounts: DataFrame, latest_invoices: DataFrame, stg_exchange_rates: DataFrame, as_of: dt.date
) -> DataFrame:
    """US dollars collected per account of each sign-up month, by months since joining.

    Payments are summed per account and month before they meet the accounts, so an account
    with many invoices weighs no more than its months.  Payments made before an account's
    recorded sign-up count in its first month.
    """
    end = F.lit(as_of)
    joined = raw_accounts.groupBy("account_id").agg(F.min("created_at").cast("date").alias("_joined")).where(
        F.col("_joined") <= end
    ).select("account_id", month_start(F.col("_joined")).alias("cohort_month"))
    paid = latest_invoices.where((F.lower("status") == "paid") & (F.col("paid_at").cast("date") <= end))
    payments = smallest_usd(paid, stg_exchange_rates).groupBy(
        "account_id", month_start(F.col("paid_at").cast("date")).alias("_month")
    ).agg(F.sum("amount_usd").alias("_usd"))
    first = F.min("_month").over(Window.partitionBy("account_id"))
    since = lambda month: F.months_between(month, "cohort_month").cast("int")
    gained = payments.join(joined, "account_id").withColumn("_first", first == F.col("_month")).groupBy(
        "cohort_month", since(F.greatest("_month", "cohort_month")).alias("months_since_joining")
    ).agg(F.sum("_usd").alias("_usd"), F.count_if("_first").alias("_payers"))
    months = joined.groupBy("cohort_month").agg(F.count("*").alias("accounts")).withColumn(
        "months_since_joining", F.explode(F.sequence(F.lit(0), since(month_start(end))))
    )
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_joining")
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0))
    return months.join(gained, ["cohort_month", "months_since_joining"], "left").select(
        "cohort_month", "months_since_joining", "accounts", total("_payers").alias("paying_accounts"),
        total("_usd").cast(USD_TOTAL_TYPE).alias("collected_usd"),
    ).withColumn("usd_per_account", _cents_each("collected_usd", "accounts"))


def _cents_each(total: str, count: str):
    """``total / count`` rounded half up to cents, in whole numbers: a decimal quotient would be rounded twice."""
    return F.expr(
        f"CAST(sign({total}) AS DECIMAL(1,0)) * 0.01BD * CAST("
        f"(abs(CAST({total} AS DECIMAL(32,12))) * 200BD + CAST({count} AS DECIMAL(18,0))) div (2 * {count}) AS DECIMAL(18,0))"
    ).cast("decimal(18,2)")
