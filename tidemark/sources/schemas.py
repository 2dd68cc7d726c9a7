"""Declared schemas of the four raw billing tables.

Raw tables are always read with these schemas, never inferred.  Every field
is nullable: the loader lands rows unchecked, and the quality checks report
what is wrong instead of the reader rejecting it.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 6)

RAW_ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])

RAW_SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("plan_interval", T.StringType()),
    T.StructField("plan_price", MONEY),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("cancelled_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

RAW_INVOICES = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("subscription_id", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

RAW_EXCHANGE_RATES = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate_to_usd", MONEY),
])

RAW_SCHEMAS = {
    "raw_accounts": RAW_ACCOUNTS,
    "raw_subscriptions": RAW_SUBSCRIPTIONS,
    "raw_invoices": RAW_INVOICES,
    "raw_exchange_rates": RAW_EXCHANGE_RATES,
}
