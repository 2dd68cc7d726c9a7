"""Structured Streaming jobs over landing folders of raw rows.

Every job reads its landing folder with the declared raw schema, keeps its
state in a checkpoint under the shared checkpoint folder, and can be
restarted from there without losing or repeating rows.  ``run_*`` functions
start the query; ``trigger_once=True`` processes what has landed and stops,
which is how a scheduler runs them as incremental batch jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import month_start
from tidemark.operators.ordered import GROUP_SIZE, RANK, group_ranks
from tidemark.plans import history, marts, reports, staging
from tidemark.sources.schemas import RAW_SCHEMAS
from tidemark.streaming.current import merge_batch, read_current

LATE_AFTER_DAYS = 8


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and its output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def state(self) -> str:
        return f"{self.root}/state"


def landing_stream(
    spark: SparkSession, folder: str, table: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw rows of ``table`` as they land in ``folder`` (Parquet files), with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, paths: StreamPaths, trigger_once: bool):
    writer = writer.option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


# --- invoices converted to US dollars, append only --------------------------------------

def invoice_usd_stream(invoices: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Each landed invoice row converted at its exact-day rate (a stream-static join), with ``loaded_at``."""
    stg = staging.stg_invoices(invoices, carry=["loaded_at"])
    return marts.invoice_usd(stg, staging.stg_exchange_rates(exchange_rates), carry=["loaded_at"])


def run_invoice_stream_to_usd(
    spark: SparkSession, landing: str, exchange_rates: DataFrame, paths: StreamPaths, trigger_once: bool = True,
    file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
):
    """Append converted invoices to a Parquet table; the file sink and checkpoint make it exactly once."""
    stream = landing_stream(spark, landing, "raw_invoices", file_glob, max_files_per_trigger)
    out = invoice_usd_stream(stream, exchange_rates)
    writer = out.writeStream.format("parquet").option("path", paths.output).outputMode("append")
    return _start(writer, paths, trigger_once)


# --- daily billed totals with late-row accounting ------------------------------------------

def daily_billings(invoices: DataFrame) -> DataFrame:
    """Per invoice day and currency: on-time count and amount, and rows that arrived late.

    A row is late when it loaded eight or more days after its invoice-day
    midnight; late rows never enter the totals.  Lateness is a property of
    the row, so totals do not depend on how rows are split into batches.
    There is deliberately no watermark: a watermark would drop very late
    rows instead of counting them.  The state holds one entry per
    (day, currency), so it is bounded by the calendar, not by the volume.
    """
    day = F.col("invoice_date").cast("timestamp_ntz")
    late = F.col("loaded_at") >= day + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    rows = invoices.filter(F.col("invoice_date").isNotNull()).select(
        F.window(day, "1 day").alias("w"), F.upper(F.col("currency")).alias("currency"), "amount", late.alias("_late")
    )
    return rows.groupBy("w", "currency").agg(
        F.count_if(~F.col("_late")).alias("invoice_count"),
        F.sum(F.when(~F.col("_late"), F.col("amount"))).cast("decimal(22,6)").alias("amount_total"),
        F.count_if(F.col("_late")).alias("late_count"),
    ).select(F.col("w.start").cast("date").alias("invoice_date"), "currency", "invoice_count", "amount_total", "late_count")


def newest_totals(totals: DataFrame) -> DataFrame:
    """The latest totals of each day and currency, which are those that count most rows."""
    rows = F.col("invoice_count") + F.col("late_count")
    newest = totals.groupBy("invoice_date", "currency").agg(F.max_by(F.struct(*totals.columns), rows).alias("_row"))
    return newest.select("_row.*")


def run_daily_billings_stream(
    spark: SparkSession, landing: str, paths: StreamPaths, trigger_once: bool = True,
    file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
):
    stream = landing_stream(spark, landing, "raw_invoices", file_glob, max_files_per_trigger)
    writer = daily_billings(stream).writeStream.outputMode("update").foreachBatch(
        lambda totals, batch_id: merge_batch(totals, batch_id, paths.output, newest_totals)
    )
    return _start(writer, paths, trigger_once)


def daily_billings_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_current(spark, paths.output, newest_totals)


# --- live MRR per plan over the newest subscription versions ----------------------------------

def _newest_subscriptions(rows: DataFrame) -> DataFrame:
    return history.latest_versions(rows, "subscription_id")


def run_live_mrr_by_plan_stream(
    spark: SparkSession, landing: str, paths: StreamPaths, trigger_once: bool = True,
    file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
):
    """Keep the newest version of every subscription, and after each batch store the revenue per plan."""
    stream = landing_stream(spark, landing, "raw_subscriptions", file_glob, max_files_per_trigger)

    def update(rows: DataFrame, batch_id: int) -> None:
        newest = merge_batch(rows, batch_id, paths.state, _newest_subscriptions)
        plans = reports.current_mrr_by_plan(marts.fct_subscription(staging.stg_subscriptions(newest)))
        plans.withColumn("_batch", F.lit(batch_id)).coalesce(1).write.mode("append").parquet(paths.output)

    return _start(stream.writeStream.foreachBatch(update), paths, trigger_once)


def live_mrr_by_plan_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Revenue per plan after the newest batch."""
    newest = read_current(spark, paths.output, DataFrame.distinct)
    return newest.orderBy(F.desc_nulls_last("mrr"), F.asc_nulls_last("plan_name"))


# --- failed-payment alerts ----------------------------------------------------------------------

def earliest_failures(invoices: DataFrame) -> DataFrame:
    """Per account, month and invoice, the earliest load time of a failed row."""
    failed = invoices.filter(
        (F.lower(F.col("status")) == "failed") & F.col("account_id").isNotNull() & F.col("invoice_date").isNotNull()
    )
    return _first_of_each(failed.select(
        "account_id", month_start(F.col("invoice_date")).alias("month_start"), "invoice_id",
        F.col("loaded_at").alias("first_failed_at"),
    ))


def _first_of_each(failures: DataFrame) -> DataFrame:
    return failures.groupBy("account_id", "month_start", "invoice_id").agg(F.min("first_failed_at").alias("first_failed_at"))


def failed_payment_alerts(failures: DataFrame, min_failures: int = 2) -> DataFrame:
    """Alerts per (account, month) with at least ``min_failures`` distinct failed invoices.

    ``first_alert_at`` is when the ``min_failures``-th failure arrived.  The
    position comes from skew-safe group ranks, so an account with very many
    failures is not gathered into one task.
    """
    ranked = group_ranks(failures, ["account_id", "month_start"], ["first_failed_at", "invoice_id"])
    return ranked.filter((F.col(RANK) == min_failures) & (F.col(GROUP_SIZE) >= min_failures)).select(
        "account_id", "month_start", F.col(GROUP_SIZE).alias("failed_count"),
        F.col("first_failed_at").alias("first_alert_at"),
    )


def run_failed_payment_alerts_stream(
    spark: SparkSession, landing: str, paths: StreamPaths, trigger_once: bool = True,
    file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
):
    stream = landing_stream(spark, landing, "raw_invoices", file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda rows, batch_id: merge_batch(earliest_failures(rows), batch_id, paths.state, _first_of_each)
    )
    return _start(writer, paths, trigger_once)


def failed_payment_alerts_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return failed_payment_alerts(read_current(spark, paths.state, _first_of_each))


__all__ = [
    "StreamPaths",
    "daily_billings",
    "daily_billings_result",
    "failed_payment_alerts",
    "failed_payment_alerts_result",
    "landing_stream",
    "latest_merge_result",
    "run_latest_merge",
    "live_mrr_by_plan_result",
    "run_daily_billings_stream",
    "run_failed_payment_alerts_stream",
    "run_invoice_stream_to_usd",
    "run_live_mrr_by_plan_stream",
]


# --- newest-version merges ----------------------------------------------------------------------

def run_latest_merge(
    spark: SparkSession, landing: str, table: str, key: str, paths: StreamPaths, trigger_once: bool = True,
    file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
):
    """Upsert landed raw rows into a current-state table keyed by ``key``; the newest ``loaded_at`` wins.

    The newest row is chosen by ``loaded_at``, not by batch, so the table does not
    depend on how rows were batched, on their arrival order, or on batches that run
    again after a restart.
    """
    stream = landing_stream(spark, landing, table, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda rows, batch_id: merge_batch(rows, batch_id, paths.output, lambda all_rows: history.latest_versions(all_rows, key))
    )
    return _start(writer, paths, trigger_once)


def latest_merge_result(spark: SparkSession, paths: StreamPaths, key: str) -> DataFrame:
    return read_current(spark, paths.output, lambda rows: history.latest_versions(rows, key))
