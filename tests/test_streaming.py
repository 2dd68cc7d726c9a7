"""Streams fed in several landed files, stopped and restarted, equal the batch answers."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck_connection, duck_rows, rows_of
from tidemark.plans import jobs
from tidemark.plans.reference_sql import reference_sql
from tidemark.settings import DEFAULT_RUN_DATE
from tidemark.sources.raw import read_raw
from tidemark.streaming import jobs as streams

SAMPLE = data_dir("sf0.001")


def land_in_slices(spark, table, folder, slices, reverse=False):
    """Write the raw table as ``slices`` files cut along loaded_at; optionally newest first."""
    raw = read_raw(spark, SAMPLE, table)
    # The sample is tiny, so one global ordering to cut it into slices is fine here.
    ranked = raw.withColumn("_slice", F.ntile(slices).over(Window.orderBy("loaded_at")))
    order = range(slices - 1, -1, -1) if reverse else range(slices)
    paths = []
    for i in order:
        path = os.path.join(folder, f"part-{len(paths):03d}")
        ranked.filter(F.col("_slice") == i + 1).drop("_slice").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths, landing):
    """Move prepared slice folders' files into the landing folder, one file each."""
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + ".parquet"))


def expected(name):
    return duck_rows(duck_connection(SAMPLE), reference_sql(name, DEFAULT_RUN_DATE))


def test_invoice_stream_is_exactly_once_across_a_restart(spark, scratch):
    slices = land_in_slices(spark, "raw_invoices", f"{scratch}/prepared", 6)
    landing = f"{scratch}/landing"
    paths = streams.StreamPaths(f"{scratch}/state")
    rates = read_raw(spark, SAMPLE, "raw_exchange_rates")
    stage(slices[:3], landing)
    streams.run_invoice_stream_to_usd(spark, landing, rates, paths, max_files_per_trigger=1)
    stage(slices[3:], landing)
    streams.run_invoice_stream_to_usd(spark, landing, rates, paths, max_files_per_trigger=1)
    assert_same_rows(rows_of(spark.read.parquet(paths.output)), expected("invoice_stream_to_usd"), "invoice stream")


def test_daily_billings_stream_counts_late_rows(spark, scratch):
    slices = land_in_slices(spark, "raw_invoices", f"{scratch}/prepared", 5, reverse=True)
    landing = f"{scratch}/landing"
    paths = streams.StreamPaths(f"{scratch}/state")
    stage(slices[:2], landing)
    streams.run_daily_billings_stream(spark, landing, paths, max_files_per_trigger=1)
    stage(slices[2:], landing)
    streams.run_daily_billings_stream(spark, landing, paths, max_files_per_trigger=1)
    got = rows_of(streams.daily_billings_result(spark, paths))
    assert_same_rows(got, expected("daily_billings_stream"), "daily billings")


def test_live_plan_mrr_ignores_older_versions_arriving_late(spark, scratch):
    slices = land_in_slices(spark, "raw_subscriptions", f"{scratch}/prepared", 4, reverse=True)
    landing = f"{scratch}/landing"
    paths = streams.StreamPaths(f"{scratch}/state")
    stage(slices[:2], landing)
    streams.run_live_mrr_by_plan_stream(spark, landing, paths, max_files_per_trigger=1)
    stage(slices[2:], landing)
    streams.run_live_mrr_by_plan_stream(spark, landing, paths, max_files_per_trigger=1)
    got = rows_of(streams.live_mrr_by_plan_result(spark, paths))
    assert_same_rows(got, expected("live_mrr_by_plan_stream"), "live plan mrr")


def test_failed_payment_alerts_stream(spark, scratch):
    slices = land_in_slices(spark, "raw_invoices", f"{scratch}/prepared", 4)
    landing = f"{scratch}/landing"
    paths = streams.StreamPaths(f"{scratch}/state")
    stage(slices, landing)
    streams.run_failed_payment_alerts_stream(spark, landing, paths, max_files_per_trigger=1)
    got = rows_of(streams.failed_payment_alerts_result(spark, paths))
    assert_same_rows(got, expected("failed_payment_alerts_stream"), "alerts")


def test_registered_stream_entry_points_run(spark):
    for name in ["invoice_stream_to_usd", "daily_billings_stream", "live_mrr_by_plan_stream", "failed_payment_alerts_stream"]:
        assert_same_rows(rows_of(getattr(jobs, name)(spark, SAMPLE)), expected(name), name)


def test_latest_merge_is_independent_of_batching_order_and_replay(spark, scratch):
    slices = land_in_slices(spark, "raw_subscriptions", f"{scratch}/prepared", 5, reverse=True)
    landing = f"{scratch}/landing"
    paths = streams.StreamPaths(f"{scratch}/state")
    stage(slices[:2], landing)
    streams.run_latest_merge(spark, landing, "raw_subscriptions", "subscription_id", paths, max_files_per_trigger=1)
    stage(slices[2:], landing)
    streams.run_latest_merge(spark, landing, "raw_subscriptions", "subscription_id", paths, max_files_per_trigger=2)
    got = rows_of(streams.latest_merge_result(spark, paths, "subscription_id"))
    assert_same_rows(got, expected("subscription_latest_merge"), "latest merge")
    # The newest batch runs again after a stop that came just before it was marked complete.
    replay(spark, paths.output)
    again = rows_of(streams.latest_merge_result(spark, paths, "subscription_id"))
    assert_same_rows(again, expected("subscription_latest_merge"), "latest merge after replay")


def replay(spark, path):
    """Write the newest batch's table a second time, as a batch that runs again does."""
    newest = spark.read.parquet(path).agg(F.max("_batch")).first()[0]
    state = f"{path}/_batch={newest}"
    rows = spark.read.parquet(state)
    rows.write.mode("append").parquet(state)


def test_replayed_batches_change_no_result(spark, scratch):
    landing = f"{scratch}/landing"
    slices = land_in_slices(spark, "raw_invoices", f"{scratch}/prepared", 6)
    billing = streams.StreamPaths(f"{scratch}/billing")
    alerts = streams.StreamPaths(f"{scratch}/alerts")
    for part in (slices[:4], slices[4:]):
        stage(part, landing)
        streams.run_daily_billings_stream(spark, landing, billing, max_files_per_trigger=2)
        streams.run_failed_payment_alerts_stream(spark, landing, alerts, max_files_per_trigger=2)
        replay(spark, billing.output)
        replay(spark, alerts.state)
    assert_same_rows(rows_of(streams.daily_billings_result(spark, billing)), expected("daily_billings_stream"), "billing")
    assert_same_rows(
        rows_of(streams.failed_payment_alerts_result(spark, alerts)), expected("failed_payment_alerts_stream"), "alerts"
    )


def test_plan_revenue_is_stored_after_every_batch(spark, scratch):
    landing = f"{scratch}/landing"
    live = streams.StreamPaths(f"{scratch}/live")
    stage(land_in_slices(spark, "raw_subscriptions", f"{scratch}/prepared", 4, reverse=True), landing)
    streams.run_live_mrr_by_plan_stream(spark, landing, live, max_files_per_trigger=1)
    assert spark.read.parquet(live.output).select("_batch").distinct().count() == 4
    replay(spark, live.state)
    assert_same_rows(rows_of(streams.live_mrr_by_plan_result(spark, live)), expected("live_mrr_by_plan_stream"), "live")
