"""Stored marts, exported reports, exact limits and resumed merges."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import jobs, quality
from tidemark.settings import cut_lineage
from tidemark.sources.raw import read_raw
from tidemark.sources.sinks import export_csv, write_table
from tidemark.streaming.jobs import StreamPaths


def rows(df):
    return sorted(map(str, df.collect()))


def test_marts_are_stored_and_replaced(spark):
    for _ in range(2):
        stored = jobs.store_fct_subscription(spark, data_dir("sf0.001"))
    assert rows(stored) == rows(jobs.fct_subscription(spark, data_dir("sf0.001")))
    assert spark.catalog.tableExists("tidemark.fct_subscription")


def test_exported_reports_equal_the_reports(spark):
    for export, report in (
        (jobs.export_mrr_retention_rate, jobs.mrr_retention_rate),
        (jobs.export_failed_invoice_accounts, jobs.failed_invoice_accounts),
    ):
        assert export(spark, data_dir("sf0.001")).collect() == report(spark, data_dir("sf0.001")).collect()


def test_reconciliation_passes_at_just_the_tolerance(spark):
    month = dt.date(2025, 12, 1)
    fact = spark.createDataFrame([(month, Decimal("0.09"))], "month_start date, current_mrr decimal(38,6)")
    subscriptions = spark.createDataFrame(
        [(True, None, Decimal("0.09009"))], "is_active boolean, end_date date, mrr_amount decimal(38,6)"
    )
    assert quality.check_mrr_reconciliation(fact, subscriptions, month).first()["status"] == "pass"


def test_a_merge_with_the_same_state_folder_reads_only_new_files(spark, scratch):
    landing = f"{scratch}/landed/raw_subscriptions.parquet"
    raw = read_raw(spark, data_dir("sf0.001"), "raw_subscriptions")
    early = F.col("loaded_at") < F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz")
    state = f"{scratch}/merge"
    for part in (raw.where(early), raw.where(~early)):
        part.coalesce(1).write.mode("append").parquet(landing)
        merged = jobs.subscription_latest_merge(spark, f"{scratch}/landed", state=state)
    assert rows(merged) == rows(jobs.subscription_latest_merge(spark, f"{scratch}/landed"))
    # Two batches ran, and the second call read the second file only.
    assert spark.read.parquet(StreamPaths(state).output).select("_batch").distinct().count() == 2


def test_validation_stores_clean_and_quarantined_rows(spark):
    found = jobs.subscription_validation_quarantine(spark, data_dir("sf0.001"))
    clean = spark.table("tidemark.clean_subscriptions").count()
    assert clean + found.count() == read_raw(spark, data_dir("sf0.001"), "raw_subscriptions").count()


def test_account_report_is_exported_as_sorted_files(spark, scratch):
    report = spark.range(1000).select(F.col("id").alias("current_mrr")).repartition(4).orderBy(F.desc("current_mrr"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        export_csv(report, f"{scratch}/report", one_file=False)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(spark.read.csv(f"{scratch}/report").inputFiles())
    assert len(files) > 1
    parts = [[row.current_mrr for row in spark.read.schema("current_mrr long").option("header", True).csv(f).collect()] for f in files]
    revenue = [value for part in parts for value in part]
    assert revenue == sorted(revenue, reverse=True)


def test_a_damaged_stored_fact_is_reported(spark, scratch):
    sample = data_dir("sf0.001")
    fact = cut_lineage(jobs.store_fct_account_monthly_mrr(spark, sample))
    correct = rows(jobs.check_movement_consistency(spark, sample))
    damaged = fact.withColumn(
        "mrr_movement_category", F.when(F.col("mrr_movement_category") == "churned", "retained").otherwise(F.col("mrr_movement_category"))
    )
    write_table(damaged, "tidemark.fct_account_monthly_mrr", scratch)
    found = rows(jobs.check_movement_consistency(spark, sample))
    assert len(found) == len(correct) + fact.where("mrr_movement_category = 'churned'").count() > len(correct)


def test_a_fact_of_other_tables_is_not_checked_in_place_of_the_right_one(spark):
    jobs.store_fct_account_monthly_mrr(spark, data_dir("sf0.001"))
    expected = quality.check_movement_consistency(jobs.fct_account_monthly_mrr(spark, data_dir("sf0.01")))
    assert rows(jobs.check_movement_consistency(spark, data_dir("sf0.01"))) == rows(expected)


def test_a_table_can_be_read_at_every_step_of_a_rebuild(spark, scratch, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS io_test")
    for buckets in (None, (2, "id")):
        table = f"io_test.switched_{'buckets' if buckets else 'plain'}"
        write_table(spark.range(3), table, scratch, bucket_by=buckets)
        run, seen = type(spark).sql, []

        def watched(session, statement, *args, **kwargs):
            seen.append(session.table(table).count())
            result = run(session, statement, *args, **kwargs)
            seen.append(session.table(table).count())
            return result

        with monkeypatch.context() as patched:
            patched.setattr(type(spark), "sql", watched)
            write_table(spark.range(5), table, scratch, comment="five", bucket_by=buckets)
        assert set(seen) == {3, 5} and seen == sorted(seen)
        assert spark.table(table).count() == 5


def test_reports_keep_empty_texts_and_line_breaks(spark, scratch):
    # Made up: ids and plan names that a CSV reader could split or take for null.
    raw = read_raw(spark, data_dir("sf0.001"), "raw_subscriptions")
    names = F.element_at(F.array(F.lit(""), F.lit("a\nb"), F.lit('"q", '), F.lit(None).cast("string")), F.pmod(F.crc32("account_id"), F.lit(4)).cast("int") + 1)
    odd = f"{scratch}/odd"
    raw.withColumn("plan_name", names).withColumn("account_id", F.coalesce(names, "account_id")).write.parquet(f"{odd}/raw_subscriptions.parquet")
    read_raw(spark, data_dir("sf0.001"), "raw_invoices").withColumn("account_id", F.lit("a\nb")).write.parquet(f"{odd}/raw_invoices.parquet")
    read_raw(spark, data_dir("sf0.001"), "raw_exchange_rates").write.parquet(f"{odd}/raw_exchange_rates.parquet")
    assert rows(jobs.export_current_mrr_by_plan(spark, odd)) == rows(jobs.current_mrr_by_plan(spark, odd))
    assert rows(jobs.csv_export(spark, odd)) == rows(jobs.current_mrr_by_plan(spark, odd))
    failed = jobs.export_failed_invoice_accounts(spark, odd).collect()
    assert [row.account_id for row in failed] == ["a\nb"]
