"""Sources, sinks and physical-plan properties."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import assert_same_rows, rows_of
from tidemark.plans import jobs, reports, staging
from tidemark.plans.profile import profile_table
from tidemark.sources.raw import RawTables, read_raw, read_raw_csv
from tidemark.sources.schemas import RAW_SCHEMAS
from tidemark.sources.sinks import export_csv, publish_views, write_raw_csv, write_table

SAMPLE = data_dir("sf0.001")
ODD = data_dir("odd")


def test_csv_load_keeps_types_nulls_and_empty_strings(spark, scratch):
    tables = ["raw_accounts", "raw_subscriptions", "raw_invoices", "raw_exchange_rates"]
    for t in tables:
        write_raw_csv(read_raw(spark, ODD, t), os.path.join(scratch, f"{t}.csv"))
    from_csv = RawTables.load_csv(spark, scratch)
    from_parquet = RawTables.load(spark, ODD)
    for field in ["accounts", "subscriptions", "invoices", "exchange_rates"]:
        a, b = getattr(from_csv, field), getattr(from_parquet, field)
        assert a.schema == b.schema
        assert_same_rows(rows_of(a), rows_of(b), field)


def test_report_export_writes_header_and_empty_nulls(spark, scratch):
    report = reports.current_mrr_by_plan(jobs.fct_subscription(spark, ODD))
    path = os.path.join(scratch, "q1")
    export_csv(report, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(os.path.join(path, files[0])).read().splitlines()
    assert lines[0] == "plan_name,mrr,active_subscription_count"
    assert len(lines) == report.count() + 1
    assert any(line.startswith(",") for line in lines[1:])


def test_views_publish_layers_by_name(spark):
    inp = jobs.Inputs(spark, SAMPLE)
    publish_views(spark, {"stg_subscriptions_view": inp.stg_subscriptions, "fct_subscription_view": inp.fct_subscription})
    n = spark.sql("SELECT count(*) AS n FROM fct_subscription_view WHERE is_active").first().n
    assert n == inp.fct_subscription.filter("is_active").count()


def test_table_rebuild_switches_to_new_version_without_deleting(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS io_test")
    first = write_table(spark.range(3), "io_test.t", scratch, comment="test table")
    second = write_table(spark.range(5), "io_test.t", scratch, comment="test table")
    assert first != second and os.path.exists(first)
    assert spark.table("io_test.t").count() == 5


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators printed with two argument lists (expressions, order) instead of three."""
    found = []
    for line in plan.splitlines():
        start = line.find("Window [")
        if start < 0:
            continue
        groups, depth = 0, 0
        for ch in line[start + len("Window "):]:
            if ch == "[":
                depth += 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups += 1
        if groups == 2:
            found.append(line.strip())
    return found


def test_window_check_recognises_a_single_task_window(spark):
    df = jobs.top_accounts_by_mrr(spark, SAMPLE)
    df.write.format("noop").mode("overwrite").save()
    assert len(unpartitioned_windows(_plan(df))) == 1


def test_core_plans_have_no_cartesian_product_or_python(spark):
    for name in ["fct_account_monthly_mrr", "mrr_movement_by_month", "mrr_retention_rate", "failed_invoice_accounts",
                 "invoice_usd", "billed_vs_mrr_by_account_month", "overlapping_subscriptions"]:
        df = getattr(jobs, name)(spark, SAMPLE)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        for node in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
            assert node not in plan, (name, node)
        # A window with no partition columns would run in a single task.
        assert not unpartitioned_windows(plan), name


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(jobs.current_mrr_by_plan(spark, SAMPLE))
    assert "PushedFilters: [IsNull(end_date), IsNull(cancelled_at)]" in plan
    assert "ReadSchema: struct<plan_name:string,plan_interval:string,plan_price:decimal(12,6),end_date:date" in plan
    assert "loaded_at" not in plan
    failed = _plan(jobs.failed_invoice_accounts(spark, SAMPLE))
    assert "GreaterThanOrEqual(invoice_date,2025-09-15)" in failed
    assert "ReadSchema: struct<account_id:string,status:string,invoice_date:date>" in failed


def test_validation_splits_every_row_into_clean_or_quarantine(spark, scratch):
    counts = {r.table: r.row_count for r in jobs.validate_and_store(spark, ODD, root=scratch, database="io_test").collect()}
    raw = jobs.Inputs(spark, ODD)
    assert counts["io_test.clean_invoices"] + counts["io_test.quarantine_invoices"] == raw.raw("raw_invoices").count()
    assert counts["io_test.clean_subscriptions"] + counts["io_test.quarantine_subscriptions"] == raw.raw(
        "raw_subscriptions"
    ).count()
    reasons = spark.table("io_test.quarantine_invoices").select(F.explode("reasons").alias("r")).distinct()
    assert {r.r for r in reasons.collect()} <= {
        "bad_amount", "bad_status", "null_account_id", "null_currency", "null_invoice_date",
        "null_subscription_id", "unknown_account", "unknown_subscription",
    }


def test_history_table_has_one_current_version_per_subscription(spark, scratch):
    stored = jobs.store_subscription_history(spark, ODD, root=scratch, database="io_test")
    current = stored.filter("is_current").groupBy("subscription_id").count()
    assert current.filter("count != 1").count() == 0
    assert current.count() == stored.select("subscription_id").distinct().count()


def test_raw_csv_files_hold_a_limited_number_of_rows(spark, scratch):
    rows = [(f"a{n}", "line\nbreak", None, None, None) for n in range(25)]
    accounts = spark.createDataFrame(rows, RAW_SCHEMAS["raw_accounts"]).coalesce(1)
    write_raw_csv(accounts, f"{scratch}/accounts.csv", file_rows=10)
    loaded = read_raw_csv(spark, f"{scratch}/accounts.csv", "raw_accounts")
    assert len(loaded.inputFiles()) == 3
    assert rows_of(loaded) == rows_of(accounts)


def test_profiles_hold_the_values_of_one_column_at_a_time(spark):
    table = spark.createDataFrame([("a", 1), ("a ", 1), (" b", None), (None, 2), ("a", 2)], "name string, number int")
    found = profile_table(table, "t")
    assert rows_of(found) == {("t", "name", 5, 1, 3, 2): 1, ("t", "number", 5, 1, 2, 0): 1}
    # Spark counts distinct values of several columns at once by repeating each row per column.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
