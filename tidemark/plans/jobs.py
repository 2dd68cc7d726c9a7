"""Query entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<table>.parquet``.  The run date comes
from ``as_of``, else the session (see :mod:`tidemark.settings`).  Each entry
point reads the raw tables with their declared schemas and composes the
transforms of the other plan modules; the only values brought to the driver
are the two calendar bounds and a few checked sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import (
    billing,
    history,
    incremental,
    lifetimes,
    marts,
    metrics,
    profile,
    quality,
    receivables,
    recognition,
    refresh,
    repair,
    reports,
    restatement,
    sequences,
    staging,
    timeline,
)
from tidemark.settings import cut_lineage, new_state_dir, run_date, table_root
from tidemark.sources.raw import landing_location, read_raw
from tidemark.sources.schemas import RAW_SCHEMAS
from tidemark.sources.sinks import export_csv, publish_views as publish, read_report_csv, table_properties, write_table


class Inputs:
    """Raw tables, staged relations and shared derived relations of one run (all lazy)."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = run_date(spark, as_of)
        self._cache: dict[str, object] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def raw(self, table: str) -> DataFrame:
        return self._memo(table, lambda: read_raw(self.spark, self.data_dir, table))

    @property
    def stg_accounts(self) -> DataFrame:
        return staging.stg_accounts(self.raw("raw_accounts"))

    @property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stg_subscriptions(self.raw("raw_subscriptions"))

    @property
    def stg_invoices(self) -> DataFrame:
        return staging.stg_invoices(self.raw("raw_invoices"))

    @property
    def stg_exchange_rates(self) -> DataFrame:
        return staging.stg_exchange_rates(self.raw("raw_exchange_rates"))

    @property
    def fct_subscription(self) -> DataFrame:
        return marts.fct_subscription(self.stg_subscriptions)

    @property
    def invoice_usd(self) -> DataFrame:
        return self._memo("invoice_usd", lambda: marts.invoice_usd(self.stg_invoices, self.stg_exchange_rates))

    @property
    def fct_invoice(self) -> DataFrame:
        return marts.fct_invoice(self.invoice_usd)

    @property
    def calendar(self) -> timeline.MonthCalendar:
        return self._memo("calendar", lambda: timeline.month_calendar(self.raw("raw_subscriptions"), self.as_of))

    @property
    def account_month_state(self) -> DataFrame:
        return self._memo(
            "account_month_state", lambda: timeline.account_month_state(self.fct_subscription, self.calendar)
        )

    def materialize_state(self) -> None:
        """Write the account-month state once so every later use reads it instead of rebuilding it."""
        self._cache["account_month_state"] = cut_lineage(self.account_month_state)

    @property
    def account_monthly_mrr(self) -> DataFrame:
        return timeline.account_monthly_mrr(self.fct_subscription, self.calendar, self.account_month_state)

    @property
    def fct_account_monthly_mrr(self) -> DataFrame:
        return timeline.fct_account_monthly_mrr(self.fct_subscription, self.calendar, self.account_month_state)

    @property
    def mrr_changes(self) -> DataFrame:
        """The fact's rows for the first month of each run of constant revenue."""
        starts = timeline.account_month_state(self.fct_subscription, self.calendar, run_starts=True)
        return timeline.fct_account_monthly_mrr(self.fct_subscription, self.calendar, starts, keep=("run_months",))

    @property
    def latest_subscriptions(self) -> DataFrame:
        return history.latest_versions(self.raw("raw_subscriptions"), "subscription_id")

    @property
    def latest_invoices(self) -> DataFrame:
        return history.latest_versions(self.raw("raw_invoices"), "invoice_id")

    def relations(self, stored: dict[str, DataFrame] | None = None, materialize: bool = True) -> dict[str, DataFrame]:
        """Every relation the declared checks read; marts from ``stored`` when given.

        With ``materialize`` the dense account-month state is written once
        first, for callers that evaluate many checks over it.
        """
        stored = stored or {}
        # The dense account-month relations are projections of one state,
        # materialised once in the shared folder so the checks scan it rather
        # than rebuild it per check.
        if materialize:
            self.materialize_state()
        state = self.account_month_state
        fct_sub = stored.get("fct_subscription", self.fct_subscription)
        fct_mrr = stored.get("fct_account_monthly_mrr", timeline.fct_account_monthly_mrr(fct_sub, self.calendar, state))
        amm = timeline.account_monthly_mrr(fct_sub, self.calendar, state)
        return {
            "stg_accounts": self.stg_accounts,
            "stg_subscriptions": self.stg_subscriptions,
            "stg_invoices": self.stg_invoices,
            "stg_exchange_rates": self.stg_exchange_rates,
            "int_account": marts.int_account(self.stg_accounts),
            "int_subscription_priced": marts.subscription_priced(self.stg_subscriptions),
            "int_invoice_usd": self.invoice_usd,
            "int_date_spine": timeline.month_spine(self.spark, self.calendar),
            "int_account_months": state.select("account_id", "month_start", "month_end"),
            "int_account_monthly_mrr": amm,
            "int_mrr_movement": fct_mrr,
            "dim_account": stored.get("dim_account", marts.dim_account(self.stg_accounts)),
            "fct_subscription": fct_sub,
            "fct_invoice": stored.get("fct_invoice", self.fct_invoice),
            "fct_account_monthly_mrr": fct_mrr,
            "invoice_usd": self.invoice_usd,
            "account_monthly_mrr": amm,
        }


def _staged_raw_invoices(inp: Inputs) -> DataFrame:
    return inp.raw("raw_invoices").withColumn("currency", F.upper(F.col("currency")))


# --- marts and building blocks ------------------------------------------------------

def dim_account(spark, data_dir, as_of=None):
    return marts.dim_account(Inputs(spark, data_dir, as_of).stg_accounts)


def fct_subscription(spark, data_dir, as_of=None):
    return Inputs(spark, data_dir, as_of).fct_subscription


def invoice_usd(spark, data_dir, as_of=None):
    return Inputs(spark, data_dir, as_of).invoice_usd


def fct_invoice(spark, data_dir, as_of=None):
    return Inputs(spark, data_dir, as_of).fct_invoice


def month_spine(spark, data_dir, as_of=None):
    return timeline.month_spine(spark, Inputs(spark, data_dir, as_of).calendar)


def account_months(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return timeline.account_months(inp.raw("raw_subscriptions"), inp.calendar)


def account_monthly_mrr(spark, data_dir, as_of=None):
    return Inputs(spark, data_dir, as_of).account_monthly_mrr


def fct_account_monthly_mrr(spark, data_dir, as_of=None):
    return Inputs(spark, data_dir, as_of).fct_account_monthly_mrr


def _built_from(data_dir: str, as_of: dt.date) -> dict[str, str]:
    """Table properties that tell which load and run date a mart shows."""
    return {"source": data_dir, "as_of": as_of.isoformat()}


def _store_mart(spark, mart: DataFrame, name: str, data_dir: str, as_of, database: str = "tidemark") -> DataFrame:
    """Rebuild one mart table with its descriptions and return the stored table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    comment, columns = refresh.MART_DESCRIPTIONS[name]
    table = f"{database}.{name}"
    write_table(
        mart, table, table_root(spark, database), comment=comment, column_comments=columns,
        properties=refresh.MART_LAYER | _built_from(data_dir, run_date(spark, as_of)),
    )
    return spark.table(table)


def store_dim_account(spark, data_dir, as_of=None):
    """Rebuild the account dimension's table."""
    return _store_mart(spark, dim_account(spark, data_dir, as_of), "dim_account", data_dir, as_of)


def store_fct_subscription(spark, data_dir, as_of=None):
    """Rebuild the subscription fact's table."""
    return _store_mart(spark, fct_subscription(spark, data_dir, as_of), "fct_subscription", data_dir, as_of)


def store_fct_invoice(spark, data_dir, as_of=None):
    """Rebuild the invoice fact's table."""
    return _store_mart(spark, fct_invoice(spark, data_dir, as_of), "fct_invoice", data_dir, as_of)


def store_fct_account_monthly_mrr(spark, data_dir, as_of=None):
    """Rebuild the account-month fact's table."""
    return _store_mart(spark, fct_account_monthly_mrr(spark, data_dir, as_of), "fct_account_monthly_mrr", data_dir, as_of)


# --- reports --------------------------------------------------------------------------

def _exported(report: DataFrame, name: str, order=None) -> DataFrame:
    """Store a report, export it as CSV with a header, and return the stored rows.

    A report that grows with the accounts names its ``order`` and becomes several sorted files.
    """
    stored = cut_lineage(report, "reports").orderBy(*order) if order else cut_lineage(report.coalesce(1), "reports")
    export_csv(stored, f"{new_state_dir(report.sparkSession, 'csv_export')}/{name}", one_file=not order)
    return stored


def export_current_mrr_by_plan(spark, data_dir, as_of=None):
    """Export current revenue by plan."""
    return _exported(current_mrr_by_plan(spark, data_dir, as_of), "current_mrr_by_plan")


def export_mrr_movement_by_month(spark, data_dir, as_of=None):
    """Export the monthly revenue movement."""
    return _exported(mrr_movement_by_month(spark, data_dir, as_of), "mrr_movement_by_month")


def export_failed_invoice_accounts(spark, data_dir, as_of=None):
    """Export the accounts with failed invoices, as several files if there are many."""
    return _exported(
        failed_invoice_accounts(spark, data_dir, as_of), "failed_invoice_accounts",
        order=[F.desc("current_mrr"), F.asc_nulls_first("account_id")],
    )


def export_mrr_retention_rate(spark, data_dir, as_of=None):
    """Export the monthly retention rate."""
    return _exported(mrr_retention_rate(spark, data_dir, as_of), "mrr_retention_rate")


def current_mrr_by_plan(spark, data_dir, as_of=None):
    return reports.current_mrr_by_plan(Inputs(spark, data_dir, as_of).fct_subscription)


def current_mrr_with_total(spark, data_dir, as_of=None):
    return reports.current_mrr_with_total(Inputs(spark, data_dir, as_of).fct_subscription)


def account_current_mrr(spark, data_dir, as_of=None):
    return reports.account_current_mrr(Inputs(spark, data_dir, as_of).fct_subscription)


def top_accounts_by_mrr(spark, data_dir, as_of=None):
    return reports.top_accounts_by_mrr(reports.account_current_mrr(Inputs(spark, data_dir, as_of).fct_subscription))


def mrr_movement_by_month(spark, data_dir, as_of=None):
    return reports.mrr_movement_by_month(Inputs(spark, data_dir, as_of).mrr_changes)


def mrr_retention_rate(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return reports.mrr_retention_rate(inp.mrr_changes, inp.calendar)


def failed_invoice_accounts(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return reports.failed_invoice_accounts(inp.fct_invoice, inp.fct_subscription, inp.as_of)


def failed_invoice_summary(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return reports.failed_invoice_summary(reports.failed_invoice_accounts(inp.fct_invoice, inp.fct_subscription, inp.as_of))


def subscription_closure_profile(spark, data_dir, as_of=None):
    return reports.subscription_closure_profile(Inputs(spark, data_dir, as_of).raw("raw_subscriptions"))


def overlapping_subscriptions(spark, data_dir, as_of=None):
    return sequences.overlapping_subscriptions(Inputs(spark, data_dir, as_of).raw("raw_subscriptions"))


def account_activity_islands(spark, data_dir, as_of=None):
    return sequences.account_activity_islands(Inputs(spark, data_dir, as_of).raw("raw_subscriptions"))


def plan_transition_matrix(spark, data_dir, as_of=None):
    return sequences.plan_transition_matrix(Inputs(spark, data_dir, as_of).latest_subscriptions)


def subscription_change_events(spark, data_dir, as_of=None):
    return sequences.subscription_change_events(Inputs(spark, data_dir, as_of).latest_subscriptions)


# --- monthly metrics -------------------------------------------------------------------

def mrr_bridge(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.mrr_bridge(inp.mrr_changes, inp.calendar)


def quick_ratio_by_month(spark, data_dir, as_of=None):
    return metrics.quick_ratio_by_month(mrr_bridge(spark, data_dir, as_of))


def logo_churn_by_month(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.logo_churn_by_month(inp.mrr_changes, inp.calendar)


def gross_mrr_retention(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.gross_mrr_retention(inp.mrr_changes, inp.calendar)


def annual_net_retention(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.annual_net_retention(inp.mrr_changes, inp.calendar)


def cohort_mrr_retention(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.cohort_mrr_retention(inp.mrr_changes, inp.calendar)


def arpa_by_month(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.arpa_by_month(inp.mrr_changes, inp.calendar)


def account_tenure(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.account_tenure(inp.mrr_changes, inp.as_of)


def mrr_by_country_month(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.mrr_by_country_month(inp.mrr_changes, inp.stg_accounts, inp.calendar)


def mrr_by_plan_month(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.mrr_by_plan_month(inp.fct_subscription, inp.calendar)


def daily_total_mrr(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.daily_total_mrr(spark, inp.fct_subscription, inp.calendar, inp.as_of)


def revenue_at_risk_by_month(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.revenue_at_risk_by_month(inp.fct_invoice, inp.mrr_changes)


def billed_vs_mrr_by_account_month(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.billed_vs_mrr_by_account_month(inp.fct_invoice, inp.fct_account_monthly_mrr, inp.calendar)


def account_status_mismatch(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.account_status_mismatch(inp.stg_accounts, reports.account_current_mrr(inp.fct_subscription))


def markov_active_projection(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.markov_active_projection(inp.mrr_changes, inp.as_of)


def involuntary_churn_by_month(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return metrics.involuntary_churn_by_month(inp.mrr_changes, inp.latest_invoices)


def month_close_restatement(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return restatement.month_close_restatement(inp.raw("raw_subscriptions"), inp.calendar, inp.as_of)


def plan_survival_curve(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return lifetimes.plan_survival_curve(inp.latest_subscriptions, inp.as_of)


# --- invoices and exchange rates ---------------------------------------------------------

def revenue_recognition_schedule(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return recognition.revenue_recognition_schedule(
        inp.latest_invoices, inp.latest_subscriptions, inp.stg_exchange_rates
    )


def unbilled_periods(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return lifetimes.unbilled_periods(inp.latest_subscriptions, inp.latest_invoices, inp.as_of)


def receivables_roll_forward(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return receivables.receivables_roll_forward(inp.latest_invoices, inp.stg_exchange_rates, inp.as_of)


def cohort_lifetime_value(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return receivables.cohort_lifetime_value(
        inp.raw("raw_accounts"), inp.latest_invoices, inp.stg_exchange_rates, inp.as_of
    )


def billings_by_month_usd(spark, data_dir, as_of=None):
    return billing.billings_by_month_usd(Inputs(spark, data_dir, as_of).fct_invoice)


def missing_fx_rates(spark, data_dir, as_of=None):
    return billing.missing_fx_rates(Inputs(spark, data_dir, as_of).invoice_usd)


def fx_rate_daily_filled(spark, data_dir, as_of=None):
    return billing.fx_rate_daily_filled(Inputs(spark, data_dir, as_of).stg_exchange_rates)


def fx_asof_conversion(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return billing.fx_asof_conversion(_staged_raw_invoices(inp), inp.stg_exchange_rates)


def invoice_amount_outliers(spark, data_dir, as_of=None):
    return billing.invoice_amount_outliers(Inputs(spark, data_dir, as_of).fct_invoice)


def top_accounts_by_billings(spark, data_dir, as_of=None):
    return billing.top_accounts_by_billings(Inputs(spark, data_dir, as_of).fct_invoice)


def approx_billed_accounts_by_month(spark, data_dir, as_of=None):
    return billing.approx_billed_accounts_by_month(Inputs(spark, data_dir, as_of).raw("raw_invoices"))


def approx_invoice_amount_quantiles(spark, data_dir, as_of=None):
    return billing.approx_invoice_amount_quantiles(Inputs(spark, data_dir, as_of).raw("raw_invoices"))


def approx_heavy_invoiced_accounts(spark, data_dir, as_of=None):
    return billing.approx_heavy_invoiced_accounts(Inputs(spark, data_dir, as_of).raw("raw_invoices"))


def sampled_invoice_audit(spark, data_dir, as_of=None, seed: int = 42):
    return billing.sampled_invoice_audit(Inputs(spark, data_dir, as_of).raw("raw_invoices"), seed=seed)


def payment_latency_stats(spark, data_dir, as_of=None):
    return billing.payment_latency_stats(history.payment_latency_rows(Inputs(spark, data_dir, as_of).latest_invoices))


def receivables_aging(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return history.receivables_aging(inp.latest_invoices, inp.as_of)


def failed_payment_rate_by_month(spark, data_dir, as_of=None):
    return history.failed_payment_rate_by_month(Inputs(spark, data_dir, as_of).raw("raw_invoices"))


def dunning_recovery(spark, data_dir, as_of=None):
    return history.dunning_recovery(Inputs(spark, data_dir, as_of).raw("raw_invoices"))


def late_invoice_report(spark, data_dir, as_of=None):
    return history.late_invoice_report(Inputs(spark, data_dir, as_of).raw("raw_invoices"))


def duplicate_invoice_report(spark, data_dir, as_of=None):
    return history.duplicate_invoice_report(Inputs(spark, data_dir, as_of).raw("raw_invoices"))


# --- versions and history ----------------------------------------------------------------

def incremental_fact_refresh(
    spark, data_dir, as_of=None, since: dt.date | None = None, table: str = "tidemark.account_month_fact"
):
    """Store the fact as of the rows loaded before ``since``, then refresh it with the rows loaded from then on.

    ``since`` defaults to the first day of the month before the run date's.  Returns the
    account-months whose revenue the later rows changed.
    """
    inp = Inputs(spark, data_dir, as_of)
    since = since or (inp.as_of.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    loaded = F.to_date("loaded_at")
    subscriptions = inp.raw("raw_subscriptions").where(loaded <= F.lit(inp.as_of))
    root = table_root(spark, table.split(".")[0])
    incremental.build_fact(subscriptions.where(loaded < F.lit(since)), inp.as_of, table, root)
    return incremental.refresh_fact(subscriptions, subscriptions.where(loaded >= F.lit(since)), inp.as_of, table, root)


def invoice_incremental_merge(spark, data_dir, as_of=None, state: str | None = None):
    """Merge the landed invoice rows into the current-state table and return it."""
    from tidemark.streaming import jobs as streams

    paths = _stream_paths(spark, "invoice_incremental_merge", state)
    folder, pattern = landing_location(spark, data_dir, "raw_invoices")
    streams.run_latest_merge(spark, folder, "raw_invoices", "invoice_id", paths, file_glob=pattern)
    return streams.latest_merge_result(spark, paths, "invoice_id")


def subscription_latest_merge(spark, data_dir, as_of=None, state: str | None = None):
    """Merge the landed subscription rows into the current-state table and return it."""
    from tidemark.streaming import jobs as streams

    paths = _stream_paths(spark, "subscription_latest_merge", state)
    folder, pattern = landing_location(spark, data_dir, "raw_subscriptions")
    streams.run_latest_merge(spark, folder, "raw_subscriptions", "subscription_id", paths, file_glob=pattern)
    return streams.latest_merge_result(spark, paths, "subscription_id")


def subscription_history_scd2(spark, data_dir, as_of=None):
    return history.subscription_history_scd2(Inputs(spark, data_dir, as_of).raw("raw_subscriptions"))


def store_subscription_history(spark, data_dir, root: str | None = None, database: str = "tidemark"):
    """Rebuild the versioned subscription history table from every loaded version.

    Each load adds versions; rebuilding closes the previously current version
    of every subscription that received a newer one.  Returns the stored table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.subscription_history"
    write_table(
        subscription_history_scd2(spark, data_dir),
        table,
        root or table_root(spark, database),
        comment="Every loaded subscription version with the load-time interval in which it was current.",
        properties={"layer": "history"},
    )
    return spark.table(table)


# --- data quality ------------------------------------------------------------------------

def profile_raw_tables(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    return profile.profile_tables({table: inp.raw(table) for table in RAW_SCHEMAS})


def check_not_null(spark, data_dir, as_of=None):
    return quality.check_not_null(Inputs(spark, data_dir, as_of).relations(materialize=False))


def check_unique(spark, data_dir, as_of=None):
    return quality.check_unique(Inputs(spark, data_dir, as_of).relations(materialize=False))


def check_accepted_values(spark, data_dir, as_of=None):
    return quality.check_accepted_values(Inputs(spark, data_dir, as_of).relations(materialize=False))


def check_relationships(spark, data_dir, as_of=None):
    return quality.check_relationships(Inputs(spark, data_dir, as_of).relations(materialize=False))


def check_accepted_range(spark, data_dir, as_of=None):
    relations = Inputs(spark, data_dir, as_of).relations(materialize=False)
    # Only runs of negative revenue are spread over their months.
    negative = relations["account_monthly_mrr"].where("total_mrr < 0")
    return quality.check_accepted_range(relations | {"account_monthly_mrr": negative})


def check_unique_combination(spark, data_dir, as_of=None):
    return quality.check_unique_combination(Inputs(spark, data_dir, as_of).stg_exchange_rates)


def check_mrr_reconciliation(spark, data_dir, as_of=None):
    inp = Inputs(spark, data_dir, as_of)
    # The changes up to the run month, which ends the calendar, add up to its revenue.
    month = inp.mrr_changes.select(F.lit(inp.as_of.replace(day=1)).alias("month_start"), F.col("mrr_change").alias("current_mrr"))
    return quality.check_mrr_reconciliation(month, inp.fct_subscription, inp.as_of)


def check_movement_consistency(spark, data_dir, as_of=None, table: str = "tidemark.fct_account_monthly_mrr"):
    """Check the stored account-month fact as it is.

    It is built first only if there is none, or if it is known to show another load or run date.
    """
    built_from = _built_from(data_dir, run_date(spark, as_of))
    known = table_properties(spark, table) if spark.catalog.tableExists(table) else None
    if known is None or any(known.get(name, value) != value for name, value in built_from.items()):
        store_fct_account_monthly_mrr(spark, data_dir, as_of)
    return quality.check_movement_consistency(spark.table(table))


def run_quality_checks(spark, data_dir, as_of=None, root: str | None = None, database: str = "tidemark"):
    """Evaluate every declared check and store the report (one row per check); returns the stored table."""
    inp = Inputs(spark, data_dir, as_of)
    root = root or table_root(spark, database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    report = quality.quality_report(inp.relations(), inp.as_of).withColumn("as_of", F.lit(inp.as_of))
    table = f"{database}.quality_report"
    write_table(report, table, root, comment=refresh.QUALITY_REPORT_COMMENT, properties={"layer": "report"})
    return spark.table(table)


def _validated(inp: Inputs, entity: str) -> DataFrame:
    subscriptions, accounts = inp.raw("raw_subscriptions"), inp.raw("raw_accounts")
    if entity == "subscriptions":
        return quality.validate_subscriptions(subscriptions, accounts)
    return quality.validate_invoices(inp.raw("raw_invoices"), accounts, subscriptions)


def _store_validated(spark, validated: DataFrame, entity: str, root: str, database: str) -> list[str]:
    """Write the clean and the quarantined rows as tables; returns the tables' names in that order."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables = []
    for kind, part in zip(("clean", "quarantine"), quality.split_validated(validated), strict=True):
        tables.append(f"{database}.{kind}_{entity}")
        write_table(part, tables[-1], root, comment=f"{kind.capitalize()} raw {entity} of the latest validation run.")
    return tables


def validate_and_store(spark, data_dir, root: str, database: str = "tidemark", as_of=None):
    """Write clean and quarantined raw invoices and subscriptions as tables; never raises on bad rows.

    Returns one row per table written with its row count.
    """
    inp = Inputs(spark, data_dir, as_of)
    counts = None
    for entity in ("invoices", "subscriptions"):
        for table in _store_validated(spark, _validated(inp, entity), entity, root, database):
            stored = spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table"), "row_count"
            )
            counts = stored if counts is None else counts.unionByName(stored)
    return counts


def _quarantine(spark, data_dir, as_of, entity: str, key: str, database: str = "tidemark") -> DataFrame:
    validated = _validated(Inputs(spark, data_dir, as_of), entity)
    table = _store_validated(spark, validated, entity, table_root(spark, database), database)[1]
    return spark.table(table).select(key, "loaded_at", "reasons")


def invoice_validation_quarantine(spark, data_dir, as_of=None):
    """Split raw invoices into a clean and a quarantine table; returns the quarantined rows."""
    return _quarantine(spark, data_dir, as_of, "invoices", "invoice_id")


def subscription_validation_quarantine(spark, data_dir, as_of=None):
    """Split raw subscriptions into a clean and a quarantine table; returns the quarantined rows."""
    return _quarantine(spark, data_dir, as_of, "subscriptions", "subscription_id")


def repair_broken_keys(spark, data_dir, root: str | None = None, database: str = "tidemark"):
    """Write subscriptions and invoices with repaired keys as tables; returns every broken key and its repair."""
    inp = Inputs(spark, data_dir)
    repairs = repair.repair_keys(
        inp.raw("raw_accounts"), inp.raw("raw_subscriptions"), inp.raw("raw_invoices"), inp.latest_subscriptions
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for part in repairs:
        name = part.relation.removeprefix("raw_")
        write_table(
            part.table(), f"{database}.repaired_{name}", root or table_root(spark, database),
            comment=f"Every raw row of the {name}, with the keys that could be repaired in place of broken ones.",
        )
    return repairs[0].report().unionByName(repairs[1].report())


# --- the daily job -------------------------------------------------------------------------

def full_refresh(
    spark, data_dir, as_of=None, root: str | None = None, database: str = "tidemark", fail_on_warn: bool = False
):
    """Rebuild the marts under ``root`` (default: the session's warehouse folder) and report quality.

    The account-month state is materialised once; the fact mart and the
    checks on the dense intermediate relations both read it.
    """
    inp = Inputs(spark, data_dir, as_of)
    root = root or table_root(spark, database)
    inp.materialize_state()
    built = {
        "dim_account": marts.dim_account(inp.stg_accounts),
        "fct_subscription": inp.fct_subscription,
        "fct_invoice": inp.fct_invoice,
        "fct_account_monthly_mrr": inp.fct_account_monthly_mrr,
    }
    return refresh.full_refresh(
        spark, built, lambda stored: inp.relations(stored, materialize=False), inp.as_of, root, database, fail_on_warn
    )


# --- streams ------------------------------------------------------------------------------
# Each entry runs its stream over the raw table's file as the landing folder
# until everything landed is processed, then returns the result table.  State
# and output go to the folder ``state``, from which a later call with the same
# folder resumes; unset, to a new one under the shared checkpoint root.

def _stream_paths(spark, job: str, state: str | None = None):
    from tidemark.streaming.jobs import StreamPaths

    return StreamPaths(state or new_state_dir(spark, job))


def invoice_stream_to_usd(spark, data_dir, as_of=None, state: str | None = None):
    from tidemark.streaming import jobs as streams

    paths = _stream_paths(spark, "invoice_stream_to_usd", state)
    rates = Inputs(spark, data_dir, as_of).raw("raw_exchange_rates")
    folder, pattern = landing_location(spark, data_dir, "raw_invoices")
    streams.run_invoice_stream_to_usd(spark, folder, rates, paths, file_glob=pattern)
    return spark.read.parquet(paths.output)


def daily_billings_stream(spark, data_dir, as_of=None, state: str | None = None):
    from tidemark.streaming import jobs as streams

    paths = _stream_paths(spark, "daily_billings_stream", state)
    folder, pattern = landing_location(spark, data_dir, "raw_invoices")
    streams.run_daily_billings_stream(spark, folder, paths, file_glob=pattern)
    return streams.daily_billings_result(spark, paths)


def live_mrr_by_plan_stream(spark, data_dir, as_of=None, state: str | None = None):
    from tidemark.streaming import jobs as streams

    paths = _stream_paths(spark, "live_mrr_by_plan_stream", state)
    folder, pattern = landing_location(spark, data_dir, "raw_subscriptions")
    streams.run_live_mrr_by_plan_stream(spark, folder, paths, file_glob=pattern)
    return streams.live_mrr_by_plan_result(spark, paths)


def failed_payment_alerts_stream(spark, data_dir, as_of=None, state: str | None = None):
    from tidemark.streaming import jobs as streams

    paths = _stream_paths(spark, "failed_payment_alerts_stream", state)
    folder, pattern = landing_location(spark, data_dir, "raw_invoices")
    streams.run_failed_payment_alerts_stream(spark, folder, paths, file_glob=pattern)
    return streams.failed_payment_alerts_result(spark, paths)


# --- features and models --------------------------------------------------------------------

def _features(inp: Inputs):
    from tidemark.plans import modeling

    return modeling.account_features(
        inp.mrr_changes, inp.fct_invoice, inp.fct_subscription, inp.stg_accounts, inp.as_of
    )


def account_features(spark, data_dir, as_of=None):
    return _features(Inputs(spark, data_dir, as_of))


def churn_propensity_model(spark, data_dir, as_of=None):
    from tidemark.plans import modeling

    inp = Inputs(spark, data_dir, as_of)
    return modeling.churn_propensity(inp.mrr_changes, inp.fct_invoice, inp.as_of)


def account_segmentation(spark, data_dir, as_of=None):
    from tidemark.plans import modeling

    return modeling.account_segments(_features(Inputs(spark, data_dir, as_of)))


def mrr_forecast(spark, data_dir, as_of=None):
    from tidemark.plans import modeling

    inp = Inputs(spark, data_dir, as_of)
    return modeling.mrr_forecast(metrics.mrr_bridge(inp.mrr_changes, inp.calendar), inp.as_of)


# --- building blocks by name ------------------------------------------------------------------

def source_scan(spark, data_dir, as_of=None):
    """Full scan of the raw invoice table with its declared schema."""
    return Inputs(spark, data_dir, as_of).raw("raw_invoices")


def stg_accounts(spark, data_dir, as_of=None):
    return Inputs(spark, data_dir, as_of).stg_accounts


def stg_subscriptions(spark, data_dir, as_of=None):
    return Inputs(spark, data_dir, as_of).stg_subscriptions


def stg_invoices(spark, data_dir, as_of=None):
    return Inputs(spark, data_dir, as_of).stg_invoices


def stg_exchange_rates(spark, data_dir, as_of=None):
    return Inputs(spark, data_dir, as_of).stg_exchange_rates


def int_account(spark, data_dir, as_of=None):
    return marts.int_account(Inputs(spark, data_dir, as_of).stg_accounts)


def subscription_priced(spark, data_dir, as_of=None):
    return marts.subscription_priced(Inputs(spark, data_dir, as_of).stg_subscriptions)


def monthly_amount(spark, data_dir, as_of=None):
    """Every subscription's plan price normalised to one month."""
    from tidemark.functions import monthly_amount as monthly

    subs = Inputs(spark, data_dir, as_of).stg_subscriptions
    return subs.select(
        "subscription_id", "plan_interval", "plan_price",
        monthly(F.col("plan_price"), F.col("plan_interval")).alias("mrr_amount"),
    )


def to_usd(spark, data_dir, as_of=None):
    """Every invoice's amount in US dollars at its exact-day rate."""
    return Inputs(spark, data_dir, as_of).invoice_usd.select("invoice_id", "currency", "amount", "amount_usd")


def mrr_movement(spark, data_dir, as_of=None):
    """The movement fact with the subscription count kept (the mart drops it)."""
    inp = Inputs(spark, data_dir, as_of)
    return timeline.fct_account_monthly_mrr(
        inp.fct_subscription, inp.calendar, inp.account_month_state, keep=("active_subscription_count",)
    )


def quality_report(spark, data_dir, as_of=None):
    return run_quality_checks(spark, data_dir, as_of)


def publish_views(spark, data_dir, as_of=None):
    """Expose the staging and intermediate relations as views and read one back through SQL."""
    relations = Inputs(spark, data_dir, as_of).relations(materialize=False)
    publish(spark, {name: df for name, df in relations.items() if name.startswith(("stg_", "int_"))})
    return spark.sql(
        "SELECT plan_name, count(*) AS subscriptions, CAST(sum(mrr_amount) AS DECIMAL(18,6)) AS mrr "
        "FROM int_subscription_priced GROUP BY plan_name"
    )


def csv_export(spark, data_dir, as_of=None, path: str | None = None):
    """Export the plan report as CSV (header, null as an empty field) and read the file back."""
    path = path or f"{new_state_dir(spark, 'csv_export')}/current_mrr_by_plan"
    report = current_mrr_by_plan(spark, data_dir, as_of)
    export_csv(report, path)
    return read_report_csv(spark, path, report.schema)


def publish_tables(spark, data_dir, as_of=None):
    """Rebuild the four marts as described tables and check them (the daily job)."""
    return full_refresh(spark, data_dir, as_of)
