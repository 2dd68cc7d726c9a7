"""Declared data-quality checks on staging, intermediate and mart relations.

Checks warn and never stop a job: each returns its violations, and the
report turns them into one row per check with a ``pass`` / ``warn`` status.
Row-level checks of one relation share a single aggregate pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import MRR_TYPE
from tidemark.operators.checks import (
    below_bound,
    duplicate_values,
    flag_orphans,
    orphan_key_counts,
    reasons_column,
    rejected_values,
)
from tidemark.plans.timeline import MOVEMENT_CATEGORIES

# Allowed values of the enumerated columns, after staging's case folding.
ACCOUNT_STATUSES = ["active", "cancelled", "trial"]
PLAN_NAMES = ["starter", "pro", "enterprise"]
PLAN_INTERVALS = ["monthly", "annual"]
INVOICE_STATUSES = ["paid", "pending", "failed"]
# The two totals may differ by one part in so many.
RECONCILIATION_PARTS = 1000


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("warn"))


@dataclass(frozen=True)
class Check:
    """One declared check.  ``kind`` is one of not_null, unique, accepted_values,
    relationships, accepted_range, unique_combination, reconciliation, consistency."""

    kind: str
    relation: str
    columns: tuple[str, ...] = ()
    params: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def name(self) -> str:
        return f"{self.kind}__{self.relation}__{'__'.join(self.columns) or 'rows'}"

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def _nn(rel, *cols):
    return [Check("not_null", rel, (c,)) for c in cols]


def _uq(rel, *cols):
    return [Check("unique", rel, (c,)) for c in cols]


def declared_checks() -> list[Check]:
    """Every check the pipeline declares, by relation (65 in all)."""
    av, rg, rel, uc = "accepted_values", "accepted_range", "relationships", "unique_combination"
    am = ("account_id", "month_start")
    return [
        *_nn("stg_accounts", "account_id"), *_uq("stg_accounts", "account_id"),
        Check(av, "stg_accounts", ("account_status",), {"values": ACCOUNT_STATUSES}),
        *_nn("stg_subscriptions", "subscription_id"), *_uq("stg_subscriptions", "subscription_id"),
        Check(rel, "stg_subscriptions", ("account_id",), {"to": "stg_accounts", "field": "account_id"}),
        Check(av, "stg_subscriptions", ("plan_name",), {"values": PLAN_NAMES}),
        *_nn("stg_subscriptions", "plan_interval"),
        Check(av, "stg_subscriptions", ("plan_interval",), {"values": PLAN_INTERVALS}),
        Check(rg, "stg_subscriptions", ("plan_price",), {"min": 0, "inclusive": False}),
        *_nn("stg_subscriptions", "start_date"),
        *_nn("stg_invoices", "invoice_id"), *_uq("stg_invoices", "invoice_id"),
        *_nn("stg_invoices", "account_id"),
        Check(rel, "stg_invoices", ("account_id",), {"to": "stg_accounts", "field": "account_id"}),
        *_nn("stg_invoices", "subscription_id"),
        Check(rel, "stg_invoices", ("subscription_id",), {"to": "stg_subscriptions", "field": "subscription_id"}),
        Check(rg, "stg_invoices", ("amount",), {"min": 0, "inclusive": False}),
        *_nn("stg_invoices", "currency", "invoice_status"),
        Check(av, "stg_invoices", ("invoice_status",), {"values": INVOICE_STATUSES}),
        *_nn("stg_invoices", "invoice_date"),
        *_nn("stg_exchange_rates", "rate_date", "currency"),
        Check(uc, "stg_exchange_rates", ("rate_date", "currency")),
        Check(rg, "stg_exchange_rates", ("rate_to_usd",), {"min": 0, "inclusive": False}),
        *_uq("int_account", "account_id"), *_nn("int_account", "account_id"),
        *_uq("int_subscription_priced", "subscription_id"), *_nn("int_subscription_priced", "subscription_id"),
        *_nn("int_subscription_priced", "account_id"),
        Check(rel, "int_subscription_priced", ("account_id",), {"to": "int_account", "field": "account_id"}),
        *_nn("int_subscription_priced", "mrr_amount"),
        Check(rg, "int_subscription_priced", ("mrr_amount",), {"min": 0, "inclusive": False}),
        *_nn("int_subscription_priced", "is_active"),
        *_uq("int_invoice_usd", "invoice_id"), *_nn("int_invoice_usd", "invoice_id"),
        Check(rel, "int_invoice_usd", ("account_id",), {"to": "int_account", "field": "account_id"}),
        Check(rel, "int_invoice_usd", ("subscription_id",), {"to": "int_subscription_priced", "field": "subscription_id"}),
        Check(rg, "int_invoice_usd", ("amount_usd",), {"min": 0, "inclusive": False}),
        Check(av, "int_invoice_usd", ("is_missing_fx_rate",), {"values": [False]}),
        *_uq("int_date_spine", "month_start"), *_nn("int_date_spine", "month_start", "month_end"),
        *_nn("int_account_months", "account_id", "month_start"), Check(uc, "int_account_months", am),
        *_nn("int_account_monthly_mrr", "account_id", "month_start", "month_end"),
        Check(rg, "int_account_monthly_mrr", ("total_mrr",), {"min": 0, "inclusive": True}),
        Check(uc, "int_account_monthly_mrr", am),
        *_nn("int_mrr_movement", "mrr_movement_category"),
        Check(av, "int_mrr_movement", ("mrr_movement_category",), {"values": MOVEMENT_CATEGORIES}),
        Check(uc, "int_mrr_movement", am),
        *_uq("dim_account", "account_id"), *_nn("dim_account", "account_id"),
        *_uq("fct_subscription", "subscription_id"), *_nn("fct_subscription", "subscription_id"),
        *_uq("fct_invoice", "invoice_id"), *_nn("fct_invoice", "invoice_id"),
        *_nn("fct_account_monthly_mrr", "account_id"), Check(uc, "fct_account_monthly_mrr", am),
        Check("reconciliation", "fct_account_monthly_mrr", ("current_mrr",), {"compare": "fct_subscription"}),
        Check("consistency", "fct_account_monthly_mrr", ("mrr_movement_category",)),
    ]


# --- single-purpose check reports ------------------------------------------------

NOT_NULL_RULES = [
    ("stg_accounts", "account_id"),
    ("stg_subscriptions", "subscription_id"), ("stg_subscriptions", "plan_interval"),
    ("stg_subscriptions", "start_date"),
    ("stg_invoices", "invoice_id"), ("stg_invoices", "account_id"), ("stg_invoices", "subscription_id"),
    ("stg_invoices", "currency"), ("stg_invoices", "invoice_status"), ("stg_invoices", "invoice_date"),
    ("stg_exchange_rates", "rate_date"), ("stg_exchange_rates", "currency"),
]
UNIQUE_RULES = [("stg_accounts", "account_id"), ("stg_subscriptions", "subscription_id"), ("stg_invoices", "invoice_id")]
ACCEPTED_VALUE_RULES = [
    ("stg_accounts", "account_status", ACCOUNT_STATUSES),
    ("stg_subscriptions", "plan_name", PLAN_NAMES),
    ("stg_subscriptions", "plan_interval", PLAN_INTERVALS),
    ("stg_invoices", "invoice_status", INVOICE_STATUSES),
]
RELATIONSHIP_RULES = [
    ("stg_subscriptions", "account_id", "stg_accounts", "account_id"),
    ("stg_invoices", "account_id", "stg_accounts", "account_id"),
    ("stg_invoices", "subscription_id", "stg_subscriptions", "subscription_id"),
]
RANGE_RULES = [
    ("stg_subscriptions", "plan_price", 0, False),
    ("stg_invoices", "amount", 0, False),
    ("stg_exchange_rates", "rate_to_usd", 0, False),
    ("fct_subscription", "mrr_amount", 0, False),
    ("invoice_usd", "amount_usd", 0, False),
    ("account_monthly_mrr", "total_mrr", 0, True),
]


def _count_rules(relations: Mapping[str, DataFrame], rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Evaluate row-level rules as one aggregate per relation; one output row per rule."""
    parts = []
    by_relation: dict[str, list[tuple[str, Column]]] = {}
    for relation, column, cond in rules:
        by_relation.setdefault(relation, []).append((column, cond))
    for relation, items in by_relation.items():
        agg = relations[relation].agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, cond) in enumerate(items)])
        rows = F.array(*[
            F.struct(F.lit(relation).alias("relation"), F.lit(col).alias("column_name"), F.col(f"_c{i}").alias("failures"))
            for i, (col, _) in enumerate(items)
        ])
        parts.append(agg.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("relation", "column_name", "failures", _status(F.col("failures")).alias("status"))


def check_not_null(relations: Mapping[str, DataFrame]) -> DataFrame:
    return _count_rules(relations, [(r, c, F.col(c).isNull()) for r, c in NOT_NULL_RULES])


def check_accepted_range(relations: Mapping[str, DataFrame]) -> DataFrame:
    return _count_rules(relations, [(r, c, below_bound(F.col(c), lo, inc)) for r, c, lo, inc in RANGE_RULES])


def check_unique(relations: Mapping[str, DataFrame]) -> DataFrame:
    parts = [
        duplicate_values(relations[r].select(c), [c]).select(
            F.lit(r).alias("relation"), F.lit(c).alias("column_name"), F.col(c).alias("value"), "occurrences"
        )
        for r, c in UNIQUE_RULES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_accepted_values(relations: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for r, c, allowed in ACCEPTED_VALUE_RULES:
        part = rejected_values(relations[r].select(c), c, allowed).select(
            F.lit(r).alias("relation"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
            "occurrences",
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_relationships(relations: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for child, key, parent, pkey in RELATIONSHIP_RULES:
        orphans = orphan_key_counts(relations[child], key, relations[parent], pkey)
        part = orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("failures")).select(
            F.lit(child).alias("relation"), F.lit(key).alias("column_name"),
            F.lit(f"{parent}.{pkey}").alias("parent"), "failures", _status(F.col("failures")).alias("status"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_unique_combination(stg_exchange_rates: DataFrame) -> DataFrame:
    return duplicate_values(stg_exchange_rates, ["rate_date", "currency"], drop_nulls=False)


def check_mrr_reconciliation(fct_mrr: DataFrame, fct_subscription: DataFrame, as_of: dt.date) -> DataFrame:
    """Current month's fact MRR against the subscription fact's still-running MRR.

    The subscription side ignores start dates, so subscriptions starting after
    this month make the check warn; that is intended.
    """
    month = as_of.replace(day=1)
    zero = F.lit(0).cast(MRR_TYPE)
    fact = fct_mrr.filter(F.col("month_start") == F.lit(month)).agg(
        F.coalesce(F.sum("current_mrr").cast(MRR_TYPE), zero).alias("fact_mrr")
    )
    running = F.col("is_active") | F.col("end_date").isNull() | (F.col("end_date") > F.last_day(F.lit(month)))
    subs = fct_subscription.agg(
        F.coalesce(F.sum(F.when(running, F.col("mrr_amount"))).cast(MRR_TYPE), zero).alias("subscription_mrr")
    )
    # Two one-row aggregates side by side; ``scalar()`` plans the second as a
    # scalar subquery, not a join.
    both = fact.select("fact_mrr", subs.scalar().alias("subscription_mrr"))
    difference = F.abs(F.col("fact_mrr") - F.col("subscription_mrr"))
    ok = difference * F.lit(RECONCILIATION_PARTS) <= F.abs(F.col("fact_mrr"))
    return both.select("fact_mrr", "subscription_mrr", F.when(ok, "pass").otherwise("warn").alias("status"))


def inconsistent_movement(fct_mrr: DataFrame) -> Column:
    """True when a row's category contradicts its current and previous MRR.

    The rule for each category is looked up from a map keyed by the category,
    so the category expression appears once; written as six disjuncts it
    would be inlined into each of them (and, over an unmaterialised fact,
    with its whole derivation).
    """
    cur, prev, cat = F.col("current_mrr"), F.col("previous_mrr"), F.col("mrr_movement_category")
    rules = F.create_map(
        F.lit("new"), prev != 0,
        F.lit("reactivated"), prev != 0,
        F.lit("churned"), (cur != 0) | (prev == 0),
        F.lit("expansion"), cur <= prev,
        F.lit("contraction"), (cur >= prev) | (cur == 0),
        F.lit("retained"), cur != prev,
        F.lit("no_activity"), (cur != 0) | (prev != 0),
    )
    return F.coalesce(F.try_element_at(rules, cat), F.lit(False))


def check_movement_consistency(fct_mrr: DataFrame) -> DataFrame:
    """Fact rows whose category contradicts their current and previous MRR."""
    return fct_mrr.filter(inconsistent_movement(fct_mrr))


# --- the full report --------------------------------------------------------------

def quality_report(relations: Mapping[str, DataFrame], as_of: dt.date, checks: list[Check] | None = None) -> DataFrame:
    """Evaluate ``checks`` (default: all declared) into one row per check.

    Columns: check_name, kind, relation, column_name, failures, status.
    Row-level checks of a relation share one aggregate; keyed checks count
    their violating keys (or orphan rows for relationships).
    """
    checks = checks or declared_checks()
    row_level: dict[str, list[tuple[Check, Column]]] = {}
    keyed: list[DataFrame] = []

    def emit(check: Check, failures: DataFrame) -> DataFrame:
        return failures.select(
            F.lit(check.name).alias("check_name"), F.lit(check.kind).alias("kind"),
            F.lit(check.relation).alias("relation"), F.lit(check.column_name).alias("column_name"),
            F.col("failures").cast("long").alias("failures"),
        )

    for chk in checks:
        df = relations[chk.relation]
        col = F.col(chk.columns[0]) if chk.columns else None
        if chk.kind == "not_null":
            row_level.setdefault(chk.relation, []).append((chk, col.isNull()))
        elif chk.kind == "accepted_values":
            row_level.setdefault(chk.relation, []).append((chk, col.isNotNull() & ~col.isin(chk.params["values"])))
        elif chk.kind == "accepted_range":
            cond = below_bound(col, chk.params["min"], chk.params["inclusive"])
            row_level.setdefault(chk.relation, []).append((chk, cond))
        elif chk.kind == "consistency":
            row_level.setdefault(chk.relation, []).append((chk, inconsistent_movement(df)))
        elif chk.kind in ("unique", "unique_combination"):
            dups = duplicate_values(df.select(*chk.columns), list(chk.columns), drop_nulls=chk.kind == "unique")
            keyed.append(emit(chk, dups.agg(F.count(F.lit(1)).alias("failures"))))
        elif chk.kind == "relationships":
            orphans = orphan_key_counts(df, chk.columns[0], relations[chk.params["to"]], chk.params["field"])
            keyed.append(emit(chk, orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures"))))
        elif chk.kind == "reconciliation":
            rec = check_mrr_reconciliation(df, relations[chk.params["compare"]], as_of)
            keyed.append(emit(chk, rec.select(F.when(F.col("status") == "warn", 1).otherwise(0).alias("failures"))))
        else:
            raise ValueError(f"unknown check kind {chk.kind}")

    parts = list(keyed)
    for relation, items in row_level.items():
        agg = relations[relation].agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, cond) in enumerate(items)])
        rows = F.array(*[
            F.struct(
                F.lit(c.name).alias("check_name"), F.lit(c.kind).alias("kind"), F.lit(c.relation).alias("relation"),
                F.lit(c.column_name).alias("column_name"), F.col(f"_c{i}").cast("long").alias("failures"),
            )
            for i, (c, _) in enumerate(items)
        ])
        parts.append(agg.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("*", _status(F.col("failures")).alias("status"))


# --- validation with quarantine ---------------------------------------------------

def validate_invoices(raw_invoices: DataFrame, raw_accounts: DataFrame, raw_subscriptions: DataFrame) -> DataFrame:
    """Raw invoice rows with ``reasons``: the names of every broken rule, alphabetical."""
    flagged = flag_orphans(raw_invoices, "account_id", raw_accounts, "account_id", "_unknown_account")
    flagged = flag_orphans(flagged, "subscription_id", raw_subscriptions, "subscription_id", "_unknown_subscription")
    status = F.lower(F.col("status"))
    rules = {
        "null_account_id": F.col("account_id").isNull(),
        "null_subscription_id": F.col("subscription_id").isNull(),
        "null_currency": F.col("currency").isNull(),
        "null_invoice_date": F.col("invoice_date").isNull(),
        "bad_amount": F.col("amount").isNull() | (F.col("amount") <= 0),
        "bad_status": status.isNull() | ~status.isin(INVOICE_STATUSES),
        "unknown_account": F.col("_unknown_account"),
        "unknown_subscription": F.col("_unknown_subscription"),
    }
    return flagged.select(*raw_invoices.columns, reasons_column(rules).alias("reasons"))


def validate_subscriptions(raw_subscriptions: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Raw subscription rows with ``reasons``: the names of every broken rule, alphabetical."""
    flagged = flag_orphans(raw_subscriptions, "account_id", raw_accounts, "account_id", "_unknown_account")
    plan, interval = F.lower(F.col("plan_name")), F.lower(F.col("plan_interval"))
    rules = {
        "null_account_id": F.col("account_id").isNull(),
        "unknown_account": F.col("_unknown_account"),
        "bad_plan_name": plan.isNull() | ~plan.isin(PLAN_NAMES),
        "bad_interval": interval.isNull() | ~interval.isin(PLAN_INTERVALS),
        "bad_price": F.col("plan_price").isNull() | (F.col("plan_price") <= 0),
        "null_start_date": F.col("start_date").isNull(),
        "end_not_after_start": F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("end_date") <= F.col("start_date")),
    }
    return flagged.select(*raw_subscriptions.columns, reasons_column(rules).alias("reasons"))


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without ``reasons``, quarantined rows with them)."""
    broken = F.size("reasons") > 0
    clean = validated.filter(~broken).drop("reasons")
    quarantined = validated.filter(broken)
    return clean, quarantined
