"""Repair of keys that name no parent row because of their case or padding, or because they are missing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.broadcast import broadcast_if_small
from tidemark.settings import cut_lineage

# Broken keys are a small part of all keys in a healthy load; beyond this many they are joined by a shuffle.
MAX_BROADCAST_KEYS = 500_000


def broken_keys(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Every distinct non-null key in ``column`` that names no parent, as ``old_key`` and ``new_key``.

    ``parents`` has one column of keys.  ``new_key`` is the only parent key that is the same in
    upper case without surrounding spaces; null if there is none, or more than one.  Keys are
    made distinct before any join, so a key that many rows hold costs no more than a rare one.
    """
    known = parents.select(F.col(parents.columns[0]).alias("_parent")).distinct()
    folded = lambda key: F.upper(F.trim(key))
    keys = rows.select(F.col(column).alias("old_key")).where("old_key IS NOT NULL").distinct()
    unique = known.groupBy(folded(F.col("_parent")).alias("_folded")).agg(
        F.min("_parent").alias("new_key"), F.count("*").alias("_keys")
    ).where("_keys = 1")
    return (
        keys.join(known, F.col("old_key") == F.col("_parent"), "left_anti")
        .join(unique, folded(F.col("old_key")) == F.col("_folded"), "left")
        .select("old_key", "new_key")
    )


def _with_repair(rows: DataFrame, column: str, broken: DataFrame) -> DataFrame:
    """Add ``_broken_<column>`` (whether the key names no parent) and ``_new_<column>``."""
    found = broken.select(F.col("old_key").alias("_old"), F.col("new_key").alias(f"_new_{column}"))
    return rows.join(
        broadcast_if_small(found, MAX_BROADCAST_KEYS), F.col(column) == F.col("_old"), "left"
    ).withColumn(f"_broken_{column}", F.col(column).isNull() | F.col("_old").isNotNull()).drop("_old")


def _repaired(column: str) -> Column:
    return F.coalesce(f"_new_{column}", column)


@dataclass
class KeyRepair:
    """Raw rows with the verdict on each of their keys."""

    relation: str
    columns: list[str]
    keys: list[str]
    rows: DataFrame

    def table(self) -> DataFrame:
        """Every row, with the new keys in place of those that could be repaired."""
        return self.rows.select(*[
            (_repaired(name) if name in self.keys else F.col(name)).alias(name)
            for name in self.columns
        ])

    def report(self) -> DataFrame:
        """One row per version and broken key, whether it could be repaired or not."""
        verdicts = F.array(*[
            F.struct(
                F.lit(key).alias("column_name"), F.col(key).alias("old_key"), F.col(f"_new_{key}").alias("new_key"),
                F.col(f"_broken_{key}").alias("_broken"),
            )
            for key in self.keys
        ])
        return self.rows.select(
            F.lit(self.relation).alias("relation"), F.col(self.columns[0]).alias("row_id"), "loaded_at",
            F.inline(verdicts),
        ).where("_broken").drop("_broken").distinct()


def repair_keys(
    raw_accounts: DataFrame, raw_subscriptions: DataFrame, raw_invoices: DataFrame, latest_subscriptions: DataFrame
) -> tuple[KeyRepair, KeyRepair]:
    """Repair the account keys of subscriptions, and the account and subscription keys of invoices.

    An invoice whose account key stays broken takes the account of its subscription's newest
    version, both keys repaired first.  Repairing the result again changes nothing.
    """
    accounts, plans = raw_accounts.select("account_id"), raw_subscriptions.select("subscription_id")
    plan_accounts = cut_lineage(broken_keys(raw_subscriptions, "account_id", accounts), "repair")
    subscriptions = _with_repair(raw_subscriptions, "account_id", plan_accounts)
    invoices = _with_repair(
        raw_invoices, "account_id", cut_lineage(broken_keys(raw_invoices, "account_id", accounts), "repair")
    )
    invoices = _with_repair(
        invoices, "subscription_id", cut_lineage(broken_keys(raw_invoices, "subscription_id", plans), "repair")
    )
    orphaned = F.col("_broken_account_id") & F.col("_new_account_id").isNull()
    wanted = invoices.where(orphaned).select(_repaired("subscription_id").alias("_plan")).distinct()
    owners = cut_lineage(
        _with_repair(latest_subscriptions, "account_id", plan_accounts)
        .where(~F.col("_broken_account_id") | F.col("_new_account_id").isNotNull())
        .select(F.col("subscription_id").alias("_plan"), _repaired("account_id").alias("_owner"))
        .join(wanted, "_plan", "left_semi"),
        "repair",
    )
    invoices = (
        invoices.withColumn("_orphan_of", F.when(orphaned, _repaired("subscription_id")))
        .join(broadcast_if_small(owners, MAX_BROADCAST_KEYS), F.col("_orphan_of") == F.col("_plan"), "left")
        .withColumn("_new_account_id", F.coalesce("_new_account_id", "_owner"))
    )
    return (
        KeyRepair("raw_subscriptions", raw_subscriptions.columns, ["account_id"], subscriptions),
        KeyRepair("raw_invoices", raw_invoices.columns, ["account_id", "subscription_id"], invoices),
    )
