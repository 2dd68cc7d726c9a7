"""Key repair, the receivables ledger and cohort values on made-up rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from tidemark.plans import history, receivables, repair

DAY, AT = dt.date, dt.datetime
INVOICES = (
    "invoice_id string, account_id string, subscription_id string, amount decimal(12,6), currency string, "
    "status string, invoice_date date, paid_at timestamp_ntz, loaded_at timestamp_ntz"
)
RATES = "rate_date date, currency string, rate_to_usd decimal(12,6)"


def test_repairing_twice_changes_nothing_and_keeps_every_row(spark):
    loaded = AT(2025, 1, 1)
    accounts = spark.createDataFrame([("A1",), ("A1",), ("B2",), ("b2",), ("C3",)], "account_id string")
    plans = spark.createDataFrame(
        [("S1", " a1 ", loaded), ("S1", "C3", AT(2024, 1, 1)), ("S2", "B2 ", loaded), ("S3", None, loaded), ("S3", None, loaded)],
        "subscription_id string, account_id string, loaded_at timestamp_ntz",
    )
    keys = [("i1", None, "s1"), ("i1", None, "s1"), ("i2", "nobody", "S2"), ("i3", "c3", "none"), ("i4", None, None), ("i5", "A1", "S1")]
    invoices = spark.createDataFrame([(*key, None, None, None, None, None, loaded) for key in keys], INVOICES)
    repaired = lambda plans, invoices: repair.repair_keys(
        accounts, plans, invoices, history.latest_versions(plans, "subscription_id")
    )
    rows = lambda df: Counter(map(tuple, df.collect()))
    first = repaired(plans, invoices)
    assert rows(first[0].table()) == Counter(
        [("S1", "A1", loaded), ("S1", "C3", AT(2024, 1, 1)), ("S2", "B2 ", loaded), ("S3", None, loaded), ("S3", None, loaded)]
    )
    assert rows(first[1].table().select("invoice_id", "account_id", "subscription_id")) == Counter(
        # The plan of i2 belongs to "B2 ", which could be either of two accounts.
        [("i1", "A1", "S1")] * 2 + [("i2", "nobody", "S2"), ("i3", "C3", "none"), ("i4", None, None), ("i5", "A1", "S1")]
    )
    assert rows(first[1].report().select("row_id", "column_name", "old_key", "new_key")) == Counter([
        ("i1", "account_id", None, "A1"), ("i1", "subscription_id", "s1", "S1"), ("i2", "account_id", "nobody", None),
        ("i3", "account_id", "c3", "C3"), ("i3", "subscription_id", "none", None),
        ("i4", "account_id", None, None), ("i4", "subscription_id", None, None),
    ])
    second = repaired(first[0].table(), first[1].table())
    for before, after in zip(first, second, strict=True):
        assert rows(after.table()) == rows(before.table())
        assert after.report().where("new_key IS NOT NULL").isEmpty()


def test_ledger_revalues_open_balances(spark):
    row = lambda name, amount, currency, status, day, paid=None: (name, "a", "s", amount, currency, status, day, paid, None)
    invoices = spark.createDataFrame([
        row("kept open", Decimal(100), "eur", "Failed", DAY(2025, 1, 10)),
        row("paid later", Decimal(10), "EUR", "paid", DAY(2025, 1, 20), AT(2025, 3, 5, 12)),
        row("paid before its date", Decimal(7), "USD", "paid", DAY(2025, 2, 3), AT(2025, 1, 1)),
        row("before the first rate", Decimal(50), "EUR", "pending", DAY(2024, 12, 31)),
        row("no currency", Decimal(50), None, "pending", DAY(2025, 3, 1)),
        row("void", Decimal(50), "USD", "void", DAY(2020, 1, 1)), row("future", Decimal(50), "USD", "paid", DAY(2025, 3, 16)),
        row("no amount", None, "USD", "paid", DAY(2020, 1, 1)),
    ], INVOICES)
    rates = spark.createDataFrame([
        (DAY(2025, 1, 1), "EUR", Decimal(1)), (DAY(2025, 1, 31), "EUR", Decimal(2)), (DAY(2025, 1, 31), "EUR", Decimal(3)),
        (DAY(2025, 3, 15), "EUR", Decimal(4)), (DAY(2025, 3, 16), "EUR", Decimal(9)), (DAY(2025, 1, 1), "USD", Decimal(5)),
    ], RATES)
    found = receivables.receivables_roll_forward(invoices, rates, DAY(2025, 3, 15)).orderBy("month_start").collect()
    assert [(r[0].month, *map(int, r[1:])) for r in found] == [
        (12, 0, 0, 0, 0, 0, 1), (1, 0, 110, 0, 110, 220, 0), (2, 220, 7, 7, 0, 220, 0), (3, 220, 0, 20, 200, 400, 1),
    ]
    nothing = receivables.receivables_roll_forward(invoices.limit(0), rates, DAY(2025, 3, 15))
    assert nothing.isEmpty()


def test_cohort_values_count_early_and_negative_payments(spark):
    accounts = spark.createDataFrame([
        ("a", AT(2025, 1, 31)), ("a", AT(2025, 2, 2)), ("b", AT(2025, 1, 1)), ("c", None), ("d", AT(2025, 4, 1)), ("e", AT(2025, 3, 1)),
    ], "account_id string, created_at timestamp_ntz")
    paid = lambda name, account, amount, at: (name, account, "s", Decimal(amount), "usd", "PAID", DAY(2025, 1, 1), at, None)
    invoices = spark.createDataFrame([
        paid("1", "a", "0.01", AT(2024, 5, 1)), paid("2", "a", "0.019999", AT(2025, 1, 2)), paid("3", "b", "-0.059999", AT(2025, 3, 31, 23)),
        paid("4", "c", "5", AT(2025, 1, 1)), paid("5", "b", "5", AT(2025, 4, 1)), paid("6", "unknown", "5", AT(2025, 1, 1)),
    ], INVOICES)
    found = receivables.cohort_lifetime_value(
        accounts, invoices, spark.createDataFrame([], RATES), DAY(2025, 3, 31)
    ).orderBy("cohort_month", "months_since_joining").collect()
    assert [(r[0].month, *r[1:4], str(r[4])[:9], str(r[5])) for r in found] == [
        (1, 0, 2, 1, "0.0299990", "0.01"), (1, 1, 2, 1, "0.0299990", "0.01"), (1, 2, 2, 2, "-0.030000", "-0.02"),
        (3, 0, 1, 0, "0E-12", "0.00"),
    ]
