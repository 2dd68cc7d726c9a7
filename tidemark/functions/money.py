"""Money expressions.  Everything stays decimal: a Python float in a money
expression would turn exact comparisons such as ``retained`` into guesses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MRR_TYPE = T.DecimalType(18, 6)
AMOUNT_USD_TYPE = T.DecimalType(25, 12)
USD_TOTAL_TYPE = T.DecimalType(38, 12)
PCT_TYPE = T.DecimalType(18, 2)


def monthly_amount(price: Column, interval: Column) -> Column:
    """Plan price normalised to one month.

    ``monthly``: the price; ``annual``: price / 12 rounded half up to six
    places; any other interval, null included: null (no ``otherwise``).
    The integer literal keeps the division in decimal arithmetic.
    """
    return (
        F.when(interval == "monthly", price.cast(MRR_TYPE))
        .when(interval == "annual", F.round(price / F.lit(12), 6).cast(MRR_TYPE))
    )


def to_usd(amount: Column, currency: Column, rate_to_usd: Column) -> Column:
    """Amount in US dollars: unchanged for USD, else amount x rate, exact.

    Null when the rate (or the amount) is null.  This does not look the rate
    up; the caller joins it.
    """
    return (
        F.when(currency == "USD", amount.cast(AMOUNT_USD_TYPE))
        .otherwise((amount * rate_to_usd).cast(AMOUNT_USD_TYPE))
    )


def round_pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` rounded half up to two places; null on a zero denominator.

    Both sides are cast to ``decimal(18,6)`` first so the division keeps
    enough scale for the final rounding to be exact.
    """
    num = (numerator.cast(MRR_TYPE) * F.lit(100)).cast(T.DecimalType(24, 6))
    den = F.nullif(denominator.cast(MRR_TYPE), F.lit(0).cast(MRR_TYPE))
    return F.round(num / den, 2).cast(PCT_TYPE)
