"""Column expressions shared by the transforms: money, dates and text folding."""

from tidemark.functions.dates import month_end, month_start
from tidemark.functions.money import (
    AMOUNT_USD_TYPE,
    MRR_TYPE,
    monthly_amount,
    round_pct,
    to_usd,
)
from tidemark.functions.text import fold_lower, fold_upper

__all__ = [
    "AMOUNT_USD_TYPE",
    "MRR_TYPE",
    "fold_lower",
    "fold_upper",
    "monthly_amount",
    "month_end",
    "month_start",
    "round_pct",
    "to_usd",
]
