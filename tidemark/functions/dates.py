"""Calendar helpers; all return ``date`` columns (``date_trunc`` would give a timestamp)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    return F.trunc(d, "MM")


def month_end(d: Column) -> Column:
    return F.last_day(d)
