"""Column profiles of freshly loaded tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField


def profile_column(table: DataFrame, name: str, field: StructField) -> DataFrame:
    """One row for a column: rows, nulls, exact distinct values, and texts padded with spaces."""
    column = F.col(f"`{field.name}`")
    text = isinstance(field.dataType, StringType)
    return table.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(column.isNull()).alias("null_count"),
        F.count_distinct(column).alias("distinct_count"),
        (F.count_if(column.startswith(" ") | column.endswith(" ")) if text else F.lit(0).cast("long")).alias("padded_count"),
    ).select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), "*")


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """One row per column.

    Each column is counted by itself, so a task holds the distinct values of one column only,
    and a columnar table is still read once in all.  Equal values combine within each task
    before they are shuffled by value, so neither a frequent value nor a column without
    repeats collects in one place.
    """
    return reduce(DataFrame.unionByName, (profile_column(table, name, field) for field in table.schema))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, one after the other."""
    return reduce(DataFrame.unionByName, (profile_table(table, name) for name, table in tables.items()))
