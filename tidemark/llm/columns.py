"""Keeping the columns of a table apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, needed: Collection[str]) -> tuple[DataFrame, list[Column]]:
    """Give all columns but the ``needed`` ones names that no operator uses.

    Also returns the columns to select afterwards to have ``docs`` as it was.
    """
    names = {name: name if name in needed else f"_column_{i}" for i, name in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{name}`").alias(other) for name, other in names.items()])
    return renamed, [F.col(other).alias(name) for name, other in names.items()]
