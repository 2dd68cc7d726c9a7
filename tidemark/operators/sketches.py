"""Bounded-memory summaries: heavy hitters and per-partition top-k.

Both run inside each task over Arrow batches (``mapInPandas``) and emit a
summary whose size does not depend on the data; Spark then merges the
summaries with an ordinary shuffle.  Nothing passes through the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-task functions below run in Python workers; shipping this module by
# value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _misra_gries(batches: Iterator[pd.DataFrame], column: str, capacity: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    total = 0
    for pdf in batches:
        keys = pdf[column].dropna()
        total += len(keys)
        counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
        if len(counters) > capacity:
            # Mergeable-summary step: subtract the (capacity+1)-th largest
            # count; every count drops by at most total / (capacity + 1).
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters - cut
            counters = counters[counters > 0]
    out = pd.DataFrame({"key": counters.index.astype(object), "count": counters.values.astype("int64")})
    out = pd.concat([out, pd.DataFrame({"key": [None], "count": [total]})], ignore_index=True)
    yield out


def heavy_hitters(df: DataFrame, column: str, capacity: int = 2000) -> DataFrame:
    """Misra-Gries counters per task, summed per key across tasks.

    Returns ``key``, ``count_estimate`` for candidate keys, plus one row with a
    null key holding the number of non-null values.  An estimate is never
    above the true count and at most ``N / (capacity + 1)`` below it, where N
    is the number of non-null values (summing per-task summaries keeps that
    bound, since each task's shortfall is bounded by its own share of N).
    """
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("count", T.LongType())])
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        lambda it: _misra_gries(it, column, capacity), schema
    )
    return summaries.groupBy("key").agg(F.sum("count").cast("long").alias("count_estimate"))


def _local_top_k(batches, strata: list[str], order: str, k: int, dedupe: list[str]):
    kept = None
    for pdf in batches:
        pool = pdf if kept is None else pd.concat([kept, pdf], ignore_index=True)
        pool = pool.drop_duplicates(subset=dedupe)
        pool = pool.sort_values(order, kind="stable")
        kept = pool.groupby(strata, dropna=False, sort=False).head(k)
    if kept is not None:
        yield kept


def local_top_k(df: DataFrame, strata: list[str], order: str, k: int, dedupe: list[str]) -> DataFrame:
    """Per task, the ``k`` rows with the smallest ``order`` in each stratum (distinct on ``dedupe``).

    The union over tasks always contains each stratum's global ``k``
    smallest distinct rows, so a final per-stratum ranking over this small
    result is exact.
    """
    return df.mapInPandas(lambda it: _local_top_k(it, strata, order, k, dedupe), df.schema)
