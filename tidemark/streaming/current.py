"""Current-state tables that streams keep up to date, one merge per micro-batch.

Each batch is merged with the table that the batch before it left, and the result is
written as the next one.  Merges keep one row per key and don't care how often they see a
row, so a batch that runs again after a stop leaves the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def merge_batch(rows: DataFrame, batch_id: int, path: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge the rows of a batch into the table at ``path`` and return the table."""
    if batch_id > 0:
        # A stream starts a batch only once the one before it is complete.
        rows = rows.sparkSession.read.parquet(f"{path}/{BATCH}={batch_id - 1}").unionByName(rows)
    state = f"{path}/{BATCH}={batch_id}"
    merge(rows).write.mode("append").parquet(state)
    return merge(rows.sparkSession.read.parquet(state))


def read_current(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table at ``path`` after its newest batch."""
    tables = spark.read.parquet(path)
    newest = tables.agg(F.max(BATCH)).first()[0]
    return merge(tables.where(F.col(BATCH) == newest).drop(BATCH))
