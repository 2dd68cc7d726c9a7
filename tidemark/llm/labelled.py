"""Bounded, repeatable samples of documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(fold: int, folds: int) -> Column:
    """Whether a document is kept from training: ``crc32`` of its id as text, modulo ``folds``."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % folds
    return F.coalesce(remainder == fold, F.lit(False))


def sample_documents(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The documents of up to ``size`` rows of ``ids``, chosen by hash, with the columns of both.

    ``ids`` has ``doc_id``; rows with a null or repeated id count once or not at
    all.  Only the chosen ids, at most ``size``, are sent to every task.
    """
    chosen = (
        ids.where("doc_id is not null").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
