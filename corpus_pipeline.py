"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and works on what the stage before
it kept; results between stages are stored as Parquet.  The last stage returns
the place of each document's token pieces in the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import jobs
from tidemark.llm.bin_completion import pack
from tidemark.llm.columns import set_aside
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.passage_quality import score_quality
from tidemark.llm.quality_rules import judge
from tidemark.llm.tokens import token_pieces
from tidemark.settings import cut_lineage


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    docs, original = set_aside(docs, ("doc_id", "text"))
    return judge(docs).where("kept").select(*original)


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the trained model takes for low quality."""
    docs, original = set_aside(docs, ("doc_id", "text"))
    return score_quality(docs, jobs.train_quality(spark, data_dir)).where("score >= 0.5").select(*original)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their weights; a document may come twice or not at all."""
    return mixed_documents(docs, jobs.source_weight)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every token piece its place in a training sequence."""
    pieces = token_pieces(docs, jobs.vocabulary(), jobs.SEQUENCE_LENGTH)
    return pack(pieces, jobs.SEQUENCE_LENGTH)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, data_dir)
        if number < len(STAGES):
            docs = cut_lineage(docs, "corpus_pipeline")
    return docs
