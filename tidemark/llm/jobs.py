"""Ready-made queries over the standard tables of documents, pages and vectors.

Each takes ``(spark, data_dir)``, works on the whole table and returns its full
result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import passage_quality, toxicity
from tidemark.llm.bin_completion import pack
from tidemark.llm.labelled import held_out
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.quality_rules import judge
from tidemark.llm.sharding import even_tree, shard_of, with_new_region, with_slots
from tidemark.llm.token_matrices import token_matrices, write_matrices
from tidemark.llm.tokens import read_vocabulary, token_pieces
from tidemark.llm.url_filter import judge_urls
from tidemark.llm.web_archive import read_archive, write_archive
from tidemark.llm.whitening import to_grid, whiten
from tidemark.settings import new_state_dir

SEQUENCE_LENGTH = 2048
# Weights of the sources in the order of their names, again from the start after the last.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def source_weight(number: int) -> float:
    return SOURCE_WEIGHTS[number % len(SOURCE_WEIGHTS)]


def vocabulary() -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times all words takes."""
    mixed = mix_sources(_table(spark, data_dir, "documents"), source_weight)
    return mixed.orderBy("finish_time").select("doc_id", "size", "source_size", "target", "taken")


def packed_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of token ids, written as Parquet and read back."""
    path = new_state_dir(spark, "token_matrices")
    write_matrices(token_matrices(_table(spark, data_dir, "documents"), vocabulary(), SEQUENCE_LENGTH), path)
    return spark.read.parquet(path)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return judge(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rejected_by",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides each page's URL, and whether the page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_urls(_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def _predictions(scored: DataFrame, out: F.Column) -> DataFrame:
    return scored.select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def train_quality(spark: SparkSession, data_dir: str) -> passage_quality.PassageModel:
    """The quality model, learned from two thirds of the labels."""
    labels = _table(spark, data_dir, "labels").where(~held_out(1, 3))
    return passage_quality.train(
        _table(spark, data_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of high quality."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality(spark, data_dir)
    return _predictions(passage_quality.score_quality(docs, model), held_out(1, 3))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic; labels of four fifths of the ids are used."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~held_out(0, 5)).where("toxic in (0, 1)")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.train(
        docs, labels.where("toxic = 1"), docs.select("doc_id").where(~held_out(0, 5)), prior
    )
    return _predictions(toxicity.score_toxicity(docs, model), held_out(0, 5))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, on two-word shingles."""
    found = near_duplicates(_table(spark, data_dir, "documents"), words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2,048 token ids."""
    docs = _table(spark, data_dir, "documents")
    return pack(token_pieces(docs, vocabulary(), SEQUENCE_LENGTH), SEQUENCE_LENGTH)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC records and read back."""
    path = new_state_dir(spark, "web_archive")
    write_archive(_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 40, its place there, and its shard once there are 41."""
    tree = even_tree(regions=4, racks=2, shards=5)
    text = F.coalesce("text", F.lit(""))
    placed = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(tree)).alias("grown_shard"),
    )
    return with_slots(placed, "shard", "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the eight directions of most variance, one row per direction."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", to_grid(F.col("embedding"), steps=1024, offset=100_000).alias("x")
    )
    found = whiten(vectors, "x", components=8)
    explained = F.array(*map(F.lit, found.explained)).cast("array<double>")
    return found.rows.select(
        "vec_id", F.lit(found.count).cast("long").alias("n"),
        # Beyond some million rows the exact number can be too large for a long.
        F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("_at", "whitened"),
    ).select(
        "vec_id", (F.col("_at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(explained, F.col("_at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )
