"""Sharding, whitening and manifests against plain Python, on small made-up rows that include odd ones."""

import hashlib
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.manifest import fold, merkle_manifest, row_digest
from tidemark.llm.sharding import Shard, even_tree, shard_of, with_new_region, with_slots, write_shards
from tidemark.llm.whitening import to_grid, whiten


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def placed(spark, trees, rows=20_000):
    columns = [shard_of(F.col("id"), tree).alias(f"tree_{i}") for i, tree in enumerate(trees)]
    return spark.range(rows).select(*columns).toPandas()


def test_shards_get_rows_by_weight(spark):
    tree = [Shard("a", "1", 0, 1.0), Shard("a", "1", 1, 3.0), Shard("a", "2", 2, 2.0), Shard("b", "1", 7, 4.0), Shard("b", "1", 8, 0.0)]
    counts = placed(spark, [tree])["tree_0"].value_counts()
    assert set(counts.index) == {0, 1, 2, 7}
    for shard in tree[:4]:
        assert abs(counts[shard.number] / 20_000 - shard.weight / 10) < 0.015
    with pytest.raises(ValueError):
        shard_of(F.col("id"), tree[4:])


def test_rows_move_only_where_weights_change(spark):
    tree = even_tree(3, 2, 2)
    heavier = [replace(shard, weight=2.0) if shard.number == 5 else shard for shard in tree]
    found = placed(spark, [tree, with_new_region(tree), heavier])
    moved = found[found["tree_0"] != found["tree_1"]]
    assert set(moved["tree_1"]) == {12}
    assert abs(len(moved) / len(found) - 1 / 13) < 0.01
    # Shard 5 stands in the second region (4 to 7) and its first rack (4, 5).
    moved = found[found["tree_0"] != found["tree_2"]]
    assert set(moved["tree_2"]) <= {4, 5, 6, 7}
    inside = moved[moved["tree_0"].isin([4, 5, 6, 7])]
    assert set(inside["tree_2"]) <= {4, 5}
    assert set(inside[inside["tree_0"] == 4]["tree_2"]) == {5}


def test_slots_have_no_gaps_and_shards_are_written(spark, scratch):
    tree = even_tree(2, 1, 2)
    # Made up: repeated rows, null ids, and columns with the names of the new ones.
    rows = [(i % 50, "x") for i in range(300)] + [(None, "y"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, slot string")
    numbered = with_slots(docs.withColumnRenamed("slot", "text").withColumn("at", shard_of(F.col("doc_id"), tree)), "at", "doc_id", "text")
    by_shard = numbered.groupBy("at").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert sum(len(row.slots) for row in by_shard) == len(rows)
    assert all(row.slots == list(range(len(row.slots))) for row in by_shard)
    write_shards(docs, "doc_id", tree, f"{scratch}/shards", files=2)
    stored = spark.read.parquet(f"{scratch}/shards")
    assert Counter((row.doc_id, row.slot) for row in stored.collect()) == Counter(rows)
    assert stored.where(F.col("shard") != shard_of(F.col("doc_id"), tree)).count() == 0
    with pytest.raises(ValueError):
        write_shards(docs.withColumn("shard", F.lit(1)), "doc_id", tree, f"{scratch}/refused")
    assert with_slots(docs.limit(0).withColumn("at", F.lit(0)), "at", "doc_id").count() == 0


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening_equals_plain_arithmetic(spark, weigh_copies):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 6)) @ random.normal(size=(6, 6))
    vectors[100:220] = vectors[100]  # a common vector
    odd = [None, [], [float("nan")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("inf")] * 6, [1e30] * 6, [1.0, 2.0]]
    rows = [(i, x.tolist(), "mine") for i, x in enumerate(vectors)] + [(1000 + i, x, "mine") for i, x in enumerate(odd)]
    table = spark.createDataFrame(rows, "id long, v array<double>, whitened string")
    result = whiten(table.withColumn("x", to_grid(F.col("v"), 1024, 100)), "x", 4, weigh_copies)
    found = {row.id: row for row in result.rows.collect()}

    x = np.floor(1024 * vectors).astype("i8") + 100
    fitted = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    covariance = np.cov(fitted.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    expected = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert set(found) == set(range(300)) and result.count == n
    whitened = np.array([found[i].whitened for i in range(300)])
    np.testing.assert_allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert [found[i].deviation for i in range(300)] == [Decimal(int(d)) for d in ((n * x - sums) ** 2).sum(1)]
    np.testing.assert_allclose(result.explained, values[::-1][:4] / values.sum())
    assert result.identity_error < 1e-9


def test_whitening_without_variance_has_no_rows(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "id long, x array<long>")
    for rows in (table, table.where("id = 1"), table.limit(0), table.withColumn("x", F.lit(None).cast("array<long>"))):
        result = whiten(rows, "x", 8)
        assert result.rows.count() == 0 and result.explained == []


def climbed(digests, fan_out):
    while len(digests) > 1:
        digests = [sha("".join(digests[i : i + fan_out])) for i in range(0, len(digests), fan_out)]
    return digests[0]


def test_proofs_lead_from_every_row_to_the_root(spark):
    # With two branches a node, a block covers 16 rows; the groups take one, two and three blocks' levels.
    sizes = {None: 1, "": 2, "b": 16, "a": 17, "é": 300, "z": 40}
    rows = [(i, lang, f"text {i}", "own") for lang, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "id long, lang string, text string, root string").repartition(5)
    leaves = table.withColumn("leaf", row_digest(F.col("id"), F.col("text")))
    found = merkle_manifest(leaves, "leaf", "lang", "id", fan_out=2).withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows)

    field = lambda value: f"{len(str(value))}:{value}"
    subroots = {
        lang: climbed([sha(field(i) + field(f"text {i}")) for i in range(size)], 2) for lang, size in sizes.items()
    }
    order = sorted(subroots, key=lambda lang: (lang is not None, (lang or "").encode()))
    root = climbed([subroots[lang] for lang in order], 2)
    for row in found:
        assert (row.leaf, row.subroot, row.root) == (sha(field(row.id) + field(row.text)), subroots[row.lang], root)
        assert row.folded == root


def test_odd_manifests(spark):
    one = spark.createDataFrame([(1, None, "a")], "id long, lang string, leaf string")
    row = merkle_manifest(one, "leaf", "lang", "id").first()
    assert (row.subroot, row.root, row.proof) == ("a", "a", [])
    assert merkle_manifest(one.limit(0), "leaf", "lang", "id").count() == 0
    repeated = spark.createDataFrame([(None, "x", "a")] * 3 + [(None, "x", "b")], "id long, lang string, leaf string")
    found = merkle_manifest(repeated, "leaf", "lang", "id").collect()
    assert len(found) == 4 and {row.root for row in found} == {sha("aaab")}
