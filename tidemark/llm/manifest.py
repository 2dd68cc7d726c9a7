"""A Merkle manifest of a table: one root digest, and for every row a proof that leads to it.

Rows are the leaves of one tree per group, and the trees' roots are the leaves of a last
tree.  The trees are worked through by time-forward processing.  Nodes are labelled so
that children come before their parents; a priority queue ordered by label delivers the
digests of the children when their parent's turn comes, and the same order reversed
delivers to every node the rest of its proof.  Between tasks the queue is Spark's sorted
shuffle, which holds a message for each block of leaves; inside a block it is a heap.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import GROUP_SIZE, RANK, group_ranks
from tidemark.settings import cut_lineage

# Runs in Python workers; shipped by value so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Levels of a tree that one block covers.
BLOCK_LEVELS = 4
PROOF = "array<struct<left:string,right:string>>"
NODES = "tree string, place long, nodes long, digest string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns, each as its length in bytes, a colon and its value, or ``-`` for null."""
    text = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in text
    ]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root digest that ``leaf`` leads to by its proof; the manifest's root if nothing was changed."""
    return F.aggregate(
        proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256)
    )


def _sweep(digests: Sequence[str], fan_out: int, levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest that ``levels`` levels above ``digests`` have in common, and every parent's children.

    A label is a node's level and place; the heap holds each digest under its parent's label.
    """
    queue = [(1, place // fan_out, place, digest) for place, digest in enumerate(digests)]
    families: dict[tuple[int, int], list[str]] = {}
    while queue[0][0] <= levels:
        level, label = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, label):
            children.append(heapq.heappop(queue)[3])
        families[level, label] = children
        digest = sha256("".join(children).encode()).hexdigest()
        heapq.heappush(queue, (level + 1, label // fan_out, label, digest))
    return queue[0][3], families


def _proofs(
    families: dict[tuple[int, int], list[str]], fan_out: int, levels: int, rest: list[dict[str, str]], leaves: int
) -> list[list[dict[str, str]]]:
    """Every leaf's proof: the families in reversed order pass on what follows their own level."""
    proofs = {(levels, 0): rest}
    for level, label in sorted(families, reverse=True):
        children, after = families[level, label], proofs.pop((level, label))
        for i in range(len(children)):
            own = {"left": "".join(children[:i]), "right": "".join(children[i + 1 :])}
            proofs[level - 1, label * fan_out + i] = [own, *after]
    return [proofs[0, place] for place in range(leaves)]


def _levels(nodes: int, fan_out: int) -> int:
    """Levels from so many nodes up to their root, within one block."""
    levels = 0
    while nodes > 1 and levels < BLOCK_LEVELS:
        nodes, levels = -(-nodes // fan_out), levels + 1
    return levels


def _climb(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """``nodes`` of several trees, then the tops of their blocks, and so on up to one node per tree."""
    span = fan_out**BLOCK_LEVELS

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, place, count = (block[name][0].as_py() for name in ("tree", "place", "nodes"))
        digest, _ = _sweep(block["digest"].to_pylist(), fan_out, _levels(count, fan_out))
        return pa.table({"tree": [tree], "place": [place // span], "nodes": [-(-count // span)], "digest": [digest]})

    stages = [nodes]
    while len(stages) == 1 or (stages[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        blocks = stages[-1].select("tree", "place", "nodes", "digest").groupBy("tree", F.floor(F.col("place") / span))
        stages.append(cut_lineage(blocks.applyInArrow(top, NODES), "manifest"))
    return stages


def _descend(stages: list[DataFrame], tops: DataFrame, fan_out: int) -> DataFrame:
    """The first stage's nodes with ``subroot`` and ``proof``.

    ``tops`` has both for the last stage's nodes, by ``tree`` and ``place``.
    """
    span = fan_out**BLOCK_LEVELS

    def deliver(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.drop_columns("block").sort_by("place")
        levels = _levels(block["nodes"][0].as_py(), fan_out)
        _, families = _sweep(block["digest"].to_pylist(), fan_out, levels)
        proofs = _proofs(families, fan_out, levels, above["proof"][0].as_py(), len(block))
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        subroot = pa.array([above["subroot"][0].as_py()] * len(block), pa.string())
        return block.append_column("subroot", subroot).append_column("proof", pa.array(proofs, kind))

    for nodes in reversed(stages[:-1]):
        fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in nodes.schema)
        blocks = nodes.withColumn("block", F.floor(F.col("place") / span)).groupBy("tree", "block")
        above = tops.select("tree", "place", "subroot", "proof").groupBy("tree", "place")
        tops = blocks.cogroup(above).applyInArrow(deliver, f"{fields}, subroot string, proof {PROOF}")
    return tops


def merkle_manifest(rows: DataFrame, leaf: str, group: str, key: str, fan_out: int = 8) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows whose digests are in the column ``leaf``.

    The rows of each ``group`` are ordered by ``key``, null first, and every ``fan_out``
    consecutive digests, fewer at the end, are joined and hashed until one is left: the
    group's ``subroot``.  The subroots, ordered by group with null first, lead to ``root`` in
    the same way.  ``proof`` holds, for every level from the row to the root, the joined
    digests to the left and to the right of the row's own branch; see ``fold``.

    Rows with equal keys are ordered by their digests.  Columns of ``rows`` with the names
    of the new ones are replaced.  An empty table has an empty manifest.
    """
    rows = rows.select(*[c for c in rows.columns if c not in ("subroot", "root", "proof")])
    # Groups are named by strings that keep their order and put null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    named = rows.select(
        tree.alias("tree"), F.col(leaf).alias("digest"), F.col(key).alias("key"), F.struct(*rows.columns).alias("row")
    )
    place, count = (F.col(RANK) - 1).alias("place"), F.col(GROUP_SIZE).alias("nodes")
    leaves = cut_lineage(
        group_ranks(named, ["tree"], ["key", "digest"]).select("tree", place, count, "digest", "row"), "manifest"
    )
    trees = _climb(leaves, fan_out)
    subroots = group_ranks(trees[-1].select(F.lit("").alias("all"), "tree", "digest"), ["all"], ["tree"])
    last = _climb(
        cut_lineage(subroots.select(F.col("all").alias("tree"), place, count, "digest", F.col("tree").alias("of")), "manifest"),
        fan_out,
    )
    top = last[-1].withColumns({"subroot": F.lit(None).cast("string"), "proof": F.array().cast(PROOF)})
    above = _descend(last, top, fan_out).select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof"
    )
    root = last[-1].first()
    return _descend(trees, above, fan_out).select(
        "row.*", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof"
    )
