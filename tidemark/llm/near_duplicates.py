"""Near-duplicate documents by MinHash, exact confirmation and connected components.

1. Every text becomes a set of word shingles.  Many universal hash functions
   each keep their smallest value over the set; bands of these minima are
   bucket keys.
2. Within a bucket, documents are compared with one pivot instead of with each
   other, so a bucket of n copies costs n comparisons.  A pair goes on only if
   its minima agree often enough, and becomes a link only if the full shingle
   sets do.  Linked documents are merged by connected components.
3. Buckets that still hold several components are joined to clusters.  In each,
   the documents outside the largest component are compared with all others on
   full shingle sets, in blocks of bounded size, and the links found are merged
   in.  So every pair that shares a bucket is compared or in one component.

A text is known by its 64-bit hash (its node), so identical texts are one node
however many rows hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.words import blocks, mix
from tidemark.settings import cut_lineage

# A pair at the similarity limit of 0.8 misses all bands with probability
# (1 - 0.8**5)**30, about 7 in a million.
BANDS, ROWS = 30, 5
MINIMA = BANDS * ROWS
# Shingles on either side of a block of comparisons (about 1 MB of text).
BLOCK_SHINGLES = 1 << 17
# Four bits of every minimum, sixteen to a 64-bit code.
CODES = -(-MINIMA // 16)
# A bitmap of 4 MB tells which texts may have to be fetched.
PAGES, PAGE_BITS = 1024, 32768
# Texts compared with one copy of their pivot's text.
GROUP_TEXTS = 256


@cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of the universal hash functions."""
    seeds = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
    return seeds[:MINIMA] | np.uint64(1), seeds[MINIMA:]


def _fold(hashes: np.ndarray) -> np.ndarray:
    value = np.zeros(1, dtype=np.uint64)
    for i in range(len(hashes)):
        value = mix(value + hashes[i : i + 1] + np.uint64(i + 1))
    return value


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text.

    A text of fewer words than a shingle has its whole sequence as the only
    shingle; a text without words has none.
    """
    for block in blocks(column):
        hashes = block.hashes
        n = max(0, len(hashes) - words + 1)
        shingles = np.zeros(n, dtype=np.uint64)
        for i in range(words):
            shingles = mix(shingles + hashes[i : i + n] + np.uint64(i + 1))
        for lo, hi in zip(block.bounds[:-1], block.bounds[1:], strict=True):
            if hi - lo < words:
                yield _fold(hashes[lo:hi])[: hi - lo]
                continue
            own = np.sort(shingles[lo : hi - words + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]


def _minima(shingles: np.ndarray) -> np.ndarray:
    factors, offsets = _functions()
    smallest = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 256):
        values = shingles[i : i + 256, None] * factors
        values += offsets
        np.minimum(smallest, values.min(axis=0), out=smallest)
    return smallest >> np.uint64(16)


def _signatures(words: int):
    """Per text: set size, one bucket key per band, and four bits of every minimum."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, codes = [], [], []
            for own in shingle_sets(batch.column("text"), words):
                sizes.append(len(own))
                if len(own) == 0:
                    keys.append(None)
                    codes.append(None)
                    continue
                minima = _minima(own)
                band = np.arange(BANDS, dtype=np.uint64)
                for column in minima.reshape(BANDS, ROWS).T:
                    band = mix(band + column)
                keys.append(band.view(np.int64))
                bits = np.zeros(16 * CODES, dtype=np.uint64)
                bits[:MINIMA] = mix(minima) & np.uint64(15)
                places = np.arange(0, 64, 4, dtype=np.uint64)
                codes.append((bits.reshape(CODES, 16) << places).sum(axis=1, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("node"), pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())), pa.array(codes, pa.list_(pa.int64())),
                ],
                names=["doc_id", "node", "n_shingles", "keys", "codes"],
            )

    return sign


def _agree(similarity: float) -> Column:
    """Whether the minima of ``codes`` and ``pivot_codes`` agree as often as those of similar sets would.

    The limit lies six standard deviations above the differences to expect from
    two sets that are only just similar enough.
    """
    differ = (1 - similarity) * 15 / 16
    most = MINIMA * differ + 6 * (MINIMA * differ * (1 - differ)) ** 0.5
    count = F.lit(0)
    for i in range(CODES):
        bits = F.get("codes", F.lit(i)).bitwiseXOR(F.get("pivot_codes", F.lit(i)))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        count = count + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return count <= most


def _compare(words: int, percent: int):
    """Compare the texts of one group with their pivot's on full shingle sets."""

    def compare(key: tuple, texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("member").combine_chunks()  # the pivot's own text comes first
        sets = shingle_sets(texts.column("text").chunk(0), words)
        pivot = next(sets)
        similar = [False]
        for own in sets:
            both = np.sort(np.concatenate((pivot, own)))
            shared = int((both[1:] == both[:-1]).sum())
            similar.append(100 * shared >= percent * (len(both) - shared))
        linked = texts.filter(pa.array(similar))
        return pa.table({"a": linked.column("pivot"), "b": linked.column("node")})

    return compare


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs ``(pivot, node)`` whose full sets are similar enough."""
    pairs = cut_lineage(pairs, "near_duplicates")
    # A pivot with many members is compared in several groups, each with its own
    # copy of the pivot's text.
    groups = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / GROUP_TEXTS).alias("groups"))
    grouped = pairs.join(groups, "pivot").withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("groups"))
    )
    wanted = grouped.select("pivot", "part", F.lit(1).alias("member"), "node").union(
        grouped.select("pivot", "part", F.lit(0), "pivot").distinct()
    )
    return (
        wanted.join(texts, "node")
        .select("pivot", "part", "member", "node", "text")
        .groupBy("pivot", "part")
        .applyInArrow(_compare(words, percent), "a long, b long")
    )


def _marked(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``_node`` and ``_marked``, which is false for no row whose text is among ``nodes``.

    A bitmap of hashed nodes tells most other rows apart without a shuffle.  It has a fixed size:
    the more nodes there are, the more other rows are marked too.
    """
    page = lambda node: F.pmod(F.col(node), F.lit(PAGES))
    place = lambda node: F.pmod(F.shiftright(node, 16), F.lit(PAGE_BITS)).cast("int")
    bitmap = nodes.groupBy(page("node").alias("_page")).agg(F.bitmap_construct_agg(place("node")).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place("_node") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.expr("shiftright(_byte, _place % 8) & 1") == 1
    return (
        docs.withColumn("_node", F.xxhash64("text"))
        .join(F.broadcast(bitmap), page("_node") == F.col("_page"), "left")
        .withColumns({"_byte": byte, "_place": place("_node")})
        .select(*docs.columns, "_node", F.coalesce(bit, F.lit(False)).alias("_marked"))
    )


def _texts(nodes: DataFrame, rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Every node with its text, stored once for all comparisons.

    A text may stand in many rows; one with the smallest id is enough.
    """
    first = rows.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    wanted = nodes.join(first, "node")
    texts = _marked(docs, nodes).where("_marked").join(wanted, F.expr("_node = node and doc_id <=> first_id"))
    return cut_lineage(texts.select("node", "text"), "near_duplicates")


def _compare_block(words: int, percent: int):
    """Compare a block's queries with its other texts; one link per pair of components is enough."""

    def compare(key: tuple, texts: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        asks = texts.column("is_query").to_numpy()
        nodes, group = texts.column("node").to_numpy(), texts.column("root").to_numpy().copy()
        sets = list(shingle_sets(texts.column("text").chunk(0), words))
        sizes = np.array([len(own) for own in sets])
        # Which texts hold a shingle: a stretch of ``owners``, found by the sorted shingles.
        held = np.flatnonzero(~asks)
        shingles = np.concatenate([np.empty(0, np.uint64), *(sets[i] for i in held)])
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], np.repeat(held, sizes[held])[order]
        a, b = [], []
        for query in np.flatnonzero(asks):
            low = np.searchsorted(shingles, sets[query])
            counts = np.searchsorted(shingles, sets[query], "right") - low
            ends = np.cumsum(counts)
            hits = owners[np.repeat(low - ends + counts, counts) + np.arange(ends[-1])]
            shared = np.bincount(hits, minlength=len(sets))
            similar = 100 * shared >= percent * (sizes + sizes[query] - shared)
            for other in np.unique(group[similar & (group != group[query])]):
                a.append(nodes[query])
                b.append(nodes[np.flatnonzero(similar & (group == other))[0]])
                group[group == other] = group[query]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _remaining_links(
    members: DataFrame, rows: DataFrame, texts: DataFrame, words: int, percent: int, block: int
) -> DataFrame:
    """Links between the components that meet in the buckets of ``members``."""
    hubs = members.groupBy("key").agg(F.min("node").alias("b"))
    clusters = connected_components(members.join(hubs, "key").select(F.col("node").alias("a"), "b"))
    nodes = _with_root(members.select("node", F.col("root").alias("own")).distinct(), clusters)
    shingles = rows.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"))
    nodes = cut_lineage(
        nodes.select("node", F.col("own").alias("root"), F.col("root").alias("cluster")).join(shingles, "node"),
        "near_duplicates",
    )
    sizes = nodes.groupBy("cluster", "root").agg(F.sum("n_shingles").alias("size"))
    plan = sizes.groupBy("cluster").agg(
        F.max_by("root", F.struct("size", "root")).alias("largest"),
        F.ceil(F.sum("size") / block).alias("blocks"),
        F.ceil((F.sum("size") - F.max("size")) / block).alias("query_blocks"),
    )
    planned = nodes.join(plan, "cluster")
    dealt = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    columns = ["cluster", "node", "root"]
    held = planned.select(
        *columns, F.lit(False).alias("is_query"), dealt("blocks").alias("block"), every("query_blocks").alias("part")
    )
    queries = planned.where("root != largest").select(
        *columns, F.lit(True), every("blocks").alias("block"), dealt("query_blocks").alias("part")
    )
    return (
        held.union(queries).join(texts, "node")
        .select("cluster", "block", "part", "node", "root", "is_query", "text")
        .groupBy("cluster", "block", "part")
        .applyInArrow(_compare_block(words, percent), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, block: int = BLOCK_SHINGLES
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``node`` (hash of the text), ``n_shingles``,
    ``root`` (the component's smallest node), ``component_id`` (the smallest
    ``doc_id`` in the component) and ``kept`` (whether the row has that id).
    Texts that are null or hold no words are linked with nothing; their root is
    null.  Null ids count as larger than all others.  An empty table gives an
    empty result.
    """
    docs = docs.select("doc_id", "text")
    rows = cut_lineage(
        docs.withColumn("node", F.xxhash64("text")).mapInArrow(
            _signatures(words),
            "doc_id long, node long, n_shingles long, keys array<long>, codes array<long>",
        ),
        "near_duplicates",
    )
    filled = rows.where("n_shingles > 0")
    members = filled.select("node", F.explode("keys").alias("key"))
    members = _open(members.withColumn("root", F.col("node"))).distinct()
    codes = filled.groupBy("node").agg(F.first("codes").alias("codes"))
    members = cut_lineage(members.join(codes, "node"), "near_duplicates")
    pivots = members.groupBy("key").agg(
        F.min("node").alias("pivot"), F.min_by("codes", "node").alias("pivot_codes")
    )
    likely = (F.col("node") != F.col("pivot")) & _agree(percent / 100)
    pairs = members.join(pivots, "key").where(likely).select("pivot", "node").distinct()
    texts = _texts(members.select("node").distinct(), rows, docs)
    roots = connected_components(_links(pairs, texts, words, percent))
    # The pivots have now met everyone in their buckets.
    rest = members.select("key", "node").join(
        pivots.select("key", F.col("pivot").alias("node")), ["key", "node"], "left_anti"
    )
    rest = cut_lineage(_open(_with_root(rest, roots)), "near_duplicates")
    if not rest.isEmpty():
        roots = connected_components(_remaining_links(rest, rows, texts, words, percent, block).union(
            roots.select("node", "root")
        ))
    texts = filled.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    texts = _with_root(texts, roots)
    smallest = texts.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = texts.join(smallest, "root").select("node", "root", "component_id")
    return rows.join(found, "node", "left").select(
        "doc_id", "node", "n_shingles", "root",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.equal_null("doc_id", "component_id"))


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _open(members: DataFrame) -> DataFrame:
    """The rows of buckets that hold more than one component."""
    spans = members.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
    return members.join(spans.where("lo < hi").select("key"), "key")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns unchanged.

    The row with the smallest ``doc_id`` stays.  A text that is null or holds
    no words is a group with rows of the same id and text only.
    """
    found = cut_lineage(near_duplicates(docs, words, percent).select("doc_id", "node", "root"), "near_duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")).alias("first")
    groups = found.where("root is not null").groupBy("root").agg(first, F.count("*").alias("rows"))
    alone = found.where("root is null").groupBy("doc_id", "node").agg(F.count("*").alias("rows"))
    kept = groups.select("first.doc_id", "first.node").union(alone.select("doc_id", "node"))
    # Only rows that may have a duplicate need to be looked up; the others stay where they are.
    shared = found.join(groups.where("rows > 1").select("root"), "root").select("node").union(
        alone.where("rows > 1").select("node")
    )
    marked = _marked(docs, shared)
    looked_up = marked.where("_marked").join(
        kept.select(F.col("doc_id").alias("_kept_id"), F.col("node").alias("_kept_node")),
        F.expr("_node = _kept_node and doc_id <=> _kept_id"),
    ).dropDuplicates(["doc_id", "_node"])
    return marked.where("not _marked").select(*docs.columns).union(looked_up.select(*docs.columns))
