"""Dealing rows into shards by descending a weighted tree of regions, racks and shards.

At every level each child of the current node draws a waiting time from a hash of the
row's key and the child's name, divided by the child's weight, and the shortest wait
wins.  A child is thus chosen as often as its weight says, and when a weight changes,
rows only move into or out of the subtrees whose weights changed with it.  No state
but the tree is needed to find a row again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The rows of a shard are numbered in so many stretches, so no shard is sorted in one task.
STRETCHES = 4096


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: where it stands, its number, and its share of the rows."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """A tree of equal shards, numbered from 0: so many regions, racks in each, shards in each rack."""
    places = [(region, rack) for region in range(regions) for rack in range(racks) for _ in range(shards)]
    return [Shard(f"region {region}", f"rack {rack}", number) for number, (region, rack) in enumerate(places)]


def with_new_region(tree: Iterable[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own.

    No other subtree changes its weight, so rows move only into the new shard.  A shard
    put into an existing rack instead also draws rows into its neighbours.
    """
    tree = list(tree)
    number = max((shard.number for shard in tree), default=-1) + 1
    return [*tree, Shard(f"region of shard {number}", "rack 0", number, weight)]


def _children(tree: list[Shard], levels: int) -> dict[tuple, dict[tuple, float]]:
    """The nodes at depth ``levels`` with their weights, by parent."""
    found: dict[tuple, dict[tuple, float]] = {}
    for shard in tree:
        path = (shard.region, shard.rack, str(shard.number))[:levels]
        siblings = found.setdefault(path[:-1], {})
        siblings[path] = siblings.get(path, 0.0) + shard.weight
    return found


def shard_of(key: Column, tree: Iterable[Shard]) -> Column:
    """The number of the shard that holds ``key``; only the key and the tree decide.

    Rows with a null key share one shard.  Shards without weight get no rows.
    """
    tree = [shard for shard in tree if shard.weight > 0]
    if not tree:
        raise ValueError("the tree has no shard with a weight above 0")
    chosen = F.lit(0)  # the place of the current node among the parents of the next level
    for depth in (1, 2, 3):
        families = _children(tree, depth)
        if depth < 3:
            place = {path: number for number, path in enumerate(_children(tree, depth + 1))}
        else:
            place = {(shard.region, shard.rack, str(shard.number)): shard.number for shard in tree}
        nodes = F.array(*[
            F.array(*[
                F.struct(
                    F.lit("/".join(path)).alias("name"), F.lit(weight).alias("weight"), F.lit(place[path]).alias("place")
                )
                for path, weight in siblings.items()
            ])
            for siblings in families.values()
        ])
        # 53 bits of the hash make an even draw above 0 and up to 1.
        even = lambda name: (F.shiftrightunsigned(F.xxhash64(key, name), 11) + 1) / F.lit(float(2**53))
        waits = F.transform(
            F.get(nodes, chosen),
            lambda node: F.struct((-F.ln(even(node["name"])) / node["weight"]).alias("wait"), node["place"].alias("place")),
        )
        chosen = F.array_min(waits)["place"]
    return chosen


def with_slots(rows: DataFrame, shard: str, *order: str) -> DataFrame:
    """Add ``slot``: the place of every row in its shard, without gaps from 0.

    ``order`` names columns that tell the rows apart; their hash gives the order, so
    reruns agree.  Rows equal in all of them are interchangeable.
    """
    hashed = rows.withColumn("_order", F.xxhash64(*order)).withColumn(
        "_stretch", F.shiftrightunsigned("_order", 64 - (STRETCHES - 1).bit_length())
    )
    counts = hashed.groupBy(F.col(shard).alias("_shard"), F.col("_stretch").alias("_at")).agg(F.count("*").alias("_rows"))
    before = counts.select(
        "_shard", "_at", (F.sum("_rows").over(Window.partitionBy("_shard").orderBy("_at")) - F.col("_rows")).alias("_before")
    )
    inside = F.row_number().over(Window.partitionBy(shard, "_stretch").orderBy("_order", *order))
    return (
        hashed.withColumn("_inside", inside)
        .join(before, (F.col(shard) == F.col("_shard")) & (F.col("_stretch") == F.col("_at")))
        .select(*rows.columns, (F.col("_before") + F.col("_inside") - 1).alias("slot"))
    )


def write_shards(docs: DataFrame, key: str, tree: Iterable[Shard], path: str, files: int = 1) -> None:
    """Write ``docs`` as Parquet to one folder ``shard=<number>`` per shard, each of about ``files`` files.

    An own column named ``shard`` would clash with the folders' and is refused.
    """
    if "shard" in docs.columns:
        raise ValueError("rename the column 'shard' first; the folders are named by it")
    tree = list(tree)
    placed = docs.withColumn("shard", shard_of(F.col(key), tree))
    part = F.pmod(F.xxhash64(F.struct(*docs.columns)), F.lit(files))
    placed.repartition(len(tree) * files, "shard", part).write.partitionBy("shard").parquet(path)
