"""Connected components of a link table by alternating large-star and small-star.

Both steps keep the graph's connectivity while pulling every node towards the
smallest node it can see; they stop changing anything once each component is
a star around its smallest node.  A step is a grouped minimum (pre-aggregated
before its shuffle) and a join, so no neighbourhood is ever gathered in one
place, and only a count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.settings import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them (``a > b`` in every link)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    joined = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.union(smallest.select("a", "m"))


def _state(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two comparable columns ``a`` and ``b``.  Null ends, links of
    a node to itself and repeated links are ignored; nodes without links are
    not listed.  Returns ``node`` and ``root``, smallest nodes excluded: a node
    that is absent is its own root.
    """
    links = (
        links.select("a", "b").where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    links = cut_lineage(links, "components")
    state = _state(links)
    while state[0]:
        links = cut_lineage(
            _small_star(_large_star(links).where("a != b").distinct()).where("a != b").distinct(),
            "components",
        )
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
