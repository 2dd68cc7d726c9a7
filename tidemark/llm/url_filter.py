"""URL rules by a cascade of Bloom filters, exact over all keys of a corpus.

The first filter holds the listed keys.  Some of the corpus's other keys hit it
by chance; the second filter holds those, the third the listed keys that hit the
second by chance, and so on until a level has no false hits.  A key is then
listed exactly if the first level that misses it is an even one.  The filters
take a few bits per listed key and are sent to every task, so no URL is joined
with the list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.settings import cut_lineage

PROBES = 4
# Most rules whose filters are sent to the tasks at once (about 75 MB); a longer
# list is applied in several passes.
MOST_RULES = 50_000_000
# A filter is put together in chunks of this size, each from some hundred thousand bits.
CHUNK_BYTES = 1 << 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` (A-Z lower-cased) and the path before query and fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


@dataclass
class Level:
    bits: np.ndarray
    size: int

    def hits(self, keys: np.ndarray, level: int) -> np.ndarray:
        """Whether each 64-bit key hash may be held."""
        found = np.ones(len(keys), dtype=bool)
        for i in range(PROBES):
            at = _place(keys, level, i, self.size)
            found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def _place(keys: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    factor = np.uint64((0x9E3779B97F4A7C15 * (2 * (level * PROBES + probe) + 3)) % (1 << 64) | 1)
    mixed = (keys ^ (keys >> np.uint64(31))) * factor
    return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)


def _level(keys: DataFrame, level: int, size: int) -> Level:
    """A filter of ``size`` bits over a column ``key``; tasks put together chunks of it, the driver only joins these."""

    def places(batches):
        for batch in batches:
            hashes = batch["key"].to_numpy().view(np.uint64)
            at = np.unique(np.concatenate([_place(hashes, level, i, size) for i in range(PROBES)])).astype(np.int64)
            yield pd.DataFrame({"chunk": at // (8 * CHUNK_BYTES), "bit": at % (8 * CHUNK_BYTES)})

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(8 * CHUNK_BYTES, dtype=bool)
        bits[rows["bit"].to_numpy()] = True
        return pd.DataFrame({"chunk": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    chunks = keys.select("key").mapInPandas(places, "chunk long, bit long").groupBy("chunk").applyInPandas(
        fill, "chunk long, bits binary"
    ).toPandas()
    bits = np.zeros((-(-size // (8 * CHUNK_BYTES)), CHUNK_BYTES), dtype=np.uint8)
    for chunk, part in zip(chunks["chunk"], chunks["bits"], strict=True):
        bits[chunk] = np.frombuffer(part, np.uint8)
    return Level(bits.reshape(-1)[: size // 8 + 1].copy(), size)


def _hits(level: Level, number: int):
    @F.pandas_udf("boolean")
    def hits(keys: pd.Series) -> pd.Series:
        return pd.Series(level.hits(keys.to_numpy().view(np.uint64), number))

    return hits


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """The filters that tell ``listed`` from all other keys of ``universe``.

    Both have one column ``key`` of 64-bit hashes.  Repeated and null keys count
    once and not at all.
    """
    inside = cut_lineage(listed.where("key is not null").distinct(), "url_filter")
    count = inside.count()
    if not count:
        return []
    outside, levels = universe.where("key is not null").distinct(), []
    while count:
        levels.append(_level(inside, len(levels), max(64, 12 * count)))
        false_hits = outside.where(_hits(levels[-1], len(levels) - 1)("key"))
        if len(levels) == 1:  # the universe holds the listed keys too; only what hits the first filter is joined
            false_hits = false_hits.join(inside, "key", "left_anti")
        false_hits = cut_lineage(false_hits, "url_filter")
        inside, outside, count = false_hits, inside, false_hits.count()
    return levels


def is_listed(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Exact membership of 64-bit key hashes, for keys of the universe the levels were built over."""
    depth = np.zeros(len(keys), dtype=np.int64)
    left = np.arange(len(keys))
    for number, level in enumerate(levels):
        left = left[level.hits(keys[left], number)]
        depth[left] = number + 1
    return depth % 2 == 1


def _longest_rule(keyed: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``found``: the longest rule among each row's ``_keys`` and whether it blocks."""
    universe = cut_lineage(
        keyed.select(F.explode("_keys").alias("name")).select(F.xxhash64("name").alias("key")).distinct(),
        "url_filter",
    )
    blocked, allowed = (
        build_cascade(
            rules.where(F.col("action") == action).select(F.xxhash64(F.concat("host", "path")).alias("key")),
            universe,
        )
        for action in ("block", "allow")
    )

    @F.pandas_udf("int")
    def first_listed(keys: pd.Series) -> pd.Series:
        """Place of the first listed key, from 1, negative if it is blocked; 0 if none is listed."""
        ends = np.cumsum([len(own) for own in keys])
        flat = np.concatenate([np.empty(0, np.int64), *keys]).astype(np.int64).view(np.uint64)
        sign = is_listed(allowed, flat).astype(np.int64) - is_listed(blocked, flat)
        at = np.flatnonzero(sign)[::-1]  # backwards, so that the first key of a row is written last
        rows = np.searchsorted(ends, at, side="right")
        starts = np.concatenate(([0], ends[:-1]))
        result = np.zeros(len(ends), dtype=np.int32)
        result[rows] = sign[at] * (at - starts[rows] + 1)
        return pd.Series(result)

    place = first_listed(F.transform("_keys", lambda key: F.xxhash64(key)))
    return keyed.withColumn("_place", place).withColumn(
        "_found",
        F.when(
            F.col("_place") != 0,
            F.struct(F.get("_keys", F.abs("_place") - 1).alias("rule"), (F.col("_place") < 0).alias("blocks")),
        ),
    ).drop("_place")


def judge_urls(pages: DataFrame, rules: DataFrame, most_rules: int = MOST_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``).  A
    rule fits its host and all subdomains if the URL's path starts with the
    rule's.  Of several that fit, the longest decides; ``rule`` is its host and
    path.  A URL that no rule fits is not listed: its rule is null and it is
    allowed.  A null URL or one without ``://`` has an empty host and path.
    """
    own = ["host", "path", "rule", "verdict"]
    columns = [c for c in pages.columns if c not in own]
    host, path = host_and_path(F.col("url"))
    pages = pages.select(*columns, host.alias("host"), path.alias("path"))
    # The keys of a URL are its host's endings and its path's beginnings, of just the
    # lengths that rules have.
    labels = F.size(F.split("host", r"\."))
    shapes = rules.select(labels.alias("labels"), F.length("path").alias("chars")).distinct().collect()
    keys = F.array(*(
        F.when(
            (labels >= labels_of) & (F.length("path") >= chars),
            F.concat(F.substring_index("host", ".", -labels_of), F.substring("path", 1, chars)),
        )
        for labels_of, chars in shapes
    )).cast("array<string>")
    judged = pages.withColumn(
        "_keys", F.array_sort(F.array_compact(keys), lambda a, b: F.length(b) - F.length(a))
    ).withColumn("_best", F.lit(None).cast("struct<rule: string, blocks: boolean>"))
    passes = -(-rules.count() // most_rules)
    for i in range(passes):
        part = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(passes)) == i)
        judged = _longest_rule(judged, part)
        longer = F.coalesce(F.length("_found.rule"), F.lit(-1)) > F.coalesce(F.length("_best.rule"), F.lit(-1))
        judged = judged.withColumn("_best", F.when(longer, F.col("_found")).otherwise(F.col("_best"))).drop("_found")
        if passes > 1:
            judged = cut_lineage(judged, "url_filter")
    return judged.select(
        *columns, "host", "path", F.col("_best.rule").alias("rule"),
        F.when(F.col("_best.blocks"), "block").otherwise("allow").alias("verdict"),
    )
