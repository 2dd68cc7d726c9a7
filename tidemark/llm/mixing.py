"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, read at most
``repeats`` times.  A document's virtual finish time is the number of words its
source has served by then, divided by the source's weight.  Sorting all
documents by that time interleaves the sources in proportion to their weights,
and the mix ends at the time when the total budget is spent.  A source that
runs out leaves its share to the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import set_aside

# Shuffled order is cut into so many stretches per source; running totals are
# kept per stretch, so no source is ever sorted in one task.
STRETCHES = 4096


def word_count(text: Column) -> Column:
    """Runs of anything but the six ASCII white-space characters; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def closing_time(sizes: Sequence[int], weights: Sequence[float], budget: float, repeats: int) -> float:
    """The virtual time at which sources with these words have served ``budget`` words."""
    queues = sorted(((repeats * size / weight, weight) for size, weight in zip(sizes, weights, strict=True)))
    rate, time = sum(weights), 0.0
    for end, weight in queues:
        if (end - time) * rate >= budget:
            return time + budget / rate
        budget -= (end - time) * rate
        rate -= weight
        time = end
    return time


def mix_sources(
    docs: DataFrame, weight_of: Callable[[int], float], share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """Decide how many words of every document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Sources are numbered from
    0 by name, null last, and ``weight_of`` gives each number's weight; the
    budget is ``share`` times all words.  Adds ``size`` (words), ``source_size``,
    ``target`` (the source's words in the mix), ``taken`` (this document's words
    in the mix, up to ``repeats`` times its size) and ``finish_time`` (of its
    first reading).  The last document that a source serves may be taken in
    part, which keeps each source within one word of its target.  The order
    depends on ids and texts only, so reruns agree.  The driver holds one row per
    source.
    """
    own = ["size", "source_size", "target", "taken", "finish_time", "_reading_time", "_order", "_stretch", "_queue"]
    docs = docs.select(*[c for c in docs.columns if c not in own])
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn(
        "_order", F.xxhash64("doc_id", "text")
    ).withColumn("_stretch", F.shiftrightunsigned("_order", 52)).withColumn(
        # A name without nulls: joining on it keeps the documents where the running sums put them.
        "_queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    sums = sized.groupBy("_queue", "_stretch").agg(F.sum("size").alias("words"))
    by_source = sums.groupBy("_queue").agg(F.sum("words").alias("words")).collect()
    by_source.sort(key=lambda row: (row["_queue"] == "", row["_queue"]))
    sizes = [row["words"] for row in by_source]
    weights = [float(weight_of(i)) for i in range(len(sizes))]
    time = closing_time(sizes, weights, share * sum(sizes), repeats)
    plan = docs.sparkSession.createDataFrame(
        [
            (row["_queue"], size, weight, min(weight * time, float(repeats * size)))
            for row, size, weight in zip(by_source, sizes, weights, strict=True)
        ],
        "_name string, source_size long, _weight double, target double",
    )
    before = sums.withColumn(
        "_before", F.sum("words").over(Window.partitionBy("_queue").orderBy("_stretch")) - F.col("words")
    ).select(F.col("_queue").alias("_source"), F.col("_stretch").alias("_at"), "_before")
    inside = Window.partitionBy("_queue", "_stretch").orderBy("_order", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    served = (
        sized.withColumn("_inside", F.sum("size").over(inside))
        .join(before, F.expr("_queue = _source and _stretch = _at"))
        .join(F.broadcast(plan), F.expr("_queue = _name"))
        .withColumn("_start", F.col("_before") + F.col("_inside") - F.col("size"))
    )
    target = F.round("target").cast("long")
    taken = sum(
        (
            F.greatest(F.lit(0), F.least("size", target - F.col("_start") - F.lit(i) * F.col("source_size")))
            for i in range(repeats)
        ),
        F.lit(0),
    )
    return served.select(
        *docs.columns, "size", "source_size", "target", taken.cast("long").alias("taken"),
        ((F.col("_start") + F.col("size")) / F.col("_weight")).alias("finish_time"),
        (F.col("source_size") / F.col("_weight")).alias("_reading_time"),
    )


def mixed_documents(
    docs: DataFrame, weight_of: Callable[[int], float], share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """The mix itself: whole documents in order of their finish times.

    A document comes as often as the mix takes it, a part of half or more
    counting as whole, and again only after its source has been read to the end.
    Documents without words come once.
    """
    docs, original = set_aside(docs, ("doc_id", "text", "source"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size") + 0.5))
    return (
        mix_sources(docs, weight_of, share, repeats)
        .select("*", F.posexplode(F.array_repeat(F.lit(1), copies.cast("int"))).alias("_reading", "_copy"))
        .orderBy(F.col("finish_time") + F.col("_reading") * F.col("_reading_time"))
        .select(*original)
    )
