"""Quality rules over documents, as a short-circuit cascade of Spark expressions.

A document is rejected by the first rule that it breaks, and later rules are
not evaluated for it.  Each rule's cost and share of rejections are measured on
a sample; rules that reject most per unit of cost run first.  The order decides
only the speed and which rule is named, never whether a document is kept.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.settings import cut_lineage

# Documents on which costs and rejections are measured.
SAMPLE_DOCUMENTS = 2000

_SPACE = " \t\n\x0b\f\r"


def _count(text: Column, characters: str) -> Column:
    """Characters of a class, given as a regular expression's bracket content."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _window_hashes(width: int) -> Column:
    """One hash per stretch of ``width`` words, from the array ``_hashes``."""
    following = [lambda i, k=k: F.get("_hashes", i + k) for k in range(1, width)]
    windows = F.transform("_hashes", lambda x, i: F.xxhash64(x, *(f(i) for f in following)))
    return F.slice(windows, F.lit(1), F.greatest(F.lit(0), F.size("_hashes") - (width - 1)))


def text_statistics(docs: DataFrame, width: int = 5) -> DataFrame:
    """Add the counts that the rules use; ``docs`` has a ``text`` column.

    ``n_words``; ``word_chars`` (their characters); ``n_symbols`` (any of
    ``#*$%&|<>``); ``n_lines`` and ``n_dup_lines`` (lines that hold a word, and
    those equal to an earlier one); ``n_repeat_words`` (words inside a stretch of
    ``width`` words that the text holds more than once).  A null or empty text
    has zeros.  Stretches are compared by 64-bit hashes.
    """
    own = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    columns = [c for c in docs.columns if c not in own]
    text = F.coalesce("text", F.lit(""))
    stripped = F.btrim(text, F.lit(_SPACE))
    lines = docs.select(
        *columns,
        F.when(stripped == "", F.array().cast("array<bigint>")).otherwise(
            F.transform(F.split(stripped, r"[ \t-\r]+"), lambda word: F.xxhash64(word))
        ).alias("_hashes"),
        F.length(F.regexp_replace(text, r"[ \t-\r]+", "")).cast("long").alias("word_chars"),
        _count(text, "#*$%&|<>").cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "").alias("_lines"),
    )
    windows = lines.select(
        *columns, "word_chars", "n_symbols",
        F.size("_hashes").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes(width).alias("_windows"),
    )
    # Most texts repeat nothing; only the others have their stretches sorted, which
    # puts equal ones side by side.
    ordered = windows.withColumn(
        "_ordered",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("x"), i.alias("i")))),
        ),
    ).drop("_windows")
    twice = F.filter(
        "_ordered",
        lambda e, i: F.equal_null(e["x"], F.get("_ordered", i - 1)["x"])
        | F.equal_null(e["x"], F.get("_ordered", i + 1)["x"]),
    )
    found = ordered.withColumn("_at", F.sort_array(F.transform(twice, lambda e: e["i"]))).drop("_ordered")
    covered = F.aggregate(
        F.transform("_at", lambda at, i: F.least(F.lit(width), F.coalesce(F.get("_at", i + 1) - at, F.lit(width)))),
        F.lit(0), lambda total, x: total + x,
    )
    counts = found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    # Passing the counts through a generator computes them once per document: a later
    # filter on them would otherwise repeat their expressions.
    return counts.select(*columns, F.inline(F.array(F.struct(*own))))


def base_failed() -> Column:
    """Too short to judge, or more than a fifth of its words in repeated stretches."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def default_rules() -> dict[str, Column]:
    """Signs of text that is no prose; each rule is true for a document to reject."""
    text = F.coalesce("text", F.lit(""))
    letters = _count(text, r"\p{L}")
    return {
        "symbols": 10 * F.col("n_symbols") > 2 * F.col("n_words"),
        "repeated lines": (F.col("n_lines") >= 10) & (10 * F.col("n_dup_lines") > 3 * F.col("n_lines")),
        "capitals": 2 * _count(text, r"\p{Lu}") > letters,
        "no letters": 2 * letters < F.col("word_chars"),
        "exclamations": 10 * _count(text, "!") > 3 * F.col("n_words"),
    }


def _counted(docs: DataFrame) -> DataFrame:
    return text_statistics(docs).withColumn("base_failed", base_failed())


def order_rules(docs: DataFrame, rules: dict[str, Column], sample: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Rule names by rejections per second on about ``sample`` random documents, best first."""
    share = min(1.0, sample / max(1, docs.count()))
    some = cut_lineage(_counted(docs.sample(share, seed=1)), "quality_rules").where("not base_failed")

    def run(column: Column) -> tuple[float, float]:
        start = time.perf_counter()
        share = some.agg(F.avg(column.cast("int"))).first()[0]
        return time.perf_counter() - start, share or 0.0

    idle = run(F.length("text") < 0)[0]
    gain = {}
    for name, rule in rules.items():
        cost, share = run(rule)
        gain[name] = share / max(cost - idle, 1e-3)
    return sorted(rules, key=gain.get, reverse=True)


def judge(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``rejected_by`` and ``kept``.

    ``rejected_by`` names the first broken rule in the measured order, ``base``
    for the base conditions, null for a document to keep.
    """
    rules = rules or default_rules()
    counted = _counted(docs)
    order = order_rules(docs, rules)
    cascade = reduce(
        lambda chain, name: chain.when(rules[name], name), order, F.when(F.col("base_failed"), "base")
    )
    judged = counted.withColumn("rejected_by", cascade)
    return judged.withColumn("kept", F.col("rejected_by").isNull())
