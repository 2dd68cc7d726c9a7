"""Operators on documents against brute force, on small made-up rows that include odd ones."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm.bin_completion import best_fit_decreasing, complete_bins, pack
from tidemark.llm.mixing import closing_time, mix_sources, mixed_documents
from tidemark.llm.near_duplicates import _marked, drop_near_duplicates, near_duplicates
from tidemark.llm import quality_rules
from tidemark.llm.quality_rules import judge
from tidemark.llm.token_matrices import token_matrices, write_matrices
from tidemark.llm.tokens import Encoder, document_ids, read_vocabulary, token_pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(6)]
# Made up for the tests: null, empty and blank texts, a repeated row, near copies,
# a null id, and columns with the names that the operators add.
ROWS = [
    (1, PROSE[0], "b"), (2, PROSE[0] + " more", "a"), (3, PROSE[1], "a"), (4, None, "a"), (5, "", None),
    (6, " \n\t ", "b"), (7, PROSE[2], "b"), (7, PROSE[2], "b"), (None, PROSE[3], "c"), (8, "one", "c"),
    (9, "ONE", "a"), (10, PROSE[4] + "\n" + PROSE[4], "a"), (11, PROSE[0].upper(), "é"), (12, "word " * 3000, "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(*row, 0, "x") for row in ROWS], "doc_id long, text string, source string, size int, kept string"
    )


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def shingles(text, n):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, width):
    found = near_duplicates(docs, width).collect()
    assert len(found) == len(ROWS)
    group = {i: i for i, _, _ in ROWS if i}
    for _ in ROWS:
        for a, first, _ in ROWS:
            for b, second, _ in ROWS:
                x, y = shingles(first, width), shingles(second, width)
                if a and b and x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    for row in found:
        assert row.component_id == group.get(row.doc_id)
        assert row.kept == (row.doc_id == row.component_id)
    assert {row.doc_id: row.n_shingles for row in found} == {i: len(shingles(t, width)) for i, t, _ in ROWS}


def test_components_that_share_buckets_are_compared_in_full(spark):
    """Versions of one text, each with some words changed: many are just above or below the limit."""
    random = np.random.default_rng(3)
    texts = []
    for _ in range(160):
        words = np.array(PROSE[0].split() * 2) + np.repeat(["a", "b"], 40)
        at = random.choice(len(words), random.integers(1, 9), replace=False)
        words[at] = [f"new{i}" for i in random.integers(0, 10**6, len(at))]
        texts.append(" ".join(words))
    sets = [shingles(text, 2) for text in texts]
    group = list(range(len(sets)))
    for i, own in enumerate(sets):
        for j in range(i):
            if 100 * len(own & sets[j]) >= 80 * len(own | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(group)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates(docs, 2, block=3000)
    assert {row.doc_id: row.component_id for row in found.collect()} == dict(enumerate(group))


def test_one_document_of_each_group_stays(docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == sorted("1 3 4 5 6 7 None 8 10 12".split())
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_statistics_equal_a_plain_count(docs):
    marked = docs.limit(1).selectExpr("100L as doc_id", "'a#b *c* $5 100% R&D x|y <p> plain' as text")
    for row in judge(docs.select("doc_id", "text").union(marked)).collect():
        text, words = row.text or "", WORD.findall(row.text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        inside = {i + k for i, window in enumerate(windows) if count[window] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines))
        )
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert row.kept == (row.rejected_by is None)
        assert not (row.base_failed and row.kept)


def test_prose_is_kept_and_junk_is_not(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    prose = [f"{a}{b}er" for a in letters for b in letters]
    texts = {
        None: " ".join(prose).capitalize() + ".", "base": "too short", "capitals": " ".join(prose).upper(),
        "symbols": " ".join(f"{word}$$" for word in prose), "exclamations": " ".join(f"{word}!!" for word in prose),
        "no letters": " ".join(map(str, range(1000, 1400))),
    }
    docs = spark.createDataFrame([(name, text) for name, text in texts.items()], "name string, text string")
    for row in judge(docs).collect():
        assert row.rejected_by == row.name


def test_sources_meet_their_targets(docs):
    rows = mix_sources(docs, lambda i: (5, 2, 1)[i % 3]).collect()
    total = sum(row.size for row in rows)
    assert abs(sum(row.taken for row in rows) - 1.5 * total) <= 5
    for source in {row.source for row in rows}:
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= 1
        assert all(0 <= row.taken <= 2 * row.size for row in own)
        assert own[0].source_size == sum(row.size for row in own)
    assert mixed_documents(docs, lambda i: 1.0).columns == docs.columns


def test_targets_equal_repeated_sharing_out():
    """Full sources are taken out one after another, and the rest is shared out anew each time."""
    draw = random.Random(5)
    for _ in range(300):
        sizes = [draw.choice([0, 1, 7, 100, 5000]) + draw.randrange(50) for _ in range(draw.randrange(1, 8))]
        weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
        budget, open_sources, targets = 1.5 * sum(sizes), set(range(len(sizes))), {}
        while open_sources:
            shares = {i: budget * weights[i] / sum(weights[j] for j in open_sources) for i in open_sources}
            full = {i for i in open_sources if shares[i] > 2 * sizes[i]}
            targets |= {i: 2 * sizes[i] for i in full} if full else shares
            budget -= sum(2 * sizes[i] for i in full)
            open_sources = open_sources - full if full else set()
        time = closing_time(sizes, weights, 1.5 * sum(sizes), 2)
        for i, size in enumerate(sizes):
            assert min(weights[i] * time, 2 * size) == pytest.approx(targets[i], abs=1e-6)


def test_second_copies_follow_the_whole_first_reading(spark):
    docs = spark.range(80).selectExpr("id as doc_id", "repeat('word ', 10) as text", "if(id < 20, 'a', 'b') as source")
    order = [row.doc_id for row in mixed_documents(docs, lambda i: 1.0).collect()]
    own = [i for i in order if i < 20]
    assert len(set(own)) == 20 and own[:20] == own[20:]


def test_ids_equal_the_tokenizers(vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(vocabulary)
    texts = [text for _, text, _ in ROWS] + [
        "It's a <|endoftext|> test", "ÀÉ é ́x don't 'S", "a\tb\x0bc\xa0d e ﬁ İ ΑΣ", ".,!?a1b22 c(d)e", "日本語 123.45 a_b",
    ]
    for text, ids in zip(texts, document_ids(vocabulary, pa.array(texts), 0), strict=True):
        assert ids.tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]


def test_known_words_take_little_of_a_workers_memory(vocabulary):
    encoder = Encoder(vocabulary)
    # Made-up words, each of them new.
    texts = pa.array([" ".join(f"w{text}x{word}" for word in range(1_000)) for text in range(200)])
    tracemalloc.start()
    try:
        ids = sum(map(len, encoder.encode(texts)))
        kept, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids > 200_000
    assert kept < 25e6 and peak < 60e6


def test_pieces_hold_every_id_of_short_and_very_long_texts(spark, vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(vocabulary)
    # The long text is larger than the blocks in which texts are split into words.
    texts = {1: None, 2: "", 3: "Some words, then more.", 4: "a river of words ran past 17 mills; " * 70_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(row.doc_id, row.piece): (row.start, row.length, row.ids_crc32) for row in token_pieces(docs, vocabulary, 2048).collect()}
    expected = {}
    for doc_id, text in texts.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for start in range(0, len(ids), 2048):
            part = ids[start : start + 2048]
            expected[doc_id, start // 2048] = (start, len(part), zlib.crc32(part.tobytes()))
    assert found == expected


def test_pieces_fill_sequences_without_gaps(docs, vocabulary):
    placed = pack(token_pieces(docs, vocabulary, 256), 256, group_pieces=8).toPandas()
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() <= 256
    assert len(placed) == token_pieces(docs, vocabulary, 256).count()


def test_bin_completion_beats_best_fit_decreasing():
    lengths = Counter([52, 47, 42, 41, 37, 29, 28, 22])
    packed = complete_bins(lengths, 100)
    assert len(packed) == 3 < len(best_fit_decreasing(lengths, 100))
    assert Counter(length for own in packed for length in own) == lengths
    assert all(sum(own) <= 100 for own in packed)


def _fewest_bins(lengths: list[int], capacity: int) -> int:
    """The best packing of few pieces: for each set of them, the fewest bins and the least in the last one."""
    best = [(1, 0)] + [(len(lengths) + 1, 0)] * (2 ** len(lengths) - 1)
    for chosen in range(1, len(best)):
        for i, length in enumerate(lengths):
            if chosen >> i & 1:
                bins, used = best[chosen ^ 1 << i]
                best[chosen] = min(best[chosen], (bins, used + length) if used + length <= capacity else (bins + 1, length))
    return best[-1][0]


def test_unlimited_bin_completion_is_optimal():
    random = np.random.default_rng(5)
    cases = [[11, 10, 10, 10, 7, 7, 7, 6, 4, 4, 3]] + [random.integers(1, 15, 9).tolist() for _ in range(300)]
    for lengths in cases:
        packed = complete_bins(Counter(lengths), 20, math.inf, math.inf)
        assert len(packed) == _fewest_bins(lengths, 20), lengths
        assert Counter(length for own in packed for length in own) == Counter(lengths)
    assert len(complete_bins(Counter(cases[0]), 20)) == 4


@pytest.mark.parametrize("length", [100, 99])
def test_search_reaches_the_short_pieces_after_many_long_ones(length):
    lengths = Counter([52, 47, 42, 41, 37, 29, 28, 22]) + Counter({length: 5000})
    packed = complete_bins(lengths, 100)
    assert len(packed) == 5003 < len(best_fit_decreasing(lengths, 100))
    assert Counter(length for own in packed for length in own) == lengths


def test_matrices_hold_every_id_once(docs, vocabulary):
    ids = {}
    for row in token_matrices(docs.where("doc_id is not null"), vocabulary, 128).collect():
        matrix, positions = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.positions, "<u2")
        assert len(matrix) == 128 and row.segment_bounds[-1] == row.n_ids
        for doc, start, lo, hi in zip(row.doc_ids, row.doc_starts, row.segment_bounds, row.segment_bounds[1:], strict=False):
            assert positions[lo:hi].tolist() == list(range(hi - lo))
            ids.setdefault((doc, start), []).append(matrix[lo:hi].tolist())
    texts = {i: text for i, text, _ in ROWS if i}
    for doc, whole in zip(texts, document_ids(vocabulary, pa.array(list(texts.values())), 0), strict=True):
        found = [part for (own, _), parts in sorted(ids.items()) if own == doc for part in parts[0]]
        assert found == whole.tolist()


def test_ids_beyond_16_bits_are_refused(docs, vocabulary):
    with pytest.raises(Exception, match="id 70000 does not fit 16 bits"):
        token_matrices(docs, vocabulary, 128, end_id=70_000).collect()
    with pytest.raises(ValueError, match="length 100000"):
        token_matrices(docs, vocabulary, 100_000)


def test_matrices_of_many_small_partitions_are_full(spark, vocabulary, scratch):
    docs = spark.range(64).selectExpr("id as doc_id", "repeat('word ', 20) as text").repartition(32)
    write_matrices(token_matrices(docs, vocabulary, 128), f"{scratch}/matrices")
    sizes = [row.n_ids for row in spark.read.parquet(f"{scratch}/matrices").collect()]
    assert sum(sizes) == 64 * len(next(document_ids(vocabulary, pa.array(["word " * 20]), 0)))
    assert len([size for size in sizes if size < 64]) <= 1


def test_marks_miss_no_text_and_few_others_have_one(spark):
    texts = spark.range(20_000).select(F.concat(F.lit("text "), "id").alias("text"), "id")
    nodes = texts.where("id % 10 = 0").select(F.xxhash64("text").alias("node"))
    marked = _marked(texts, nodes).groupBy(F.expr("id % 10 = 0").alias("wanted"), "_marked").count().collect()
    counts = {(row.wanted, row._marked): row["count"] for row in marked}
    assert counts[True, True] == 2000 and (True, False) not in counts
    assert counts.get((False, True), 0) < 20


def test_rules_are_ordered_on_few_documents_however_many_partitions(spark, monkeypatch):
    sizes = []
    write = quality_rules.cut_lineage
    monkeypatch.setattr(quality_rules, "cut_lineage", lambda rows, job: sizes.append((stored := write(rows, job)).count()) or stored)
    texts = spark.range(4000).select(F.concat_ws(" ", *[F.lit("word")] * 5, "id").alias("text"))
    for partitions in (1, 40):
        quality_rules.order_rules(texts.repartition(partitions), {"short": F.col("n_words") < 9}, sample=100)
    assert all(50 < size < 200 for size in sizes)


def test_a_mix_keeps_columns_that_have_the_names_of_its_own(spark):
    rows = [(i, "a b c", "web", -7, "mine") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, taken string")
    mixed = mixed_documents(docs, lambda number: 1.0)
    assert mixed.columns == docs.columns
    assert {(row.size, row.taken) for row in mixed.collect()} == {(-7, "mine")}
