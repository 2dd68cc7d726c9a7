"""URL rules, archives, neighbours and classifiers on small made-up rows."""

import base64
import datetime as dt
import hashlib

import numpy as np
import pytest

from tidemark.llm import passage_quality, toxicity
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.url_filter import build_cascade, is_listed, judge_urls
from tidemark.llm.web_archive import read_archive, write_archive
from pyspark.sql import functions as F


def test_longest_rule_decides(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    expected = {
        "https://www.example.com/en/1": ("www.example.com/en/", "allow"),
        "https://blog.EXAMPLE.com/en/1?x": ("example.com/en/", "block"),
        "https://other.com/en/": ("com/", "allow"), "https://other.com": (None, "allow"),
        "http://notexample.net/es/#a": ("net/es/", "block"), "net/es/": (None, "allow"), None: (None, "allow"),
        "http://a.org/es/": (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(url, "mine") for url in expected], "url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, action string")
    for most in (100, 1):
        judged = judge_urls(pages.withColumn("own", F.col("url")), table, most).collect()
        assert {row.own: (row.rule, row.verdict) for row in judged} == expected


def test_filters_are_exact_over_the_whole_universe(spark):
    keys = spark.range(200_000).select("id", F.xxhash64("id").alias("key"))
    levels = build_cascade(keys.where("id % 4 = 0").select("key"), keys.select("key"))
    table = keys.toPandas()
    assert len(levels) > 2
    assert (is_listed(levels, table["key"].to_numpy().view(np.uint64)) == (table["id"] % 4 == 0)).all()


def test_many_rules_equal_brute_force(spark):
    random = np.random.default_rng(2)
    host = lambda: ".".join(f"h{random.integers(12)}" for _ in range(random.integers(1, 4)))
    path = lambda: "/" + "".join(f"p{random.integers(4)}/" for _ in range(random.integers(3)))
    rules = {(host(), path()): ("allow", "block")[random.integers(2)] for _ in range(1500)}
    urls = [(i, host(), path()) for i in range(3000)]
    pages = spark.createDataFrame([(i, f"http://{h}{p}?q") for i, h, p in urls], "page_id long, url string")
    table = spark.createDataFrame([(*rule, action) for rule, action in rules.items()], "host string, path string, action string")
    found = {row.page_id: (row.rule, row.verdict) for row in judge_urls(pages, table).collect()}
    for i, h, p in urls:
        labels = h.split(".")
        ends = {".".join(labels[k:]) for k in range(len(labels))}
        fits = [rule for rule in rules if rule[0] in ends and p.startswith(rule[1])]
        longest = max((len(a + b) for a, b in fits), default=0)
        best = {(a + b, rules[a, b]) for a, b in fits if len(a + b) == longest} or {(None, "allow")}
        assert found[i] in best


def test_archive_round_trip(spark, scratch):
    # Made-up pages: one quotes a record, some have equal payloads, one row is repeated.
    html = {1: "<p>a</p>", 2: None, 3: "<p>a</p>", 4: "x\r\n\r\nWARC/1.1\r\ny\r\n\r\n", 5: "", 6: "é"}
    rows = [(i, f"http://a/{i} b", text) for i, text in html.items()] + [(1, "http://a/1 b", "<p>a</p>")]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    found = read_archive(spark, f"{scratch}/warc").collect()
    assert sorted((row.page_id, row.record_type, row.refers_to or 0) for row in found) == [
        (1, "response", 0), (1, "revisit", 1), (2, "response", 0), (3, "revisit", 1), (4, "response", 0),
        (5, "revisit", 2), (6, "response", 0),
    ]
    for row in found:
        payload = (html[row.page_id] or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.html == (payload.decode() if row.record_type == "response" else None)


def test_archive_dates_are_utc(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        write_archive(spark.createDataFrame([(1, "http://a/", "a")], "page_id long, url string, html string"), f"{scratch}/warc")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    line = spark.read.text(f"{scratch}/warc").where(F.col("value").startswith("WARC-Date")).first()[0].strip()
    written = dt.datetime.strptime(line, "WARC-Date: %Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)
    assert abs(dt.datetime.now(dt.timezone.utc) - written) < dt.timedelta(minutes=10)


def test_neighbours_equal_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 16)).astype("f4")
    vectors[50:90] = vectors[50]  # many ties
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0]), (0, vectors[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, 20).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = vectors.astype(float) @ vectors[query].astype(float)
        score[query] = -np.inf
        own = own.sort_values("rank")
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(600), -score.round(12)))[:20].tolist()))
        np.testing.assert_allclose(own["score"], score[own["vec_id"]])
    assert found["query_id"].nunique() == 30
    assert hits >= 0.9 * 30 * 20


def _texts(spark, odd_word: str, forms: int = 0):
    """Made-up texts; every fourth has the odd word, with one of ``forms`` endings if there are any."""
    random = np.random.default_rng(3)
    rows = []
    for i in range(400):
        words = [f"w{random.integers(200)}" for _ in range(300)]
        if i % 4 == 0:
            for at in range(10, 40, 3):
                words[at] = f"{odd_word}{random.integers(forms)}" if forms else odd_word
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_quality_is_learned_from_document_labels(spark):
    table = _texts(spark, "$$$")
    model = passage_quality.train(table.where("doc_id < 300"), table.select("doc_id", "label"))
    scored = passage_quality.score_quality(table.where("doc_id >= 300"), model).toPandas()
    assert ((scored["score"] > 0.5) == (scored["label"] == 1)).mean() > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a")], "doc_id long, text string")
    assert all(0 <= row.score <= 1 for row in passage_quality.score_quality(odd, model).collect())


@pytest.mark.parametrize("forms", [0, 10**6])
def test_toxicity_is_learned_from_positive_and_unlabelled(spark, forms):
    table = _texts(spark, "insult", forms)
    learn = table.where("doc_id < 300")
    model = toxicity.train(learn, learn.where("label = 1 and doc_id % 8 = 0"), learn, 0.25)
    scored = toxicity.score_toxicity(table.where("doc_id >= 300"), model).toPandas()
    assert ((scored["score"] > 0.5) == (scored["label"] == 1)).mean() > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(row.score < 0.5 for row in toxicity.score_toxicity(odd, model).collect())
