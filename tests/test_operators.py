"""Operators checked against brute-force answers on small made-up inputs, hot keys included."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.coverage import interval_coverage
from tidemark.operators.intervals import change_points
from tidemark.operators.ordered import GROUP_SIZE, RANK, consecutive_pairs, group_median, group_ranks
from tidemark.operators.sketches import heavy_hitters, local_top_k

D0 = dt.date(2020, 1, 1)


def random_intervals(seed, n=400, hot_share=0.4):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rng.random() < hot_share else f"K{rng.randint(0, 20)}"
        if rng.random() < 0.03:
            key = None
        start = D0 + dt.timedelta(days=rng.randint(0, 700))
        end = None if rng.random() < 0.2 else start + dt.timedelta(days=rng.randint(-20, 400))
        item = f"I{rng.randint(0, n // 2)}"
        value = None if rng.random() < 0.05 else rng.randint(1, 500)
        rows.append((key, item, start, end, value))
    return rows


def month_floor(d):
    return d.replace(day=1)


def test_interval_coverage_matches_brute_force(spark):
    rows = random_intervals(7)
    df = spark.createDataFrame(rows, "k string, item string, s date, e date, v int")
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(30)]
    keys = sorted({r[0] for r in rows}, key=lambda k: (k is None, k))
    grid = spark.createDataFrame([(k, m) for k in keys for m in months], "k string, month_start date")
    out = interval_coverage(
        grid, df, ["k"], "month_start", F.trunc("s", "MM"), F.trunc("e", "MM"),
        F.col("v").cast("decimal(18,6)"), F.col("item"), last_bucket=months[-1],
    ).collect()
    got = {(r.k, r.month_start): (int(r.covered_value), r.covered_rows, r.covered_items) for r in out}
    for k in keys:
        for m in months:
            covering = [r for r in rows if r[0] == k and month_floor(r[2]) <= m
                        and (r[3] is None or month_floor(r[3]) > m)]
            expect = (sum(r[4] or 0 for r in covering), len(covering), len({r[1] for r in covering}))
            assert got[(k, m)] == expect, (k, m)


def test_group_ranks_equal_window_positions_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("HOT" if rng.random() < 0.5 else f"G{rng.randint(0, 30)}", rng.randint(0, 1000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, x int, id int")
    ranked = group_ranks(df, ["g"], ["x", "id"], num_partitions=16)
    w = Window.partitionBy("g").orderBy("x", "id")
    expected = df.select("g", "id", F.row_number().over(w).alias("r"), F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"))
    got = {(r.g, r.id): (r[RANK], r[GROUP_SIZE]) for r in ranked.collect()}
    assert got == {(r.g, r.id): (r.r, r.n) for r in expected.collect()}


def test_consecutive_pairs_and_median(spark):
    rows = [("A", 1, "a1"), ("A", 3, "a3"), ("A", 2, "a2"), ("B", 5, "b5"), (None, 1, "n1"), (None, 2, "n2")]
    df = spark.createDataFrame(rows, "g string, x int, id string")
    pairs = {(r.g, r.prev_id, r.next_id) for r in consecutive_pairs(df, ["g"], ["x", "id"], ["id"]).collect()}
    assert pairs == {("A", "a1", "a2"), ("A", "a2", "a3"), (None, "n1", "n2")}
    med = {r.g: float(r.median) for r in group_median(df, ["g"], "x", ["id"]).collect()}
    assert med == {"A": 2.0, "B": 5.0, None: 1.5}


def test_change_points_count_distinct_open_items(spark):
    rows = [
        ("A", "X", dt.date(2024, 1, 1), dt.date(2024, 2, 1)),
        ("A", "X", dt.date(2024, 1, 10), None),
        ("A", "Y", dt.date(2024, 2, 1), dt.date(2024, 3, 1)),
        ("B", "Z", dt.date(2024, 1, 1), dt.date(2024, 2, 1)),
        ("B", "W", dt.date(2024, 2, 1), dt.date(2024, 3, 1)),
    ]
    df = spark.createDataFrame(rows, "k string, item string, s date, e date")
    cp = change_points(df, ["k"], F.col("s"), F.col("e"), item=F.col("item"))
    peak = {r.k: r.m for r in cp.groupBy("k").agg(F.max("open_after").alias("m")).collect()}
    assert peak == {"A": 2, "B": 1}


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    keys = ["BIG"] * 3000 + ["MID"] * 150 + [f"K{rng.randint(0, 5000)}" for _ in range(12000)] + [None] * 50
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "a string").repartition(6)
    capacity = 200
    sketch = {r.key: r.count_estimate for r in heavy_hitters(df, "a", capacity).collect()}
    exact = Counter(k for k in keys if k is not None)
    n = sum(exact.values())
    assert sketch[None] == n
    for key, est in sketch.items():
        if key is not None:
            assert exact[key] - n / (capacity + 1) <= est <= exact[key]
    assert "BIG" in sketch


def test_local_top_k_keeps_each_stratums_smallest(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), i, rng.random()) for i in range(2000)]
    rows += rows[:100]
    df = spark.createDataFrame(rows, "s string, id int, u double").repartition(7)
    kept = local_top_k(df, ["s"], "u", 10, ["id"]).dropDuplicates(["id"])
    w = Window.partitionBy("s").orderBy("u")
    top = kept.withColumn("n", F.row_number().over(w)).filter("n <= 10")
    got = {(r.s, r.id) for r in top.collect()}
    expect = set()
    for s in ["a", "b", None]:
        uniq = sorted({(u, i) for (st, i, u) in rows if st == s})[:10]
        expect |= {(s, i) for _, i in uniq}
    assert got == expect
