"""Approximate, iterative and learned queries checked against brute force and held-out data."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from termstream.operators.graph import clusters, textrank
from termstream.operators.lexicon import lexicon_clean
from termstream.operators.quantiles import exact_quantile
from termstream.operators.sketches import approx_distinct, heavy_hitters
from termstream.plans import comment_queries as CQ
from termstream.plans import lexicon_queries as XQ
from termstream.plans import topic_queries as TQ
from termstream.plans.common import lexicon

from .conftest import data_dir


def test_heavy_hitters_bounds(spark):
    folder = data_dir("sf0.001")
    exact = {r["word"]: r["count"] for r in TQ.noun_counts_batch(spark, folder).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["est_count"] for r in XQ.approx_heavy_hitters(spark, folder).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0005 * total
        assert abs(est - exact[w]) <= 0.0005 * total


def test_heavy_hitters_skewed_words(spark):
    # One made-up word holds a third of all rows; the summary must still be within bounds.
    words = ["hot"] * 3000 + [f"w{i % 700}" for i in range(6000)]
    random.Random(1).shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    got = {r["word"]: r["est_count"] for r in heavy_hitters(df, share=0.01, error=0.005).collect()}
    assert "hot" in got and 3000 - 0.005 * len(words) <= got["hot"] <= 3000


def test_distinct_sketch_exact_when_small(spark):
    df = spark.createDataFrame([(g, f"v{i % (g * 7)}") for g in range(1, 15) for i in range(500)], "g int, v string")
    got = {r["g"]: r["n"] for r in df.groupBy("g").agg(approx_distinct("v").alias("n")).collect()}
    assert got == {g: min(500, g * 7) for g in range(1, 15)}


def test_distinct_words_within_bounds(spark):
    folder = data_dir("sf0.01")
    got = CQ.approx_distinct_words(spark, folder)
    toks = CQ.tokenize_comments(spark, folder)
    from termstream.operators.tokens import tokenize_comments
    from termstream.plans.common import comments, stops
    exact_toks = tokenize_comments(comments(spark, folder), stops(spark, folder), extra=["channel", "ts"])
    exact = {(r["channel"], r["day"]): r["n"] for r in exact_toks.groupBy(
        "channel", F.to_date("ts").alias("day")).agg(F.countDistinct("word").alias("n")).collect()}
    assert toks.count() > 0
    for r in got.collect():
        e = exact[(r["channel"], r["day"])]
        if e <= 100:
            assert r["distinct_words"] == e
        assert abs(r["distinct_words"] - e) <= 0.1 * e


def test_exact_quantile_on_skewed_groups(spark):
    rng = random.Random(3)
    rows = [("hot", rng.random()) for _ in range(20000)] + [(f"g{i % 5}", rng.random()) for i in range(501)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r["k"]: r["value"] for r in exact_quantile(df, ["k"], "x", 0.5).collect()}
    for k in got:
        vals = sorted(x for kk, x in rows if kk == k)
        assert got[k] == vals[math.ceil(0.5 * len(vals)) - 1]


def test_fetch_lag_quantile_ranks(spark):
    folder = data_dir("sf0.01")
    lags = {}
    for r in CQ.comment_fetch_lag(spark, folder).collect():
        lags[r["channel"]] = r
    from termstream.operators.comments import first_pulls
    from termstream.plans.common import comments
    per = {}
    for r in first_pulls(comments(spark, folder)).collect():
        per.setdefault(r["channel"], []).append(r["lag"])
    for r in CQ.approx_fetch_lag_quantiles(spark, folder).collect():
        vals = sorted(per[r["channel"]])
        n = len(vals)
        assert r["comments"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rk - target) <= 0.01 * n + 1e-9 for rk in ranks)
        assert lags[r["channel"]]["median_lag"] == vals[math.ceil(n / 2) - 1]


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b, w) for a, b, w in pairs], "word_a string, word_b string, comments long")


def test_textrank_matches_dense_solution(spark):
    rng = random.Random(5)
    nodes = [f"n{i}" for i in range(30)]
    pairs = {}
    for _ in range(80):
        a, b = sorted(rng.sample(nodes, 2))
        pairs[(a, b)] = rng.randint(2, 9)
    got = {r["word"]: r["score"] for r in textrank(_edges(spark, [(a, b, w) for (a, b), w in pairs.items()])).collect()}
    used = sorted({x for p in pairs for x in p})
    idx = {w: i for i, w in enumerate(used)}
    n = len(used)
    W = np.zeros((n, n))
    for (a, b), w in pairs.items():
        W[idx[a], idx[b]] = W[idx[b], idx[a]] = w
    P = W / W.sum(axis=1, keepdims=True)
    A = np.eye(n) - 0.85 * P.T
    want = np.linalg.solve(A, np.full(n, 0.15 / n))
    for w, i in idx.items():
        assert abs(got[w] - want[i]) <= 1e-6 * want[i]


def test_clusters_match_union_find(spark):
    rng = random.Random(9)
    nodes = [f"w{i:03d}" for i in range(60)]
    pairs = [tuple(sorted(rng.sample(nodes, 2))) for _ in range(45)]
    # A long chain, so labels must travel far.
    pairs += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    got = {r["word"]: (r["cluster"], r["cluster_size"]) for r in clusters(_edges(spark, [(a, b, 5) for a, b in pairs])).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in {v for p in pairs for v in p}:
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    assert got == want


def test_exact_quantile_with_very_many_ties(spark):
    rows = spark.range(30_000).select(F.lit("k").alias("k"), F.when(F.col("id") < 100, F.col("id")).otherwise(500).alias("x"))
    assert [r["value"] for r in exact_quantile(rows, ["k"], "x", 0.5).collect()] == [500]


def test_distinct_authors_within_bounds(spark):
    from termstream.operators.nouns import noun_tokens
    from termstream.operators.tokens import tokenize_comments
    from termstream.plans.common import comments, stops

    folder = data_dir("sf0.01")
    got = {r["word"]: (r["mentions"], r["authors"]) for r in CQ.approx_distinct_authors(spark, folder).collect()}
    toks = tokenize_comments(comments(spark, folder), stops(spark, folder), extra=["author"])
    exact = (noun_tokens(toks.filter(F.col("author").isNotNull()), lexicon(spark, folder))
             .groupBy("word").agg(F.count(F.lit(1)).alias("m"), F.countDistinct("author").alias("a")))
    want = {r["word"]: (r["m"], r["a"]) for r in exact.collect()}
    assert set(got) == set(want)
    for w, (m, a) in want.items():
        assert got[w][0] == m
        assert got[w][1] == a if a <= 100 else abs(got[w][1] - a) <= 0.1 * a


def test_textrank_finds_the_pairs_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            rows.add(len(batch))
            yield batch

    edges = _edges(spark, [("coach", "goal", 2), ("goal", "keeper", 3), ("coach", "keeper", 4)])
    assert textrank(edges.mapInPandas(passed, edges.schema)).count() == 3
    assert rows.value == 3
