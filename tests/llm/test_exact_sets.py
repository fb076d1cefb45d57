"""Exact copies, hash trees and spelling variants against plain Python on small made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termstream.llm import exact_copies, manifest, spelling
from termstream.llm.frames import lower_ascii


@pytest.fixture
def small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    yield
    spark.conf.set(key, before)


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


@pytest.mark.parametrize("largest", [False, True])
@pytest.mark.parametrize("fan_in", [2, 16])
def test_copies_by_definition(spark, small_batches, fan_in, largest):
    """A third of the rows are one text; ids are null or repeat, and column names clash with the operator's."""
    rng = random.Random(fan_in)
    texts = ["Hot", None, "", "É", "é", "x" * 300_000] + [f"text {k}" for k in range(40)]
    rows = [(rng.choice([None, *range(200)]), "hot" if k % 3 == 0 else rng.choice(texts), k) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run long").repartition(11)
    got = exact_copies.exact_copies(docs, lower_ascii(F.col("text")), largest=largest, fan_in=fan_in).collect()

    def key(text):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")

    groups = {}
    for i, text, _ in rows:
        groups.setdefault(key(text), []).append(i)

    def stays(ids):
        return (max if largest else min)([i for i in ids if i is not None], default=None)

    want = Counter((i, stays(groups[key(t)]), len(groups[key(t)]), sha(key(t))) for i, t, _ in rows)
    assert Counter((r.id, r.keep_id, r.group_size, r.digest) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.id == r.keep_id for r in kept)


def plain_tree(hashes, fan_out):
    """The root of ``hashes``, and each one's siblings per level."""
    paths, members = [[] for _ in hashes], [[k] for k in range(len(hashes))]
    while len(hashes) > 1:
        above, joined = [], []
        for at in range(0, len(hashes), fan_out):
            run = hashes[at : at + fan_out]
            for k, leaves in enumerate(members[at : at + fan_out]):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(sha(*run))
            joined.append(sum(members[at : at + fan_out], []))
        hashes, members = above, joined
    return hashes[0], paths


@pytest.mark.parametrize("fan_out", [2, 8])
def test_manifest_by_definition(spark, fan_out):
    """Groups of 1 to 130 rows, one of them null; ids repeat or are null."""
    sizes = {None: 9, "": 1, "a": 130, "b": 8, "é": 65, "z": 2}
    rows = [(None if k == 3 else k // 2, group, sha(f"{group}{k}"), k) for group, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    got = manifest.build_manifest(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, lo long"), "lang", "doc_id", fan_out=fan_out)
    rows.sort(key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2]))
    trees = {group: plain_tree([r[2] for r in rows if r[1] == group], fan_out) for group in dict.fromkeys(r[1] for r in rows)}
    root, above = plain_tree([tree[0] for tree in trees.values()], fan_out)
    above = dict(zip(trees, above))
    want = []
    for group, (subroot, paths) in trees.items():
        for row, path in zip([r for r in rows if r[1] == group], paths):
            want.append((*row, subroot, root, path + above[group]))
    found = [(*r[:6], [tuple(step) for step in r.path]) for r in got.collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, want))


def test_rows_are_verified(spark):
    rows = spark.range(70).select("id", F.lit("one").alias("kind"), manifest.row_digest(F.col("id"), F.lit(None)).alias("leaf"))
    assert rows.where("id = 12").first().leaf == sha("2:12-")
    claimed = rows.withColumn("claimed", F.when(F.col("id") % 7 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    found = manifest.verify_rows(claimed, "kind", "id")
    assert found.where("verified = (id % 7 = 0)").isEmpty() and found.count() == 70
    assert manifest.verify_rows(claimed.limit(0), "kind", "id").isEmpty()
    alone = manifest.verify_rows(claimed.where("id = 1"), "kind", "id").first()
    assert alone.root == alone.subroot == alone.leaf and alone.path == [] and alone.verified


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_forms_by_definition(spark, small_batches):
    """Words of few letters with many equal ones in a row, so that most are near to many others."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.randint(1, 60) for _ in range(500)}
    words |= {"lonely": 3, "x" * 5000: 1, "x" * 5001: 9, "a\U0001f600": 2, "a\U0001f601": 4}
    rows = [*words.items(), (None, 4), ("", 9)]
    got = {r.word: r for r in spelling.spelling_forms(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert set(got) == set(words)
    forms = {}
    for word, n in words.items():
        near = [other for other in words if abs(len(other) - len(word)) <= 1 and one_apart(word, other)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
        assert (got[word].n_near, got[word].form, got[word].form_n) == (len(near), forms[word], words.get(forms[word])), word
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root


def test_no_two_trie_nodes_share_a_number(spark):
    """With numbers of 14 bits two of some hundred nodes are likely to share one at first."""
    words = [(k, w) for k, w in enumerate(sorted({f"{k * 7919 % 1000:03}" for k in range(60)}))]
    places = spelling.number_tries(spark.createDataFrame(words, "rank long, word string"), bits=14).toPandas()
    for nodes, parents in (("beginning", ["shorter", "before"]), ("ending", ["rest", "letter"])):
        assert (places.groupby(nodes)[parents].nunique() == 1).all(axis=None)
    places = places.sort_values(["rank"], kind="stable")
    ways = {(w[:k], n) for (_, w), (_, p) in zip(words, places.groupby("rank")) for k, n in enumerate(p.beginning)}
    assert len(ways) == len({w for w, _ in ways}) == len({n for _, n in ways})


def test_variants_of_texts(spark):
    docs = spark.createDataFrame([(t, 1) for t in ["Castle castle CASTLE castlé", "castle. Castl\ncastl castl", None, "", "tower tower"]], "text string, word int")
    got = {tuple(r) for r in spelling.spelling_variants(docs).select("word", "n", "form").collect()}
    assert got == {("castle", 4, None), ("castl", 3, None)}
    assert spelling.spelling_variants(docs.limit(0)).isEmpty()


def test_node_numbers_follow_letters():
    letters = np.array([1, 2, 3, 1, 2, 9], np.uint64)
    nodes = spelling.node_numbers(letters, np.array([0, 3]), np.array([3, 3]), 1)
    assert (nodes[:3] == nodes[4:7]).all() and nodes[3] != nodes[7]
