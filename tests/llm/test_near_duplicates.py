"""SimHash groups and embedding groups against comparisons of all pairs."""

import numpy as np
import pytest
import xxhash

from termstream.llm import simhash, vectors
from termstream.llm.frames import smallest_labels

DOCS = "doc_id long, text string, source string, n_chars long"


def components(near: np.ndarray) -> np.ndarray:
    a, b = np.nonzero(near)
    return smallest_labels(a, b, len(near))


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        {k: " " for k in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_by_definition():
    long_text = " ".join(f"word{k % 977}" for k in range(simhash.SHINGLE_BLOCK + 5))
    for text in (None, "", " \t", "One", "one two", "A b\x0bc a b c a b c", "É é ß\u00a0x İ", long_text):
        assert simhash.text_fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("spread", [2, 64])
def test_shards_hold_every_near_pair(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    points = centres[rng.integers(0, 40, 6000)]
    for _ in range(4):
        points = points ^ (np.uint64(1) << rng.integers(0, spread, 6000, dtype=np.uint64))
    points = np.unique(points)
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 3
    assert np.array_equal(simhash.near_points(points, 3), components(near))
    together = np.zeros_like(near)
    for mask in simhash.HALVES:
        tree = simhash.plant(points, 16, 1, mask, rng)
        for _, rows in simhash.shards_of(points, tree, 1, mask):
            together[np.ix_(rows, rows)] = True
    assert not (near & ~together).any()


def test_large_shards_are_divided_and_keep_every_link(spark, monkeypatch):
    rng = np.random.default_rng(5)
    points = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    flipped = points ^ (np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64))
    same_half = rng.integers(0, 2**31, 1500, dtype=np.uint64) << np.uint64(32)  # one half can't separate these
    points = np.unique(np.concatenate([points, flipped, same_half]))
    for name, value in {"SHARD_ROWS": 1 << 20, "TASK_ROWS": 900}.items():
        monkeypatch.setattr(simhash, name, value)
    sizes, divide = [], simhash.split_large

    def watched(placed, max_bits):
        divided = divide(placed, max_bits)
        sizes.extend(r["count"] for r in divided.groupBy("half", "shard").count().collect())
        return divided

    monkeypatch.setattr(simhash, "split_large", watched)
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    links = simhash.fingerprint_links(table, 3).collect()
    assert len(sizes) > 10 and max(sizes) <= 900
    place = {int(p): k for k, p in enumerate(points.view(np.int64))}
    found = smallest_labels(np.array([place[r["a"]] for r in links]), np.array([place[r["b"]] for r in links]), len(points))
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 3
    assert np.array_equal(found, components(near))


def test_groups_of_odd_documents(spark):
    base = " ".join(f"w{k}" for k in range(400))
    texts = [base, base + " end", base, None, "", "one", "ONE", "other words here", base.upper(), None]
    ids = [7, 3, 9, 5, None, 12, 11, 12, 2, None]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in zip(ids, texts)], DOCS)
    prints = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    groups = components(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    want = sorted((str(i), int(p), min(j for j, g in zip(ids, groups) if g == group and j is not None))
                  for i, p, group in zip(ids, prints, groups))
    got = simhash.near_duplicates(docs).collect()
    assert sorted((str(r[0]), r[1] % 2**64, r[2]) for r in got) == want
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(groups))


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 24))
    rows = np.repeat(centres, 12, axis=0) + rng.normal(scale=0.16, size=(720, 24))
    rows[5] = rows[6] = rows[7]
    rows = rows.astype(np.float32)
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    table = [(k, r.tolist()) for k, r in enumerate(rows)] + [(1000 + k, v) for k, v in enumerate(odd)]
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    labels = components(near)
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in
           vectors.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()}
    assert near.sum() > 1000
    assert got == {k: (int(near[k].sum()), int(labels[k])) for k in range(720)} | {1000 + k: (0, 1000 + k) for k in range(len(odd))}


def test_many_shards_and_cut_shards_count_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 64)
    monkeypatch.setattr(vectors, "TASK_ROWS", 100)
    rng = np.random.default_rng(4)
    rows = np.concatenate([rng.normal(size=(500, 32)), rng.normal(size=32) + rng.normal(scale=0.05, size=(300, 32))])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    got = vectors.near_vectors(spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], "vec_id long, embedding array<double>"))
    assert {r[0]: r[1] for r in got.collect()} == {k: int(near[k].sum()) - 1 for k in range(800)}


def close_partners(rng, rows: int, size: int, cosine: float) -> np.ndarray:
    """Random unit vectors, followed by one at exactly ``cosine`` to each of them."""
    first, other = rng.normal(size=(2, rows, size))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return np.concatenate([first, cosine * first + np.sqrt(1 - cosine**2) * other])


@pytest.mark.parametrize("size", [1, 7, 64, 512])
def test_estimated_cosines_are_unbiased_and_within_their_margin(size):
    rows = close_partners(np.random.default_rng(size), 4000, size, 0.95) if size > 1 else np.ones((8000, 1))
    codes, kept, step = vectors.pack_codes(rows)
    assert codes.shape[1] == (size + 1) // 2
    steps = vectors.read_codes(codes, size)
    estimate = (np.sign(steps[:4000]) * steps[4000:]).sum(axis=1) / np.sqrt(size) * step[4000:] / kept[:4000]
    assert (estimate < 0.95 - vectors.estimate_margin(kept, step, size, 0.95)[:4000]).sum() <= 2
    if size >= 64:
        assert abs(estimate.mean() - 0.95) < 0.005


def test_pairs_at_the_threshold_are_found_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 256)
    rows = close_partners(np.random.default_rng(8), 2000, 64, 0.9505)
    table = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["id"]: r["component_id"] for r in vectors.near_vectors(table).collect()}
    assert sum(found[k + 2000] == k for k in range(2000)) >= 1998
