"""Near-duplicate documents by SimHash fingerprints, linked with vantage-point trees.

Each text gets a 64-bit fingerprint of its word shingles.  Distinct fingerprints are partitioned
by their Hamming distance to pivots: a tree node sends a fingerprint inwards when it lies within
the node's cut, and outwards when it lies beyond it; those within reach of the boundary go both
ways, so any two fingerprints that may link meet in some shard (triangle inequality).

Distances in 64 random bits are too alike for good cuts at a reach of 3, so two trees are used,
each over one half of the bits: of two fingerprints that differ in at most ``max_bits`` bits, one
half differs in at most ``max_bits // 2``.  Only the halves' reach widens the boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.llm.frames import as_text, bounded_sample, free_name, saved, small_side, smallest_labels
from termstream.operators.graph import connected_components

HASH_SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
SHINGLE_BLOCK = 1 << 15
#: The low and the high half of a fingerprint; each half has a tree of its own.
HALVES = (np.uint64(0x00000000FFFFFFFF), np.uint64(0xFFFFFFFF00000000))
#: Fingerprints that the shards' trees are fitted on, and the fingerprints meant for one shard.
TREE_SAMPLE = 1 << 16
SHARD_ROWS = 4096
#: The most fingerprints that one task links, and those that a larger shard's next cut is chosen by.
TASK_ROWS = 1 << 17
CUT_SAMPLE = 4096
#: The share of a shard that the larger side of such a cut may keep.
SIDE_SHARE = 0.9
#: Points compared with one another directly at the bottom of a shard's own tree.
BLOCK_ROWS = 1024
PIVOTS_TRIED = 6


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is set when over half of the shingle hashes set it.

    Words are runs without ASCII white space, with A-Z lower-cased; a text of fewer words than a
    shingle is one shingle, and a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    hashed = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLE_BLOCK):
        part = words[at : at + SHINGLE_BLOCK + shingle - 1]
        runs = zip(*(part[k:] for k in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.fromiter(map(hashed, map(b" ".join, runs)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``(id, fingerprint)`` per row, the fingerprint's 64 bits as a long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), simhash(as_text(text_col)).alias("fingerprint"))


def distance(points: np.ndarray, pivot: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ pivot) & mask).astype(np.int16)


def best_cut(points: np.ndarray, reach: int, mask: np.uint64, rng: np.random.Generator):
    """The (pivot, cut) that leaves the smallest sides, or None when no pivot separates the points."""
    best, least = None, len(points)
    for pivot in rng.choice(points, PIVOTS_TRIED):
        sizes = np.bincount(distance(points, pivot, mask), minlength=65).cumsum()
        for cut in np.unique(np.searchsorted(sizes, np.array([0.35, 0.5, 0.65]) * len(points))):
            inner = sizes[cut]
            outer = len(points) - (sizes[cut - reach] if cut >= reach else 0)
            if max(inner, outer) < least:
                best, least = (pivot, int(cut)), max(inner, outer)
    return best


def plant(sample: np.ndarray, shards: int, reach: int, mask: np.uint64, rng: np.random.Generator) -> list:
    """A vantage-point tree of about ``shards`` leaves as a list of nodes ``(pivot, cut, inner, outer)``;
    a leaf is None.  Children are places in the list."""
    nodes: list = []
    least = max(16, len(sample) // shards)

    def grow(points: np.ndarray) -> int:
        at = len(nodes)
        nodes.append(None)
        cut = best_cut(points, reach, mask, rng) if len(points) > least else None
        if cut:
            far = distance(points, cut[0], mask)
            nodes[at] = (*cut, grow(points[far <= cut[1]]), grow(points[far > cut[1] - reach]))
        return at

    grow(sample)
    return nodes


def shards_of(points: np.ndarray, tree: list, reach: int, mask: np.uint64) -> Iterator[tuple[int, np.ndarray]]:
    """``(leaf, places in points)`` for every leaf that a point belongs to."""
    waiting = [(0, np.arange(len(points)))]
    while waiting:
        at, rows = waiting.pop()
        if not len(rows):
            continue
        if tree[at] is None:
            yield at, rows
            continue
        pivot, cut, inner, outer = tree[at]
        far = distance(points[rows], pivot, mask)
        waiting += [(inner, rows[far <= cut]), (outer, rows[far > cut - reach])]


def near_points(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct points, the place of the smallest one it reaches over links of at
    most ``max_bits`` bits.  The points are split by a tree of their own down to small blocks."""
    every, rng = ~np.uint64(0), np.random.default_rng(len(points))
    left, right = [], []
    waiting = [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        cut = best_cut(points[rows], max_bits, every, rng) if len(rows) > BLOCK_ROWS else None
        if cut:
            far = distance(points[rows], cut[0], every)
            waiting += [rows[far <= cut[1]], rows[far > cut[1] - max_bits]]
            continue
        for at in range(0, len(rows), BLOCK_ROWS):
            some = points[rows[at : at + BLOCK_ROWS]]
            a, b = np.nonzero(np.bitwise_count(some[:, None] ^ points[rows[at:]][None, :]) <= max_bits)
            a, b = a[a < b], b[a < b]
            if len(a):  # a star around each smallest point holds the same groups in fewer links
                star = smallest_labels(a, b, len(rows) - at)
                joined = np.flatnonzero(star != np.arange(len(star)))
                left.append(rows[at + joined])
                right.append(rows[at + star[joined]])
    if not left:
        return np.arange(len(points))
    return smallest_labels(np.concatenate(left), np.concatenate(right), len(points))


def split_large(placed: DataFrame, max_bits: int) -> DataFrame:
    """``placed`` (``half, shard, fingerprint``) with every shard of over ``TASK_ROWS`` rows cut in two,
    again and again, so that the trees grow with the table.

    Each cut is chosen on a sample of its shard.  When the shard's half of the bits can't separate its
    fingerprints, all bits are tried; what no pivot separates stays together.
    """
    every = ~np.uint64(0)

    def choose(sample: pd.DataFrame) -> pd.DataFrame:
        points, half = sample["fingerprint"].to_numpy(np.int64).view(np.uint64), int(sample["half"].iloc[0])
        for mask, reach in ((HALVES[half], max_bits // len(HALVES)), (every, max_bits)):
            found = best_cut(points, reach, mask, np.random.default_rng(len(points)))
            if found:
                far = distance(points, found[0], mask)
                if max((far <= found[1]).mean(), (far > found[1] - reach).mean()) <= SIDE_SHARE:
                    return pd.DataFrame({"half": [half], "shard": sample["shard"].iloc[:1].to_numpy(), "pivot": [found[0].astype(np.int64)],
                                         "cut": found[1], "reach": reach, "mask": [mask.astype(np.int64)]})
        return pd.DataFrame({"half": [], "shard": [], "pivot": [], "cut": [], "reach": [], "mask": []}, dtype=np.int64)

    far = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("pivot")).bitwiseAND(F.col("mask")))
    inner, outer = F.when(far <= F.col("cut"), 1), F.when(far > F.col("cut") - F.col("reach"), 2)
    sides = F.when(F.col("pivot").isNull(), F.array(F.lit(0))).otherwise(F.array_compact(F.array(inner, outer)))
    child = F.when(F.col("side") == 0, F.col("shard")).otherwise(F.xxhash64("shard", "side"))
    while True:
        large = saved(placed.groupBy("half", "shard").count().where(F.col("count") > TASK_ROWS))
        drawn = placed.join(small_side(large), ["half", "shard"]).where(F.rand(7) * F.col("count") < CUT_SAMPLE)
        cuts = large if large.isEmpty() else saved(drawn.groupBy("half", "shard").applyInPandas(
            choose, "half int, shard long, pivot long, cut int, reach int, mask long"))
        if cuts.isEmpty():
            return placed
        placed = saved(placed.join(small_side(cuts), ["half", "shard"], "left")
                       .select("half", "shard", "fingerprint", F.explode(sides).alias("side"))
                       .select("half", child.alias("shard"), "fingerprint"))


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` links that join exactly the fingerprints which chains of near ones join.

    ``distinct`` holds each fingerprint once.  The upper trees are fitted on a bounded sample, every
    fingerprint is placed with them, and shards that are still large are divided further.  No pairs
    are listed, only links to the smallest of a group.
    """
    reach = max_bits // len(HALVES)
    total = distinct.count()
    fitted = bounded_sample(distinct, TREE_SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    shards = int(min(max(1, total // SHARD_ROWS), TREE_SAMPLE // 16))
    trees = [plant(fitted, shards, reach, mask, np.random.default_rng(7)) if len(fitted) else [None] for mask in HALVES]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for half, (tree, mask) in enumerate(zip(trees, HALVES)):
                for leaf, rows in shards_of(points, tree, reach, mask):
                    yield pd.DataFrame({"half": half, "shard": leaf, "fingerprint": points[rows].view(np.int64)})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.unique(shard["fingerprint"].to_numpy(np.int64)).view(np.uint64)
        to = near_points(points, max_bits)
        far = np.flatnonzero(to != np.arange(len(to)))
        return pd.DataFrame({"a": points[far].view(np.int64), "b": points[to[far]].view(np.int64)})

    placed = split_large(saved(distinct.mapInPandas(place, "half int, shard long, fingerprint long")), max_bits)
    return placed.groupBy("half", "shard").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row of ``docs``; other columns are ignored.

    Two texts link when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id that a row reaches over links.  Null and empty texts have
    fingerprint zero and link like any other; null ids are passed over when the smallest is
    sought, and a group of null ids alone has a null ``component_id``.  Repeated rows stay.
    """
    marked = saved(fingerprints(docs, id_col, text_col, shingle))
    firsts = saved(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    groups = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits), "a", "b")
    placed = firsts.join(groups, firsts["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    components = placed.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                       max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest id.

    Rows are told apart by id and text together, so repeated ids with different texts and null
    ids are each judged by their own text, and of rows repeated in full one stays.  Ids are numbers.
    """
    key = free_name(docs, "near_duplicate_key")
    keyed = docs.withColumn(key, F.struct(F.col(id_col).isNull().alias("n"), F.coalesce(F.col(id_col), F.lit(0)).alias("i"),
                                          F.xxhash64(text_col).alias("h")))
    groups = near_duplicates(keyed, key, text_col, shingle, max_bits)
    kept = groups.where(F.col("id") == F.col("component_id")).select(F.col("id").alias(key)).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
