"""Benchmark passages inside documents, found by SimHash fingerprints of item-sized windows.

A window of a document is compared with the benchmark items of its own size.  Fingerprints are
cut into blocks; two fingerprints that differ in at most ``RADIUS`` bits differ in few bits in some
block, so looking up each block with its near values finds every such item.  What is found is
verified by the exact similarity of the weighted word shingles.

A window can only reach the needed similarity when that share of its shingles occurs somewhere in
the benchmark.  Windows that fall short of this bound are not fingerprinted, which loses nothing
and leaves ordinary text cheap to scan.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.llm.frames import as_text

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Fingerprints are cut into so many blocks; within the radius, some block differs in 2 bits at most.
BLOCKS = 8
RADIUS = 3 * BLOCKS - 1
#: Benchmark items that one scan of the documents carries.
ITEMS_PER_SCAN = 50_000


def shingle_hashes(words: list[str]) -> np.ndarray:
    """A stable 64-bit hash of each run of five words."""
    runs = (" ".join(words[k : k + SHINGLE_WORDS]) for k in range(len(words) - SHINGLE_WORDS + 1))
    return np.fromiter(map(xxhash.xxh64_intdigest, runs), np.uint64)


def window_fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of each run of ``size`` shingles."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits(2 * (sums[size:] - sums[:-size]) > size, axis=1, bitorder="little").view(np.uint64)[:, 0]


def quick_hashes(words: list[str]) -> np.ndarray:
    """A cheap hash of each run of five words, good within one process only."""
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = len(words) - SHINGLE_WORDS + 1
    mixed = each[:runs]
    for k in range(1, SHINGLE_WORDS):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[k : k + runs]
    return mixed


class BenchmarkIndex:
    """Benchmark items by number of shingles, with block tables of their fingerprints."""

    def __init__(self, texts: list[str], least: float = LEAST_SIMILARITY):
        self.least = least
        self.shingles: dict[int, Counter] = {}
        self.prints: dict[int, np.uint64] = {}
        self.tables: dict[int, dict] = defaultdict(lambda: defaultdict(list))
        self.short: dict[str, list[tuple[list[str], int]]] = defaultdict(list)  # items without a shingle, by first word
        known = [np.empty(0, np.uint64)]
        bytes_near = [[v for v in range(256) if (v ^ b).bit_count() <= RADIUS // BLOCKS] for b in range(256)]
        for item, text in enumerate(texts):
            words = WORD.findall((text or "").lower())
            if len(words) < SHINGLE_WORDS:
                if words:
                    self.short[words[0]].append((words, item))
                continue
            hashes = shingle_hashes(words)
            known.append(quick_hashes(words))
            self.shingles[item] = Counter(hashes.tolist())
            self.prints[item] = window_fingerprints(hashes, len(hashes))[0]
            for block, value in enumerate(int(self.prints[item]).to_bytes(8, "little")):
                for near in bytes_near[value]:
                    self.tables[len(hashes)][block, near].append(item)
        self.known = np.unique(np.concatenate(known))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True
        self.smallest = min(self.tables, default=0)

    def near_items(self, size: int, fingerprint: np.uint64) -> list[tuple[int, int]]:
        """``(item, bits)`` of the items of a size whose fingerprints lie within the radius."""
        table = self.tables[size]
        found = {i for key in enumerate(int(fingerprint).to_bytes(8, "little")) for i in table.get(key, ())}
        bits = ((i, int(self.prints[i] ^ fingerprint).bit_count()) for i in found)
        return [(i, b) for i, b in bits if b <= RADIUS]

    def short_matches(self, words: list[str]) -> list[tuple[int, int, int, int, float]]:
        """The items of fewer than ``SHINGLE_WORDS`` words that stand word for word among ``words``."""
        found = {}
        for at in [k for k, word in enumerate(words) if word in self.short] if self.short else []:
            for item_words, item in self.short[words[at]]:
                if item not in found and words[at : at + len(item_words)] == item_words:
                    found[item] = (item, at, len(item_words), 0, 1.0)
        return list(found.values())

    def matches(self, text: str | None) -> list[tuple[int, int, int, int, float]]:
        """``(item, first word, words, differing bits, similarity)``: the best window of each item
        that the text holds, the earliest of equals."""
        words = WORD.findall((text or "").lower())
        return sorted(self.short_matches(words) + self.long_matches(words))

    def long_matches(self, words: list[str]) -> list[tuple[int, int, int, int, float]]:
        """The best window of each item that has shingles."""
        if not self.tables or len(words) < SHINGLE_WORDS:
            return []
        quick = quick_hashes(words)
        held = self.maybe[quick >> np.uint64(44)]
        if np.count_nonzero(held) < self.least * self.smallest:
            return []
        places = np.flatnonzero(held)
        known_at = np.minimum(np.searchsorted(self.known, quick[places]), len(self.known) - 1)
        held[places] = self.known[known_at] == quick[places]
        sums = np.concatenate([[0], np.cumsum(held)])
        best: dict[int, tuple] = {}
        for size in self.tables:
            span = min(size, len(quick))  # a text shorter than the item is one window
            shared = sums[span:] - sums[:-span]
            for first in self.runs(np.flatnonzero(shared >= math.ceil(self.least * size - 1e-9))):
                low, high = int(first[0]), int(first[-1]) + span
                hashes = shingle_hashes(words[low : high + SHINGLE_WORDS - 1])
                prints = window_fingerprints(hashes, span)
                for at in first.tolist():
                    window = None
                    for item, bits in self.near_items(size, prints[at - low]):
                        if item in best and best[item][4] == 1.0:
                            continue
                        window = window or Counter(hashes[at - low : at - low + span].tolist())
                        both = (window & self.shingles[item]).total()
                        alike = both / (span + size - both)
                        if alike >= self.least and (item not in best or alike > best[item][4]):
                            best[item] = (item, at, span + SHINGLE_WORDS - 1, bits, alike)
        return list(best.values())

    @staticmethod
    def runs(places: np.ndarray) -> list[np.ndarray]:
        """The places cut into runs of neighbours."""
        return np.split(places, np.flatnonzero(np.diff(places) > 1) + 1) if len(places) else []


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> list[list[tuple]]:
    """The distinct benchmark items in blocks that one scan can carry.  A benchmark is a query set
    held against the documents, so its texts go to every task, never the other way round."""
    items = benchmark.select(id_col, text_col).where(F.col(text_col).isNotNull()).distinct()
    rows = sorted((tuple(r) for r in items.toLocalIterator()), key=lambda r: (r[0] is None, r))
    return [rows[k : k + ITEMS_PER_SCAN] for k in range(0, len(rows), ITEMS_PER_SCAN)] or [[]]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                      text_col: str = "text", least: float = LEAST_SIMILARITY) -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, bits, similarity)``: each benchmark item that a
    document holds, with its most similar window.

    Words are runs of letters, digits and underscores without regard to case.  Items below five
    words have no shingle and match where their words stand exactly; null and empty texts match
    nothing.  Repeated documents each have their rows; repeated items count once.
    """
    columns = ("item_id", "first_word", "n_words", "bits", "similarity")
    item_type = benchmark.schema[item_id].dataType.simpleString()

    def scan(items: list[tuple]) -> DataFrame:
        @F.pandas_udf(f"array<struct<item_id: {item_type}, first_word: long, n_words: long, bits: int, similarity: double>>")
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = BenchmarkIndex([text for _, text in items], least)
            for texts in batches:
                yield pd.Series([[dict(zip(columns, (items[m[0]][0], *m[1:]))) for m in index.matches(text)] for text in texts], dtype=object)

        return docs.select(F.col(doc_id).alias("doc_id"), F.inline(search(as_text(text_col))))

    first, *rest = map(scan, item_blocks(benchmark, item_id, text_col))
    for part in rest:
        first = first.unionByName(part)
    return first


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text_col: str = "text",
                      least: float = LEAST_SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, columns unchanged."""

    def clean(items: list[tuple]) -> F.Column:
        @F.pandas_udf("boolean")
        def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = BenchmarkIndex([text for _, text in items], least)
            for texts in batches:
                yield pd.Series([not index.matches(t) for t in texts], dtype=bool)

        return judge(as_text(text_col))

    for items in item_blocks(benchmark, item_id, text_col):
        docs = docs.where(clean(items))
    return docs
