"""Quality scores from compression: does a text look more like good or like bad labelled text?

Two zstandard dictionaries are built, one from good and one from bad labelled texts.  A text is
compressed with each, block by block; the difference of the two sizes, per byte of text, is
calibrated into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.llm.frames import as_text

#: Labelled texts sampled per class.
SAMPLE_ROWS = 4000
#: Of those, the texts per class that the dictionaries are built from, and the length of the passage
#: that each gives; the rest calibrate, with their whole texts.
DICTIONARY_ROWS = 1500
PASSAGE_CHARS = 4000
DICTIONARY_BYTES = 1 << 18
LEVEL = 3
#: Bytes of text compressed at a time.  Later in a long frame the text's own words replace the
#: dictionary's, so each block starts from the dictionary alone and all parts of a text count alike.
BLOCK_BYTES = 4000
ACCEPTED_SCORE = 0.3
#: Chance of being wrong that is left to the most and the least likely texts of the sample.
DOUBT = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for good and bad text, and the ``chances`` of being good at some size ``differences``.

    Without dictionaries (a class has no labelled text) every text scores ``share``.
    """

    good: bytes = b""
    bad: bytes = b""
    differences: tuple[float, ...] = ()
    chances: tuple[float, ...] = ()
    share: float = 1.0

    def scorer(self):
        """A function from texts to scores; building it digests the dictionaries once."""
        if not self.good:
            return lambda texts: np.full(len(texts), self.share)
        difference = size_difference(self.good, self.bad)
        return lambda texts: np.interp(np.fromiter(map(difference, texts), float, len(texts)), self.differences, self.chances)


def size_difference(good: bytes, bad: bytes):
    """Bytes that the good dictionary saves over the bad one, per byte of text."""
    sizes = []
    for held in (good, bad):
        words = zstandard.ZstdCompressionDict(held)
        words.precompute_compress(level=LEVEL)
        sizes.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False).compress)

    def difference(text: str | None) -> float:
        data = (text or "").encode("utf-8", "surrogatepass")
        blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        return sum(len(sizes[1](b)) - len(sizes[0](b)) for b in blocks) / (len(data) + 1)

    return difference


def dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves when they are too few to train on."""
    samples = [t.encode("utf-8", "surrogatepass") for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:DICTIONARY_BYTES].ljust(8, b" ")


def fit_curve(seen: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """The rising curve that comes closest to ``good``, as points (isotonic regression): neighbours
    are pooled until the share of good texts rises from each pool to the next."""
    place = np.unique(seen, return_inverse=True)[1]
    pools: list[np.ndarray] = []  # weight of good texts, weight, weighted difference
    for pool in np.c_[np.bincount(place, weight * good), np.bincount(place, weight), np.bincount(place, weight * seen)]:
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    # No text is certain, and beyond the outermost pools the curve goes on rising to keep texts apart.
    return ((-1.0, *(float(p[2] / p[1]) for p in pools), 1.0),
            (0.0, *(float(DOUBT + (1 - 2 * DOUBT) * p[0] / p[1]) for p in pools), 1.0))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """A model from the labelled rows of ``docs``: ``labels`` holds ids with label 1 (good) or 0.

    At most ``SAMPLE_ROWS`` texts per class are learned from.  Of these the driver gets passages of
    ``DICTIONARY_ROWS`` texts, taken from any place in them, and one number for each other text.
    Ids that are null, that have other labels or both labels are not learned from.
    """
    texts = docs.select(F.col(id_col).alias("id"), as_text(text_col).alias("text"))
    judged = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("good"), F.max(label_col).alias("_most"))
              .where(F.col("good") == F.col("_most")).select("id", "good").join(texts.select("id"), "id", "left_semi"))
    totals = {r["good"]: r["count"] for r in judged.groupBy("good").count().collect()}
    if len(totals) < 2:
        return QualityModel(share=float(next(iter(totals), 1)))
    picked = []
    for label, total in totals.items():
        # The ids with the least hashes are the same sample on every run.
        rows = judged.where(F.col("good") == label).orderBy(F.xxhash64("id", F.lit(SAMPLE_ROWS)), "id").limit(SAMPLE_ROWS).collect()
        cut = min(DICTIONARY_ROWS, (2 * len(rows) + 2) // 3)
        picked += [(r["id"], label, k < cut, k >= cut or cut == len(rows)) for k, r in enumerate(rows)]
    id_type = judged.schema["id"].dataType.simpleString()
    sample = docs.sparkSession.createDataFrame(picked, f"id {id_type}, good int, trains boolean, calibrates boolean")

    def learned(role: str, value: F.Column) -> pd.DataFrame:
        """One value per sampled id; the sample is at most twice SAMPLE_ROWS ids."""
        rows = texts.join(F.broadcast(sample.where(role)), "id")
        return rows.select("id", "good", value.alias("value")).groupBy("id", "good").agg(F.min("value").alias("value")).toPandas().sort_values("id")

    spare = F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0))
    start = 1 + F.pmod(F.xxhash64("id"), spare + 1).cast("int")
    passages = learned("trains", F.col("text").substr(start, F.lit(PASSAGE_CHARS)))
    good, bad = (dictionary(list(passages["value"][passages["good"] == k])) for k in (1, 0))

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measure = size_difference(good, bad)
        for part in batches:
            yield part.map(measure).astype(float)

    held = learned("calibrates", difference("text"))
    label = held["good"].to_numpy(float)
    # Each class weighs what it does among all labels, however many of it were sampled.
    weight = np.where(label == 1, totals[1] / max(label.sum(), 1), totals[0] / max((1 - label).sum(), 1))
    return QualityModel(good, bad, *fit_curve(held["value"].to_numpy(), label, weight))


def quality_score(model: QualityModel, text_col: str = "text") -> F.Column:
    """The probability from 0 to 1 that a text is good; null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield pd.Series(scorer(texts), dtype=float)

    return score(as_text(text_col))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = ACCEPTED_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, columns unchanged."""
    return docs.where(quality_score(fit_quality(docs, labels)) >= least)
