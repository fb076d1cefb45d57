"""Approximate aggregates with bounded memory, mergeable across tasks and micro-batches.

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``); at small cardinalities the
  sketch keeps exact coupons, so small groups are counted exactly;
* heavy hitters use Misra-Gries summaries: each task keeps at most ``capacity`` counters, and the
  summed summaries under-count any word by at most ``total / (capacity + 1)``.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.sources.workdirs import ensure_checkpoint_dir

# log2 of the HLL sketch's bucket count: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14

# Functions of this module run inside Python workers; ship them by value so workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Approximate distinct count of a column as a sketch aggregate."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("long")


def _misra_gries(capacity: int):
    def summarize(batches):
        counters: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            vc = pdf["word"].value_counts()
            for w, c in vc.items():
                counters[w] = counters.get(w, 0) + int(c)
            if len(counters) > capacity:
                counters = _shrink(counters, capacity)
        # The task's row count travels with its summary under a null word.
        words = [*counters.keys(), None]
        yield pd.DataFrame({"word": pd.Series(words, dtype=object), "est": [*counters.values(), rows]})

    return summarize


def _shrink(counters: dict, capacity: int) -> dict:
    # Subtract the (capacity + 1)-th largest count from every counter and keep the positive ones.
    cut = sorted(counters.values(), reverse=True)[capacity]
    return {w: c - cut for w, c in counters.items() if c > cut}


def heavy_hitters(words: DataFrame, share: float = 0.001, error: float = 0.0005) -> DataFrame:
    """``(word, est_count)`` for every word with at least ``share`` of all rows.

    One pass: each task summarizes its rows into at most ``capacity`` counters plus its row count;
    the summed summaries (at most ``capacity`` rows per task) give the total and the estimates.
    Estimates lie within ``error * total`` below the true count, and every returned word has a
    true count of at least ``(share - error) * total``.
    """
    capacity = int(math.ceil(1.0 / error))
    ensure_checkpoint_dir(words.sparkSession)
    summaries = words.select("word").mapInPandas(_misra_gries(capacity), "word string, est long")
    merged = summaries.groupBy("word").agg(F.sum("est").cast("long").alias("est_count")).checkpoint()
    total_row = merged.filter(F.col("word").isNull()).first()
    total = total_row["est_count"] if total_row else 0
    slack = total / (capacity + 1)
    return merged.filter(F.col("word").isNotNull() & (F.col("est_count") >= F.lit(share * total - slack)))
