"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.sources.workdirs import ensure_checkpoint_dir


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet (Spark compares names without case)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later steps do not redo its work
    and a lost executor costs a read, not a recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def bounded_sample(df: DataFrame, rows: int, seed: int = 42) -> DataFrame:
    """About ``rows`` seeded rows of ``df``, or all of them when it has fewer.  Each row is drawn by
    itself, so the number strays from ``rows`` by a few times its square root."""
    total = df.count()
    return df.sample(False, rows / total, seed) if total > rows else df


def small_side(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``rows`` (narrow) rows; beyond that Spark
    joins it by shuffling.  ``df`` should be saved, as it is counted here."""
    return F.broadcast(df) if df.count() <= rows else df


def smallest_labels(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For points 0..n-1 joined by ``left[k] - right[k]``, the smallest point each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def as_text(column) -> F.Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def lower_ascii(text: F.Column) -> F.Column:
    """``text`` with only A-Z lower-cased."""
    plain = F.octet_length(text) == F.char_length(text)  # all ASCII, which the quicker function can take
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
