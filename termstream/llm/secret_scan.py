"""Secrets in texts: fixed patterns, and strings that look random to a character model.

The patterns find assigned passwords and tokens, cloud access keys and long hexadecimal runs.
Other long strings are judged by two first-order Markov models over characters, one of random
strings and one of ordinary words and identifiers, compared by their log-likelihood ratio.  A key
that is joined to ordinary words, as in a path, is found by the stretch that looks most random.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.llm.frames import as_text, bounded_sample

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_ASSIGNED = 8
ASSIGN_PATTERN = re.compile(ASSIGNED, re.IGNORECASE | re.ASCII)
#: Runs that are long enough: 16 characters with the prefix, and 32 digits.
ACCESS_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")
#: Strings that the character models judge.
LEAST_STRING = 20
STRING_PATTERN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_STRING},}}")

JOINTS = "+/_=-"
CHARACTERS = string.ascii_letters + string.digits + JOINTS
#: Alphabets of common keys and tokens, and the random strings made of each for training.
KEY_ALPHABETS = (string.hexdigits[:16], string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits,
                 string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "_-")
KEYS_PER_ALPHABET = 400
KEY_LENGTH = 40
#: Documents whose strings train the models.
SAMPLE_ROWS = 4000
#: Nats per pair of characters by which a string must look more random than ordinary.
LEAST_RATIO = 1.0
REDACTED = "[secret]"


def labelled_strings(docs: DataFrame, text_col: str = "text", rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(value, secret)`` samples from about ``rows`` documents: strings that the fixed patterns
    find are secrets, and the remaining runs of four or more characters are ordinary."""
    text = as_text(text_col)
    assigned = f"(?i){ASSIGNED}"
    found = F.concat(F.regexp_extract_all(text, F.lit(assigned), F.lit(2)),
                     F.regexp_extract_all(text, F.lit(f"({ACCESS_PATTERN.pattern}|{HEX_PATTERN.pattern})"), F.lit(1)))
    rest = F.regexp_replace(F.regexp_replace(text, assigned, " "), f"{ACCESS_PATTERN.pattern}|{HEX_PATTERN.pattern}", " ")
    words = F.regexp_extract_all(rest, F.lit(r"([A-Za-z0-9+/_=-]{4,})"), F.lit(1))
    sampled = bounded_sample(docs.select(F.col(text_col)), rows).select(found.alias("found"), words.alias("words"))
    return sampled.select(F.explode(F.concat(
        F.transform("found", lambda x: F.struct(x.alias("value"), F.lit(True).alias("secret"))),
        F.transform("words", lambda x: F.struct(x.alias("value"), F.lit(False).alias("secret"))),
        # Ordinary words also come in capitals.
        F.transform("words", lambda x: F.struct(F.upper(x).alias("value"), F.lit(False).alias("secret")))))).select("col.*")


def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each pair of ``CHARACTERS`` stands side by side, in strings that are secrets and in others."""
    place = np.full(256, -1)
    place[[ord(c) for c in CHARACTERS]] = np.arange(len(CHARACTERS))
    for batch in batches:
        for secret, values in batch.groupby("secret")["value"]:
            at = place[np.frombuffer("\n".join(values).encode("utf-8", "surrogatepass"), np.uint8)]
            known = (at[:-1] >= 0) & (at[1:] >= 0)
            n = np.bincount(at[:-1][known] * len(CHARACTERS) + at[1:][known])
            pairs = np.flatnonzero(n)
            yield pd.DataFrame({"secret": secret, "pair": pairs, "n": n[pairs]})


def random_pair_ratios(samples: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of random to ordinary for each pair of characters.

    Pairs are counted in one pass over the strings, and only one count per pair reaches the driver.
    Generated keys are added to the samples of secrets; every pair starts at half a count.
    """
    place = {c: k for k, c in enumerate(CHARACTERS)}
    counts = np.full((2, len(CHARACTERS), len(CHARACTERS)), 0.5)
    pairs = samples.where("value is not null and secret is not null").mapInPandas(count_pairs, "secret boolean, pair long, n long")
    for secret, pair, n in pairs.groupBy("secret", "pair").agg(F.sum("n")).collect():
        counts[int(secret)].flat[pair] += n
    rng = random.Random(11)
    for alphabet in KEY_ALPHABETS:
        for _ in range(KEYS_PER_ALPHABET):
            key = rng.choices(alphabet, k=KEY_LENGTH)
            for a, b in zip(key, key[1:]):
                counts[1, place[a], place[b]] += 1
    likely = np.log(counts / counts.sum(axis=2, keepdims=True))
    return likely[1] - likely[0]


class SecretFinder:
    """Finds the spans of secrets in one text at a time."""

    def __init__(self, ratios: np.ndarray, least_ratio: float = LEAST_RATIO):
        self.ratios, self.least_ratio = ratios, least_ratio
        self.places = np.zeros(128, np.int64)
        self.places[[ord(c) for c in CHARACTERS]] = np.arange(len(CHARACTERS))
        # What each pair adds to a stretch.  Pairs with a joint never speak for a key: joints are rare
        # in ordinary text, so a path of short words would look random by its slashes alone.
        self.gains = ratios - least_ratio
        joints = self.places[[ord(c) for c in JOINTS]]
        self.gains[joints] = np.minimum(self.gains[joints], -0.01)
        self.gains[:, joints] = np.minimum(self.gains[:, joints], -0.01)

    def random_parts(self, value: str) -> list[tuple[int, int]]:
        """``(start, end)`` of the parts of a string that look random: all of it if its mean ratio per
        pair of characters is high enough, else each stretch whose mean is, up to the next joints."""
        at = self.places[np.frombuffer(value.encode("ascii"), np.uint8)]
        if self.ratios[at[:-1], at[1:]].mean() >= self.least_ratio:
            return [(0, len(value))]
        total = np.concatenate(([0.0], np.cumsum(self.gains[at[:-1], at[1:]])))
        found, left = [], [(0, len(value))]
        while left:
            first, last = left.pop()
            if last - first < LEAST_STRING:
                continue
            sums = total[first:last]
            best = sums[LEAST_STRING - 1 :] - np.minimum.accumulate(sums[: 1 - LEAST_STRING])
            k = int(best.argmax())
            if best[k] < 0:
                continue
            start, end = first + int(sums[: k + 1].argmin()), first + k + LEAST_STRING
            while start > first and value[start - 1] not in JOINTS:
                start -= 1
            while end < last and value[end] not in JOINTS:
                end += 1
            found.append((start, end))
            left += [(first, start), (end, last)]
        return found

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """``(start, end, kind)`` in code points by start, then by kind as in ``KINDS``.

        What the fixed patterns find is not listed a second time; the rest of its string is judged by itself.
        """
        text = text or ""
        found = []
        if ":" in text or "=" in text:
            found += [(*m.span(), 0) for m in ASSIGN_PATTERN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
        if "AKIA" in text:
            found += [(*m.span(), 1) for m in ACCESS_PATTERN.finditer(text)]
        if STRING_PATTERN.search(text):  # a run of 32 hexadecimal digits lies in such a string
            found += [(*m.span(), 2) for m in HEX_PATTERN.finditer(text)]
            done, rest = 0, []
            for start, end, _ in sorted(found):
                rest += [text[done:start], " " * (end - max(start, done))]
                done = max(done, end)
            for m in STRING_PATTERN.finditer("".join([*rest, text[done:]])):
                found += [(m.start() + a, m.start() + b, 3) for a, b in self.random_parts(m[0])]
        return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]

    def redact(self, text: str | None) -> str | None:
        """The text with each run of overlapping spans replaced by a fixed mark."""
        done, parts = 0, []
        for start, end, _ in self.spans(text):
            if start >= done:
                parts += [text[done:start], REDACTED]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text


def secret_spans(ratios: np.ndarray, text_col: str = "text") -> F.Column:
    """An array of ``(start, end, kind)`` per text; null and empty texts have none."""

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = SecretFinder(ratios)
        for texts in batches:
            yield pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in finder.spans(t)] for t in texts], dtype=object)

    return find(as_text(text_col))


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with secrets masked in the text, all rows and columns kept; null texts stay null.

    A length column ``n_chars`` follows the new text.
    """
    ratios = random_pair_ratios(labelled_strings(docs, text_col))

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = SecretFinder(ratios)
        for texts in batches:
            yield texts.map(finder.redact, na_action="ignore")

    masked = docs.withColumn(text_col, redact(F.col(text_col)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)
