"""Licence notices in documents, found with a suffix automaton of known licence texts.

The automaton accepts every run of words that occurs in some licence text.  A document is streamed
through it word by word, which gives at each word the longest run ending there that some licence
text also holds.  Long runs that follow each other both in the document and in a text are chained
into a span, rated by the share of the text that it covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from termstream.llm.frames import as_text
from termstream.llm.license_texts import NOTICES, PHRASES

#: Bytes that belong to no word become spaces, and A-Z lose their case; other letters are kept as they are.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Words in a run that may be chained, foreign words allowed between two runs, and the share of a text that names its licence.
LEAST_RUN = 3
MOST_GAP = 8
LEAST_COVER = 0.6


def license_words(text: str | None) -> list[bytes]:
    """Runs of digits, a-z and characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class LicenseAutomaton:
    """A generalised suffix automaton over the words of phrases and licence texts.

    State 0 is the start.  ``places[state]`` maps each text that holds the state's runs to the
    position after the first of them; ``phrases[state]`` lists phrases that end such a run.
    """

    def __init__(self, notices: list[tuple[str, str]], phrases: dict[str, str]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, int]] = [{}]
        self.words: dict[bytes, int] = {}
        self.labels = [label for label, _ in notices]
        self.sizes = []
        for number, (_, text) in enumerate(notices):
            self.sizes.append(self.add(license_words(text), number))
        named = {label: license_words(phrase) for label, phrase in phrases.items()}
        for phrase in named.values():
            self.add(phrase, None)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):  # a run's places are also those of its endings
            for text, end in self.places[state].items():
                held = self.places[self.link[state]]
                held[text] = min(end, held.get(text, end))
        self.phrases: list[list[tuple[str, int]]] = [[] for _ in self.next]
        for label, phrase in named.items():
            self.phrases[self.walk(phrase)].append((label, len(phrase)))
        for state in order:
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]

    def add(self, words: list[bytes], text: int | None) -> int:
        last = 0
        for end, word in enumerate(words, 1):
            last = self.extend(last, self.words.setdefault(word, len(self.words) + 1))
            if text is not None:
                self.places[last].setdefault(text, end)
        return len(words)

    def new_state(self, length: int, follows: dict[int, int], link: int) -> int:
        self.next.append(follows)
        self.length.append(length)
        self.link.append(link)
        self.places.append({})
        return len(self.next) - 1

    def extend(self, last: int, word: int) -> int:
        """The state of the run at ``last`` with one more word, made where it is new."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        made = None if known is not None else self.new_state(self.length[last] + 1, {}, 0)
        at = last
        while made is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = made
            at = self.link[at]
        if at < 0:
            return made
        target = self.next[at][word]
        if self.length[target] > self.length[at] + 1:  # only its shorter runs also end here
            whole = target
            target = self.new_state(self.length[at] + 1, dict(self.next[whole]), self.link[whole])
            self.link[whole] = target
            while at >= 0 and self.next[at].get(word) == whole:
                self.next[at][word] = target
                at = self.link[at]
        if made is None:
            return target
        self.link[made] = target
        return made

    def walk(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self.next[state][self.words[word]]
        return state

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int, bool]]:
        """``(position, state, length, ends)`` where the longest run ending at a word has two words or
        more; ``ends`` tells that the run does not go on.  Words that no text holds, or that stand
        alone among such, are passed over."""
        ids = np.fromiter((self.words.get(w, 0) for w in words), np.int32, len(words))
        known = np.flatnonzero(ids)
        known = known[np.isin(known + 1, known) | np.isin(known - 1, known)] if len(known) else known
        state = length = 0
        before, held = -2, None
        for at in known.tolist():
            if at != before + 1:
                state = length = 0
            word = int(ids[at])
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if held:
                yield (*held, length != held[2] + 1 or at != before + 1)
            held = (at, state, length) if length > 1 else None
            before = at
        if held:
            yield (*held, True)

    def scan(self, text: str | None) -> dict:
        """The words of a text, the places ``(start, label)`` of phrases, and the best span of each
        licence text: ``(label, first word, last word, covered share)``."""
        words = license_words(text)
        named, chains, best = [], {}, {}
        for at, state, length, ends in self.statistics(words):
            named += [(at - size + 1, label) for label, size in self.phrases[state] if size <= length]
            if not ends or length < LEAST_RUN:
                continue
            for number, end in self.places[state].items():
                # (first word, last word, end in the licence text, words covered)
                first, last, reached, covered = chains.get(number, (0, -MOST_GAP - 2, 0, 0))
                fresh = min(length, at - last, end - reached)
                if at - length - last > MOST_GAP or fresh <= 0:
                    first, covered, fresh = at - length + 1, 0, length
                chains[number] = (first, at, end, covered + fresh)
                share = min(1.0, (covered + fresh) / self.sizes[number])
                if share > best.get(number, (0, 0, 0.0))[2]:
                    best[number] = (first, at, share)
        spans = [{"label": self.labels[n], "first_word": a, "last_word": b, "covered": c} for n, (a, b, c) in sorted(best.items())]
        return {"n_words": len(words), "phrases": [{"first_word": a, "label": k} for a, k in named], "spans": spans}


def read_license_texts(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """``(label, text)`` of each file in ``folder``, for ``license_scan``; ``gpl-3.0.txt`` has the label ``gpl-3.0``.

    Every worker builds an automaton of all these texts, at about 1 KB a word, so this is meant for
    the full texts of some dozens of licences.  Files without words are left out.
    """
    label = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\.[^.]*$", "")
    files = spark.read.format("binaryFile").load(folder).select(label.alias("label"), F.decode("content", "UTF-8").alias("text"))
    return sorted((r["label"], r["text"]) for r in files.collect() if license_words(r["text"]))


SCAN_TYPE = ("struct<n_words: long, phrases: array<struct<first_word: long, label: string>>, "
             "spans: array<struct<label: string, first_word: long, last_word: long, covered: double>>>")


def license_scan(text_col: str = "text", notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES) -> F.Column:
    """What ``LicenseAutomaton.scan`` finds in each text; null and empty texts have no words and no finds."""

    @F.pandas_udf(SCAN_TYPE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = LicenseAutomaton(notices, phrases)
        for texts in batches:
            yield pd.DataFrame([automaton.scan(t) for t in texts], columns=["n_words", "phrases", "spans"])

    return scan(as_text(text_col))
