"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

The words form two tries, one of their beginnings and one of their endings.  Cut open before a letter, a
word is a pair of nodes (beginning, ending); leave that letter out, and it is another such pair.  Two words of one
length that differ in one letter share a pair with a letter left out, and a word without some
letter of a longer one is a pair of the latter.  So neighbours meet by equal pairs of integers, all of
them and no others, and no word is compared with the vocabulary.

Node numbers are hashes of the parent's number and the letter, so tasks agree on them without sharing a
trie.  The trie's edges are then checked: if two nodes had one number, all are numbered anew.
"""

from __future__ import annotations

import string
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termstream.llm.frames import saved
from termstream.operators.counts import global_positions

#: Letters, with those of Latin-1.
WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_USES = 3
#: How much more often a word's form must occur than the word itself.
FORM_FACTOR = 2
#: Words of so many letters in all are numbered at once.
LETTERS_AT_ONCE = 1 << 20
#: A word cut open at one place: the trie nodes of its beginning and its ending there, each with the node's
#: parent and the letter in between.  Roots have parent 0 and letter 0.
PLACES = "rank long, beginning long, shorter long, before long, ending long, rest long, letter long"


def word_counts(docs: DataFrame, text: str = "text", pattern: str = WORD) -> DataFrame:
    """``(word, n)`` for each word of the texts, with A-Z lower-cased; null texts have none."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(pattern), 0)).alias("word"))
    counted = runs.groupBy("word").agg(F.count(F.lit(1)).alias("n"))  # fewer words are left to lower-case
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return counted.groupBy(lower.alias("word")).agg(F.sum("n").alias("n"))


def node_numbers(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int, bits: int = 64) -> np.ndarray:
    """The trie nodes on the way through each word, its root included, one word after another.

    Word k is ``letters[starts[k]:][:sizes[k]]``, and its nodes start at ``starts[k] + k``.
    """
    nodes = np.empty(len(letters) + len(sizes), np.uint64)
    order = np.argsort(-sizes, kind="stable")
    at = starts[order] + order
    number = np.full(len(sizes), seed, np.uint64)
    nodes[at] = number
    longer = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")  # words with more than d letters
    for depth, words in enumerate(longer):
        number = number[:words] * np.uint64(0x9E3779B97F4A7C15) + letters[starts[order[:words]] + depth] + np.uint64(1)
        for shift in (32, 29):
            number = (number ^ number >> np.uint64(shift)) * np.uint64(0xD6E8FEB86659FD93)
        number = (number ^ number >> np.uint64(32)) >> np.uint64(64 - bits)
        nodes[at[:words] + depth + 1] = number
    return nodes


def cut_words(ranks: np.ndarray, words: list[str], seed: int, bits: int = 64) -> dict[str, np.ndarray]:
    """Every word at every place, before each letter and behind the last (see ``PLACES``)."""
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    letters = 1 + np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    beginning = node_numbers(letters, starts, sizes, seed, bits)
    # Endings are the nodes of the words read backwards, which also turns the words' order around.
    ending = node_numbers(letters[::-1], (len(letters) - starts - sizes)[::-1], sizes[::-1], seed, bits)[::-1]
    first = starts + np.arange(len(words))
    letter = np.insert(letters, starts + sizes, 0)
    shorter, rest = np.append(np.uint64(0), beginning[:-1]), np.append(ending[1:], np.uint64(0))
    shorter[first] = rest[first + sizes] = 0
    return {"rank": np.repeat(ranks, sizes + 1), "beginning": beginning, "shorter": shorter, "before": np.append(np.uint64(0), letter[:-1]),
            "ending": ending, "rest": rest, "letter": letter}


def number_tries(words: DataFrame, bits: int = 64) -> DataFrame:
    """``cut_words`` of all ``words`` ``(rank, word)``, with numbers that no two nodes of a trie share."""
    for seed in count(1):
        def cut(batches, seed=seed):
            for batch in batches:
                ranks, texts = batch["rank"].to_numpy(), batch["word"].to_pylist()
                parts = np.cumsum([len(t) for t in texts]) // LETTERS_AT_ONCE
                for part in np.unique(parts):
                    chosen = np.flatnonzero(parts == part)
                    found = cut_words(ranks[chosen], [texts[k] for k in chosen], seed, bits)
                    yield pa.RecordBatch.from_pydict({name: pa.array(values.astype(np.int64)) for name, values in found.items()})

        places = saved(words.select("rank", "word").mapInArrow(cut, PLACES))
        edges = places.selectExpr("stack(2, 'beginnings', beginning, shorter, before, 'endings', ending, rest, letter) as (trie, node, parent, letter)")
        ends = [f(c).alias(f"{f.__name__}_{c}") for c in ("parent", "letter") for f in (F.min, F.max)]
        shared = edges.groupBy("trie", "node").agg(*ends).where("min_parent != max_parent or min_letter != max_letter")
        if shared.isEmpty():
            return places


def near_words(words: DataFrame, bits: int = 64) -> DataFrame:
    """``(rank, n_near, best)`` for each of ``words`` ``(rank, word)``, which are distinct, that has words near
    it: their number, and the least rank among them."""
    cut = "stack(2, ending, false, false, rest, nullif(letter > 0, false), letter <> before) as (ending, gap, fresh)"
    pairs = number_tries(words, bits).selectExpr("rank", "beginning", cut).where("gap is not null").repartition("beginning", "ending")
    # At most one word is whole at a pair, and the others have a letter left out there.  Of equal letters in a row
    # only the first counts as left out when word lengths differ, so that no two words meet twice.
    pair = Window.partitionBy("beginning", "ending")
    alike = Window.partitionBy("beginning", "ending", "gap").orderBy("rank")
    met = pairs.select(
        "rank", "gap", "fresh",
        F.max(F.when(~F.col("gap"), F.col("rank"))).over(pair).alias("whole"),
        F.count(F.when(F.col("gap"), 1)).over(pair).alias("gaps"),
        F.count(F.when(F.col("fresh"), 1)).over(pair).alias("longer"),
        F.min(F.when(F.col("fresh"), F.col("rank"))).over(pair).alias("best_longer"),
        F.when(F.first("rank").over(alike) < F.col("rank"), F.first("rank").over(alike)).otherwise(F.lead("rank").over(alike)).alias("best_gap"))
    shorter = F.when(F.col("fresh"), F.col("whole"))
    near = F.when(F.col("gap"), F.col("gaps") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("longer"))
    best = F.when(F.col("gap"), F.least("best_gap", shorter)).otherwise(F.col("best_longer"))
    return (met.select("rank", near.alias("near"), best.alias("best")).where("near > 0")
            .groupBy("rank").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(rank, root)`` for ``forms`` ``(rank, form)``: the last form that is reached from each.

    A form is used at least twice as often as its word, so chains are short; each round doubles the
    steps taken."""
    reached = saved(forms.select("rank", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("rank").alias("root"), F.col("root").alias("beyond"))
        step = saved(reached.join(further, "root", "left").select("rank", F.coalesce("beyond", "root").alias("root"), "beyond"))
        if step.where("beyond is not null").isEmpty():
            return step.drop("beyond")
        reached = step.drop("beyond")


def spelling_forms(counts: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for each word of ``counts`` ``(word, n)``, whose words are distinct.

    ``n_near`` words differ from it by one letter.  Its ``form`` is the most frequent of them, in
    ties the first by code points, if that occurs at least ``factor`` times as often, and ``root`` is the last
    form reached from form to form, or the word itself.
    """
    ranked = global_positions(counts.where("word != ''").select("word", "n"), [F.col("n").desc(), F.col("word").asc()])
    ranked = ranked.withColumnRenamed("position", "rank")
    others = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = saved(ranked.join(near_words(ranked), "rank", "left").join(others, "best", "left")
                 .withColumn("formed", F.coalesce(F.col("form_n") >= factor * F.col("n"), F.lit(False))))
    roots = last_forms(near.where("formed").select("rank", F.col("best").alias("form")))
    named = roots.join(ranked.select(F.col("rank").alias("root"), F.col("word").alias("root_word")), "root")
    return near.join(named, "rank", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("formed"), F.col("form")).alias("form"),
        F.when(F.col("formed"), F.col("form_n")).alias("form_n"), F.coalesce("root_word", "word").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """``spelling_forms`` of the words of ``LEAST_LETTERS`` letters or more that the texts use ``LEAST_USES`` times or more."""
    return spelling_forms(word_counts(docs, text).where((F.char_length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_USES)))
