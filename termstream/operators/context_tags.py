"""Tagging words by the words around them, with a hidden Markov model limited by the lexicon.

Words with the same possible tags form a class; those that the lexicon lacks are classed by their ending.  The
model has the chances of a tag after another and of a class under a tag.  Both are learned from one table,
counted in one pass: how often classes stand next to each other.  Its size depends on the lexicon's
tags and not on the comments.  The best tags of a comment are then found by dynamic programming.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.functions.tags import rule_tag
from termstream.functions.text import word_array
from termstream.sources.workdirs import ensure_checkpoint_dir

#: The class and the tag of what is before the first word and behind the last.
EDGE = "#"
UNKNOWN = "?"
ROUNDS = 100


@dataclass
class TagModel:
    tags: list[str]
    classes: dict[str, int]
    follows: np.ndarray  # log chance of a tag (column) after another (row)
    shows: np.ndarray  # log chance of a class (row) under a tag (column); minus infinity if it can't have it


def possible_tags(lexicon: DataFrame) -> DataFrame:
    """``(word, tags)``: all tags that any row of exactly that word has, sorted; words without a tag are left out."""
    tags = lexicon.where("word is not null").select("word", F.explode("pos_tags").alias("tag")).where("tag is not null")
    return tags.groupBy("word").agg(F.array_sort(F.collect_set("tag")).alias("tags"))


def classed_comments(comments: DataFrame, tags: DataFrame) -> DataFrame:
    """``(comment_id, words)`` for current ``comments`` with words: ``(pos, word, class)`` in order."""
    words = comments.select("comment_id", F.posexplode(word_array(F.col("body"))).alias("pos", "word"))
    classed = words.join(tags, "word", "left").withColumn(
        "class", F.coalesce(F.array_join("tags", " "), F.concat(F.lit(UNKNOWN), rule_tag(F.col("word")))))
    return classed.groupBy("comment_id").agg(F.array_sort(F.collect_list(F.struct("pos", "word", "class"))).alias("words"))


def fit_tags(pairs: list[tuple[str, str, int]], endings: list[tuple[str, str, int]]) -> TagModel:
    """The model that makes the counted ``pairs`` of neighbouring classes likeliest, by expectation maximisation.

    ``endings`` say how many lexicon words of each unknown class have each tag, which is where the
    search begins for words that the lexicon lacks.
    """
    tags = sorted({tag for _, tag, _ in endings}) + [EDGE]
    classes = {name: k for k, name in enumerate(sorted({c for pair in pairs for c in pair[:2]}))}
    start = np.zeros((len(classes), len(tags)))
    for name, k in classes.items():
        if name.startswith(UNKNOWN):
            start[k, :-1] = 1
            for ending, tag, n in endings:
                start[k, tags.index(tag)] += n * (ending == name)
        else:
            start[k, [tags.index(tag) for tag in name.split(" ")]] = 1
    left, right = (np.array([classes[pair[side]] for pair in pairs]) for side in (0, 1))
    n = np.array([pair[2] for pair in pairs], float)
    start /= start.sum(1, keepdims=True)
    shows = start * np.bincount(left, n, len(classes))[:, None]
    together = np.ones((len(tags), len(tags)))
    for _ in range(ROUNDS):
        shows = shows / np.maximum(shows.sum(0), 1e-300)
        together = together / together.sum()
        chance = shows[left][:, :, None] * together * shows[right][:, None, :]
        chance *= (n / np.maximum(chance.sum((1, 2)), 1e-300))[:, None, None]
        together = chance.sum(0) + 0.01  # no tag is ruled out after another
        shows = 1e-6 * start  # nor a possible one for a class
        np.add.at(shows, left, chance.sum(2))
        np.add.at(shows, right, chance.sum(1))
    with np.errstate(divide="ignore"):
        return TagModel(tags, classes, np.log(together / together.sum(1, keepdims=True)), np.log(shows / shows.sum(0)))


def best_tags(model: TagModel, texts: list[np.ndarray]) -> list[np.ndarray]:
    """The likeliest tags of each text, given by its classes; all texts advance together, a word at a time."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    sizes = np.array([len(texts[k]) for k in order])
    edge, score, back = len(model.tags) - 1, None, []
    for at in range(sizes[0] if len(order) else 0):
        going = int((sizes > at).sum())
        shown = model.shows[[texts[k][at] for k in order[:going]]]
        if score is None:
            score = np.array(model.follows[edge] + shown)
            continue
        ways = score[:going, :, None] + model.follows
        back.append(ways.argmax(1).astype(np.int16))
        score[:going] = ways.max(1) + shown
    found = [np.zeros(len(text), np.int64) for text in texts]
    for row, k in enumerate(order):
        if len(texts[k]):
            tag = int((score[row] + model.follows[:, edge]).argmax())
            for at in range(len(texts[k]) - 1, 0, -1):
                found[k][at] = tag
                tag = back[at - 1][row, tag]
            found[k][0] = tag
    return found


def tag_in_context(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(comment_id, pos, word, pos_tag)`` for each word of current ``comments`` ``(comment_id, body)``.

    A word's tag is one of those that the lexicon gives it, or any of the lexicon's if it gives none.
    Without any tag in the lexicon, all tags are null.
    """
    ensure_checkpoint_dir(comments.sparkSession)
    tags = possible_tags(lexicon)
    texts = classed_comments(comments, tags).checkpoint()
    ending = F.concat(F.lit(UNKNOWN), rule_tag(F.col("word"))).alias("class")
    endings = [tuple(r) for r in tags.select(ending, F.explode("tags").alias("tag")).groupBy("class", "tag").count().collect()]
    rows = texts.select("comment_id", "words")
    if not endings:
        return rows.select("comment_id", F.explode("words").alias("w")).select("comment_id", "w.pos", "w.word", F.lit(None).cast("string").alias("pos_tag"))
    classes, edge = F.transform("words", lambda w: w["class"]), F.array(F.lit(EDGE))
    pairs = rows.select(F.explode(F.arrays_zip(F.concat(edge, classes).alias("left"), F.concat(classes, edge).alias("right"))).alias("p"))
    model = fit_tags([tuple(r) for r in pairs.groupBy("p.left", "p.right").count().collect()], endings)

    @F.pandas_udf("array<string>")
    def tagged(texts: pd.Series) -> pd.Series:
        found = best_tags(model, [np.array([model.classes[c] for c in text], np.int64) for text in texts])
        return pd.Series([[model.tags[t] for t in text] for text in found], dtype=object)

    done = rows.withColumn("tags", tagged(classes))
    return done.select("comment_id", F.explode(F.zip_with("words", "tags", lambda w, t: F.struct(
        w["pos"].alias("pos"), w["word"].alias("word"), t.alias("pos_tag")))).alias("w")).select("comment_id", "w.*")
