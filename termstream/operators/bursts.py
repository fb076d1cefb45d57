"""Bursts of attention: when a word was in the news, and the stories that such words make up."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.functions.timebuckets import MICROS_PER_HOUR, utc_hour
from termstream.operators.comments import without_repeated_bodies
from termstream.operators.graph import connected_components, cooccurrence
from termstream.sources.workdirs import ensure_checkpoint_dir

#: Nouns of a story share at least so many comments of its hour, and this part of those with either.
STORY_COMMENTS = 3
STORY_SHARE = 0.2


def burst_runs(hours: np.ndarray, mentions: np.ndarray, before: np.ndarray) -> list[tuple[int, int, int, float]]:
    """The bursts ``(first hour, last hour, comments, weight)`` of one word.

    ``mentions[k]`` comments of hour ``hours[k]`` have the word; ``before[h]`` comments were written before
    hour h.  A word is calm or bursting, and a bursting one is in p of all comments, then 2p / (1 + p).  An hour
    with r of d comments then gains r ln 2 - d ln(1 + p) if it is bursting, and each burst costs the
    logarithm of the number of hours.  Hours without the word never gain, so bursts begin and end in others.
    """
    start_cost, rate = math.log(len(before) - 1), math.log1p(mentions.sum() / before[-1])
    # The best course that is calm now and the best that is bursting: its gain, minus its bursting hours (fewer win
    # ties), and its runs as (earlier runs, first, last).
    calm, burst = (0.0, 0, None), None
    for k, hour in enumerate(hours.tolist()):
        gain = float(mentions[k]) * math.log(2) - rate * float(before[hour + 1] - before[hour])
        ended = calm if burst is None else max(calm, burst, key=lambda course: course[:2])
        courses = [(ended[0] - start_cost, ended[1], (ended[2], k, k))]
        if burst:
            last = int(hours[k - 1]) + 1
            courses.append((burst[0] - rate * float(before[hour] - before[last]), burst[1] - (hour - last), (*burst[2][:2], k)))
        best = max(courses, key=lambda course: course[:2])
        calm, burst = ended, (best[0] + gain, best[1] - 1, best[2])
    runs, found = [], max(calm, burst, key=lambda course: course[:2])[2]
    while found:
        found, a, b = found
        total = int(mentions[a : b + 1].sum())
        runs.append((int(hours[a]), int(hours[b]), total, total * math.log(2) - rate * float(before[hours[b] + 1] - before[hours[a]])))
    return runs[::-1]


def burst_periods(comments: DataFrame, nouns: DataFrame) -> DataFrame:
    """``(word, start_hour, end_hour, comments, weight)``: the bursts of each noun, see ``burst_runs``.

    ``comments`` are all current comments ``(comment_id, ts)`` with a text, ``nouns`` rows ``(comment_id, ts,
    word)``.  What is sent to the tasks is one number for each hour from the first comment to the last.
    """
    hour = F.floor(F.unix_micros("ts") / MICROS_PER_HOUR).alias("hour")
    written = {row["hour"]: row["count"] for row in comments.groupBy(hour).count().collect()}
    first = min(written, default=0)
    before = np.concatenate([[0], np.cumsum([written.get(h, 0) for h in range(first, max(written, default=0) + 1)])])
    uses = nouns.select("word", "comment_id", (hour - first).cast("int").alias("hour")).distinct().groupBy("word", "hour").agg(F.count(F.lit(1)).alias("n"))
    series = uses.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("hour", "n"))).alias("s"), F.sum("n").alias("total"))
    # A burst gains less than ln 2 for each comment, so rarer words can't pay for one.
    able = series.where(F.col("total") * math.log(2) > math.log(max(len(before) - 1, 1)))

    @F.pandas_udf("array<struct<first: int, last: int, comments: long, weight: double>>")
    def found(hours: pd.Series, mentions: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("first", "last", "comments", "weight"), run)) for run in burst_runs(h, n, before)]
                          for h, n in zip(hours, mentions)], dtype=object)

    runs = able.select("word", F.explode(found("s.hour", "s.n")).alias("b"))

    def start(h: str) -> F.Column:
        return F.timestamp_micros((F.col(h) + F.lit(first)) * MICROS_PER_HOUR)

    return runs.select("word", start("b.first").alias("start_hour"), start("b.last").alias("end_hour"), "b.comments", "b.weight")


def trending_stories(current: DataFrame, nouns: DataFrame, burst_hours: DataFrame) -> DataFrame:
    """Nouns that burst in one hour, grouped into stories by the comments that they share.

    ``current`` are current comments ``(comment_id, author, ts, score, body)``, ``nouns`` rows ``(comment_id,
    word)``, and ``burst_hours`` rows ``(hour, word)``.  Templates and copied texts are left out.  One row per
    story: its hour, least noun and all nouns, the comments with two of them or more and their
    authors, and the best-liked comment.

    The comments are read for copies, for authors and for texts, so they are kept on disk until the stories are found.
    """
    ensure_checkpoint_dir(current.sparkSession)
    current = current.where("body is not null").persist(StorageLevel.DISK_ONLY)
    own = without_repeated_bodies(current).select("comment_id", utc_hour(F.col("ts")).alias("hour"))
    uses = (nouns.select("comment_id", "word").distinct().join(own, "comment_id").join(burst_hours.select("hour", "word"), ["hour", "word"])
            .select("comment_id", F.struct("hour", "word").alias("word")).checkpoint())
    pairs = cooccurrence(uses, STORY_COMMENTS)
    sizes = uses.groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("word").alias(f"word_{side}"), F.col("n").alias(side)), f"word_{side}")
    linked = pairs.where(F.col("comments") >= STORY_SHARE * (F.col("a") + F.col("b") - F.col("comments")))
    groups = connected_components(linked).select(F.col("node").alias("word"), F.col("label").alias("story"))
    words = groups.groupBy("story").agg(F.array_sort(F.collect_list("word.word")).alias("words"))
    about = uses.join(groups, "word").groupBy("story", "comment_id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    best = F.max_by("comment_id", F.struct("score", -F.col("comment_id")))
    told = (about.join(current.select("comment_id", "author", "score"), "comment_id").groupBy("story")
            .agg(F.count(F.lit(1)).alias("comments"), F.countDistinct("author").alias("authors"), best.alias("top_comment_id")))
    stories = (told.join(words, "story").join(current.select(F.col("comment_id").alias("top_comment_id"), "body"), "top_comment_id")
               .select("story.hour", F.col("story.word").alias("story"), "words", "comments", "authors", "top_comment_id", "body").checkpoint())
    current.unpersist()
    return stories
