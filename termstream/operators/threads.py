"""Discussion threads: the root comment of every comment, by following reply links.

Roots are found by pointer jumping: each comment points at its parent, and every round replaces the
pointer by the pointer's pointer, so a chain of length L needs about log2(L) rounds.  Only comments
that have replies take part, and those that have reached a root are set aside; the others get
their root from their parent at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.sources.workdirs import ensure_checkpoint_dir


def thread_places(current: DataFrame) -> DataFrame:
    """``(comment_id, root_id, depth)`` for every comment of ``current`` (one row per comment);
    ``depth`` is the number of replies from the comment up to its root.

    A comment whose parent is null or missing is a root.  Where replies run in a circle, the
    circle's smallest id is the root.
    """
    ensure_checkpoint_dir(current.sparkSession)
    links = current.select("comment_id", "parent_id").checkpoint()
    answered = links.join(links.select(F.col("parent_id").alias("comment_id")).distinct(), "comment_id", "left_semi")
    known = answered.select(F.col("comment_id").alias("parent_id"), F.lit(True).alias("known"))
    placed = answered.join(known, "parent_id", "left").select(
        "comment_id", F.when(F.col("known"), F.col("parent_id")).otherwise(F.col("comment_id")).alias("ptr"),
        F.when(F.col("known"), 1).otherwise(0).alias("steps"), F.col("comment_id").alias("least"),
        F.col("known").isNull().alias("done")).checkpoint()
    passed, comments = 1, placed.count()
    while not placed.where("not done").isEmpty():
        ahead = placed.select(F.col("comment_id").alias("ptr"), F.struct("ptr", "steps", "least", "done").alias("next"))
        waiting = placed.where("not done").join(ahead, "ptr")
        if passed > comments:
            # These pointers have passed more replies than there are, so they circle; each has seen its whole circle.
            firsts = waiting.select(F.col("next.least").alias("comment_id"), F.lit(True).alias("first")).distinct()
            return thread_places(links.join(firsts, "comment_id", "left").select(
                "comment_id", F.when(F.col("first").isNull(), F.col("parent_id")).alias("parent_id")))
        jumped = waiting.select("comment_id", "next.ptr", (F.col("steps") + F.col("next.steps")).alias("steps"),
                                F.least("least", "next.least").alias("least"), "next.done")
        placed = placed.where("done").unionByName(jumped).checkpoint()
        passed *= 2
    parents = placed.select(F.col("comment_id").alias("parent_id"), "ptr", "steps")
    return links.join(parents, "parent_id", "left").select(
        "comment_id", F.coalesce("ptr", "comment_id").alias("root_id"), F.coalesce(F.col("steps") + 1, F.lit(0)).alias("depth"))


def thread_roots(current: DataFrame) -> DataFrame:
    """``(comment_id, root_id)`` for every comment of ``current``."""
    return thread_places(current).select("comment_id", "root_id")


def thread_overview(current: DataFrame, nouns: DataFrame) -> DataFrame:
    """One row per thread: its root and channel, size, people, depth, time span and most used noun.

    ``nouns`` holds ``(comment_id, word, count)``; of equally frequent nouns the first in code
    point order is named.
    """
    places = thread_places(current).checkpoint()
    threads = current.join(places, "comment_id").groupBy("root_id").agg(
        F.max(F.when(F.col("comment_id") == F.col("root_id"), F.col("channel"))).alias("channel"),
        F.count(F.lit(1)).alias("comments"), F.countDistinct("author").alias("authors"), F.max("depth").alias("depth"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    # Spark takes words cut from texts for far fewer than they are and would send them whole to every task.
    mentions = nouns.hint("merge").join(places, "comment_id").groupBy("root_id", "word").agg(F.sum("count").alias("count"))
    top = mentions.groupBy("root_id").agg(F.min_by("word", F.struct(-F.col("count"), F.col("word"))).alias("top_noun"))
    return threads.join(top, "root_id", "left")
