"""What communities have in common, and what they like: channel overlap and score terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.operators.counts import global_positions
from termstream.sources.workdirs import ensure_checkpoint_dir

# Every comment starts with this score; votes move it up or down.
FIRST_SCORE = 1


def channel_pairs(sets: DataFrame) -> DataFrame:
    """A row ``(channel_a, channel_b)`` for each pair in the sorted arrays ``channels``, other columns kept.

    The first channel gets a row and then each partner, so pairs never stand together in one row."""
    others = [c for c in sets.columns if c != "channels"]
    firsts = sets.select("*", F.posexplode("channels").alias("_i", "channel_a"))
    return firsts.select(*others, "channel_a", F.explode(F.slice("channels", F.col("_i") + 2, F.size("channels"))).alias("channel_b"))


def shared_items(items: DataFrame) -> DataFrame:
    """``(channel_a, channel_b, shared)`` from rows ``(item, channel)``: distinct items in both.

    Items are first counted by the set of channels they occur in.  Pairs are made once per such
    set, not per item, so an item used everywhere costs no more than any other.
    """
    sets = (items.where("item is not null and channel is not null").groupBy("item")
            .agg(F.array_sort(F.collect_set("channel")).alias("channels"))
            .groupBy("channels").agg(F.count(F.lit(1)).alias("n")))
    return channel_pairs(sets).groupBy("channel_a", "channel_b").agg(F.sum("n").alias("shared"))


def channel_overlap(current: DataFrame, nouns: DataFrame) -> DataFrame:
    """Authors and nouns shared by each pair of channels, and their share of those in either.

    ``current`` holds current comments (``channel, author``), ``nouns`` rows ``(channel, word)``.
    An overlap is null when neither channel has any author, or any noun.
    """
    pairs = channel_pairs(current.where("channel is not null").agg(F.array_sort(F.collect_set("channel")).alias("channels")))
    for name, items in (("author", current.select(F.col("author").alias("item"), "channel")),
                        ("noun", nouns.select(F.col("word").alias("item"), "channel"))):
        sizes = items.where("item is not null").groupBy("channel").agg(F.countDistinct("item").alias("size"))
        for side in ("a", "b"):
            pairs = pairs.join(sizes.select(F.col("channel").alias(f"channel_{side}"), F.col("size").alias(side)), f"channel_{side}", "left")
        either = F.coalesce("a", F.lit(0)) + F.coalesce("b", F.lit(0)) - F.coalesce("shared", F.lit(0))
        pairs = (pairs.join(shared_items(items), ["channel_a", "channel_b"], "left")
                 .withColumn(f"{name}_overlap", F.when(either > 0, F.coalesce("shared", F.lit(0)) / either))
                 .withColumn(f"shared_{name}s", F.coalesce("shared", F.lit(0)).cast("long")).drop("a", "b", "shared"))
    return pairs.select("channel_a", "channel_b", "shared_authors", "author_overlap", "shared_nouns", "noun_overlap")


def score_terms(nouns: DataFrame) -> DataFrame:
    """How often each noun is used in comments voted up and in comments voted down.

    ``nouns`` holds ``(word, score, count)``.  Per side: the noun's count, its share of all nouns
    there, and its place by count, then word; comments at their first score count for neither.
    """
    ensure_checkpoint_dir(nouns.sparkSession)
    sides = {"high": F.col("score") > FIRST_SCORE, "low": F.col("score") < FIRST_SCORE}
    counts = (nouns.where("score is not null").groupBy("word")
              .agg(*[F.coalesce(F.sum(F.when(on, F.col("count"))), F.lit(0)).alias(f"{side}_count") for side, on in sides.items()])
              .where("high_count + low_count > 0").checkpoint())
    totals = counts.agg(*[F.sum(f"{side}_count").alias(side) for side in sides]).first()
    found = counts
    for side in sides:
        count = F.col(f"{side}_count")
        placed = global_positions(counts.where(count > 0).select("word", f"{side}_count"), [count.desc(), F.col("word").asc()])
        found = (found.join(placed.select("word", F.col("position").alias(f"{side}_position")), "word", "left")
                 .withColumn(f"{side}_share", count / F.lit(float(totals[side] or 1))))
    return found.select("word", *[f"{side}_{what}" for what in ("count", "share", "position") for side in sides])
