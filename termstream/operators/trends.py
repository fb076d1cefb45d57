"""Counts over time: tumbling and sliding windows, day-over-day growth and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termstream.functions.timebuckets import MICROS_PER_HOUR, utc_hour

# Burst detection: an hour is a burst when it has at least this many mentions ...
BURST_MIN_COUNT = 10
# ... and at least this many times the mean hourly count of the preceding day.
BURST_FACTOR = 4.0
BURST_BASELINE_HOURS = 24


def hourly_counts(tokens: DataFrame, ts_col: str = "ts", name: str = "window_start") -> DataFrame:
    """``(name, word, count)`` per whole UTC hour of ``ts_col``."""
    return tokens.groupBy(utc_hour(F.col(ts_col)).alias(name), "word").agg(F.count(F.lit(1)).alias("count"))


def sliding_counts(tokens: DataFrame, ts_col: str, length: str, slide: str) -> DataFrame:
    """``(window_start, word, count)`` over windows of ``length`` starting every ``slide``
    (aligned to the epoch).  Also works on streams."""
    w = F.window(F.col(ts_col), length, slide)
    return (tokens.groupBy(w.alias("_w"), "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("_w.start").alias("window_start"), "word", "count"))


def trending(daily: DataFrame, day, min_today: int = 5, k: int = 20) -> DataFrame:
    """Words whose count grew most from the day before ``day`` to ``day``."""
    today = daily.filter(F.col("day") == F.lit(day).cast("date")).select("word", F.col("count").alias("today"))
    before = daily.filter(F.col("day") == F.date_sub(F.lit(day).cast("date"), 1)).select(
        "word", F.col("count").alias("before"))
    cand = (today.filter(F.col("today") >= min_today).join(before, "word", "left")
            .withColumn("before", F.coalesce(F.col("before"), F.lit(0)).cast("long"))
            .withColumn("growth", ((F.col("today") + 1) / (F.col("before") + 1)).cast("double")))
    order = [F.col("growth").desc(), F.col("today").desc(), F.col("word").asc()]
    head = cand.orderBy(*order).limit(k)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "word", "today", "before", "growth")


def bursts(hourly: DataFrame, min_count: int = BURST_MIN_COUNT, factor: float = BURST_FACTOR,
           hours: int = BURST_BASELINE_HOURS) -> DataFrame:
    """Hours in which a word's count is at least ``min_count`` and ``factor`` times its mean over
    the ``hours`` whole hours before (missing hours count as zero).

    ``hourly`` is ``(hour, word, count)``.  The baseline is a range window over each word's own
    hours, so a word's series is ordered once and never joined to itself.
    """
    h = F.unix_micros(F.col("hour")) / F.lit(MICROS_PER_HOUR)
    w = Window.partitionBy("word").orderBy(h).rangeBetween(-hours, -1)
    based = hourly.withColumn("baseline", (F.coalesce(F.sum("count").over(w), F.lit(0)) / F.lit(float(hours))))
    return (based.filter((F.col("count") >= min_count) & (F.col("count") >= F.lit(factor) * F.col("baseline")))
            .select("hour", "word", "count", F.col("baseline").cast("double").alias("baseline")))
