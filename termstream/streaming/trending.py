"""The nouns mentioned most of late, kept in a fixed number of counters however long a stream runs.

A mention's weight halves with every ``HALF_LIFE``.  When there are more nouns than counters, the weight of the
first noun too many is taken off all counters, so that only the largest stay.  What has been taken off in
all is at most the total weight divided by the number of counters, and no score is off by more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstream.functions.timebuckets import MICROS_PER_DAY
from termstream.operators.lexicon import keep_nouns
from termstream.operators.nouns import topic_words
from termstream.operators.records import POSITION
from termstream.sources.sinks import batch_partition_writer
from termstream.streaming import jobs
from termstream.streaming.positions import unique_positions

HALF_LIFE = MICROS_PER_DAY
COUNTERS = 2000
#: Nouns with this share of the total weight are listed.
LISTED_SHARE = 0.001
SUMMARY = "word string, score double, taken_off double, total double, newest long"


def faded(micros, newest: int):
    """The weight at ``newest`` of what happened at ``micros``."""
    return F.pow(F.lit(2.0), (micros - F.lit(newest)) / HALF_LIFE)


def start_trending(records: DataFrame, stop_words: DataFrame, lexicon: DataFrame, folder: str, checkpoint: str,
                   counters: int = COUNTERS, trigger: dict | None = None, dedupe: bool = True):
    """Keep the counters up to date and write them to ``folder`` after each micro-batch; ``read_trending`` lists them.

    A batch starts from the counters of the one before it and replaces its own when it is run again."""
    write = batch_partition_writer(folder)
    records = records.select(*POSITION, "value", "publish_ts")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = spark.read.schema(SUMMARY).parquet(f"{folder}/batch_id={batch_id - 1}").collect() if batch_id else []
        batch.persist()
        newest = max([row["newest"] for row in held] + [batch.agg(F.max(F.unix_micros("publish_ts"))).first()[0] or 0])
        fade = 2.0 ** ((held[0]["newest"] - newest) / HALF_LIFE) if held else 1.0
        words = topic_words(batch, stop_words, extra=["publish_ts"], dedupe=False)
        new = keep_nouns(words.groupBy("word").agg(F.sum(faded(F.unix_micros("publish_ts"), newest)).alias("score")), lexicon).persist()
        total = fade * (held[0]["total"] if held else 0.0) + (new.agg(F.sum("score")).first()[0] or 0.0)
        old = spark.createDataFrame([(r["word"], r["score"] * fade) for r in held if r["word"] is not None], "word string, score double")
        most = (new.select("word", "score").unionByName(old).groupBy("word").agg(F.sum("score").alias("score"))
                .orderBy(F.desc("score"), "word").limit(counters + 1).collect())
        excess = most[counters]["score"] if len(most) > counters else 0.0
        taken_off = fade * (held[0]["taken_off"] if held else 0.0) + excess
        # A row without a word holds the totals if there are no counters.
        rows = [(r["word"], r["score"] - excess) for r in most if r["score"] > excess] or [(None, 0.0)]
        write(spark.createDataFrame([(*row, taken_off, total, newest) for row in rows], SUMMARY).coalesce(1), batch_id)
        new.unpersist()
        batch.unpersist()

    return jobs.start_batches(unique_positions(records) if dedupe else records, each, checkpoint, trigger)


def read_trending(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, score)``: all nouns with ``LISTED_SHARE`` of the total weight, and perhaps some with little less."""
    batches = spark.read.parquet(folder)
    last = batches.where(F.col("batch_id") == batches.agg(F.max("batch_id")).first()[0])
    return last.where((F.col("score") + F.col("taken_off") >= LISTED_SHARE * F.col("total")) & F.col("word").isNotNull()).select(
        "word", (F.col("score") + F.col("taken_off") / 2).alias("score"))
