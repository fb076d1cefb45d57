"""Operators over the count log: the cumulative count messages a running noun count emits.

Each message says "word w has count c in run r after batch b".  Counts are cumulative and only
grow within a run, so the current count is the greatest one seen; redelivered batches and row
order change nothing.  Counts of different runs (checkpoint lives) are never added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termstream.functions.envelope import REASON_KEY_MISMATCH, with_count_value
from termstream.functions.text import repair_escapes
from termstream.functions.timebuckets import utc_hour

LOG_COLUMNS = ["run_id", "batch_id", "key", "value", "publish_ts"]


def parse_count_messages(messages: DataFrame) -> DataFrame:
    """Add ``word``, ``count`` (null unless valid) and ``reason`` (null when the value is valid;
    ``key_mismatch`` when it is valid but the key differs from the word)."""
    parsed = with_count_value(messages)
    reason = F.coalesce(F.col("_p.reason"),
                        F.when(~F.col("key").eqNullSafe(F.col("_p.word")), F.lit(REASON_KEY_MISMATCH)))
    return (parsed.withColumn("word", F.col("_p.word"))
            .withColumn("count", F.col("_p.count"))
            .withColumn("reason", reason)
            .drop("_p"))


def valid_counts(messages: DataFrame) -> DataFrame:
    """``(run_id, batch_id, word, count, publish_ts)`` of messages whose value is a valid count
    (the key is not checked)."""
    p = with_count_value(messages).filter(F.col("_p.reason").isNull())
    return p.select("run_id", "batch_id", F.col("_p.word").alias("word"), F.col("_p.count").alias("count"), "publish_ts")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be indexed, each with the first failing reason (repeats kept)."""
    return (parse_count_messages(messages).filter(F.col("reason").isNotNull())
            .select(*LOG_COLUMNS, "reason"))


def latest_counts(valid: DataFrame) -> DataFrame:
    """Current count per run and word: the greatest count seen."""
    return valid.groupBy("run_id", "word").agg(F.max("count").alias("count"))


def repaired_counts(latest: DataFrame) -> DataFrame:
    """Current counts with garbled words repaired: per run and repaired word the sum of the counts
    and the number of ``spellings`` that it was counted under."""
    return (latest.withColumn("word", repair_escapes(F.col("word"))).filter("word != ''").groupBy("run_id", "word")
            .agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("spellings")))


def by_run_and_word(valid: DataFrame) -> DataFrame:
    """Cluster rows by (run, word) once, so a per-batch aggregate and the per-word step after it
    (a window or a second aggregate on the same keys) share one shuffle.  Rows per (run, word)
    are bounded by the run's batch count, so no key is large."""
    return valid.repartition("run_id", "word")


def batch_totals(valid: DataFrame) -> DataFrame:
    """Greatest count per run, word and batch: the last row of each batch when rows are sorted by batch and count.

    Counts are compared in the same sort that a step from batch to batch needs, so a task holds its rows once.
    """
    ordered = Window.partitionBy("run_id", "word").orderBy("batch_id", "count")
    following = by_run_and_word(valid).select("run_id", "word", "batch_id", F.col("count").alias("total"),
                                              F.lead(F.struct("batch_id")).over(ordered).alias("_next"))
    return following.filter(~F.col("_next").eqNullSafe(F.struct("batch_id"))).drop("_next")


def count_growth(valid: DataFrame) -> DataFrame:
    """New mentions per run, word and batch: the batch's total minus the previous batch's."""
    totals = batch_totals(valid)
    w = Window.partitionBy("run_id", "word").orderBy("batch_id")
    return totals.withColumn("new_mentions", F.col("total") - F.coalesce(F.lag("total").over(w), F.lit(0)))


def batch_times(messages: DataFrame) -> DataFrame:
    """Time of each batch: the least publish time of any of its rows, valid or not."""
    return messages.groupBy("run_id", "batch_id").agg(F.min("publish_ts").alias("batch_ts"))


def hourly_count_growth(growth: DataFrame, times: DataFrame) -> DataFrame:
    """New mentions per run, word and UTC hour of the batch time."""
    joined = growth.join(times, ["run_id", "batch_id"])
    return (joined.groupBy("run_id", "word", utc_hour(F.col("batch_ts")).alias("hour"))
            .agg(F.sum("new_mentions").cast("long").alias("new_mentions")))


def count_log_anomalies(valid: DataFrame) -> DataFrame:
    """Batches that hold two counts for a word (conflict) or fall below an earlier batch (decrease)."""
    per_batch = by_run_and_word(valid).groupBy("run_id", "word", "batch_id").agg(
        F.min("count").alias("_min"), F.max("count").alias("_max"))
    w = Window.partitionBy("run_id", "word").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("_prev", F.max("_max").over(w))
    conflict = F.col("_min") != F.col("_max")
    decrease = F.coalesce(F.col("_max") < F.col("_prev"), F.lit(False))
    return (per_batch.filter(conflict | decrease)
            .select("run_id", "word", "batch_id",
                    F.when(conflict, F.lit("conflict")).otherwise(F.lit("decrease")).alias("kind"),
                    F.when(conflict, F.col("_min")).otherwise(F.col("_max")).alias("count"),
                    F.when(conflict, F.lit(None).cast("long")).otherwise(F.col("_prev")).alias("prev_count")))


def redelivered_batches(messages: DataFrame) -> DataFrame:
    """Batches in which some key arrives more than once."""
    per_key = messages.groupBy("run_id", "batch_id", "key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("publish_ts").alias("_lo"), F.max("publish_ts").alias("_hi"))
    return (per_key.groupBy("run_id", "batch_id")
            .agg(F.sum("_n").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_keys"),
                 F.max("_n").alias("deliveries"),
                 F.min("_lo").alias("first_ts"), F.max("_hi").alias("last_ts"))
            .filter(F.col("deliveries") >= 2))


def run_summary(messages: DataFrame) -> DataFrame:
    """Per run: batch range and count, vocabulary, total mentions, invalid rows and time span."""
    parsed = with_count_value(messages)
    overall = (parsed.groupBy("run_id")
               .agg(F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
                    F.countDistinct("batch_id").alias("batches"),
                    F.count(F.when(F.col("_p.reason").isNotNull(), 1)).alias("invalid_rows"),
                    F.min("publish_ts").alias("first_ts"), F.max("publish_ts").alias("last_ts")))
    valid = parsed.filter(F.col("_p.reason").isNull()).select("run_id", F.col("_p.word").alias("word"),
                                                               F.col("_p.count").alias("count"))
    words = (latest_counts(valid).groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("words"), F.sum("count").cast("long").alias("mentions")))
    return (overall.join(words, "run_id", "left")
            .select("run_id", "first_batch", "last_batch", "batches",
                    F.coalesce("words", F.lit(0)).cast("long").alias("words"),
                    F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"),
                    "invalid_rows", "first_ts", "last_ts"))


def word_first_seen(valid: DataFrame) -> DataFrame:
    """First batch of each word in each run, with the greatest count and least time in that batch."""
    per_batch = by_run_and_word(valid).groupBy("run_id", "word", "batch_id").agg(
        F.max("count").alias("_c"), F.min("publish_ts").alias("_t"))
    first = per_batch.groupBy("run_id", "word").agg(
        F.min_by(F.struct("batch_id", "_c", "_t"), F.col("batch_id")).alias("_f"))
    return first.select("run_id", "word", F.col("_f.batch_id").alias("first_batch"),
                        F.col("_f._c").alias("first_count"), F.col("_f._t").alias("first_ts"))


def search_terms(latest: DataFrame, prefix: str) -> DataFrame:
    """Current counts of words starting with ``prefix`` (exact, case-sensitive)."""
    if not prefix:
        raise ValueError("search prefix must be non-empty")
    return latest.filter(F.col("word").startswith(prefix))


def count_log_index(valid: DataFrame) -> DataFrame:
    """Current-count index per run and word: greatest count, last batch and its latest write time."""
    per_batch = by_run_and_word(valid).groupBy("run_id", "word", "batch_id").agg(
        F.max("count").alias("_c"), F.max("publish_ts").alias("_t"))
    return (per_batch.groupBy("run_id", "word")
            .agg(F.max("_c").alias("count"),
                 F.max_by(F.struct("batch_id", "_t"), F.col("batch_id")).alias("_l"))
            .select("run_id", "word", "count", F.col("_l.batch_id").alias("last_batch_id"),
                    F.col("_l._t").alias("updated_ts")))
