"""Batch queries over the comment topic (``topic_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstream.functions.envelope import encode_count
from termstream.operators import records as R
from termstream.operators.counts import count_words
from termstream.operators.lexicon import count_tags, tag_vocabulary as tag_words
from termstream.operators.nouns import noun_counts, topic_words
from termstream.operators.tokens import raw_pieces, stop_list
from termstream.plans.common import lexicon, stops, topic


def decode_messages(spark: SparkSession, d: str) -> DataFrame:
    """Each record position once with its decode status (ok, null_value, bad_utf8, bad_json,
    not_object, no_comment) and, when ok, the comment body."""
    return R.decode_messages(topic(spark, d))


def malformed_summary(spark: SparkSession, d: str) -> DataFrame:
    """Record positions per topic and decode status."""
    return R.malformed_summary(R.decode_messages(topic(spark, d)))


def duplicate_messages(spark: SparkSession, d: str) -> DataFrame:
    """Payloads published at several positions of one topic (producer retries)."""
    return R.duplicate_messages(topic(spark, d))


def topic_offset_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Runs of offsets missing inside each topic partition (records lost or compacted away)."""
    return R.topic_offset_gaps(topic(spark, d))


def message_rate(spark: SparkSession, d: str) -> DataFrame:
    """Records, valid envelopes and payload bytes per topic and minute of publish time."""
    return R.message_rate(topic(spark, d))


def late_messages(spark: SparkSession, d: str) -> DataFrame:
    """Records stamped earlier than a record at a lower offset of their partition."""
    return R.late_messages(topic(spark, d))


def word_counts(spark: SparkSession, d: str) -> DataFrame:
    """Occurrences of every cleaned word on the comment topic, before tagging."""
    return count_words(topic_words(topic(spark, d), stops(spark, d)))


def tokenize_wire(spark: SparkSession, d: str) -> DataFrame:
    """Word rows as the original tokenizer cut them from the raw envelope text."""
    return topic_words(topic(spark, d), stops(spark, d), profile="wire")


def count_raw_words(spark: SparkSession, d: str) -> DataFrame:
    """Counts of lower-cased space-split pieces of the raw record text, uncleaned."""
    return count_words(raw_pieces(topic(spark, d)))


def noun_counts_batch(spark: SparkSession, d: str) -> DataFrame:
    """Noun counts over the whole topic table in one batch job (parsed profile)."""
    return noun_counts(topic(spark, d), stops(spark, d), lexicon(spark, d))


def noun_counts_wire_batch(spark: SparkSession, d: str) -> DataFrame:
    """Noun counts over the whole topic table with the original raw-text tokenizer."""
    return noun_counts(topic(spark, d), stops(spark, d), lexicon(spark, d), profile="wire")


def tag_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    """Tags of each distinct word on the comment topic, from the lexicon or the suffix rules."""
    return tag_words(topic_words(topic(spark, d), stops(spark, d)), lexicon(spark, d))


def count_tags_query(spark: SparkSession, d: str) -> DataFrame:
    """Distinct words and mentions per whole tag list of the topic's vocabulary."""
    counts = count_words(topic_words(topic(spark, d), stops(spark, d)))
    vocab = tag_words(counts.select("word"), lexicon(spark, d))
    return count_tags(vocab, counts)


def encode_counts(spark: SparkSession, d: str) -> DataFrame:
    """Current noun counts as keyed count messages: key = word, value = compact JSON."""
    nouns = noun_counts_batch(spark, d)
    return nouns.select(F.col("word").alias("key"), encode_count(F.col("word"), F.col("count")).alias("value"))


def profile_diff(spark: SparkSession, d: str) -> DataFrame:
    """Words whose noun counts differ between the raw-text and the parsing tokenizer."""
    wire = noun_counts_wire_batch(spark, d).withColumnRenamed("count", "wire")
    parsed = noun_counts_batch(spark, d).withColumnRenamed("count", "parsed")
    both = wire.join(parsed, "word", "full_outer")
    both = both.select("word", F.coalesce("wire", F.lit(0)).cast("long").alias("wire"),
                       F.coalesce("parsed", F.lit(0)).cast("long").alias("parsed"))
    return both.filter(F.col("wire") != F.col("parsed")).withColumn("diff", F.col("wire") - F.col("parsed"))


def stop_word_leaks(spark: SparkSession, d: str) -> DataFrame:
    """Stop words the raw-text tokenizer still counts because punctuation shielded them."""
    pieces = topic_words(topic(spark, d), stops(spark, d), profile="wire")
    sl = stop_list(stops(spark, d))
    leaked = pieces.join(sl, "word", "left_semi")
    return leaked.groupBy("word").agg(F.count(F.lit(1)).alias("leaked"))
