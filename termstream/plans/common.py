"""Table loading shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termstream.sources import tables as T


def topic(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, T.TOPIC_MESSAGES)


def comments(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, T.FORUM_COMMENTS)


def count_log(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, T.COUNT_MESSAGES)


def lexicon(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, T.POS_LEXICON)


def stops(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, T.STOP_WORDS)


def channels(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, T.CHANNELS)
