"""Phrase search over an index of word positions.

The index has one row for each place where a word stands in a comment, dealt into parts by word, so that a
search reads only the parts with its words and no comment text.  Places are not gathered by comment: that would
take a sort of all words, and a search needs them one by one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.functions.text import word_array
from termstream.operators.tokens import explode_words

INDEX_PARTS = 64


def index_part(word: str = "word") -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_PARTS)).cast("int")


def write_position_index(comments: DataFrame, folder: str) -> None:
    """Write the words of current ``comments`` ``(comment_id, channel, ts, body)`` with their places, stop words
    included, below ``folder``."""
    comments = comments.persist(StorageLevel.DISK_ONLY)  # both folders need them, and finding them moves all texts
    words = explode_words(comments, "body", ["comment_id"]).repartition(index_part(), F.pmod(F.xxhash64("comment_id"), F.lit(8)))
    (words.withColumn("part", index_part()).sortWithinPartitions("part", "word")
     .write.partitionBy("part").parquet(f"{folder}/words"))
    comments.select("comment_id", "channel", "ts").write.parquet(f"{folder}/comments")
    comments.unpersist()


def search_phrases(spark, folder: str, phrases: list[str]) -> DataFrame:
    """``(phrase, comment_id, hits, first_pos, channel, ts)``: the comments of the index in which the words of a
    phrase follow one another, how often, and where first."""
    asked = spark.createDataFrame([(p,) for p in phrases], "text string").select(word_array(F.col("text")).alias("words"))
    asked = (asked.where(F.size("words") > 0).select(F.array_join("words", " ").alias("phrase"), F.size("words").alias("length"), "words").distinct()
             .select("phrase", "length", F.posexplode("words").alias("step", "word")))
    parts = [row["part"] for row in asked.select(index_part().alias("part")).distinct().collect()]  # as few as the phrases' words
    found = spark.read.parquet(f"{folder}/words").where(F.col("part").isin(parts)).join(asked, "word")
    # A phrase begins where all its words agree that it does.
    begun = (found.select("phrase", "length", "comment_id", (F.col("pos") - F.col("step")).alias("begin"))
             .groupBy("phrase", "comment_id", "begin", "length").agg(F.count(F.lit(1)).alias("words")).where("words = length"))
    hits = begun.groupBy("phrase", "comment_id").agg(F.count(F.lit(1)).cast("int").alias("hits"), F.min("begin").cast("int").alias("first_pos"))
    return hits.join(spark.read.parquet(f"{folder}/comments"), "comment_id").select("phrase", "comment_id", "hits", "first_pos", "channel", "ts")
