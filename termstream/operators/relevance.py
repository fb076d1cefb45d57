"""Relevance statistics over token rows: document frequency, tf-idf, bigrams, search, index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termstream.functions.text import word_array
from termstream.operators.counts import top_k_per_group


def document_frequency(tokens: DataFrame) -> DataFrame:
    """``(word, comments, occurrences)``: comments using each word and its total occurrences."""
    per = tokens.groupBy("word", "comment_id").agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy("word").agg(F.count(F.lit(1)).alias("comments"), F.sum("_n").cast("long").alias("occurrences"))


def distinctive_terms(tokens: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Top-k words per group by tf-idf, where a group is one "document".

    tf = occurrences in the group / tokens of the group; idf = ln(groups / groups using the word).
    Only positive scores are kept; ties go to the smaller word.
    """
    per = tokens.groupBy(group, "word").agg(F.count(F.lit(1)).alias("_occ"))
    sizes = per.groupBy(group).agg(F.sum("_occ").alias("_size"))
    spread = per.groupBy("word").agg(F.count(F.lit(1)).alias("_groups"))
    n_groups = sizes.count()
    scored = (per.join(sizes, group).join(spread, "word")
              .withColumn("score", (F.col("_occ") / F.col("_size")) * F.log(F.lit(float(n_groups)) / F.col("_groups")))
              .filter(F.col("score") > 0))
    ranked = top_k_per_group(scored, [group], k, order=[F.col("score").desc(), F.col("word").asc()])
    return ranked.select(group, "position", "word", F.col("score").cast("double").alias("score"))


def bigrams(tokens: DataFrame) -> DataFrame:
    """``(first, second, count)``: consecutive remaining tokens of each comment."""
    w = Window.partitionBy("comment_id").orderBy("pos")
    pairs = tokens.withColumn("second", F.lead("word").over(w)).filter(F.col("second").isNotNull())
    return pairs.groupBy(F.col("word").alias("first"), "second").agg(F.count(F.lit(1)).alias("count"))


def search_tokens(spark, words: list[str]) -> list[str]:
    """Search words tokenized exactly like comment text (by Spark, so both sides agree)."""
    if not words:
        return []
    df = spark.createDataFrame([(w,) for w in words], "w string")
    rows = df.select(F.explode(word_array(F.col("w"))).alias("t")).collect()
    return list(dict.fromkeys(r["t"] for r in rows))


def search_comments(tokens: DataFrame, current: DataFrame, words: list[str]) -> DataFrame:
    """Comments whose tokens include every search token, with total hits of those tokens.

    ``current`` are the current comment versions (``comment_id, channel, ts, body``).
    """
    terms = search_tokens(tokens.sparkSession, words)
    if not terms:
        raise ValueError("search needs at least one word")
    hits = (tokens.filter(F.col("word").isin(*terms))
            .groupBy("comment_id")
            .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("word").alias("_terms"))
            .filter(F.col("_terms") == len(terms)))
    return (hits.join(current, "comment_id")
            .select("comment_id", "channel", "ts", F.col("hits").cast("long").alias("hits"), "body"))


def term_comment_index(tokens: DataFrame) -> DataFrame:
    """Inverted index ``(word, comment_id, hits, first_pos, channel, ts)``.

    ``tokens`` carry the ``channel`` and ``ts`` of their comment, so postings need no join with the comments.
    """
    return tokens.groupBy("word", "comment_id", "channel", "ts").agg(
        F.count(F.lit(1)).cast("int").alias("hits"), F.min("pos").cast("int").alias("first_pos")).select(
        "word", "comment_id", "hits", "first_pos", "channel", "ts")


def write_term_index(index: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the index clustered by word: range-partitioned and sorted, so a word's postings
    sit together and parquet min/max statistics let a lookup skip other files."""
    n = partitions or int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (index.repartitionByRange(n, "word").sortWithinPartitions("word", "comment_id")
     .write.mode("overwrite").parquet(path))
