"""Queries that find what nobody listed: names, spellings, bursts and stories, and searches over indexes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstream.operators import bursts, context_tags, names, phrases, spellings
from termstream.operators.comments import current_versions
from termstream.operators.nouns import noun_tokens
from termstream.operators.tokens import tokenize_comments
from termstream.plans.comment_queries import comment_noun_counts, term_bursts
from termstream.plans.common import comments, lexicon, stops
from termstream.plans.countlog_queries import latest_counts
from termstream.sources.workdirs import ensure_checkpoint_dir, new_run_dir

SEARCHED_PHRASES = ("be civil", "match thread rules")
MOST_USED = 20


def _current(spark, d, columns=("comment_id", "body")) -> DataFrame:
    return current_versions(comments(spark, d), list(columns)).where("body is not null")


def _nouns(spark, d) -> DataFrame:
    return noun_tokens(tokenize_comments(comments(spark, d), stops(spark, d), ["ts"]), lexicon(spark, d))


def tag_words_in_context(spark: SparkSession, d: str) -> DataFrame:
    """Each comment's words with the tags that fit them and their neighbours best."""
    return context_tags.tag_in_context(_current(spark, d), lexicon(spark, d))


def multiword_names(spark: SparkSession, d: str) -> DataFrame:
    """Names of several words, found by how often their words stand side by side."""
    return names.multiword_names(_current(spark, d), stops(spark, d), lexicon(spark, d))


def noun_counts_merged(spark: SparkSession, d: str) -> DataFrame:
    """Noun counts added up over the spellings of one name."""
    return spellings.merged_counts(comment_noun_counts(spark, d)).select("word", "count", "spellings")


def burst_periods(spark: SparkSession, d: str) -> DataFrame:
    """When each noun's bursts of attention began and ended, and how strong they were."""
    return bursts.burst_periods(_current(spark, d, ("comment_id", "ts", "body")), _nouns(spark, d))


def trending_stories(spark: SparkSession, d: str) -> DataFrame:
    """Nouns that burst in the same hour, grouped into stories by the comments that they share."""
    current = _current(spark, d, ("comment_id", "author", "ts", "score", "body"))
    nouns = _nouns(spark, d).persist(StorageLevel.DISK_ONLY)  # bursts are found in the same nouns, which are then read from here
    stories = bursts.trending_stories(current, nouns, term_bursts(spark, d))
    nouns.unpersist()
    return stories


def search_phrases(spark: SparkSession, d: str, searched: tuple[str, ...] = SEARCHED_PHRASES) -> DataFrame:
    """The comments that contain a phrase word for word, found in an index of word positions."""
    index = new_run_dir(spark, "phrases")
    phrases.write_position_index(_current(spark, d, ("comment_id", "channel", "ts", "body")), index)
    return phrases.search_phrases(spark, index, list(searched))


def search_despite_typos(spark: SparkSession, d: str, searched: tuple[str, ...] | None = None,
                         distance: int = spellings.GREATEST_DISTANCE) -> DataFrame:
    """Current counts of the words within ``distance`` letters of each search word, by default the most used words."""
    ensure_checkpoint_dir(spark)
    latest, index = latest_counts(spark, d).checkpoint(), f"{new_run_dir(spark, 'spellings')}/index"
    if searched is None:
        asked = latest.groupBy("word").agg(F.max("count").alias("count")).orderBy(F.desc("count"), "word").limit(MOST_USED)
    else:
        asked = spark.createDataFrame([(w,) for w in searched], "word string")
    spellings.write_spelling_index(latest, index, distance)
    found = spellings.search_spellings(spark.read.parquet(index), asked, distance).withColumnRenamed("word", "lower_word")
    return latest.join(found, F.lower("word") == F.col("lower_word")).select("search_word", "run_id", "word", "distance", "count")
