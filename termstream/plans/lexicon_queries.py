"""Queries about the part-of-speech lexicon itself, and the sketch-based noun queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from termstream.operators import lexicon as X
from termstream.operators.comments import publish_comments as publish_op
from termstream.operators.lexicon import keep_nouns
from termstream.operators.nouns import topic_words
from termstream.operators.sketches import heavy_hitters
from termstream.plans.common import comments, lexicon, stops, topic

# Default channel and start time of ``publish_comments``.
PUBLISH_CHANNEL = "loandblefans"
PUBLISH_SINCE = datetime(2025, 2, 15)
# Heavy hitters: share of all noun mentions a noun must reach, and the estimate's error bound.
HEAVY_SHARE = 0.001
HEAVY_ERROR = 0.0005


def lexicon_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Lexicon words that repeat, with their spelling and tag-list variants."""
    return X.lexicon_conflicts(lexicon(spark, d))


def lexicon_clean(spark: SparkSession, d: str) -> DataFrame:
    """A lexicon unique on normalized word, as the tagging join requires."""
    return X.lexicon_clean(lexicon(spark, d))


def write_clean_lexicon(spark: SparkSession, d: str, path: str) -> None:
    """Write the cleaned lexicon as a parquet table for the tagging jobs."""
    lexicon_clean(spark, d).write.mode("overwrite").parquet(path)


def publish_comments(spark: SparkSession, d: str, channel: str = PUBLISH_CHANNEL,
                     since: datetime = PUBLISH_SINCE, wire: bool = True) -> DataFrame:
    """Keyless envelopes for one channel's comments from a start time on."""
    return publish_op(comments(spark, d), channel, since, wire=wire)


def approx_heavy_hitters(spark: SparkSession, d: str, share: float = HEAVY_SHARE,
                         error: float = HEAVY_ERROR) -> DataFrame:
    """Nouns taking at least ``share`` of all noun mentions on the comment topic, found with
    bounded-memory summaries."""
    nouns = keep_nouns(topic_words(topic(spark, d), stops(spark, d)).select("word"), lexicon(spark, d))
    return heavy_hitters(nouns, share, error)
