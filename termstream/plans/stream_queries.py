"""Streaming queries run over a whole table folder, returning their final results.

Each function reads a table of the folder as a file stream, runs the job until the available
input is consumed (``availableNow``), and returns the sink read back.  Checkpoints and sinks go
to a fresh run folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstream.operators.comments import COMMENT_COLUMNS, topic_records
from termstream.plans.common import channels, comments, lexicon, stops
from termstream.sources import tables as T
from termstream.sources.topics import read_count_topic, read_topic
from termstream.sources.workdirs import ensure_checkpoint_dir, new_run_dir
from termstream.streaming import jobs as J
from termstream.streaming import trending

LEADERBOARD_K = 20


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _topic_stream(spark, d):
    return T.stream_table(spark, d, T.TOPIC_MESSAGES)


def noun_counts(spark: SparkSession, d: str) -> DataFrame:
    """The main job: running noun counts over the comment topic as a stream, emitted as count
    messages in update mode; returns the latest emitted count per noun."""
    run = new_run_dir(spark, "noun_counts")
    _run(J.start_noun_counts(_topic_stream(spark, d), stops(spark, d), lexicon(spark, d),
                             f"{run}/out", f"{run}/checkpoint"))
    return J.current_counts(J.read_count_sink(spark, f"{run}/out"))


def noun_counts_wire(spark: SparkSession, d: str) -> DataFrame:
    """The main job with the original raw-text tokenizer."""
    run = new_run_dir(spark, "noun_counts_wire")
    _run(J.start_noun_counts(_topic_stream(spark, d), stops(spark, d), lexicon(spark, d),
                             f"{run}/out", f"{run}/checkpoint", profile="wire"))
    return J.current_counts(J.read_count_sink(spark, f"{run}/out"))


def stream_topic_noun_counts(spark: SparkSession, d: str) -> DataFrame:
    """Running noun counts per topic."""
    run = new_run_dir(spark, "topic_noun_counts")
    _run(J.start_noun_counts(_topic_stream(spark, d), stops(spark, d), lexicon(spark, d),
                             f"{run}/out", f"{run}/checkpoint", keys=["topic"]))
    return J.current_counts(J.read_count_sink(spark, f"{run}/out"), keys=["topic"]).select("topic", "word", "count")


def noun_leaderboard(spark: SparkSession, d: str) -> DataFrame:
    """The full noun leaderboard re-emitted each batch; returns the final snapshot."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "noun_leaderboard")
    _run(J.start_leaderboard(_topic_stream(spark, d), stops(spark, d), lexicon(spark, d),
                             f"{run}/out", f"{run}/checkpoint"))
    return J.last_snapshot(spark, f"{run}/out").select("word", "count", "position")


def stream_top_nouns(spark: SparkSession, d: str, k: int = LEADERBOARD_K) -> DataFrame:
    """A live top-k noun leaderboard; returns the final snapshot."""
    run = new_run_dir(spark, "top_nouns")
    _run(J.start_leaderboard(_topic_stream(spark, d), stops(spark, d), lexicon(spark, d),
                             f"{run}/out", f"{run}/checkpoint", k=k))
    return J.last_snapshot(spark, f"{run}/out").select("position", "word", "count")


def message_tap(spark: SparkSession, d: str) -> DataFrame:
    """Each incoming record once, decoded as text."""
    run = new_run_dir(spark, "tap")
    _run(J.start_tap(_topic_stream(spark, d), f"{run}/out", f"{run}/checkpoint"))
    return J.read_tap(spark, f"{run}/out")


def stream_decode_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Parsed comments and quarantined records from one checkpointed query, read back together."""
    run = new_run_dir(spark, "decode_split")
    _run(J.start_decode_split(_topic_stream(spark, d), f"{run}/comments", f"{run}/quarantine", f"{run}/checkpoint"))
    return J.read_decoded(spark, f"{run}/comments").unionByName(J.read_decoded(spark, f"{run}/quarantine"))


def stream_comment_upsert(spark: SparkSession, d: str) -> DataFrame:
    """The comment table kept current from a stream of pulls."""
    run = new_run_dir(spark, "comment_upsert")
    pulls = T.stream_table(spark, d, T.FORUM_COMMENTS)
    _run(J.start_comment_upsert(pulls, f"{run}/table", f"{run}/checkpoint", COMMENT_COLUMNS))
    return J.read_comment_table(spark, f"{run}/table", COMMENT_COLUMNS)


def stream_latest_counts(spark: SparkSession, d: str) -> DataFrame:
    """Each run's current word counts kept from the count topic as a stream."""
    run = new_run_dir(spark, "latest_counts")
    msgs = T.stream_table(spark, d, T.COUNT_MESSAGES)
    _run(J.start_latest_counts(msgs, f"{run}/out", f"{run}/quarantine", f"{run}/checkpoint"))
    return J.read_latest_counts(spark, f"{run}/out")


def count_log_index(spark: SparkSession, d: str) -> DataFrame:
    """Index stage as a stream: decoded count log, quarantine and the current-count index."""
    run = new_run_dir(spark, "count_index")
    msgs = T.stream_table(spark, d, T.COUNT_MESSAGES)
    _run(J.start_count_index(msgs, f"{run}/log", f"{run}/index", f"{run}/quarantine", f"{run}/checkpoint"))
    return J.read_count_index(spark, f"{run}/index")


def recover_bad_messages(spark: SparkSession, d: str) -> DataFrame:
    """Records that are no valid envelopes, with the comments that were recovered and published again."""
    run = new_run_dir(spark, "recovery")
    places = f"{run}/republished", f"{run}/quarantine"
    _run(J.start_recovery(_topic_stream(spark, d), *places, f"{run}/checkpoint"))
    return J.read_recovery(spark, *places)


def named_entity_counts(spark: SparkSession, d: str) -> DataFrame:
    """Running counts of named entities on the comment topic, names of several words included."""
    run = new_run_dir(spark, "entities")
    _run(J.start_entity_counts(_topic_stream(spark, d), stops(spark, d), lexicon(spark, d), f"{run}/out", f"{run}/checkpoint"))
    return J.current_entities(J.read_count_sink(spark, f"{run}/out"))


def live_trending_nouns(spark: SparkSession, d: str) -> DataFrame:
    """The nouns mentioned most of late, kept in a fixed number of counters."""
    run = new_run_dir(spark, "trending")
    _run(trending.start_trending(_topic_stream(spark, d), stops(spark, d), lexicon(spark, d), f"{run}/out", f"{run}/checkpoint"))
    return trending.read_trending(spark, f"{run}/out")


def live_comment_index(spark: SparkSession, d: str) -> DataFrame:
    """The whole chain: comments are published to their topics, nouns counted per topic, the counts
    published, and an index of current counts kept from the published counts alone.

    The comments arrive in two parts by the time of their first pull.  The counting and indexing jobs
    end after the first part and go on from their checkpoints with the second.
    """
    run = new_run_dir(spark, "live_index")
    ensure_checkpoint_dir(spark)
    records, keys = topic_records(comments(spark, d), channels(spark, d)).checkpoint(), ("run_id", "topic")
    middle = records.agg(F.timestamp_micros(F.avg(F.unix_micros("publish_ts")).cast("long"))).first()[0]
    early = F.col("publish_ts") <= F.lit(middle)
    for part in (early, ~early):
        records.where(part).write.mode("append").parquet(f"{run}/topics")
        _run(J.start_noun_counts(read_topic(spark, None, folder=f"{run}/topics"), stops(spark, d), lexicon(spark, d),
                                 f"{run}/counts", f"{run}/counting", keys=["topic"]))
        _run(J.start_latest_counts(read_count_topic(spark, folder=f"{run}/counts", keys=("topic",)), f"{run}/index",
                                   f"{run}/quarantine", f"{run}/indexing", keys=keys))
    return J.read_latest_counts(spark, f"{run}/index", keys).select("topic", "word", "count")


__all__ = ["recover_bad_messages", "named_entity_counts", "live_comment_index", "live_trending_nouns",
           "noun_counts", "noun_counts_wire", "stream_topic_noun_counts", "noun_leaderboard",
           "stream_top_nouns", "message_tap", "stream_decode_quarantine", "stream_comment_upsert",
           "stream_latest_counts", "count_log_index"]
