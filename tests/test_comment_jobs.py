"""Recovery, named entities and the live index on a few comments made up for the test."""

import datetime as dt
import json
import tempfile
from collections import Counter

from termstream.plans.stream_queries import live_comment_index
from termstream.sources.tables import read_table_stream

RECORDS = "value binary, topic string, topic_partition int, topic_offset long"
COMMENTS = "comment_id long, channel string, body string, fetched_ts timestamp"


def run_over(spark, frames, start):
    """Run a job once per frame, each adding a file to the topic folder, on one checkpoint."""
    run = tempfile.mkdtemp(prefix="run-")
    for frame in frames:
        frame.coalesce(1).write.mode("append").parquet(f"{run}/topic")
        query = start(read_table_stream(spark, f"{run}/topic", frame.schema), run)
        query.awaitTermination()
        assert query.exception() is None
    return run


def test_live_index_counts_first_pulls_per_topic(spark):
    tables, day = tempfile.mkdtemp(prefix="run-"), dt.datetime(2025, 2, 3)
    pulls = [(1, "A", "goal goal coach", 0), (1, "A", "coach", 5), (2, "a", "goal", 1), (3, "B", "goal", 9), (4, "B", None, 2), (4, "B", "goal", 3),
             (5, "none", "goal", 4), (6, "A", "the goal", 9), (6, "A", "the goal", 9)]
    frames = {
        "forum_comments": spark.createDataFrame([(c, n, b, day + dt.timedelta(hours=h)) for c, n, b, h in pulls], COMMENTS),
        "channels": spark.createDataFrame([("A", "x"), ("A", "x"), ("A", "y"), ("B", "y"), ("none", None)], "name string, topic string"),
        "stop_words": spark.createDataFrame([("the",)], "word string"),
        "pos_lexicon": spark.createDataFrame([("goal", ["NOUN"]), ("coach", ["NOUN"])], "word string, pos_tags array<string>"),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{tables}/{name}.parquet")
    expected = Counter({("x", "goal"): 3, ("x", "coach"): 1, ("y", "goal"): 4, ("y", "coach"): 1})
    assert Counter({(r["topic"], r["word"]): r["count"] for r in live_comment_index(spark, tables).collect()}) == expected
