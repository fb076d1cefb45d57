"""Plan checks: the default noun count stays in the JVM, filters and columns reach the scan."""

import datetime as dt
import re

from termstream.operators.comments import select_comments
from termstream.plans import comment_queries as CQ
from termstream.plans import topic_queries as TQ
from termstream.plans.common import comments

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_noun_counts_have_no_python(spark):
    plan = _plan(TQ.noun_counts_batch(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan


def test_comment_filter_and_columns_reach_the_scan(spark):
    df = select_comments(comments(spark, data_dir("sf0.001")), "loandblefans", dt.datetime(2025, 2, 15))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(channel), IsNotNull(ts), EqualTo(channel,loandblefans)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("score" not in line and "author" not in line for line in scan)


def test_channel_counts_aggregate_before_tagging(spark):
    plan = _plan(CQ.channel_noun_counts(spark, data_dir("sf0.001")))
    # Partial aggregation happens before the shuffle on (channel, word).
    assert "HashAggregate" in plan and "partial_count" in plan


def test_cluster_settings_scale_with_input():
    from termstream.sources.settings import cluster_settings, shuffle_partitions

    assert shuffle_partitions(1 << 30) == 64
    assert shuffle_partitions(100 * (1 << 40)) == 409600
    conf = cluster_settings(100 * (1 << 40), "hdfs:///shared/ckpt")
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.checkpoint.dir"] == "hdfs:///shared/ckpt"


def test_table_writers(spark):
    import tempfile

    from pyspark.sql import functions as F

    from termstream.operators.relevance import write_term_index
    from termstream.plans import lexicon_queries as XQ

    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    XQ.write_clean_lexicon(spark, folder, f"{out}/lexicon")
    clean = spark.read.parquet(f"{out}/lexicon")
    assert clean.count() == clean.select("word").distinct().count() > 0
    index = CQ.term_comment_index(spark, folder)
    write_term_index(index, f"{out}/index", partitions=4)
    back = spark.read.parquet(f"{out}/index")
    assert back.count() == index.count()
    # Clustered by word: each file holds a contiguous, non-overlapping range of words.
    ranges = sorted(back.groupBy(F.input_file_name()).agg(F.min("word"), F.max("word")).collect(), key=lambda r: r[1])
    assert all(a[2] < b[1] for a, b in zip(ranges, ranges[1:]))


def test_term_index_reads_the_comments_once(spark):
    plan = CQ.term_comment_index(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [comment_id") == 1


def test_thread_mentions_are_not_counted_by_comment_first(spark):
    plan = CQ.thread_overview(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[root_id#\d+L, word#", plan) and not re.search(r"Aggregate \[comment_id#\d+L, word#", plan)
    assert "leftHint=(strategy=merge)" in plan  # words are never sent whole to every task
