"""Streaming queries read a table that is a folder of files as they read one that is a single file."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termstream.plans import stream_queries as SQ
from tests.conftest import rows_of

TIME = pa.timestamp("us", tz="UTC")


def made_up_tables() -> dict[str, pa.Table]:
    """Chat messages, comments and counts invented for the test, some of them broken on purpose."""
    at = [dt.datetime(2025, 2, 3, 12, k, tzinfo=dt.timezone.utc) for k in range(6)]
    values = [b'{"comment": "Late goal by Ann Lee"}', b'{"comment": "The goal, again"}', b"no envelope", b'{"comment": "keeper"}', None,
              b'{"comment": "Ann Lee and the keeper"}']
    counts = ['{"word":"goal","count":1}', '{"word":"goal","count":2}', '{"word":"keeper","count":1}', "broken", '{"word":"goal","count":4}', None]
    text, number = pa.string(), pa.int64()
    return {
        "topic_messages": pa.table({
            "key": pa.array([None] * 6, pa.binary()), "value": pa.array(values, pa.binary()), "topic": ["a", "a", "a", "b", "b", "b"],
            "topic_partition": pa.array([0] * 6, pa.int32()), "topic_offset": pa.array(range(6), number), "publish_ts": pa.array(at, TIME),
            "ts_type": pa.array([0] * 6, pa.int32())}),
        "forum_comments": pa.table({
            "comment_id": pa.array([1, 2, 3, 1, 2, 4], number), "channel": ["x"] * 6, "author": ["p", "q", None, "p", "q", "p"],
            "parent_id": pa.array([None, 1, 2, None, 1, None], number), "ts": pa.array([at[0]] * 6, TIME), "fetched_ts": pa.array(at, TIME),
            "edited_ts": pa.array([None] * 6, TIME), "score": pa.array(range(6), pa.int32()), "body": ["a", "b", "c", "a2", "b2", "d"]}),
        "count_messages": pa.table({
            "run_id": ["r"] * 6, "batch_id": pa.array([0, 1, 1, 1, 2, 2], number), "key": pa.array(["goal", "goal", "keeper", "x", "goal", "y"], text),
            "value": pa.array(counts, text), "publish_ts": pa.array(at, TIME)}),
        "pos_lexicon": pa.table({"word": ["goal", "ann", "lee", "ann lee"], "pos_tags": pa.array([["NOUN"], ["PROPN"], ["PROPN"], ["PROPN"]])}),
        "stop_words": pa.table({"word": ["the", "and", "by"]}),
    }


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """The same tables as single files and as folders of three files."""
    single, several = tmp_path_factory.mktemp("single"), tmp_path_factory.mktemp("several")
    for name, table in made_up_tables().items():
        pq.write_table(table, single / f"{name}.parquet")
        os.makedirs(several / f"{name}.parquet")
        for k in range(3):
            pq.write_table(table.slice(2 * k, 2), several / f"{name}.parquet" / f"part-{k}.parquet")
    return str(single), str(several)


QUERIES = [
    SQ.count_log_index,
    SQ.message_tap,
    SQ.live_trending_nouns,
    SQ.noun_counts,
    SQ.named_entity_counts,
    SQ.noun_counts_wire,
    SQ.noun_leaderboard,
    SQ.stream_comment_upsert,
    SQ.recover_bad_messages,
    SQ.stream_decode_quarantine,
    SQ.stream_latest_counts,
    SQ.stream_topic_noun_counts,
    SQ.stream_top_nouns,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_a_table_may_be_a_folder_of_files(spark, folders, query):
    single, several = (rows_of(query(spark, folder)) for folder in folders)
    assert several and several == single
