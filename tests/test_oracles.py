"""Every query with a DuckDB statement returns exactly its rows, on a small scale factor and on
the odd tables (nulls, repeated rows and keys)."""

import pytest

from termstream.plans import comment_queries as CQ
from termstream.plans import lexicon_queries as XQ
from termstream.plans import stream_queries as SQ
from termstream.plans import topic_queries as TQ
from termstream.plans.oracle_sql import ORACLES

from .conftest import data_dir, duck, rows_of, sql_rows

QUERIES = {
    "word_counts": TQ.word_counts,
    "noun_counts": SQ.noun_counts,
    "noun_counts_batch": TQ.noun_counts_batch,
    "noun_counts_wire_batch": TQ.noun_counts_wire_batch,
    "noun_counts_wire": SQ.noun_counts_wire,
    "stream_topic_noun_counts": SQ.stream_topic_noun_counts,
    "noun_leaderboard": SQ.noun_leaderboard,
    "stream_top_nouns": SQ.stream_top_nouns,
    "decode_messages": TQ.decode_messages,
    "stream_decode_quarantine": SQ.stream_decode_quarantine,
    "malformed_summary": TQ.malformed_summary,
    "duplicate_messages": TQ.duplicate_messages,
    "topic_offset_gaps": TQ.topic_offset_gaps,
    "message_rate": TQ.message_rate,
    "late_messages": TQ.late_messages,
    "tokenize_wire": TQ.tokenize_wire,
    "stop_word_leaks": TQ.stop_word_leaks,
    "tag_vocabulary": TQ.tag_vocabulary,
    "count_tags": TQ.count_tags_query,
    "encode_counts": TQ.encode_counts,
    "profile_diff": TQ.profile_diff,
    "tokenize_comments": CQ.tokenize_comments,
    "latest_comment_versions": CQ.latest_comment_versions,
    "stream_comment_upsert": SQ.stream_comment_upsert,
    "comment_noun_counts": CQ.comment_noun_counts,
    "top_nouns": CQ.top_nouns,
    "channel_noun_counts": CQ.channel_noun_counts,
    "channel_top_nouns": CQ.channel_top_nouns,
    "channel_overlap": CQ.channel_overlap,
    "comment_sentiment_terms": CQ.comment_sentiment_terms,
    "daily_noun_counts": CQ.daily_noun_counts,
    "language_noun_counts": CQ.language_noun_counts,
    "hourly_term_counts": CQ.hourly_term_counts,
    "sliding_term_trend": CQ.sliding_term_trend,
    "trending_nouns": CQ.trending_nouns,
    "term_bursts": CQ.term_bursts,
    "thread_noun_counts": CQ.thread_noun_counts,
    "document_frequency": CQ.document_frequency,
    "channel_distinctive_terms": CQ.channel_distinctive_terms,
    "bigram_counts": CQ.bigram_counts,
    "unknown_words": CQ.unknown_words,
    "lexicon_coverage": CQ.lexicon_coverage,
    "tag_distribution": CQ.tag_distribution,
    "tag_text": CQ.tag_text,
    "first_tag": CQ.first_tag,
    "search_comments": CQ.search_comments,
    "term_comment_index": CQ.term_comment_index,
    "comment_fetch_lag": CQ.comment_fetch_lag,
    "author_activity": CQ.author_activity,
    "repeated_bodies": CQ.repeated_bodies,
    "channel_activity": CQ.channel_activity,
    "term_cooccurrence": CQ.term_cooccurrence,
    "term_clusters": CQ.term_clusters,
    "human_noun_counts": CQ.human_noun_counts,
    "stream_latest_counts": SQ.stream_latest_counts,
    "count_log_index": SQ.count_log_index,
    "lexicon_conflicts": XQ.lexicon_conflicts,
    "lexicon_clean": XQ.lexicon_clean,
}

_CONS = {}


def _con(folder):
    if folder not in _CONS:
        _CONS[folder] = duck(folder)
    return _CONS[folder]


def test_every_statement_has_a_query():
    assert set(ORACLES) == set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_statement(spark, name, scale):
    folder = data_dir(scale)
    got = rows_of(QUERIES[name](spark, folder))
    want = sql_rows(_con(folder), ORACLES[name])
    assert got == want


def test_leaderboard_order(spark):
    folder = data_dir("sf0.001")
    board = SQ.noun_leaderboard(spark, folder).orderBy("position").collect()
    assert [r["position"] for r in board] == list(range(1, len(board) + 1))
    keys = [(-r["count"], r["word"]) for r in board]
    assert keys == sorted(keys)
