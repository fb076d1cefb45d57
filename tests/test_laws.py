"""Properties and laws the queries must keep, on generated input and on the tables."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termstream.functions.envelope import decode_envelope_columns, encode_envelope
from termstream.operators.nouns import noun_counts
from termstream.plans import comment_queries as CQ
from termstream.plans.common import lexicon, stops, topic

from .conftest import data_dir

TEXT = st.text(st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_envelopes_round_trip(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    for wire in (True, False):
        enc = df.select("i", encode_envelope(F.col("body"), wire=wire).alias("value"))
        back = {r["i"]: r["body"] for r in decode_envelope_columns(enc).collect()}
        assert [back[i] for i in range(len(bodies))] == bodies
        if wire:
            raw = {r["i"]: bytes(r["value"]) for r in enc.collect()}
            assert [raw[i] for i in range(len(bodies))] == [json.dumps({"comment": b}).encode() for b in bodies]


def test_counts_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    recs = topic(spark, folder)
    base = {r["word"]: r["count"] for r in noun_counts(recs, stops(spark, folder), lexicon(spark, folder)).collect()}
    for n in (1, 5, 13):
        shuffled = recs.repartition(n, F.rand(n))
        again = {r["word"]: r["count"] for r in
                 noun_counts(shuffled, stops(spark, folder), lexicon(spark, folder)).collect()}
        assert again == base


def test_channel_and_day_counts_sum_to_totals(spark):
    folder = data_dir("sf0.001")
    total = {r["word"]: r["count"] for r in CQ.comment_noun_counts(spark, folder).collect()}
    for df in (CQ.channel_noun_counts(spark, folder), CQ.daily_noun_counts(spark, folder)):
        summed = df.groupBy("word").agg(F.sum("count").alias("c"))
        assert {r["word"]: r["c"] for r in summed.collect()} == total
    words = {r["word"]: r["count"] for r in CQ.word_totals(spark, folder).collect()}
    hourly = CQ.hourly_term_counts(spark, folder).groupBy("word").agg(F.sum("count").alias("c"))
    assert {r["word"]: r["c"] for r in hourly.collect()} == words


def test_document_frequency_bounds(spark):
    df = CQ.document_frequency(spark, data_dir("odd"))
    assert df.filter(~((F.col("occurrences") >= F.col("comments")) & (F.col("comments") >= 1))).count() == 0
