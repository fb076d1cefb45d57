"""Decode statuses, parsed word counts and raw-text noun counts against plain Python versions
(``json``, ``regex``, ``str.lower``), an oracle independent of Spark and of SQL."""

import collections
import json
import re

import pandas as pd
import pytest
import regex

from termstream.plans import topic_queries as TQ

from .conftest import data_dir

WORD = regex.compile(r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)*")
WIRE_STRIP = re.compile(r"[^a-zA-Z0-9 \t\n\r\x0b\x0c]")
RULE_SUFFIXES = ("ly", "ing", "ed", "ous", "ful", "ive", "ble")


def _tables(folder):
    recs = pd.read_parquet(f"{folder}/topic_messages.parquet").drop_duplicates(
        ["topic", "topic_partition", "topic_offset"])
    stops = set(pd.read_parquet(f"{folder}/stop_words.parquet")["word"])
    lex = pd.read_parquet(f"{folder}/pos_lexicon.parquet")
    noun = collections.defaultdict(bool)
    for w, tags in zip(lex["word"], lex["pos_tags"]):
        noun[w] = noun[w] or (list(tags) if tags is not None else None) in (["NOUN"], ["PROPN"])
    return recs, stops, noun


def _is_noun(noun, w):
    if w in noun:
        return noun[w]
    return not (re.fullmatch(r"[0-9]+", w) or w.endswith(RULE_SUFFIXES))


def _status(v):
    if v is None:
        return "null_value", None
    try:
        t = v.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        o = json.loads(t)
    except ValueError:
        return "bad_json", None
    if not isinstance(o, dict):
        return "not_object", None
    if not isinstance(o.get("comment"), str):
        return "no_comment", None
    return "ok", o["comment"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_and_word_counts(spark, scale):
    folder = data_dir(scale)
    recs, stops, _ = _tables(folder)
    status, counts = {}, collections.Counter()
    for r in recs.itertuples():
        st, body = _status(r.value)
        status[(r.topic, r.topic_partition, r.topic_offset)] = st
        if body is not None:
            counts.update(w for w in WORD.findall(body.lower().replace("’", "'")) if w not in stops)
    got = {(r["topic"], r["topic_partition"], r["topic_offset"]): r["status"]
           for r in TQ.decode_messages(spark, folder).collect()}
    assert got == status
    assert {r["word"]: r["count"] for r in TQ.word_counts(spark, folder).collect()} == dict(counts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_text_noun_counts(spark, scale):
    folder = data_dir(scale)
    recs, stops, noun = _tables(folder)
    wire = collections.Counter()
    for v in recs["value"].dropna():
        for piece in v.decode("utf-8", errors="replace").split(" "):
            p = piece.lower()
            if p in stops:
                continue
            p = WIRE_STRIP.sub("", p)
            if p and p != "comment":
                wire[p] += 1
    want = {w: c for w, c in wire.items() if _is_noun(noun, w)}
    assert {r["word"]: r["count"] for r in TQ.noun_counts_wire_batch(spark, folder).collect()} == want


def test_raw_pieces_of_valid_text(spark):
    from pyspark.sql import functions as F

    from termstream.operators.counts import count_words
    from termstream.operators.tokens import raw_pieces

    folder = data_dir("odd")
    recs, _, _ = _tables(folder)
    want = collections.Counter()
    for v in recs["value"].dropna():
        try:
            text = v.decode("utf-8")
        except UnicodeDecodeError:
            continue
        want.update(p.lower() for p in text.split(" "))
    table = spark.read.parquet(f"{folder}/topic_messages.parquet")
    valid = table.filter(F.expr("is_valid_utf8(cast(value as string))"))
    got = {r["word"]: r["count"] for r in count_words(raw_pieces(valid)).collect()}
    assert got == dict(want)
