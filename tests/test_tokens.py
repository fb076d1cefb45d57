"""Worked token cases for both tokenizer profiles, envelope decoding and count-message parsing."""

import json

import pytest
from pyspark.sql import functions as F

from termstream.functions.envelope import decode_envelope_columns, encode_envelope, with_count_value
from termstream.functions.tags import rule_tag
from termstream.functions.text import strip_symbols
from termstream.operators.lexicon import keep_nouns
from termstream.operators.nouns import noun_counts, topic_word_counts, topic_words
from termstream.operators.records import decode_messages

# Made-up comments used as test input.
CASES = [
    (1, "The keeper saved the penalty", "the keeper saved penalty", "keeper saved penalty"),
    (2, "What a goal, what a GOAL!", "what goal goal", "goal goal"),
    (3, "goal\n\nGreat keeper", "goalnngreat keeper", "goal great keeper"),
    (4, "Mbappé is back", "mbappu00e9 back", "mbappé back"),
    (5, "fans don't care, fans don’t care", "fans care fans donu2019t care", "fans care fans care"),
    (6, "no comment from the coach", "no coach", "comment coach"),
    (7, "score  2-1 ...", "score 21", "score 2 1"),
    (8, "goal 😀", "goal ud83dude00", "goal"),
    (9, "", "", ""),
    (10, "see https://a.example/x now", "see httpsaexamplex now", "see https example x"),
    (11, "ref & I saw it, ! twice", "ref saw it twice", "ref saw twice"),
]
# The stop list the worked cases assume: a few English function words plus punctuation marks.
STOPS = ["the", "a", "what", "is", "don't", "don", "t", "from", "no", "it", "i", "and", "now",
         ".", "'", "!", "&", "%", "$", "#", ",", "*", "(", ")", "}", "{", "I"]


def _records(spark, payloads):
    rows = [(None, p, "t", 0, i, None, 0) for i, p in enumerate(payloads)]
    schema = ("key binary, value binary, topic string, topic_partition int, topic_offset long, "
              "publish_ts timestamp, ts_type int")
    return spark.createDataFrame(rows, schema)


def _envelopes(bodies):
    return [json.dumps({"comment": b}).encode() for b in bodies]


def _words(df):
    got = {}
    for r in df.collect():
        got.setdefault(r["topic_offset"], []).append((r[df.columns[3]], r["word"]))
    return {k: " ".join(w for _, w in sorted(v)) for k, v in got.items()}


@pytest.mark.parametrize("profile", ["wire", "parsed"])
def test_token_cases(spark, profile):
    stops = spark.createDataFrame([(w,) for w in STOPS], "word string")
    recs = _records(spark, _envelopes([c[1] for c in CASES]))
    words = topic_words(recs, stops, profile)
    order_col = "piece" if profile == "wire" else "pos"
    words = words.select("topic", "topic_partition", "topic_offset", order_col, "word")
    got = _words(words)
    for i, case in enumerate(CASES):
        want = case[2] if profile == "wire" else case[3]
        assert got.get(i, "") == want, case


def test_malformed_payloads(spark):
    stops = spark.createDataFrame([(w,) for w in STOPS], "word string")
    payloads = [b"plain goal", b"{}", b'{"other": "goal"}', b'{"comment":"late goal"}', None]
    recs = _records(spark, payloads)
    wire = _words(topic_words(recs, stops, "wire").select("topic", "topic_partition", "topic_offset", "piece", "word"))
    parsed = _words(topic_words(recs, stops, "parsed").select("topic", "topic_partition", "topic_offset", "pos", "word"))
    assert [wire.get(i, "") for i in range(5)] == ["plain goal", "", "other goal", "commentlate goal", ""]
    assert [parsed.get(i, "") for i in range(5)] == ["", "", "", "late goal", ""]


def test_decode_statuses(spark):
    # Made-up payloads covering every decode status, including invalid UTF-8.
    payloads = [b'{"comment": "x"}', None, b"\xff\xfe", b"{not json", b'"bare"', b'{"comment": null}',
                b'{"comment": 5}', b' {"comment": "pad"}\n', b'{"comment": "a", "extra": 1}']
    recs = _records(spark, payloads)
    got = {r["topic_offset"]: (r["status"], r["body"]) for r in decode_messages(recs).collect()}
    assert [got[i] for i in range(len(payloads))] == [
        ("ok", "x"), ("null_value", None), ("bad_utf8", None), ("bad_json", None), ("not_object", None),
        ("no_comment", None), ("no_comment", None), ("ok", "pad"), ("ok", "a")]


def test_repeated_positions_count_once(spark):
    stops = spark.createDataFrame([("the",)], "word string")
    lex = spark.createDataFrame([("goal", ["NOUN"])], "word string, pos_tags array<string>")
    recs = _records(spark, _envelopes(["goal goal"]))
    doubled = recs.unionByName(recs)
    retry = recs.withColumn("topic_offset", F.lit(99).cast("long"))
    counts = {r["word"]: r["count"] for r in noun_counts(doubled.unionByName(retry), stops, lex).collect()}
    assert counts == {"goal": 4}


def test_noun_test(spark):
    # Lexicon rows made up for the test: repeated words, two-tag lists, a null list.
    lex = spark.createDataFrame(
        [("goal", ["NOUN"]), ("saved", ["VERB"]), ("messi", ["VERB"]), ("messi", ["PROPN"]),
         ("duo", ["NOUN", "ADJ"]), ("odd", None)],
        "word string, pos_tags array<string>")
    words = spark.createDataFrame([(w,) for w in ["goal", "saved", "messi", "duo", "odd", "quickly", "running",
                                                  "famous", "2024", "62\n", "striker"]], "word string")
    nouns = sorted(r["word"] for r in keep_nouns(words, lex).collect())
    assert nouns == ["62\n", "goal", "messi", "striker"]


def test_rule_tags(spark):
    words = ["12", "quickly", "running", "played", "famous", "careful", "active", "able", "ball"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = [r[0] for r in df.select(rule_tag(F.col("word"))).collect()]
    assert got == ["NUM", "ADV", "VERB", "VERB", "ADJ", "ADJ", "ADJ", "ADJ", "NOUN"]


def test_wire_envelope_round_trip(spark):
    bodies = ["Mbappé is back", "goal 😀", 'quote " and \\ slash', "tab\tnew\nline", "del\x7fchar", "[deleted]", ""]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [bytes(r[0]) for r in df.select(encode_envelope(F.col("body"), wire=True)).collect()]
    assert got == [json.dumps({"comment": b}).encode() for b in bodies]
    compact = [bytes(r[0]) for r in df.select(encode_envelope(F.col("body"))).collect()]
    assert [json.loads(v)["comment"] for v in compact] == bodies


def test_count_value_parse(spark):
    values = ['{"word":"goal","count":3}', '{"word":"goal","count":3.0}', '{"word":1,"count":2}',
              '{"word":"goal","count":-1}', '{"word":"goal"}', "[1]", "x", None, '{"word":"goal","count":"3"}']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [tuple(r[0]) for r in with_count_value(df).select("_p").collect()]
    assert got == [("goal", 3, None), (None, None, "bad_fields"), (None, None, "bad_fields"),
                   (None, None, "bad_fields"), (None, None, "bad_fields"), (None, None, "bad_json"),
                   (None, None, "bad_json"), (None, None, "null_value"), (None, None, "bad_fields")]


def test_envelopes_are_parsed_strictly_and_once(spark):
    # Made-up payloads: text after the envelope, repeated keys, values that are no objects.
    cases = {'{"comment":"a"} trailing': "bad_json", '{"comment":"a"}]': "bad_json", '{"comment":"a"},1': "bad_json", "1],[1": "bad_json",
             "": "bad_json", '{"comment":"a","x":1,"x":2}': "ok", '{"comment":"a"}\n': "ok", "null": "not_object", "[1]": "not_object",
             '{"comment":null}': "no_comment"}
    decoded = decode_envelope_columns(spark.createDataFrame([(c.encode(),) for c in cases], "value binary"))
    assert {bytes(r["value"]).decode(): r["status"] for r in decoded.collect()} == cases
    plan = decoded.filter("status = 'ok'").select("body")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_count_with_text_after_it_is_no_count(spark):
    df = spark.createDataFrame([('{"word":"a","count":1} junk',), ('{"word":"a","count":1}',)], "value string")
    assert sorted(str(r["reason"]) for r in with_count_value(df).select("_p.reason").collect()) == ["None", "bad_json"]


def test_replies_in_a_circle_have_a_root(spark):
    from termstream.operators.threads import thread_roots

    links = [(1, None), (2, 1), (3, 2), (10, 12), (11, 10), (12, 11), (9, 12), (14, 9), (20, 99), (30, 30)]
    roots = {r[0]: r[1] for r in thread_roots(spark.createDataFrame(links, "comment_id long, parent_id long")).collect()}
    assert roots == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 12: 10, 9: 10, 14: 10, 20: 20, 30: 30}


def test_wire_pieces_are_cleaned_as_a_whole_text(spark):
    """Cleaning each piece by itself would run once for every word; made-up messages."""
    texts = ['{"comment": "The GOAL,  the"}', "ΟΣ Keeper\tsaves İn 2-1", " "]
    records = spark.createDataFrame([("a", 0, k, bytearray(t.encode())) for k, t in enumerate(texts)],
                                    "topic string, topic_partition int, topic_offset long, value binary")
    pieces = topic_words(records, spark.createDataFrame([("the",)], "word string"), profile="wire")
    assert sorted((r["topic_offset"], r["piece"], r["word"]) for r in pieces.collect()) == [
        (0, 1, "the"), (0, 2, "goal"), (0, 4, "the"), (1, 1, "keeper\tsaves"), (1, 2, "in"), (1, 3, "21")]
    above_split = pieces._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
    assert "regexp_replace" not in above_split


def test_symbols_are_deleted_without_a_search_for_each(spark):
    """Made-up texts with every kind of symbol, and none."""
    texts = ["a-b\tc\u00a0d \U0001f600 e\n", "\u00e9\u2019!", "", "plain 12", "\x00x\x0b\x1cy\x85z", None]
    clean = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, t string").select("id", strip_symbols(F.col("t")).alias("t"))
    assert [r["t"] for r in clean.orderBy("id").collect()] == ["ab\tcd  e\n", "", "", "plain 12", "x\x0byz", None]
    assert "regexp_replace" not in clean._jdf.queryExecution().optimizedPlan().toString()


def test_raw_text_words_are_counted_before_they_are_cleaned(spark):
    """The counts are those of the word rows, copies and empty records included; made-up messages."""
    texts = ['{"comment": "The GOAL,  the goal"}', "goal! goal ΟΣ 2-1 21 the", "", None, b"goal \xff\xfe the. g\xffoal"]
    rows = [(topic, 0, k, t.encode() if isinstance(t, str) else t) for topic in ("a", "b", None) for k, t in enumerate(texts)]
    records = spark.createDataFrame(rows + rows[:4], "topic string, topic_partition int, topic_offset long, value binary")
    stops = spark.createDataFrame([("the",), (None,)], "word string")
    for keys in ([], ["topic"]):
        want = topic_words(records, stops, "wire").groupBy(*keys, "word").count()
        got = topic_word_counts(records, stops, "wire", keys)
        assert got.columns == [*keys, "word", "count"]
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r["word"]: r["count"] for r in topic_word_counts(records, stops, "wire").collect()} == {
        "goal": 18, "the": 6, "21": 6}
    plan = topic_word_counts(records, stops, "wire")._jdf.queryExecution().optimizedPlan().toString()
    cleaned, counted = plan.split("Aggregate [whole")
    assert "regexp_extract_all" in cleaned and "regexp_extract_all" not in counted
