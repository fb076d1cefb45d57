"""Count-log operators on a small made-up log with conflicts, decreases and redelivery."""

import datetime as dt

from termstream.operators import countlog as L

T0 = dt.datetime(2025, 2, 3, 10, 0, 0)


def _log(spark, rows):
    data = [(r, b, k, v, T0 + dt.timedelta(minutes=m)) for r, b, k, v, m in rows]
    return spark.createDataFrame(data, "run_id string, batch_id long, key string, value string, publish_ts timestamp")


def _v(word, count):
    return '{"word":"%s","count":%d}' % (word, count)


# Made-up count messages of two runs.
ROWS = [
    ("r1", 5, "goal", _v("goal", 2), 0),
    ("r1", 5, "goal", _v("goal", 2), 1),        # batch 5 delivered twice
    ("r1", 6, "goal", _v("goal", 3), 60),
    ("r1", 6, "goal", _v("goal", 4), 61),       # two counts in one batch: conflict
    ("r1", 7, "goal", _v("goal", 1), 130),      # lower than before: decrease
    ("r1", 7, "keeper", _v("keeper", 1), 130),
    ("r1", 7, "keeper", None, 131),             # tombstone
    ("r1", 8, "coach", '{"word":"coach","count":1.5}', 190),
    ("r1", 8, "Coach", _v("coach", 1), 191),     # key differs from the word
    ("r2", 1, "goal", _v("goal", 1), 200),      # a new run starts from zero
    ("r2", 1, "x", "{not json", 200),
]


def test_anomalies(spark):
    got = {(r["run_id"], r["word"], r["batch_id"]): (r["kind"], r["count"], r["prev_count"])
           for r in L.count_log_anomalies(L.valid_counts(_log(spark, ROWS))).collect()}
    assert got == {("r1", "goal", 6): ("conflict", 3, None), ("r1", "goal", 7): ("decrease", 1, 4)}


def test_latest_and_growth(spark):
    valid = L.valid_counts(_log(spark, ROWS))
    latest = {(r["run_id"], r["word"]): r["count"] for r in L.latest_counts(valid).collect()}
    assert latest == {("r1", "goal"): 4, ("r1", "keeper"): 1, ("r1", "coach"): 1, ("r2", "goal"): 1}
    growth = {(r["run_id"], r["word"], r["batch_id"]): (r["total"], r["new_mentions"])
              for r in L.count_growth(valid).collect()}
    assert growth[("r1", "goal", 5)] == (2, 2)
    assert growth[("r1", "goal", 6)] == (4, 2)
    assert growth[("r1", "goal", 7)] == (1, -3)
    assert growth[("r2", "goal", 1)] == (1, 1)


def test_redelivery_and_quarantine(spark):
    log = _log(spark, ROWS)
    red = {(r["run_id"], r["batch_id"]): (r["rows"], r["distinct_keys"], r["deliveries"])
           for r in L.redelivered_batches(log).collect()}
    assert red == {("r1", 5): (2, 1, 2), ("r1", 6): (2, 1, 2), ("r1", 7): (3, 2, 2)}
    reasons = sorted((r["batch_id"], r["key"], r["reason"]) for r in L.quarantine(log).collect())
    assert reasons == [(1, "x", "bad_json"), (7, "keeper", "null_value"), (8, "Coach", "key_mismatch"),
                       (8, "coach", "bad_fields")]


def test_index_and_first_seen(spark):
    valid = L.valid_counts(_log(spark, ROWS))
    idx = {(r["run_id"], r["word"]): (r["count"], r["last_batch_id"], r["updated_ts"])
           for r in L.count_log_index(valid).collect()}
    assert idx[("r1", "goal")] == (4, 7, T0 + dt.timedelta(minutes=130))
    first = {(r["run_id"], r["word"]): (r["first_batch"], r["first_count"], r["first_ts"])
             for r in L.word_first_seen(valid).collect()}
    assert first[("r1", "goal")] == (5, 2, T0)
    assert first[("r1", "coach")] == (8, 1, T0 + dt.timedelta(minutes=191))


def test_repaired_words(spark):
    # Made-up counts: garbled and whole spellings of one word, codes that are no letters, and bare apostrophes.
    latest = [("r1", "cafu00e9", 3), ("r1", "café", 2), ("r1", "trelu00c9", 1), ("r2", "cafu00e9", 7), ("r1", "donu2019t", 1),
              ("r1", "u2019goalu2019", 4), ("r1", "u2019", 9), ("r1", "ufaced", 1), ("r1", "u0041bc", 1), ("r1", "ud83dude00", 1),
              ("r1", "uu00e9", 1), ("r1", "u00E9", 1), ("r1", "u0020u00e9", 1), ("r1", "😀", 1), ("r1", "u00e", 1), ("r1", "''", 1)]
    found = L.repaired_counts(spark.createDataFrame(latest, "run_id string, word string, count long")).collect()
    assert {(r["run_id"], r["word"]): (r["count"], r["spellings"]) for r in found} == {
        ("r1", "café"): (5, 2), ("r1", "trelé"): (1, 1), ("r2", "café"): (7, 1), ("r1", "don't"): (1, 1), ("r1", "goal"): (4, 1),
        ("r1", "ufaced"): (1, 1), ("r1", "u0041bc"): (1, 1), ("r1", "ud83dude00"): (1, 1), ("r1", "ué"): (1, 1), ("r1", "u00E9"): (1, 1),
        ("r1", "u0020é"): (1, 1), ("r1", "😀"): (1, 1), ("r1", "u00e"): (1, 1)}


def test_growth_sorts_its_rows_without_grouping_them_first(spark):
    plan = L.count_growth(L.valid_counts(_log(spark, ROWS)))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan
