"""Names, spellings, bursts, stories, tags in context and searches against plain Python by definition."""

import datetime as dt
import itertools
import math
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import regex

from termstream.operators import bursts, context_tags, phrases, spellings
from termstream.operators.comments import without_repeated_bodies
from termstream.plans import discovery_queries as Q
from termstream.plans import stream_queries as SQ
from termstream.sources.tables import read_table_stream
from termstream.streaming import trending

from .conftest import data_dir

WORD = regex.compile(r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)*")


def table(name, scale):
    return pd.read_parquet(f"{data_dir(scale)}/{name}.parquet")


def lower(text):
    return text.lower().replace("’", "'")


class Comments:
    """The current comments of one folder, their words, and which words are nouns."""

    def __init__(self, scale):
        rows = table("forum_comments", scale).sort_values("fetched_ts").drop_duplicates("comment_id", keep="last")
        self.rows = rows[rows["body"].notna()].set_index("comment_id")
        self.words = {i: WORD.findall(lower(body)) for i, body in self.rows["body"].items()}
        self.stops = set(table("stop_words", scale)["word"])
        known = defaultdict(list)
        for word, tags in table("pos_lexicon", scale).itertuples(index=False):
            known[word].append(None if tags is None else list(tags))
        self.tags = known

    def noun(self, word):
        if word in self.stops:
            return False
        if word in self.tags:
            return any(tags in (["NOUN"], ["PROPN"]) for tags in self.tags[word])
        return not (regex.fullmatch("[0-9]+", word) or word.endswith(("ly", "ing", "ed", "ous", "ful", "ive", "ble")))


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def comments(request):
    return request.param, Comments(request.param)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_of_several_words(spark, comments):
    scale, c = comments
    pairs, steps = defaultdict(set), {}
    for i, body in c.rows["body"].items():
        found = list(WORD.finditer(lower(body)))
        for k, (a, b) in enumerate(zip(found, found[1:])):
            gap = lower(body)[a.end():b.start()]
            if gap and not gap.strip(" ") and c.noun(a[0]) and c.noun(b[0]):
                pairs[a[0], b[0]].add(i)
                steps[i, k] = a[0], b[0]
    total, firsts, seconds, bound = sum(map(len, pairs.values())), Counter(), Counter(), set()
    for (a, b), where in pairs.items():
        firsts[a] += len(where)
        seconds[b] += len(where)
    for (a, b), where in pairs.items():
        n = len(where)
        cells = [(n, firsts[a], seconds[b]), (firsts[a] - n, firsts[a], total - seconds[b]), (seconds[b] - n, total - firsts[a], seconds[b]),
                 (total - firsts[a] - seconds[b] + n, total - firsts[a], total - seconds[b])]
        ratio = 2 * sum(o * math.log(o * total / r / s) for o, r, s in cells if o)
        if n >= 5 and n > firsts[a] * seconds[b] / total and ratio >= 30:
            bound.add((a, b))
    mentions, where = Counter(), defaultdict(set)
    for (i, k), pair in steps.items():
        if pair in bound and steps.get((i, k - 1)) not in bound:
            name = [pair[0]]
            while steps.get((i, k)) in bound:
                name.append(steps[i, k][1])
                k += 1
            mentions[" ".join(name)] += 1
            where[" ".join(name)].add(i)
    want = {(name, name.count(" ") + 1, n, len(where[name])) for name, n in mentions.items()}
    got = Q.multiword_names(spark, data_dir(scale)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_counts_merged_over_spellings(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(5, 8))): rng.randint(1, 30) for _ in range(700)} | {"aaaaaa1": 4, "aaaaaa2": 5}
    names = [w for w in words if len(w) >= 6 and not regex.search(r"\p{N}", w)]
    group = {w: {w} for w in words}
    for a, b in itertools.combinations(names, 2):
        if abs(len(a) - len(b)) <= 1 and group[a] is not group[b] and distance(a, b) == 1:
            joined = group[a] | group[b]
            group.update(dict.fromkeys(joined, joined))
    want = {(min(g, key=lambda w: (-words[w], w)), sum(words[w] for w in g), tuple(sorted(g))) for g in map(frozenset, group.values())}
    got = spellings.merged_counts(spark.createDataFrame(list(words.items()), "word string, count long")).collect()
    assert {(r.word, r["count"], tuple(r.spellings)) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("greatest", [1, 2])
def test_search_despite_typos(spark, greatest):
    rng = random.Random(greatest)
    words = {"".join(rng.choice("abcÉ") for _ in range(rng.randint(0, 11))) for _ in range(600)} | {"x" * 90, "x" * 88 + "y"}
    asked = [w.upper() for w in rng.sample(sorted(words), 25)] + ["x" * 89, "abcabc"]
    index = tempfile.mkdtemp(prefix="run-") + "/index"
    spellings.write_spelling_index(spark.createDataFrame([(w,) for w in words], "word string"), index, greatest)
    found = spellings.search_spellings(spark.read.parquet(index), spark.createDataFrame([(w,) for w in asked], "word string"), greatest)
    near = ((a, b, distance(a, b)) for a in {w.lower() for w in asked} for b in {w.lower() for w in words} if abs(len(a) - len(b)) <= greatest)
    assert {tuple(r) for r in found.collect()} == {pair for pair in near if pair[2] <= greatest}


def test_typo_query_keeps_runs_apart(spark):
    got = Q.search_despite_typos(spark, data_dir("odd"))
    assert got.columns == ["search_word", "run_id", "word", "distance", "count"]
    assert got.where("distance = 0").select("search_word").distinct().count() == Q.MOST_USED
    assert got.count() == got.select("search_word", "run_id", "word").distinct().count()


def test_phrases_word_for_word(spark, comments):
    scale, c = comments
    asked = ["Be  CIVIL!", "be civil", "match thread rules", "the", "...", "and and", "thread rules"]
    want = set()
    for phrase in {tuple(WORD.findall(lower(p))) for p in asked} - {()}:
        for i, words in c.words.items():
            places = [k for k in range(len(words)) if tuple(words[k : k + len(phrase)]) == phrase]
            if places:
                want.add((" ".join(phrase), i, len(places), places[0], c.rows.at[i, "channel"]))
    got = Q.search_phrases(spark, data_dir(scale), tuple(asked)).drop("ts").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_phrases_that_overlap_themselves(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(1, "c", None, "ha ha, HA\nha"), (2, "c", None, ""), (None, "c", None, "ha")]
    phrases.write_position_index(spark.createDataFrame(rows, "comment_id long, channel string, ts timestamp, body string"), folder)
    assert [tuple(r)[:4] for r in phrases.search_phrases(spark, folder, ["ha ha", ""]).collect()] == [("ha ha", 1, 3, 0)]
    assert phrases.search_phrases(spark, folder, []).count() == 0
    # The index keeps each place by itself, without a word's places being gathered and sorted first.
    assert sorted(tuple(r) for r in spark.read.parquet(f"{folder}/words").where("comment_id = 1").select("word", "pos").collect()) == [("ha", k) for k in range(4)]


def test_phrases_that_repeat_a_word(spark):
    """Made-up comments, one without a text, one without letters."""
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(1, "c", None, "on and on, and on and off"), (2, None, None, "on on and"), (3, "c", None, None), (4, "c", None, "..."), (5, "c", None, "And on and")]
    phrases.write_position_index(spark.createDataFrame(rows, "comment_id long, channel string, ts timestamp, body string"), folder)
    found = phrases.search_phrases(spark, folder, ["on and on", "and on and", "on"]).collect()
    assert sorted(tuple(r)[:5] for r in found) == [("and on and", 1, 2, 1, "c"), ("and on and", 5, 1, 0, "c"), ("on", 1, 3, 0, "c"), ("on", 2, 2, 0, None),
                                                   ("on", 5, 1, 1, "c"), ("on and on", 1, 2, 0, "c")]


def runs_of(states):
    at = 0
    for on, run in itertools.groupby(states):
        size = len(list(run))
        if on:
            yield at, at + size - 1
        at += size


def test_bursts_are_the_cheapest_course():
    rng = np.random.default_rng(1)
    for _ in range(150):
        n = int(rng.integers(2, 10))
        written = rng.integers(0, 60, n)
        mentions = np.minimum(rng.integers(0, 60, n) * (rng.random(n) < 0.5), written)
        if not mentions.any():
            continue
        p = mentions.sum() / written.sum()

        def cost(on, r, d):
            x = 2 * p / (1 + p) if on else p
            return -((r and r * math.log(x)) + (d - r and (d - r) * math.log(1 - x)))

        def whole(states):
            starts = sum(on and not before for before, on in zip((0, *states), states))
            return round(starts * math.log(n) + sum(map(cost, states, mentions.tolist(), written.tolist())), 9), sum(states)

        best = min(itertools.product((0, 1), repeat=n), key=whole)
        hours = np.flatnonzero(mentions)
        got = bursts.burst_runs(hours, mentions[hours], np.concatenate([[0], np.cumsum(written)]))
        assert [run[:2] for run in got] == list(runs_of(best))
        for a, b, total, weight in got:
            assert total == mentions[a : b + 1].sum()
            assert weight == pytest.approx(sum(cost(0, r, d) - cost(1, r, d) for r, d in zip(mentions[a : b + 1].tolist(), written[a : b + 1].tolist())))


def test_burst_query_by_two_states(spark, comments):
    scale, c = comments
    hour = {i: pd.Timestamp(ts).value // 3_600_000_000_000 for i, ts in c.rows["ts"].items()}
    first, n = min(hour.values()), max(hour.values()) - min(hour.values()) + 1
    written, uses = np.zeros(n), defaultdict(lambda: np.zeros(n))
    for i, words in c.words.items():
        written[hour[i] - first] += 1
        for word in set(filter(c.noun, words)):
            uses[word][hour[i] - first] += 1
    want = {}
    for word, r in uses.items():
        if r.sum() * math.log(2) <= math.log(n):
            continue
        p = r.sum() / written.sum()
        q = 2 * p / (1 + p)
        calm, burst = (-(r * math.log(x) + (written - r) * math.log(1 - x)) for x in (p, q))
        costs, back = (0.0, math.inf), []
        for a, b in zip(calm, burst):
            back.append((costs[1] < costs[0], costs[1] < costs[0] + math.log(n)))
            costs = min(costs) + a, min(costs[1], costs[0] + math.log(n)) + b
        on, states = costs[1] < costs[0], []
        for ways in reversed(back):
            states.append(int(on))
            on = ways[int(on)]
        for a, b in runs_of(states[::-1]):
            want[word, first + a, first + b] = int(r[a : b + 1].sum()), (calm - burst)[a : b + 1].sum()
    got = {(r.word, *(int(t.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600 for t in (r.start_hour, r.end_hour))): (r.comments, r.weight)
           for r in Q.burst_periods(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_stories_of_an_hour(spark):
    """Made-up comments: two stories, a copied text, and a noun that shares too few comments."""
    at = dt.datetime(2025, 2, 5, 10, 5)
    texts = ["goal keeper late", "keeper goal one", "goal keeper two", "goal three", "rain storm a", "rain storm b", "rain storm c storm",
             "goal rain x", *["rain keeper bot"] * 4]
    rows = [(k, f"u{k % 2}", at + dt.timedelta(minutes=k), k % 5, text) for k, text in enumerate(texts)] + [(99, None, at + dt.timedelta(hours=1), 9, "goal keeper")]
    current = spark.createDataFrame(rows, "comment_id long, author string, ts timestamp, score int, body string")
    nouns = spark.createDataFrame([(r[0], w) for r in rows for w in r[4].split()], "comment_id long, word string")
    hours = spark.createDataFrame([(at.replace(minute=0), w) for w in ("goal", "keeper", "rain", "storm", "late")], "hour timestamp, word string")
    got = sorted(tuple(r) for r in bursts.trending_stories(current, nouns, hours).drop("hour").collect())
    assert got == [("goal", ["goal", "keeper"], 3, 2, 2, "goal keeper two"), ("rain", ["rain", "storm"], 3, 2, 4, "rain storm a")]
    # The comments are found once, however often stories need them.
    found = spark.sparkContext.accumulator(0)

    def counted(row):
        found.add(1)
        return row

    again = spark.createDataFrame(spark.sparkContext.parallelize([tuple(r) for r in current.collect()]).map(counted), current.schema)
    assert bursts.trending_stories(again, nouns, hours).count() == 2 and found.value == len(rows)


def test_copied_texts_are_left_out(spark):
    """Made-up comments: a text in three spellings, one that two comments share, removed, empty and missing texts."""
    texts = ["Buy  now", "buy now ", "BUY\nnow", "buy now!", "well", "well", "[deleted]", "[deleted]", "[Deleted]", "", " ", "", None, None, None]
    current = spark.createDataFrame([*enumerate(texts), (4, "well"), (None, "well")], "comment_id long, body string")
    kept = without_repeated_bodies(current)
    assert kept.columns == ["comment_id", "body"]
    assert sorted(map(str, kept.collect())) == sorted(map(str, current.where("comment_id > 2 or comment_id is null").collect()))


def test_tags_are_the_likeliest_path():
    """Made-up classes: words that are A, B or either, and words of unknown tag."""
    rng = random.Random(4)
    names = ["A", "B", "C", "A B", "B C", "?NOUN"]
    pairs = [(a, b, rng.randint(1, 50)) for a in [*names, "#"] for b in [*names, "#"] if (a, b) != ("#", "#")]
    model = context_tags.fit_tags(pairs, [("?NOUN", "A", 5), ("?NOUN", "B", 1), ("?ADV", "C", 2)])
    texts = [[rng.choice(names) for _ in range(rng.randint(0, 6))] for _ in range(40)]
    found = context_tags.best_tags(model, [np.array([model.classes[c] for c in text], np.int64) for text in texts])
    edge = len(model.tags) - 1
    for text, tags in zip(texts, found):
        def chance(path):
            steps = zip((edge, *path), (*path, edge))
            return sum(model.follows[a, b] for a, b in steps) + sum(model.shows[model.classes[c], t] for c, t in zip(text, path))

        best = max(itertools.product(range(edge), repeat=len(text)), key=chance) if text else ()
        assert chance(tags.tolist()) == pytest.approx(chance(best))


def test_one_word_is_tagged_by_its_surroundings(spark):
    """Made-up comments in which `play` follows a determiner or a pronoun."""
    from pyspark.sql import functions as F

    lexicon = spark.createDataFrame([("the", ["DET"]), ("we", ["PRON"]), ("play", ["NOUN"]), ("play", ["VERB", None]), ("see", ["VERB"]), ("ball", ["NOUN"]),
                                     ("empty", None)], "word string, pos_tags array<string>")
    bodies = ["the ball", "we see the ball", "we see", "The play", "we play the ball", "we see the play", "", "the empty"] * 5
    rows = context_tags.tag_in_context(spark.createDataFrame(list(enumerate(bodies)), "comment_id long, body string"), lexicon)
    tags = {(r.comment_id, r.pos): r.pos_tag for r in rows.collect()}
    assert tags[3, 1] == "NOUN" and tags[4, 1] == "VERB" and tags[5, 3] == "NOUN" and tags[7, 1] == "NOUN"
    assert all(tags[i, k] == tags[i % 8, k] for i, k in tags)
    none = context_tags.tag_in_context(spark.createDataFrame([(1, "a b")], "comment_id long, body string"), lexicon.limit(0))
    assert none.where(F.col("pos_tag").isNull()).count() == 2


def test_tags_obey_the_lexicon(spark, comments):
    scale, c = comments
    got = Q.tag_words_in_context(spark, data_dir(scale)).toPandas()
    assert len(got) == sum(map(len, c.words.values()))
    all_tags = {t for rows in c.tags.values() for tags in rows for t in (tags if tags is not None else []) if t is not None}
    varied = defaultdict(set)
    for word, tag in got[["word", "pos_tag"]].drop_duplicates().itertuples(index=False):
        possible = {t for tags in c.tags.get(word, []) for t in (tags if tags is not None else []) if t is not None}
        assert tag in (possible or all_tags)
        varied[word].add(tag)
    assert any(len(tags) > 1 for tags in varied.values())


def exact_scores(c, scale):
    import json

    rows = table("topic_messages", scale).drop_duplicates(["topic", "topic_partition", "topic_offset"])
    newest, scores = rows["publish_ts"].max(), Counter()
    for value, ts in rows[["value", "publish_ts"]].itertuples(index=False):
        try:
            body = json.loads(bytes(value).decode())["comment"]
            words = WORD.findall(lower(body))
        except (TypeError, ValueError, KeyError, AttributeError, IndexError):
            continue
        for word in filter(c.noun, words):
            scores[word] += 0.5 ** ((newest - ts).total_seconds() / 86400)
    return scores


def listed_by_the_rules(got, scores):
    total = sum(scores.values())
    assert {w for w, s in scores.items() if s >= 0.001 * total} <= set(got)
    return total, all(scores[w] >= 0.0005 * total and abs(s - scores[w]) <= 0.0005 * total for w, s in got.items())


def test_live_trending_nouns(spark, comments):
    scale, c = comments
    got = {r.word: r.score for r in SQ.live_trending_nouns(spark, data_dir(scale)).collect()}
    assert listed_by_the_rules(got, exact_scores(c, scale))[1]


def test_trending_in_few_counters_over_restarts(spark):
    """More nouns than counters, in several batches: nothing is off by more than the bound."""
    c, run = Comments("sf0.001"), tempfile.mkdtemp(prefix="run-")
    folder = data_dir("sf0.001")
    messages = spark.read.parquet(f"{folder}/topic_messages.parquet")
    stops, lexicon = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("stop_words", "pos_lexicon"))
    parts = messages.randomSplit([1.0, 1.0, 1.0], 3)
    for part in [*parts, parts[0]]:
        part.coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = read_table_stream(spark, f"{run}/in", messages.schema)
        trending.start_trending(stream, stops, lexicon, f"{run}/out", f"{run}/checkpoint", counters=100).awaitTermination()
    scores = exact_scores(c, "sf0.001")
    got = {r.word: r.score for r in trending.read_trending(spark, f"{run}/out").collect()}
    total = sum(scores.values())
    assert len(scores) > 100 >= len(got)
    assert {w for w, s in scores.items() if s >= total / 100} <= set(got)
    assert all(abs(s - scores[w]) <= total / 100 for w, s in got.items())
