"""Discussion threads against a walk along each comment's replies, on comments made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict

from termstream.operators.threads import thread_overview

T0 = dt.datetime(2025, 2, 3)


def walked(parents):
    """The root of each comment and the replies up to it."""
    places = {}
    for comment in parents:
        seen = [comment]
        while parents.get(seen[-1]) in parents and parents[seen[-1]] not in seen:
            seen.append(parents[seen[-1]])
        root = seen[-1]
        if parents.get(root) in parents:  # the way leads into a circle
            root = min(seen[seen.index(parents[root]):])
        places[comment] = (root, seen.index(root))
    return places


def test_overview_of_chains_circles_and_a_large_thread(spark):
    rng = random.Random(3)
    parents = {1: None, 2: 999, 10: 12, 11: 10, 12: 11, 13: 11, 14: 13, 20: 20}
    parents |= {100 + k: 99 + k if k else None for k in range(70)}  # a long chain
    parents |= {k: rng.choice([1, 1, 1, *range(300, k)]) for k in range(300, 500)}  # most answer one comment
    rows = [(c, p, f"ch{c % 3}", rng.choice([None, "ann", "bob", "cy"]), T0 + dt.timedelta(minutes=rng.randrange(900)))
            for c, p in parents.items()]
    nouns = [(c, w, rng.randrange(1, 3)) for c in parents if c not in (2, 20) for w in rng.sample(["goal", "coach", "Éclair", "zoo"], 2)]
    current = spark.createDataFrame(rows, "comment_id long, parent_id long, channel string, author string, ts timestamp")

    places = walked(parents)
    threads, words = defaultdict(list), defaultdict(Counter)
    for row in rows:
        threads[places[row[0]][0]].append(row)
    for comment, word, count in nouns:
        words[places[comment][0]][word] += count
    expected = {
        root: (f"ch{root % 3}", len(held), len({r[3] for r in held} - {None}), max(places[r[0]][1] for r in held),
               min(r[4] for r in held), max(r[4] for r in held),
               min(words[root], key=lambda w: (-words[root][w], w)) if words[root] else None)
        for root, held in threads.items()}
    found = thread_overview(current, spark.createDataFrame(nouns, "comment_id long, word string, count long")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected
    assert places[14] == (10, 3) and places[169] == (100, 69)


def test_no_comments(spark):
    none = spark.createDataFrame([], "comment_id long, parent_id long, channel string, author string, ts timestamp")
    assert thread_overview(none, spark.createDataFrame([], "comment_id long, word string, count long")).collect() == []
