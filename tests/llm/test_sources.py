"""Archives, url rules, source mixing and the whole pipeline on small tables."""

import gzip
import random

import pytest

import corpus_pipeline
from termstream.llm import archives, mixing, token_counts, url_rules, vectors
from termstream.llm.queries import PAGE_RULES
from termstream.sources.workdirs import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def arc_file(version, pages):
    more = " 200 - - 0 f.arc" if version == 2 else ""
    block = f"{version} 0 Test\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    out = f"filedesc://f.arc 0.0.0.0 20010203 text/plain{more} {len(block)}\n".encode() + block + b"\n"
    for url, payload in pages:
        record = b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n" + payload
        out += f"{url} 10.0.0.1 20010203040506 text/html{more} {len(record)}\n".encode() + record + b"\n"
    return out


def test_archives_come_back_in_full(spark):
    odd = b"line\r\n\r\nWARC/1.1\r\n\r\n\x00\xff\n"
    files = [("a", arc_file(1, [("http://x/a b", odd), ("http://x/2", b""), ("http://x/3", b"same")])),
             ("b", gzip.compress(arc_file(2, [("http://x/4", b"same"), ("http://x/5", b""), ("http://x/6", b"y" * 100_000)]))),
             ("c", b"dns:x 10.0.0.1 20010203040506 text/dns 4\n1234\n")]
    folder = f"{new_run_dir(spark, 'test')}/warc"
    archives.convert_archives(spark.createDataFrame(files, "path string, content binary"), folder, least_payload=1)
    rows = {r["uri"]: r for r in archives.read_warc(spark, folder).where("type != 'warcinfo'").collect()}
    assert {u: (r["type"], r["payload_bytes"]) for u, r in rows.items()} == {
        "http://x/a b": ("response", len(odd)), "http://x/2": ("response", 0), "http://x/3": ("response", 4),
        "http://x/4": ("revisit", 4), "http://x/5": ("response", 0), "http://x/6": ("response", 100_000), "dns:x": ("resource", 4)}
    assert rows["http://x/4"]["refers_to"] == rows["http://x/3"]["record_id"]
    assert rows["http://x/4"]["digest"] == rows["http://x/3"]["digest"] == archives.sha1(b"same")
    assert rows["http://x/a b"]["digest"] == archives.sha1(odd) and rows["http://x/2"]["date"] == "2001-02-03T04:05:06Z"
    stored = b"".join(gzip.decompress(r["content"]) for r in spark.read.format("binaryFile").load(f"{folder}/*.gz").collect())
    assert stored.count(odd + b"\r\n\r\n") == 1 and stored.count(b"same") == 1


def test_broken_archive_is_reported():
    with pytest.raises(ValueError, match="byte 0"):
        list(archives.arc_records("a", b"no header here\n"))


def judged(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules_match_plain_search(spark):
    rng = random.Random(8)
    hosts = [".".join(rng.choices(["com", "com-x", "a", "b", "net", ""], k=rng.randint(1, 4))) for _ in range(150)]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/x', '/e', '?a=/en/', '#x://'])}" for _ in range(600)]
    urls += [None, "", "com/en/", "x://WWW.Example.COM/en/1", "http://\u0130.com/", "a\nb://a.com/en/", "http://www.example.com.au/en/"]
    rules = [*PAGE_RULES, ("a.com", "/", "block"), ("b.a.com", "/e", "allow"), ("com-x", "", "block"), ("a.com", "/en/", "allow")]
    for some in (rules, rules[:1], []):
        frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        got = {r[0]: tuple(r)[1:] for r in url_rules.judge_urls(frame, url_rules.rule_table(spark, some)).collect()}
        assert got == {k: judged(u, some) for k, u in enumerate(urls)}


def test_targets_fill_up_to_the_caps(spark):
    sources = spark.createDataFrame([("a", 100, 5.0), ("b", 1000, 2.0), ("c", 10, 1.0), (None, 0, 5.0), ("d", 500, 0.0)],
                                    "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.fill_targets(sources, 900.0, 2.0).collect()}
    assert got == pytest.approx({"a": 200, "b": 680, "c": 20, None: 0, "d": 0})


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(9)
    docs = spark.createDataFrame([(k, "w " * rng.randint(0, 40), "en", rng.choice(["a", "a", "a", "b", "c", None]), 0) for k in range(900)]
                                 + [(None, None, None, None, None), (5, "x\u00a0y z", None, "b", 0)] * 2, DOCS)
    mixed = mixing.document_mix(docs, (5.0, 2.0, 1.0), 1.5).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.document_mix(docs.repartition(5), (5.0, 2.0, 1.0), 1.5).collect()))
    assert len(mixed) == 904 and max(r["copies"] for r in mixed) <= 2
    taken, targets = {}, {}
    for r in mixed:
        taken[r["source_size"]] = taken.get(r["source_size"], 0) + r["size"] * r["copies"]
        targets[r["source_size"]] = r["target"]
    assert all(abs(taken[k] - targets[k]) <= 40 for k in targets)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(targets))
    whole = mixing.mix(docs, (5.0, 2.0, 1.0), 1.5)
    assert whole.columns == [*docs.columns, "epoch"] and whole.count() == sum(r["copies"] for r in mixed)


def plain_targets(sizes: dict, weights: dict, budget: float, most: float) -> dict:
    """Shares by weight; sources above their cap are held there and the others share the rest."""
    held = {}
    while True:
        free = {k: w for k, w in weights.items() if k not in held}
        rest = budget - sum(held.values())
        shares = {k: rest * w / sum(free.values()) for k, w in free.items()}
        over = {k: most * sizes[k] for k in free if shares[k] > most * sizes[k]}
        if not over:
            return held | shares
        held |= over


def test_mix_against_plain_water_filling(spark):
    rng = random.Random(4)
    rows = [(k, "w " * rng.choice([0, 1, 7, 30]), "en", rng.choice("abbbbcccccccd"), 0) for k in range(600)]
    docs, cycle = spark.createDataFrame(rows, DOCS), (5.0, 2.0, 1.0)
    sizes = {s: sum(len(r[1].split()) for r in rows if r[3] == s) for s in "abcd"}
    targets = plain_targets(sizes, dict(zip("abcd", (5.0, 2.0, 1.0, 5.0))), 1.5 * sum(sizes.values()), 2.0)
    assert targets["a"] == 2 * sizes["a"] and targets["c"] < 2 * sizes["c"]
    source = {r[0]: r[3] for r in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in mixing.document_mix(docs, cycle, 1.5).collect():
        assert r["target"] == pytest.approx(targets[source[r["id"]]])
        assert r["copies"] <= 2  # texts without words included
        taken[source[r["id"]]] += r["size"] * r["copies"]
    assert all(abs(taken[s] - targets[s]) <= 30 for s in sizes)
    assert {r["epoch"] for r in mixing.mix(docs, cycle, 1.5).select("epoch").distinct().collect()} == {1, 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mix(docs, (1.0,), 1.5).count() == mixing.document_mix(docs, (1.0,), 1.5).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert token_counts.count_tokens(docs, {"a": -1.0}).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judge_urls(pages, url_rules.rule_table(spark, PAGE_RULES)).count() == 0
    folder = f"{new_run_dir(spark, 'test')}/warc"
    archives.convert_archives(spark.createDataFrame([], "path string, content binary"), folder)
    assert archives.read_warc(spark, folder).count() == 0


def test_pipeline_on_odd_and_empty_documents(spark):
    rng = random.Random(10)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    good, item, tables = [text(60) for _ in range(60)], text(20), new_run_dir(spark, "test")
    rows = [(k, t, "en", "ab"[k % 2], 0) for k, t in enumerate(good)] + [(100, good[0], "en", "a", 0), (101, f"{text(40)} {item}", None, None, 0)]
    rows += [(102 + k, "JUNK!! " * 50 + str(k), "en", "a", 0) for k in range(30)] + [(0, good[0], "en", "a", 0), (None, None, None, None, None)]
    clashing = ", epoch int, id string, draw int, fingerprint string, plan int"
    spark.createDataFrame([(*r, 1, "x", 2, "y", 3) for r in rows], DOCS + clashing).write.parquet(f"{tables}/documents.parquet")
    labels = [(k, 1, 0) for k in range(0, 60, 2)] + [(102 + k, 0, 0) for k in range(0, 30, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == spark.read.parquet(f"{tables}/documents.parquet").columns
        kept[name] = sorted(r["doc_id"] for r in docs.where("doc_id is not null").collect())
    assert set(range(60)) | {100, 101} <= set(kept["quality classifier"]) and len(kept["quality classifier"]) <= 65
    assert kept["secret scans"] == list(range(60))
    mixed = corpus_pipeline.run(spark, tables)
    assert mixed.where("doc_id between 0 and 59").count() > 60 and mixed.columns[-1] == "_epoch"
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{tables}/documents.parquet").limit(0), tables).count() == 0
