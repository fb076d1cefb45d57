"""The corpus queries on tables with nulls and repeated rows, against plain Python."""

import hashlib
import re

import pandas as pd

from termstream.llm import queries as Q

from ..conftest import data_dir

PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}


def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def documents():
    return pd.read_parquet(f"{data_dir('odd')}/documents.parquet")


def rows(found):
    return sorted(map(repr, found))


def test_secrets(spark):
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    want = []
    for doc, text in documents()[["doc_id", "text"]].itertuples(index=False):
        spans = [("assign", *m.span()) for m in assigned.finditer(text or "") if len(m[2]) >= 8]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        spans.sort(key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))
        digest = hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()
        want.append((None if pd.isna(doc) else int(doc), *[sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")], digest))
    got = Q.document_secrets(spark, data_dir("odd")).drop("spans").collect()
    assert rows(map(tuple, got)) == rows(want)


def test_licenses(spark):
    want = []
    for doc, text in documents()[["doc_id", "text"]].itertuples(index=False):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower_ascii(text))
        places = [(k, label) for label, p in PHRASES.items() for k in range(len(words)) if words[k : k + len(p)] == p]
        starts = [k for k, _ in places]
        want.append((None if pd.isna(doc) else int(doc), len(words), len(places), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({label for _, label in places}))))
    got = Q.document_licenses(spark, data_dir("odd"))
    assert rows(map(tuple, got.drop("labels", "score").collect())) == rows(want)
    assert got.where("score < 0 or score > 1 or not startswith(labels, base_labels)").count() == 0


def test_mix_sizes_and_quality_columns(spark):
    sizes = [(None if pd.isna(d) else int(d), len(re.findall("[^\x20\x09-\x0d]+", t or ""))) for d, t in documents()[["doc_id", "text"]].itertuples(index=False)]
    mixed = Q.source_mix(spark, data_dir("odd"))
    assert rows(map(tuple, mixed.select("doc_id", "size").collect())) == rows(sizes)
    assert mixed.where("taken > 2 * size or target > 2 * source_size + 0.001").count() == 0
    scored = Q.quality_scores(spark, data_dir("odd"))
    assert scored.count() == len(sizes)
    assert scored.where("score is null or score < 0 or score > 1 or predicted != cast(score >= 0.3 as int)").count() == 0


def test_copied_documents(spark):
    texts = documents()[["doc_id", "text"]].assign(text=lambda d: d["text"].map(lambda t: lower_ascii(None if pd.isna(t) else t)))
    groups = texts.groupby("text")["doc_id"].agg(["max", "size"])
    want = [(int(doc), int(groups.at[text, "max"]), int(groups.at[text, "size"]), bool(doc == groups.at[text, "max"]), hashlib.sha256(text.encode()).hexdigest())
            for doc, text in texts.itertuples(index=False)]
    assert rows(map(tuple, Q.copied_documents(spark, data_dir("odd")).collect())) == rows(want)
