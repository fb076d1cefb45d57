"""The corpus operators applied to the tables of one folder; each is ``f(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstream.llm import decontamination, exact_copies, licenses, mixing, quality, secret_scan, simhash, token_counts, url_rules, vectors
from termstream.llm.frames import lower_ascii
from termstream.sources.tables import read_table

#: Weights of the sources in code point order, repeating, and the mix's words against the corpus's.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
#: Which pages to keep: host, start of the path, verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document it is a near-duplicate of."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return decontamination.benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, learned without the held-out fifth of the labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    score = quality.quality_score(model)
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.ACCEPTED_SCORE).cast("int")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    ratios = secret_scan.random_pair_ratios(secret_scan.labelled_strings(docs))
    found = docs.select("doc_id", secret_scan.secret_spans(ratios).alias("found"))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[number(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix takes of each document."""
    mixed = mixing.document_mix(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Words and tokens of each document; the piece vocabulary is by default that in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), token_counts.piece_scores(model_file))
    return counted.withColumnRenamed("id", "doc_id")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host and path, and the rule that allows or blocks it."""
    judged = url_rules.judge_urls(read_table(spark, tables_dir, "pages"), url_rules.rule_table(spark, PAGE_RULES))
    return judged.withColumnRenamed("id", "page_id")


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's near-duplicates: how many, the group's smallest id, and whether it represents the group."""
    near = vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), least=0.95)
    return near.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", licenses.license_scan().alias("found"))
    base = F.transform("found.phrases", lambda p: p["label"])
    quoted = F.transform(F.filter("found.spans", lambda s: s["covered"] >= licenses.LEAST_COVER), lambda s: s["label"])
    starts = F.transform("found.phrases", lambda p: p["first_word"])

    def listed(labels: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "found.n_words", F.size("found.phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(base).alias("base_labels"), listed(F.concat(base, quoted)).alias("labels"),
        F.coalesce(F.array_max(F.transform("found.spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"))


def copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's exact copies, A-Z and a-z taken as equal, of which the one with the largest id stays."""
    copies = exact_copies.exact_copies(read_table(spark, tables_dir, "documents"), lower_ascii(F.col("text")), largest=True)
    return copies.withColumnsRenamed({"id": "doc_id", "digest": "text_sha256"})
