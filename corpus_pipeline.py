"""A corpus prepared for training: filtered, deduplicated, decontaminated, redacted and mixed.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps; its result
is written as Parquet and read back as the next stage's input, so a lost executor costs at most
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termstream.llm.decontamination import drop_contaminated
from termstream.llm.mixing import mix
from termstream.llm.quality import keep_good
from termstream.llm.queries import MIX_SHARE, SOURCE_WEIGHTS
from termstream.llm.secret_scan import redact_secrets
from termstream.llm.simhash import keep_one_per_group
from termstream.sources.tables import read_table
from termstream.sources.workdirs import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs, shingle=3, max_bits=3)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return redact_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources in their target weights; repeated documents are numbered by ``epoch``."""
    return mix(docs, SOURCE_WEIGHTS, MIX_SHARE)


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scans", redacted_documents),
    ("mixing sources", mixed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{new_run_dir(spark, 'corpus')}/{number}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
