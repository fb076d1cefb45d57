"""Counting words and ranking the counts.

Counts are plain ``groupBy().count()`` aggregates: Spark combines on the map side, so even a
word that makes up a large share of all tokens costs one partial row per task.  Rankings use
``orderBy().limit()`` for a global top k (each task keeps only its own k rows) and a two-step
row number for per-group top k, so a large group is first cut down inside salted sub-groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termstream.sources.workdirs import ensure_checkpoint_dir

# Sub-groups a group is split into before its top k is taken.
TOP_K_SALTS = 16


def count_words(tokens: DataFrame, keys: list[str] | None = None, col: str = "word") -> DataFrame:
    """``(*keys, word, count)``: occurrences of each word (within each key group)."""
    keys = list(keys or [])
    return tokens.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("count"))


def by_count_then_word() -> list[Column]:
    """Descending count, then word ascending by code points (Spark compares strings by bytes
    of UTF-8, which orders like code points)."""
    return [F.col("count").desc(), F.col("word").asc()]


def top_k(df: DataFrame, k: int, order: list[Column] | None = None, position_type: str = "long") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``position``."""
    order = order or by_count_then_word()
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    w = Window.orderBy(*order)
    return head.withColumn("position", F.row_number().over(w).cast(position_type))


def top_k_per_group(df: DataFrame, keys: list[str], k: int, order: list[Column] | None = None,
                    salt_col: str = "word", position_type: str = "int") -> DataFrame:
    """The first ``k`` rows of each group of ``keys`` in ``order``, with ``position``.

    Rows are first ranked inside ``TOP_K_SALTS`` sub-groups (by a hash of ``salt_col``) and cut to
    k there, so the final ranking sees at most ``k * TOP_K_SALTS`` rows per group.
    """
    order = order or by_count_then_word()
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(TOP_K_SALTS)))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return (pre.withColumn("position", F.row_number().over(w2).cast(position_type))
            .filter(F.col("position") <= k))


def global_positions(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``position`` over the whole frame in ``order`` (a distributed row number).

    The frame is range-partitioned and sorted; each row's index inside its partition comes from
    ``monotonically_increasing_id`` and each partition's offset from a prefix sum over the
    per-partition counts (one row per partition, a bounded broadcast).  No task sees more than
    its own range.  The sorted frame is checkpointed so both passes see the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn("position", (F.col("_off") + F.col("_idx") + 1).cast("long"))
            .drop("_pid", "_idx", "_off"))
