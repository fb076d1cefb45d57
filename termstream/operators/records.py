"""Operators over comment-topic records (``topic_messages``).

A record is identified by its position ``(topic, topic_partition, topic_offset)``; rows that share
a position are copies from overlapping exports and count once.  Producer retries, by contrast,
are the same payload at another position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termstream.functions.envelope import STATUS_OK, bare_comment, decode_envelope_columns, envelope_status, with_json
from termstream.functions.timebuckets import utc_minute

POSITION = ["topic", "topic_partition", "topic_offset"]
# Offsets per block when ordering a partition's offsets; keeps each window task bounded even
# when one topic partition holds a large share of all records.
OFFSET_BLOCK = 1 << 20


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record position.

    Rows sharing a position are exact copies, so a plain ``distinct`` over the selected columns
    keeps one per position: a hash aggregate with map-side combine, so a hot key costs one
    partial row per task.  Its shuffle by position also spreads the text work that follows
    over all shuffle partitions, whatever the input's split count.
    """
    return records.distinct()


def with_decoded(records: DataFrame) -> DataFrame:
    """Add ``status`` and ``body`` decoded from the envelope in ``value`` (JSON parsed once)."""
    return decode_envelope_columns(records)


def decode_messages(records: DataFrame) -> DataFrame:
    """Each record position once, with its decode status and comment body."""
    recs = distinct_records(records.select(*POSITION, "publish_ts", "value"))
    return with_decoded(recs).select(*POSITION, "publish_ts", "status", "body")


def unreadable_messages(records: DataFrame) -> DataFrame:
    """Records that are no valid envelopes: position, ``status``, and in ``body`` the comment that
    could be recovered, or null."""
    parsed = with_json(records.select(*POSITION, "value"), F.col("value"), "_json")
    bad = parsed.withColumn("status", envelope_status(F.col("value"), F.col("_json"))).filter(F.col("status") != STATUS_OK)
    return bad.select(*POSITION, "status", bare_comment(F.col("value"), F.col("status"), F.col("_json")).alias("body"))


def malformed_summary(decoded: DataFrame) -> DataFrame:
    """Record counts per topic and decode status."""
    return decoded.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("records"))


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Payloads published at two or more positions of one topic (producer retries)."""
    recs = distinct_records(records.select(*POSITION, "publish_ts", "value")).filter(F.col("value").isNotNull())
    return (recs.groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("topic_partition").alias("partitions"),
                 F.min("publish_ts").alias("first_offset_ts"),
                 F.max("publish_ts").alias("last_offset_ts"))
            .filter(F.col("copies") >= 2)
            .select("topic", "value", "copies", "partitions", "first_offset_ts", "last_offset_ts"))


def message_rate(records: DataFrame) -> DataFrame:
    """Records, valid envelopes and bytes per topic and UTC minute of publish time."""
    recs = with_decoded(distinct_records(records.select(*POSITION, "publish_ts", "value")))
    return (recs.groupBy("topic", utc_minute(F.col("publish_ts")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("status") == STATUS_OK, 1)).alias("valid"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes")))


def _blocked(df: DataFrame) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col("topic_offset") / F.lit(OFFSET_BLOCK)))


def topic_offset_gaps(records: DataFrame) -> DataFrame:
    """Runs of missing offsets between the least and greatest offset of each topic partition.

    Offsets are cut into fixed blocks; gaps inside a block come from a window over that block,
    gaps between blocks from a window over the (few) per-block minima and maxima.
    """
    offs = _blocked(records.select("topic", "topic_partition", "topic_offset").distinct())
    part = ["topic", "topic_partition"]
    w_in = Window.partitionBy(*part, "_block").orderBy("topic_offset")
    inside = (offs.withColumn("_prev", F.lag("topic_offset").over(w_in))
              .filter(F.col("topic_offset") - F.col("_prev") > 1)
              .select(*part, (F.col("_prev") + 1).alias("gap_start"), (F.col("topic_offset") - 1).alias("gap_end")))
    blocks = offs.groupBy(*part, "_block").agg(F.min("topic_offset").alias("_lo"), F.max("topic_offset").alias("_hi"))
    w_b = Window.partitionBy(*part).orderBy("_block")
    across = (blocks.withColumn("_prev_hi", F.lag("_hi").over(w_b))
              .filter(F.col("_lo") - F.col("_prev_hi") > 1)
              .select(*part, (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end")))
    return (inside.unionByName(across)
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))


def late_messages(records: DataFrame) -> DataFrame:
    """Records stamped earlier than some record at a lower offset of the same partition.

    The greatest earlier stamp combines a running maximum inside each offset block with the
    maximum over all lower blocks, so no single task has to order a whole hot partition.
    """
    part = ["topic", "topic_partition"]
    recs = _blocked(distinct_records(records.select(*POSITION, "publish_ts")))
    w_in = Window.partitionBy(*part, "_block").orderBy("topic_offset").rowsBetween(Window.unboundedPreceding, -1)
    recs = recs.withColumn("_max_in", F.max("publish_ts").over(w_in))
    blocks = recs.groupBy(*part, "_block").agg(F.max("publish_ts").alias("_bmax"))
    w_b = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_max_before", F.max("_bmax").over(w_b)).drop("_bmax")
    joined = recs.join(blocks, on=[*part, "_block"], how="left")
    prev = F.greatest(F.col("_max_in"), F.col("_max_before"))
    return (joined.filter(F.col("publish_ts") < prev)
            .select(*POSITION, "publish_ts",
                    (F.unix_micros(prev) - F.unix_micros(F.col("publish_ts"))).alias("lateness_us")))
