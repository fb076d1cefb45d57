"""Moving a running noun count to another number of state partitions.

A stateful query keeps its number of partitions for life.  To change it, the totals and the positions
read are taken out of the old job's state, and a new job goes on from them: it leaves out records that the old
one counted and adds the old totals to its own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstream.sources.sinks import count_topic_writer
from termstream.streaming import jobs
from termstream.streaming.positions import placed, read_positions


def save_totals(spark: SparkSession, checkpoint: str, totals: str) -> None:
    """Write what an ended counting job (``start_noun_counts``) has in its state below the folder ``totals``."""
    spark.read.format("statestore").load(checkpoint).select("key.word", "value.count").write.parquet(f"{totals}/counts")
    read_positions(spark, checkpoint, operator=1).write.parquet(f"{totals}/positions")


def start_moved_counts(records: DataFrame, stop_words: DataFrame, lexicon: DataFrame, totals: str, sink: str, checkpoint: str,
                       partitions: int, trigger: dict | None = None, writer=None):
    """``start_noun_counts`` with ``partitions`` state partitions, going on from saved ``totals``.

    ``records`` may begin anywhere in what the old job read, or before it.  Words that don't occur again are
    published no more; their last count is that of the old job.
    """
    spark = records.sparkSession
    read, counted = spark.read.parquet(f"{totals}/positions"), spark.read.parquet(f"{totals}/counts").withColumnRenamed("count", "earlier")
    at = placed(records).alias("r")
    known = (F.col("r.block") == F.col("p.block")) & (F.col("r.place") >= F.col("p.start")) & (F.col("r.place") < F.col("p.end"))
    new = at.join(read.alias("p"), known, "left_anti").select(*records.columns)
    counts = jobs.noun_count_stream(new, stop_words, lexicon).join(counted, "word", "left")
    messages = jobs.count_messages(counts.select("word", (F.col("count") + F.coalesce("earlier", F.lit(0))).alias("count")))
    with jobs.state_partitions(spark, partitions):
        return jobs.start_updates(messages, writer or count_topic_writer(folder=sink), checkpoint, trigger)
