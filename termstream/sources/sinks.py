"""Sinks for streaming jobs.

The folder sinks write each micro-batch into its own ``batch_id=N`` partition and overwrite that
partition when the batch is replayed after a failure, so a replay is harmless (idempotent).
A Kafka topic sink is used when servers are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_partition_writer(path: str, column: str = "batch_id"):
    """A ``foreachBatch`` function writing each batch to ``path/<column>=N``, replacing it on replay;
    readers of ``path`` see the number as a column."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={batch_id}")

    return write


def count_topic_writer(topic: str | None = None, bootstrap_servers: str | None = None, folder: str | None = None):
    """A ``foreachBatch`` function publishing count messages with the run and batch they belong to.

    The run is the streaming query's id, which lives as long as its checkpoint.  Kafka messages
    carry run, batch and other columns (such as a leaderboard's position) as headers; a folder
    topic has them as columns.  ``sources.topics.read_count_topic`` reads either.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        run = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        named = batch.withColumn("run_id", F.lit(run))
        if not bootstrap_servers:
            batch_partition_writer(folder)(named.withColumn("publish_ts", F.current_timestamp()), batch_id)
            return
        named = named.withColumn("batch_id", F.lit(batch_id))
        headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
                            for c in named.columns if c not in ("key", "value")])
        (named.select("key", "value", headers.alias("headers")).write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())

    return write


def start_console_sink(df: DataFrame, mode: str = "append", truncate: bool = False, trigger: dict | None = None):
    """Print each micro-batch (for looking at a stream by eye)."""
    return (df.writeStream.format("console").outputMode(mode)
            .option("truncate", str(truncate).lower()).trigger(**(trigger or {"processingTime": "0 seconds"})).start())
