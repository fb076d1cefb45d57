"""Topics: a Kafka topic when the connector is on the classpath, else a folder of records.

A folder topic holds parquet files with the columns of a topic record (``key``, ``value``,
``topic``, ``topic_partition``, ``topic_offset``, ``publish_ts``, ``ts_type``).  Reading Kafka maps
the connector's columns onto the same names, so every operator sees one shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("ts_type", T.IntegerType()),
])

POSITION = ["topic", "topic_partition", "topic_offset"]


def kafka_records(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the record shape used throughout."""
    return df.select(
        "key", "value", "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("publish_ts"),
        F.col("timestampType").alias("ts_type"),
    )


def read_topic(
    spark: SparkSession,
    topic: str | None,
    bootstrap_servers: str | None = None,
    fail_on_data_loss: bool = False,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic as a stream.

    With ``bootstrap_servers`` the Kafka source is used (it needs the spark-sql-kafka package);
    missing offsets are tolerated unless ``fail_on_data_loss``.  With ``folder`` the topic is a
    folder of record files, filtered to ``topic`` unless that is None.
    """
    if bootstrap_servers:
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", topic)
               .option("failOnDataLoss", str(fail_on_data_loss).lower())
               .load())
        return kafka_records(raw)
    if folder is None:
        raise ValueError("read_topic needs bootstrap_servers or folder")
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder)
    return df.filter(F.col("topic") == topic) if topic else df


def read_count_topic(spark: SparkSession, topic: str | None = None, bootstrap_servers: str | None = None,
                     folder: str | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Subscribe to count messages as ``(run_id, batch_id, key, value, publish_ts, *keys)``: from Kafka,
    whose headers name run and batch, or from the folder that a counting job writes.  ``keys`` are
    the text columns that the job counts by besides the word, such as ``topic``."""
    if not bootstrap_servers:
        named = "".join(f"{key} string, " for key in keys)
        return spark.readStream.schema(f"{named}key string, value string, run_id string, publish_ts timestamp, batch_id long").parquet(folder)
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("includeHeaders", "true").option("failOnDataLoss", "false").load())
    headers = F.map_from_entries("headers")
    return raw.select(headers["run_id"].cast("string").alias("run_id"), headers["batch_id"].cast("string").cast("long").alias("batch_id"),
                      F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), F.col("timestamp").alias("publish_ts"),
                      *[headers[key].cast("string").alias(key) for key in keys])
