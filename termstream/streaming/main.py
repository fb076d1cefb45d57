"""Command-line entry points for the long-running jobs.

    spark-submit --py-files termstream.zip termstream/streaming/main.py JOB [options]

    noun-counts   count the nouns of a comment topic and publish each changed count
    leaderboard   publish the whole sorted noun table after each micro-batch
    index-counts  read what noun-counts publishes into a count log and a current-count index
    tap           show the records of a topic as text, on the console or in a folder
    publish       send one channel's comments to a comment topic

Topics are Kafka topics with ``--bootstrap-servers``, else folders: ``--topic-folder`` is read and
``--sink-folder`` written.  The stop list and lexicon are read from ``--tables`` (``stop_words`` and
``pos_lexicon``).  ``--state-partitions`` is fixed by a job's first start (see ``jobs.state_partitions``).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstream.operators.comments import publish_comments
from termstream.sources import tables as T
from termstream.sources.settings import STREAMING_SETTINGS
from termstream.sources.sinks import count_topic_writer, start_console_sink
from termstream.sources.topics import read_count_topic, read_topic
from termstream.streaming import jobs as J

CONTINUOUS = {"processingTime": "0 seconds"}


def run_noun_counts(spark: SparkSession, input_topic: str, output_topic: str, checkpoint: str, tables_dir: str,
                    bootstrap_servers: str | None = None, topic_folder: str | None = None,
                    sink_folder: str | None = None, profile: str = "parsed", trigger: dict | None = None,
                    leaderboard: bool = False, k: int | None = None):
    """Start the main job: running noun counts of ``input_topic`` published to ``output_topic``
    (Kafka) or to ``sink_folder``, resumable from ``checkpoint``.  Missing offsets are tolerated.

    With ``leaderboard`` each micro-batch publishes the whole sorted table, or its top ``k``.
    """
    stops = T.read_table(spark, tables_dir, T.STOP_WORDS)
    lex = T.read_table(spark, tables_dir, T.POS_LEXICON)
    records = read_topic(spark, input_topic, bootstrap_servers=bootstrap_servers, fail_on_data_loss=False,
                         folder=topic_folder)
    start = J.start_leaderboard if leaderboard else J.start_noun_counts
    # Kafka offsets are read once per checkpoint, so no position is remembered there.
    return start(records, stops, lex, sink_folder, checkpoint, profile=profile, trigger=trigger or CONTINUOUS,
                 dedupe=not bootstrap_servers, writer=count_topic_writer(output_topic, bootstrap_servers, sink_folder),
                 **({"k": k} if leaderboard else {}))


def run_index(spark: SparkSession, input_topic: str | None, index_folder: str, checkpoint: str,
              bootstrap_servers: str | None = None, topic_folder: str | None = None, trigger: dict | None = None):
    """Start indexing published counts into ``log``, ``index`` and ``quarantine`` below ``index_folder``."""
    messages = read_count_topic(spark, input_topic, bootstrap_servers, topic_folder)
    return J.start_count_index(messages, f"{index_folder}/log", f"{index_folder}/index", f"{index_folder}/quarantine",
                               checkpoint, trigger or CONTINUOUS)


def run_tap(spark: SparkSession, input_topic: str, checkpoint: str | None = None, bootstrap_servers: str | None = None,
            topic_folder: str | None = None, sink_folder: str | None = None, trigger: dict | None = None):
    """Show the records of a topic on the console, or append them to ``sink_folder``."""
    records = read_topic(spark, input_topic, bootstrap_servers=bootstrap_servers, folder=topic_folder)
    if sink_folder:
        return J.start_tap(records, sink_folder, checkpoint, trigger or CONTINUOUS)
    return start_console_sink(J.tapped(records), trigger=trigger)


def publish(spark: SparkSession, comments: DataFrame, channel: str, since: dt.datetime, output_topic: str,
            bootstrap_servers: str | None = None, sink_folder: str | None = None, wire: bool = True) -> None:
    """Publish one channel's comments since a time as keyless envelopes: to Kafka, or appended
    to a folder topic, where a comment's id is its offset."""
    msgs = publish_comments(comments, channel, since, wire=wire)
    if bootstrap_servers:
        (msgs.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", output_topic).save())
    else:
        (msgs.select("key", "value", F.lit(output_topic).alias("topic"), F.lit(0).alias("topic_partition"),
                     F.col("comment_id").alias("topic_offset"), F.current_timestamp().alias("publish_ts"), F.lit(0).alias("ts_type"))
         .write.mode("append").parquet(sink_folder))


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termstream")
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(name: str, *required: str) -> argparse.ArgumentParser:
        one = jobs.add_parser(name)
        for option in required:
            one.add_argument(option, required=True)
        for option in ("--bootstrap-servers", "--topic-folder", "--sink-folder"):
            one.add_argument(option)
        one.add_argument("--state-partitions", type=int)
        return one

    for name in ("noun-counts", "leaderboard"):
        one = job(name, "--input-topic", "--output-topic", "--checkpoint", "--tables")
        one.add_argument("--profile", default="parsed", choices=["parsed", "wire"])
    one.add_argument("--top", type=int)
    job("index-counts", "--checkpoint", "--index-folder").add_argument("--input-topic")
    job("tap", "--input-topic").add_argument("--checkpoint")
    job("publish", "--channel", "--output-topic", "--tables").add_argument("--since", required=True, type=dt.datetime.fromisoformat)
    return parser


def start(spark: SparkSession, args: argparse.Namespace, trigger: dict | None = None):
    """The started query of a command; ``publish`` ends by itself and gives None."""
    places = {"bootstrap_servers": args.bootstrap_servers, "trigger": trigger, "topic_folder": args.topic_folder}
    if args.job == "publish":
        comments = T.read_table(spark, args.tables, T.FORUM_COMMENTS)
        return publish(spark, comments, args.channel, args.since, args.output_topic, args.bootstrap_servers, args.sink_folder)
    if args.job == "index-counts":
        return run_index(spark, args.input_topic, args.index_folder, args.checkpoint, **places)
    if args.job == "tap":
        return run_tap(spark, args.input_topic, args.checkpoint, sink_folder=args.sink_folder, **places)
    board = args.job == "leaderboard"
    return run_noun_counts(spark, args.input_topic, args.output_topic, args.checkpoint, args.tables, sink_folder=args.sink_folder,
                           profile=args.profile, leaderboard=board, k=args.top if board else None, **places)


def main(argv=None) -> None:
    args = arguments().parse_args(argv)
    settings = dict(STREAMING_SETTINGS)
    if args.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(args.state_partitions)
    spark = SparkSession.builder.appName(f"termstream-{args.job}").config(map=settings).getOrCreate()
    query = start(spark, args)
    if query:
        query.awaitTermination()


if __name__ == "__main__":
    main()
