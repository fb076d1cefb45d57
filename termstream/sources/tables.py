"""Reading the parquet tables, in batch or as a file stream.

Tables live in one folder, one ``<name>.parquet`` each.  Batch reads go through
``spark.read.parquet`` so filters and column selections reach the scan.  Stream reads use a
file source over the table's own folder, or, if the table is a single file, over the tables folder
restricted to that file.  The schema is taken from the table itself (a file stream needs a fixed schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The project's own tables.
TOPIC_MESSAGES = "topic_messages"
FORUM_COMMENTS = "forum_comments"
COUNT_MESSAGES = "count_messages"
POS_LEXICON = "pos_lexicon"
STOP_WORDS = "stop_words"
CHANNELS = "channels"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of parquet files as a stream; each new file is picked up once.

    ``glob`` restricts the files read (a file stream cannot point at one file, so a single
    table inside a shared folder is selected by name).
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger=None) -> DataFrame:
    """One table of a tables folder, a file or a folder of files, read as a file stream."""
    table = read_table(spark, tables_dir, name)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return read_table_stream(spark, tables_dir, table.schema, glob=f"{name}.parquet",
                                 max_files_per_trigger=max_files_per_trigger)
    return read_table_stream(spark, table_path(tables_dir, name), table.schema, max_files_per_trigger=max_files_per_trigger)
