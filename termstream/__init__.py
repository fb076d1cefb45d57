"""termstream: term analytics over forum comments and comment topics, built on Spark.

The library decodes comment messages, tokenizes and cleans their text, tags words by
part of speech, and keeps counts of the nouns people mention.  Every operator is a
DataFrame-to-DataFrame function, so the same code runs in batch jobs and in
Structured Streaming queries.

Layout:

* ``termstream.functions``  column expressions (tokenizers, envelope codecs, tag rules, time buckets)
* ``termstream.sources``    table and topic readers, folder sinks, shared work folders
* ``termstream.operators``  DataFrame operators (records, comments, tokens, tagging, counts, ...)
* ``termstream.streaming``  Structured Streaming jobs (running noun counts, leaderboards, ...)
* ``termstream.plans``      named end-to-end queries taking ``(spark, tables_dir)``
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
