"""Exact copies of texts, found by merging sorted runs of digests up a tree of tasks.

Every run of rows becomes a sorted run of digests, one entry for each different text.  In each round,
runs meet in groups of ``FAN_IN`` that share out the range of digests: every member receives one part of
it from all the others and merges what it gets.  After the last round each digest is in one place, with
the row that stays and the number of copies.  No task ever holds more than its part of the digests, and a
text that is copied very often travels as one entry per run.  The result goes back down the same way, so
that no task sees all rows of such a text either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.llm.frames import as_text, saved

FAN_IN = 16
#: Rows of a run: two to the power of this at most.
RUN_BITS = 17


def first_of_each(batches):
    """Of neighbouring rows of one run, digest and length the first, with the copies of all of them."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not rows.num_rows:
            continue
        differs = np.zeros(rows.num_rows - 1, bool)
        for key in ("run", "digest", "bytes"):
            column = rows[key].chunk(0)
            differs |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], 1 + np.flatnonzero(differs)])
        copies = np.add.reduceat(rows["copies"].to_numpy(), starts)
        rows, at = rows.take(pa.array(starts)), rows.schema.get_field_index("copies")
        rows = rows.set_column(at, rows.schema.field(at), pa.array(copies)).combine_chunks().to_batches()[0]
        if rows.num_rows > 1:
            yield rows.slice(0, rows.num_rows - 1)
        held = rows.slice(rows.num_rows - 1)  # the next batch may go on with it
    if held is not None:
        yield held


def merge_runs(runs: DataFrame, number: int, best: list[F.Column], fan_in: int = FAN_IN) -> DataFrame:
    """One entry for each digest of ``number`` runs, the first by ``best``, with all copies counted."""
    rounds = 1
    while fan_in**rounds < number:
        rounds += 1

    def part(value: str, step: int) -> F.Column:
        return F.pmod(F.floor(F.pmod(F.xxhash64(value), F.lit(fan_in**rounds)) / step), F.lit(fan_in)) * step

    places = [part("source", fan_in**k) for k in range(rounds)]
    merged = runs.withColumn("source", F.col("run")).withColumn("run", F.lit(0).cast("long"))
    for k in range(rounds):
        places[k] = part("digest", fan_in**k)
        merged = (merged.withColumn("place", sum(places[1:], places[0])).repartition("place").drop("place")
                  .sortWithinPartitions("digest", "bytes", *best))
        merged = merged.mapInArrow(first_of_each, merged.schema)
    return merged.drop("run", "source")


def exact_copies(docs: DataFrame, text: str | F.Column = "text", id_col: str = "doc_id", largest: bool = False,
                 fan_in: int = FAN_IN) -> DataFrame:
    """``(id, keep_id, group_size, kept, digest)`` for each row: its group of equal texts.

    The row with the smallest id stays, or that with the ``largest``.  Null texts equal empty ones.  A
    null id stays only if all ids of its group are null; of rows that repeat the id that stays, one is
    kept.  ``digest`` is the SHA-256 of the text; texts are equal if their lengths are as well.
    """
    body = as_text(text)
    rows = saved(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(body, 256)).alias("digest"), F.octet_length(body).alias("bytes"))
                 .withColumn("row", F.monotonically_increasing_id()).withColumn("run", F.shiftright("row", RUN_BITS)))
    best = [F.col("id").desc_nulls_last() if largest else F.col("id").asc_nulls_last(), F.col("row").asc()]
    runs = rows.withColumn("copies", F.lit(1).cast("long")).sortWithinPartitions("run", "digest", "bytes", *best)
    runs = runs.mapInArrow(first_of_each, runs.schema)
    stays = merge_runs(runs, runs.select("run").distinct().count(), best, fan_in).select(
        "digest", "bytes", F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("copies").alias("group_size"))
    # Down again: first to each run's entry of the text, then to the run's rows.
    found = runs.select("run", "digest", "bytes").join(stays, ["digest", "bytes"])
    return rows.join(found, ["run", "digest", "bytes"]).select(
        "id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("digest"))
