"""Remembering which record positions a stream has read, as ranges of offsets.

A folder topic may hold a record twice, when its files overlap.  Offsets of a topic partition follow one
another, so what was read is a few ranges however many records there are: state grows with the gaps
between offsets, not with the records.

Partitions are cut into blocks of offsets, which are dealt over a fixed number of state rows, so that a
busy partition is spread over tasks.  In a state row the blocks lie one behind the other on one line.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from termstream.operators.records import OFFSET_BLOCK, POSITION

RANGES = "blocks array<string>, starts array<long>, ends array<long>"
#: State rows that the blocks are dealt over.  It is part of a checkpoint and can't change with it.
STATE_ROWS = 128

# Functions of this module run inside Python workers; ship them by value so workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def within(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which ``offsets`` lie in one of the ranges, which are sorted, apart, and exclude their ends."""
    if not len(starts):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(starts, offsets, "right") - 1
    return (at >= 0) & (offsets < ends[at])


def with_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with ``offsets`` added, which are distinct and lie in none of them; touching ranges are joined."""
    starts, ends = np.sort(np.concatenate([starts, offsets])), np.sort(np.concatenate([ends, offsets + 1]))
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def first_seen(key, batches, state):
    """The records whose positions are new, for all blocks of one state row."""
    blocks, *ranges = state.get if state.exists else ([], [], [])
    number = {block: k for k, block in enumerate(blocks)}
    starts, ends = (np.array(side, np.int64) for side in ranges)
    for batch in batches:
        for block in batch["block"].unique():
            number.setdefault(block, len(number))
        places = batch["block"].map(number).to_numpy(np.int64) * OFFSET_BLOCK + batch["place"].to_numpy(np.int64)
        first = np.zeros(len(places), bool)
        first[np.unique(places, return_index=True)[1]] = True
        new = first & ~within(starts, ends, places)
        starts, ends = with_offsets(starts, ends, places[new])
        if new.any():
            yield batch[new].drop(columns=["state_row", "block", "place"])
    state.update((list(number), starts.tolist(), ends.tolist()))


def placed(records: DataFrame) -> DataFrame:
    """Add each position's ``block``, its ``place`` there, and the ``state_row`` that the block is kept in.  Nulls are equal."""
    offset = F.col("topic_offset").cast("long")
    block = F.to_json(F.array(F.col("topic"), F.col("topic_partition").cast("string"), F.floor(offset / OFFSET_BLOCK).cast("string")))
    found = records.withColumns({"block": block, "place": F.coalesce(F.pmod(offset, F.lit(OFFSET_BLOCK)), F.lit(0))})
    return found.withColumn("state_row", F.pmod(F.xxhash64("block"), F.lit(STATE_ROWS)))


def unique_positions(records: DataFrame) -> DataFrame:
    """A stream of records without those whose position it has read before, in this batch or an earlier one."""
    # Offsets pass through pandas as text, which would round them next to nulls.
    texts = placed(records).withColumn("topic_offset", F.col("topic_offset").cast("string"))
    new = texts.groupBy("state_row").applyInPandasWithState(
        first_seen, texts.drop("state_row", "block", "place").schema, RANGES, "append", GroupStateTimeout.NoTimeout)
    return new.withColumn("topic_offset", F.col("topic_offset").cast("long"))


def read_positions(spark: SparkSession, checkpoint: str, operator: int = 0) -> DataFrame:
    """``(block, start, end)``: the ranges that a job has read, from the state in its checkpoint.

    ``operator`` is the number of ``unique_positions`` among the job's stateful steps."""
    rows = spark.read.format("statestore").option("operatorId", operator).load(checkpoint).select("value.groupState.*")
    ranges = rows.select("blocks", F.explode(F.arrays_zip("starts", "ends")).alias("r")).select("blocks", "r.*")
    # Neighbouring blocks of a row may share a range, which is cut where they meet.
    first, last = F.floor(F.col("starts") / OFFSET_BLOCK), F.floor((F.col("ends") - 1) / OFFSET_BLOCK)
    cut = ranges.select("*", F.explode(F.sequence(first, last)).alias("k"))
    low = F.col("k") * OFFSET_BLOCK
    return cut.select(F.get("blocks", F.col("k").cast("int")).alias("block"), (F.greatest("starts", low) - low).alias("start"),
                      (F.least("ends", low + OFFSET_BLOCK) - low).alias("end"))
