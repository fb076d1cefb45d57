"""Near-duplicate embeddings, compared through binary codes of randomly rotated vectors.

A code holds the signs of a rotated unit vector and the share of the vector that the signs keep.
Another vector, rounded to 4 bits a dimension, then gives an unbiased estimate of their cosine with
a confidence bound.  Both fit into one packed value, as the top bit of a rounded number is its sign.
Only these codes are compared at large; full vectors are fetched for the rows whose bound reaches
the threshold with some other row, and decide those pairs exactly.

Codes also divide the work: vectors are sharded by a few sign bits, several times over with other
bits, and bits grow with the table, so shards do not.  Two vectors exactly at the threshold miss
each other in every round with probability ``MISSED``, and their bound fails them with about 3e-5
(``CONFIDENCE`` standard deviations); for closer vectors both chances are far smaller.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.llm.frames import saved, small_side, smallest_labels
from termstream.operators.graph import connected_components

#: Chance that a pair exactly at the threshold shares no shard.
MISSED = 1e-4
#: Distinct vectors meant for one shard, and the most that one task compares with as many others.
SHARD_ROWS = 4096
TASK_ROWS = 4 * SHARD_ROWS
TILE_ROWS = 512
#: Width of the confidence bound, in standard deviations of the estimate.
CONFIDENCE = 4.0
#: Steps on either side of zero that a rotated vector is rounded to.
STEPS = 8


@lru_cache(maxsize=16)
def rotation(size: int, number: int) -> np.ndarray:
    """A seeded random rotation of ``size`` dimensions."""
    turned, signs = np.linalg.qr(np.random.default_rng([size, number]).normal(size=(size, size)))
    return turned * np.sign(np.diag(signs))


def shard_signs(units: np.ndarray, count: int) -> np.ndarray:
    """The signs of ``count`` coordinates of each vector, rotated as often as it takes."""
    size = units.shape[1]
    turned = [units @ rotation(size, 1 + k) for k in range(max(1, math.ceil(count / size)))]
    return np.concatenate(turned, axis=1)[:, :count] > 0


def pack_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, kept, step)``: rotated vectors in steps of 4 bits, two to a byte, the share of each
    vector that its signs keep, and the length of a step."""
    turned = units @ rotation(units.shape[1], 0)
    step = np.abs(turned).max(axis=1) / STEPS
    steps = np.clip(np.floor(turned / step[:, None]), -STEPS, STEPS - 1)
    halves = np.pad((steps + STEPS).astype(np.uint8), ((0, 0), (0, units.shape[1] % 2)))
    return halves[:, ::2] << 4 | halves[:, 1::2], np.abs(turned).sum(axis=1) / math.sqrt(units.shape[1]), step


def read_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Packed rotated vectors in steps; their signs are the binary codes."""
    return np.stack([codes >> 4, codes & 15], axis=2).reshape(len(codes), -1)[:, :size].astype(np.float32) - np.float32(STEPS - 0.5)


def estimate_margin(kept: np.ndarray, step: np.ndarray, size: int, least: float) -> np.ndarray:
    """How far the estimated cosine of a pair at ``least`` or above may fall short of it."""
    spread = (1 - max(least, 0.0) ** 2) * np.maximum(1 - kept**2, 0) / max(size - 1, 1)
    return CONFIDENCE * np.sqrt(spread + step.max() ** 2 / 12) / kept + 1e-5


def stacked(values: pd.Series) -> np.ndarray:
    """Byte strings of equal length as the rows of one array."""
    return np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1)


def possible_pairs(part: pd.DataFrame, cut: int, alone: bool, bits: int, least: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(row, column, tile)``: which pairs may reach ``least`` and shared no shard in an earlier round.

    The first ``cut`` rows are compared with one another (``alone``) or with all later rows; a tile's
    corner is the pair ``(row, column)``.
    """
    size, number = int(part["size"].iloc[0]), int(part["round"].iloc[0])
    kept, step = part["kept"].to_numpy(np.float32)[:, None], part["step"].to_numpy(np.float32)[:, None]
    rounded = read_codes(stacked(part["code"]), size)
    signs = np.sign(rounded) / np.float32(math.sqrt(size)) / kept
    rounded *= step
    needed = np.float32(least) - estimate_margin(kept, step, size, least)
    before = np.unpackbits(stacked(part["signs"]), axis=1)[:, : number * bits].reshape(len(part), number, bits) @ (1 << np.arange(bits))
    for at in range(0, cut, TILE_ROWS):
        end, begin = min(at + TILE_ROWS, cut), at if alone else cut
        maybe = signs[at:end] @ rounded[begin:].T >= needed[at:end]
        if alone:
            maybe &= np.arange(at, end)[:, None] < np.arange(begin, len(part))
        for k in range(number):
            maybe &= before[at:end, k, None] != before[begin:, k]
        yield at, begin, maybe


def link_vectors(distinct: DataFrame, least: float) -> DataFrame:
    """``(key, links, to)`` parts from ``(key, copies, vector)``: rows that ``key`` links with, to be
    summed, and a vector of its group.  Each pair is counted in the first round that joins it."""
    total = distinct.count()
    bits = max(0, round(math.log2(max(total, 1) / SHARD_ROWS)))
    met = (1 - math.acos(min(least, 1.0)) / math.pi) ** bits
    rounds = 1 if met == 1 else math.ceil(math.log(MISSED) / math.log(1 - met))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                units = np.stack(rows["vector"]).astype(float)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                codes, kept, step = pack_codes(units)
                signs = shard_signs(units, rounds * bits)
                shards = signs.reshape(len(units), rounds, bits) @ (1 << np.arange(bits))
                yield pd.DataFrame({"key": rows["key"].to_numpy(), "size": size, "code": [c.tobytes() for c in codes], "kept": kept,
                                    "step": step, "signs": [s.tobytes() for s in np.packbits(signs, axis=1)], "shards": list(shards)})

    def in_blocks(part: pd.DataFrame) -> tuple[pd.DataFrame, int, bool]:
        """The rows with those of the first block in front, their number, and whether there is no other block."""
        part = part.sort_values(["block", "key"], ignore_index=True)
        alone = bool(part["first"].iloc[0] == part["second"].iloc[0])
        return part, len(part) if alone else int((part["block"] == part["first"]).sum()), alone

    def select(part: pd.DataFrame) -> pd.DataFrame:
        part, cut, alone = in_blocks(part)
        near = np.zeros(len(part), bool)
        for at, begin, maybe in possible_pairs(part, cut, alone, bits, least):
            near[at : at + len(maybe)] |= maybe.any(axis=1)
            near[begin:] |= maybe.any(axis=0)
        return part[near]

    def link(part: pd.DataFrame) -> pd.DataFrame:
        part, cut, alone = in_blocks(part)
        units = np.stack(part["vector"]).astype(float)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        copies = part["copies"].to_numpy()
        links, left, right = np.zeros(len(part), np.int64), [], []
        for at, begin, maybe in possible_pairs(part, cut, alone, bits, least):
            rows, columns = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
            a, b = np.nonzero((units[at + rows] @ units[begin + columns].T >= least) & maybe[np.ix_(rows, columns)])
            a, b = at + rows[a], begin + columns[b]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            star = smallest_labels(a, b, len(part))
            joined = np.flatnonzero(star != np.arange(len(part)))
            left.append(joined)
            right.append(star[joined])
        to = smallest_labels(np.concatenate(left), np.concatenate(right), len(part)) if left else np.arange(len(part))
        keys = part["key"].to_numpy()
        found = pd.DataFrame({"key": keys, "links": links, "to": keys[to]})
        return found[(links > 0) | (to != np.arange(len(part)))]

    coded = saved(distinct.mapInPandas(
        encode, "key long, size int, code binary, kept float, step float, signs binary, shards array<long>"))
    placed = coded.select("key", "size", "code", "kept", "step", "signs", F.posexplode("shards").alias("round", "shard"))
    where = ["size", "round", "shard"]
    # A shard of very many rows is cut into blocks, and each pair of its blocks is a task.
    large = saved(placed.groupBy(*where).count().where(F.col("count") > TASK_ROWS)
                  .select(*where, F.ceil(F.col("count") / TASK_ROWS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("key"), F.coalesce("blocks", F.lit(1))).cast("int").alias("block")
    others = F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)
    spread = (placed.join(small_side(large), where, "left").select(*placed.columns, block, others.alias("others"))
              .select("*", F.explode("others").alias("other")).drop("others")
              .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("other"))
    near = saved(spread.groupBy(*where, "first", "second").applyInPandas(select, spread.schema))
    return near.join(distinct, "key").groupBy(*where, "first", "second").applyInPandas(link, "key long, links long, to long")


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95) -> DataFrame:
    """``(id, n_links, component_id)`` per row: the other rows with a cosine of ``least`` or more, and
    the smallest id reachable over such links.

    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing, and
    vectors of different length do not link.  Equal vectors are compared once and counted as often
    as they occur.  Rows with a null id are linked and counted; their own ``component_id`` is the
    smallest id in reach, or null.
    """
    sound = F.coalesce(
        F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector_col, lambda x: x != 0),
        F.lit(False))
    rows = table.select(F.col(id_col).alias("id"), F.when(sound, F.col(vector_col)).alias("vector"))
    distinct = saved(rows.where("vector is not null").groupBy("vector")
                     .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least_id"))
                     .withColumn("key", F.monotonically_increasing_id()))  # fixed once saved
    parts = saved(link_vectors(distinct.select("key", "copies", "vector"), least))
    groups = connected_components(parts.where("key != to"), "key", "to")
    links = parts.groupBy("key").agg(F.sum("links").alias("links"))
    placed = (distinct.join(groups.withColumnRenamed("node", "key"), "key", "left").join(links, "key", "left")
              .select("vector", "copies", "least_id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("label", "key").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    known = placed.join(smallest, "root").select("vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(known, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vector").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
