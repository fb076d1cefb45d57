"""Exact order statistics per group without sorting a whole group in one task.

A mergeable approximate summary (``percentile_approx``) first brackets the wanted rank; only the
values inside the bracket, a small share of each group, are then ranked exactly.  The bracket is
widened to the whole range when the wanted rank sits near either end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank accuracy of the bracketing summary: its rank error is at most n / ACCURACY.
ACCURACY = 10_000
# Width of the bracket on each side of the wanted quantile, in units of 1 / ACCURACY.
MARGIN = 3


def exact_quantile(df: DataFrame, keys: list[str], value: str, q: float) -> DataFrame:
    """Per group of ``keys``: the value at rank ``ceil(q * n)`` (1-based, ascending) as ``value``."""
    lo_q = q - MARGIN / ACCURACY
    hi_q = q + MARGIN / ACCURACY
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs.append(F.percentile_approx(value, lo_q, ACCURACY).alias("_lo") if lo_q > 0
                else F.min(value).alias("_lo"))
    aggs.append(F.percentile_approx(value, hi_q, ACCURACY).alias("_hi") if hi_q < 1
                else F.max(value).alias("_hi"))
    bounds = df.groupBy(*keys).agg(*aggs).withColumn(
        "_rank", F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("_n"))).cast("long"))
    tagged = df.select(*keys, F.col(value).alias("_v")).join(bounds, keys)
    below = tagged.groupBy(*keys).agg(F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"))
    inside = tagged.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    # Equal values are counted first, so the window sees each value of the bracket once.
    tied = inside.groupBy(*keys, "_v", "_rank").agg(F.count(F.lit(1)).alias("_ties"))
    upto = F.col("_below") + F.sum("_ties").over(Window.partitionBy(*keys).orderBy("_v"))
    return (tied.join(below, keys).withColumn("_upto", upto)
            .filter((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_ties") < F.col("_rank")))
            .select(*keys, F.col("_v").alias("value")))
