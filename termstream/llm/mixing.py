"""Mixing sources to target weights, with a limit on how often a source is repeated.

Targets come from capped water-filling: each source gets its weight's share of the budget, sources
that would be repeated more than ``max_epochs`` times are held there, and what they cannot take is
shared among the others by weight, until every target is feasible.  Documents are then taken whole:
as many full passes over the source as fit, and a seeded draw for the remaining part of a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termstream.llm.frames import as_text, free_name, saved, small_side
from termstream.operators.counts import global_positions

WORDS = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 2.0
SEED = 17
#: Draws are 63-bit numbers; their leading bits cut a source into so many parts.
DRAW_PARTS_BITS = 12


def word_count(text_col: str = "text") -> F.Column:
    """Words between ASCII white space; null and empty texts have none."""
    return F.regexp_count(as_text(text_col), F.lit(WORDS)).cast("long")


def draw(seed: int, *columns: str) -> F.Column:
    """A fixed pseudo-random number from 0 below 2^63 for a row's values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """``sources`` with a ``weight``: the cycle's weights by code point order of ``source``, null last."""
    placed = global_positions(sources, [F.col("source").asc_nulls_last()])
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return placed.withColumn("weight", F.get(weights, ((F.col("position") - 1) % len(cycle)).cast("int"))).drop("position")


def fill_targets(sources: DataFrame, budget: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (``source, source_size, weight``) with the ``target`` that each is to give.

    A source's target is its weight times a common level, or its cap when that is less.  The level
    starts at the plain share and rises as capped sources leave their excess, until none is above
    its cap; each step is one aggregate over the sources.  Sources without positive weight get 0.
    """
    weight, cap = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)), F.col("source_size") * max_epochs
    level = 0.0
    while True:
        full = weight * level > cap
        held, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        raised = (budget - (held or 0.0)) / free if free else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(weight * level, cap))
        level = raised


def mix_plan(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, target, passes, last_draw)`` from one ``(source, size, draw)`` row per document.

    Every document is taken ``passes`` times, and once more when its draw is at most ``last_draw``.
    That limit is where the running size in the order of draws comes nearest to what is left of the
    target.  It is found from sums over parts of each source, then from the documents of one part.
    """
    part = F.shiftrightunsigned("draw", 63 - DRAW_PARTS_BITS)
    parts = saved(sizes.groupBy("source", part.alias("part")).agg(F.sum("size").alias("part_size")))
    sources = saved(cycled_weights(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = saved(fill_targets(sources, total * share, max_epochs)
                    .withColumn("passes", F.floor(epochs + 1e-12))
                    .withColumn("rest", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0))))
    before = F.coalesce(F.sum("part_size").over(
        Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = (same_source(parts.withColumn("before", before), planned.select("source", "rest"))
           .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("part_size")))
           .select("source", F.col("part").alias("cut_part"), "before", "rest"))
    cut = saved(cut)
    inside = same_source(sizes, cut).where(part == F.col("cut_part"))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    stops = inside.select("source", "draw", F.abs(running - F.col("rest")).alias("off")).unionByName(
        cut.select("source", (F.shiftleft("cut_part", 63 - DRAW_PARTS_BITS) - 1).alias("draw"),
                   F.abs(F.col("before") - F.col("rest")).alias("off")))
    limits = stops.groupBy("source").agg(F.min_by("draw", F.struct("off", "draw")).alias("last_draw"))
    # Without a rest nothing more is drawn, not even texts without words.
    last_draw = F.when((F.col("rest") > 0) & F.col("last_draw").isNotNull(), F.col("last_draw")).otherwise(-1)
    return saved(same_source(planned, limits, "left").select(
        "source", "source_size", "target", F.col("passes").cast("int"), last_draw.alias("last_draw")))


def same_source(left: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """``left`` with the columns of ``sources`` for its source; null is a source like any other."""
    named = sources.withColumnRenamed("source", "_source")
    return left.join(small_side(named), left["source"].eqNullSafe(named["_source"]), how).drop("_source")


def copies() -> F.Column:
    """How often a document is taken, from its draw and its source's plan."""
    return F.col("passes") + (F.col("draw") <= F.col("last_draw")).cast("int")


def document_mix(docs: DataFrame, weights: tuple[float, ...], share: float, id_col: str = "doc_id",
                 max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``(id, size, source_size, target, copies)`` per document: how often the mix takes it.

    The mix's budget is ``share`` times the words of all documents.  Null is a source of its own,
    null texts have size 0, and rows repeated in full are taken alike.
    """
    sizes = saved(docs.select(F.col(id_col).alias("id"), "source", word_count().alias("size"),
                              draw(seed, id_col, "text").alias("draw")))
    plan = mix_plan(sizes, weights, share, max_epochs)
    return same_source(sizes, plan).select("id", "size", "source_size", "target", copies().alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...], share: float, id_col: str = "doc_id",
        max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, numbered by ``epoch`` from 1."""
    drawn = draw(seed, id_col, "text")
    sizes = saved(docs.select("source", word_count().alias("size"), drawn.alias("draw")))
    plan, taken, epoch = (free_name(docs, name) for name in ("plan", "taken", "epoch"))
    planned = mix_plan(sizes, weights, share, max_epochs).select(F.struct("source", "passes", "last_draw").alias(plan))
    joined = docs.join(small_side(planned), docs["source"].eqNullSafe(F.col(f"{plan}.source")))
    number = F.col(f"{plan}.passes") + (drawn <= F.col(f"{plan}.last_draw")).cast("int")
    return (joined.withColumn(taken, number).where(F.col(taken) > 0)
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(taken))).alias(epoch)))
