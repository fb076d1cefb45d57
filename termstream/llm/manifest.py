"""A manifest of a dataset: hash trees that prove whether a row is the one that was published.

Rows are leaves, in order within their group, and every ``FAN_OUT`` neighbouring nodes have a parent, up to
one root for each group; the groups' roots have a tree of their own.  A node is labelled with the
interval of leaf ranks that it covers.  Parents are found by containment: a node's interval lies in that of
its parent, which starts where the level's next wider bucket does.  The siblings of a node are what the
parent's interval covers besides the node's own.

Levels are built from the leaves up, each from the one below, and paths to the root are handed down from
parents to children, so that no task holds more than a few nodes at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termstream.llm.frames import saved, small_side
from termstream.operators.counts import global_positions

FAN_OUT = 8


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def bucket_start(span: int) -> Column:
    """The first rank of the bucket of ``span`` leaves, counted from the tree's first leaf, that holds a node."""
    return F.col("first") + F.floor((F.col("lo") - F.col("first")) / span) * span


def tree_levels(leaves: DataFrame, fan_out: int = FAN_OUT) -> list[DataFrame]:
    """The nodes of all trees by level, from ``leaves`` up to the roots.

    ``leaves`` have a ``digest``, the interval ``lo`` to ``hi`` (exclusive) of their one rank, and that of
    their tree, ``first`` to ``end``.  They are read several times, so they should be saved.
    """
    widest = leaves.agg(F.max(F.col("end") - F.col("first"))).first()[0] or 0
    levels, span = [leaves], 1
    while span < widest:
        span *= fan_out
        children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest")))
        parents = (levels[-1].where("hi - lo < end - first").groupBy("first", "end", bucket_start(span).alias("start"))
                   .agg(children.alias("children")))
        levels.append(saved(parents.select(
            "first", "end", F.col("start").alias("lo"), F.least(F.col("start") + span, F.col("end")).alias("hi"), "children",
            F.sha2(F.array_join(F.transform("children", lambda c: c["digest"]), ""), 256).alias("digest"))))
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``(first, root)`` of each tree: the nodes that cover all its leaves."""
    whole = [level.where("hi - lo = end - first").select("first", F.col("digest").alias("root")) for level in levels]
    return reduce(DataFrame.unionByName, whole)


def with_paths(levels: list[DataFrame], fan_out: int = FAN_OUT) -> DataFrame:
    """The leaves with their ``path`` to the root: per level, the digests of the siblings to the left
    and to the right."""

    def beside(inside) -> Column:
        return F.array_join(F.transform(F.filter("up.children", inside), lambda c: c["digest"]), "")

    siblings = F.struct(beside(lambda c: c["hi"] <= F.col("node.lo")).alias("left"), beside(lambda c: c["lo"] >= F.col("node.hi")).alias("right"))
    no_path = F.array().cast("array<struct<left: string, right: string>>")
    known = levels[-1].withColumn("path", no_path)
    for height in range(len(levels) - 2, -1, -1):
        nodes = levels[height].withColumn("bucket", bucket_start(fan_out ** (height + 1))).alias("node")
        inside = (F.col("node.bucket") == F.col("up.lo")) & (F.col("node.lo") >= F.col("up.lo")) & (F.col("node.hi") <= F.col("up.hi"))
        below = F.col("node.hi") - F.col("node.lo") < F.col("node.end") - F.col("node.first")
        known = nodes.join(known.select("lo", "hi", "children", "path").alias("up"), inside & below, "left").select(
            "node.*", F.when(F.col("up.lo").isNull(), no_path).otherwise(F.concat(F.array(siblings), "up.path")).alias("path")).drop("bucket")
    return known


def root_of(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def build_manifest(rows: DataFrame, group: str, order: str, digest: str = "leaf", fan_out: int = FAN_OUT) -> DataFrame:
    """``rows`` with the root of their group as ``subroot``, that of all rows as ``root``, and the ``path``
    from the row to the latter.

    ``digest`` names the column with the rows' digests.  Leaves are ordered by ``order``, nulls first, then
    digest, so equal rows can't be told apart and trade places; groups are ordered by value, null
    first.  All other columns are carried along and should be narrow.  No rows give an empty manifest.
    """
    keys = [F.col("row")[c].asc_nulls_first() for c in (group, order, digest)]
    ranked = (global_positions(saved(rows.select(F.struct("*").alias("row"))), keys)
              .select("row", F.col("row")[group].alias("group"), F.col("row")[digest].alias("digest"), (F.col("position") - 1).alias("lo")))
    groups = saved(ranked.groupBy("group").agg(F.min("lo").alias("first"), (F.max("lo") + 1).alias("end")))
    leaves = ranked.alias("r").join(small_side(groups).alias("g"), F.col("r.group").eqNullSafe(F.col("g.group"))).select(
        "r.row", "r.digest", "r.lo", (F.col("r.lo") + 1).alias("hi"), "g.first", "g.end")
    trees = tree_levels(saved(leaves), fan_out)
    numbered = global_positions(tree_roots(trees), [F.col("first").asc()]).select(
        F.col("first").alias("tree"), F.col("root").alias("digest"), (F.col("position") - 1).alias("lo"), F.col("position").alias("hi"))
    numbered = saved(numbered.withColumns({"first": F.lit(0).cast("long"), "end": F.lit(groups.count()).cast("long")}))
    top = tree_levels(numbered, fan_out)
    above = saved(with_paths(top, fan_out).join(tree_roots(top), "first"))
    return with_paths(trees, fan_out).alias("low").join(small_side(above).alias("high"), F.col("low.first") == F.col("high.tree")).select(
        "low.row.*", F.col("high.digest").alias("subroot"), "high.root", F.concat("low.path", "high.path").alias("path"))


def verify_rows(rows: DataFrame, group: str, order: str, digest: str = "leaf", claimed: str = "claimed") -> DataFrame:
    """``build_manifest`` with, for each row, the ``folded_root`` that follows from the digest ``claimed``
    for it, and whether it is ``verified``: that root is the manifest's."""
    proven = build_manifest(rows, group, order, digest)
    return proven.withColumn("folded_root", root_of(F.col(claimed), F.col("path"))).withColumn("verified", F.col("folded_root") == F.col("root"))
