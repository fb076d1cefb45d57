"""Graph operators over noun co-occurrence: pair counts, connected topics, TextRank.

The iterative ones (components, TextRank) run a fixed-point loop of joins and aggregates; results
are checkpointed to the shared folder every round (components) or every few rounds (TextRank), so
lineage stays short and a lost executor recomputes a few rounds, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.sources.workdirs import ensure_checkpoint_dir

# TextRank damping factor.
DAMPING = 0.85
# Stop when no score moves by more than this relative amount in one round.
RANK_TOLERANCE = 1e-9
ROUNDS_PER_CHECK = 10


def cooccurrence(noun_rows: DataFrame, min_comments: int = 2) -> DataFrame:
    """``(word_a, word_b, comments)``: comments mentioning both nouns, ``word_a < word_b``.

    A pair can reach ``min_comments`` only if both words do, so words used in fewer comments
    are dropped first (the distinct (comment, noun) rows are checkpointed, as both steps read
    them).  Each comment's remaining distinct nouns are gathered into one sorted
    array (bounded by the comment's length).  The array gives a row per first word and then a row
    per partner, so the pairs need no self-join and never stand together in one row.
    """
    ensure_checkpoint_dir(noun_rows.sparkSession)
    # Materialized once: both the word filter and the pair generation read it.
    distinct = noun_rows.select("comment_id", "word").distinct().checkpoint()
    if min_comments > 1:
        frequent = (distinct.groupBy("word").agg(F.count(F.lit(1)).alias("_c"))
                    .filter(F.col("_c") >= min_comments).select("word"))
        distinct = distinct.join(frequent, "word", "left_semi")
    per_comment = distinct.groupBy("comment_id").agg(F.array_sort(F.collect_list("word")).alias("_w"))
    firsts = per_comment.select("_w", F.posexplode("_w").alias("_i", "word_a"))
    pairs = firsts.select("word_a", F.explode(F.slice("_w", F.col("_i") + 2, F.size("_w"))).alias("word_b"))
    return (pairs.groupBy("word_a", "word_b")
            .agg(F.count(F.lit(1)).alias("comments"))
            .filter(F.col("comments") >= min_comments))


def connected_components(edges: DataFrame, src: str = "word_a", dst: str = "word_b") -> DataFrame:
    """``(node, label)``: the least node of each connected component, by min-label propagation.

    Each round a node takes the least label among itself and its neighbours, and then jumps to
    its label's label (pointer jumping), which shortens long chains quickly.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    und = (edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
           .unionByName(edges.select(F.col(dst).alias("u"), F.col(src).alias("v")))
           .distinct().checkpoint())
    labels = und.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("label")).withColumnRenamed("u", "node")
    labels = labels.checkpoint()
    while True:
        nb = (und.join(labels.withColumnRenamed("node", "v").withColumnRenamed("label", "_lv"), "v")
              .groupBy("u").agg(F.min("_lv").alias("_m")))
        step = (labels.join(nb, labels["node"] == nb["u"], "left")
                .select("node", F.least(F.col("label"), F.coalesce(F.col("_m"), F.col("label"))).alias("label")))
        jump = labels.select(F.col("node").alias("_n2"), F.col("label").alias("_l2"))
        step = (step.join(jump, step["label"] == jump["_n2"], "left")
                .select("node", F.least(F.col("label"), F.coalesce(F.col("_l2"), F.col("label"))).alias("label"))
                .checkpoint())
        changed = (step.join(labels.withColumnRenamed("label", "_old"), "node")
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = step
        if changed == 0:
            return labels


def clusters(edges: DataFrame) -> DataFrame:
    """``(word, cluster, cluster_size)`` for every word with an edge."""
    comp = connected_components(edges)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "label").select(F.col("node").alias("word"), F.col("label").alias("cluster"), "cluster_size")


def textrank(edges: DataFrame, weight: str = "comments", damping: float = DAMPING) -> DataFrame:
    """``(word, score)``: weighted PageRank over an undirected graph, scores summing to one.

    score(v) = (1 - d) / N + d * sum over neighbours u of score(u) * w(u, v) / W(u).  Every node
    has an edge, so every node receives rank and none is lost to dangling nodes; a round is then
    one join of the (checkpointed) transition table with the scores and one aggregate.  Rounds run in
    chains of ``ROUNDS_PER_CHECK``; after each chain the scores are checkpointed and the largest
    relative change of the chain's last round decides whether to stop.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # Kept, as every step below reads the pairs from both sides and finding them is the costly part.
    edges = edges.select("word_a", "word_b", F.col(weight).cast("double").alias("w")).checkpoint()
    und = edges.toDF("u", "v", "w").unionByName(edges.toDF("v", "u", "w"))
    out_w = und.groupBy("u").agg(F.sum("w").alias("_W")).checkpoint()
    norm = und.join(out_w, "u").select("u", "v", (F.col("w") / F.col("_W")).alias("p")).checkpoint()
    n = out_w.count()
    if n == 0:
        return out_w.select(F.col("u").alias("word"), F.lit(None).cast("double").alias("score"))
    base = (1 - damping) / n

    def step(scores: DataFrame) -> DataFrame:
        flow = norm.join(scores.withColumnRenamed("word", "u"), "u")
        return (flow.groupBy(F.col("v").alias("word"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("score") * F.col("p"))).alias("score")))

    scores = out_w.select(F.col("u").alias("word"), F.lit(1.0 / n).alias("score")).checkpoint()
    while True:
        for _ in range(ROUNDS_PER_CHECK - 1):
            scores = step(scores)
        before = scores.checkpoint()
        scores = step(before).checkpoint()
        delta = (scores.join(before.withColumnRenamed("score", "_old"), "word")
                 .agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")).alias("d")).first()["d"])
        if delta is None or delta < RANK_TOLERANCE:
            return scores
