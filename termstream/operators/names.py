"""Names of several words that no word list knows, found by how often words stand side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termstream.functions.text import spaced_words
from termstream.operators.nouns import noun_tokens
from termstream.operators.tokens import drop_stop_words
from termstream.sources.workdirs import ensure_checkpoint_dir

#: A pair of words is bound if it stands in so many comments and its likelihood ratio is at least this.
LEAST_COMMENTS = 5
LEAST_RATIO = 30.0


def neighbouring_nouns(comments: DataFrame, stop_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(comment_id, pos, a, b)``: nouns with only spaces between them; ``comments`` are current ones."""
    words = comments.select("comment_id", F.posexplode(spaced_words(F.col("body"))).alias("pos", "w")).select("comment_id", "pos", "w.*")
    nouns = noun_tokens(drop_stop_words(words, stop_words), lexicon)
    comment = Window.partitionBy("comment_id").orderBy("pos")
    following = nouns.withColumns({"b": F.lead("word").over(comment), "next": F.lead("pos").over(comment)})
    return following.where("joined and next = pos + 1").select("comment_id", "pos", F.col("word").alias("a"), "b")


def bound_pairs(pairs: DataFrame) -> DataFrame:
    """``(a, b)``: pairs that are more frequent than their words' frequencies explain, by likelihood ratio."""
    ensure_checkpoint_dir(pairs.sparkSession)
    counts = pairs.select("comment_id", "a", "b").distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    total = F.lit(float(counts.agg(F.sum("c")).first()[0] or 0))
    table = counts.where(F.col("c") >= LEAST_COMMENTS)
    for side in ("a", "b"):
        table = table.join(counts.groupBy(side).agg(F.sum("c").alias(f"n_{side}")), side)

    def part(observed: F.Column, row: F.Column, column: F.Column) -> F.Column:
        return F.when(observed > 0, observed * F.log(observed * total / row / column)).otherwise(0.0)

    c, a, b = (F.col(name).cast("double") for name in ("c", "n_a", "n_b"))
    ratio = 2 * (part(c, a, b) + part(a - c, a, total - b) + part(b - c, total - a, b) + part(total - a - b + c, total - a, total - b))
    return table.where((c > a * b / total) & (ratio >= LEAST_RATIO)).select("a", "b")


def multiword_names(comments: DataFrame, stop_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(name, words, mentions, comments)``: the longest runs of words whose neighbours are all bound pairs."""
    ensure_checkpoint_dir(comments.sparkSession)
    pairs = neighbouring_nouns(comments, stop_words, lexicon).checkpoint()
    bound = pairs.join(bound_pairs(pairs), ["a", "b"])
    run = F.col("pos") - F.row_number().over(Window.partitionBy("comment_id").orderBy("pos"))
    steps = F.array_sort(F.collect_list(F.struct("pos", "a", "b")))
    runs = bound.withColumn("run", run).groupBy("comment_id", "run").agg(steps.alias("steps"))
    name = F.concat_ws(" ", F.transform("steps", lambda s: s["a"]), F.element_at("steps", -1)["b"])
    return (runs.select("comment_id", name.alias("name"), (F.size("steps") + 1).alias("words")).groupBy("name", "words", "comment_id")
            .agg(F.count(F.lit(1)).alias("n")).groupBy("name", "words").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("comments")))
