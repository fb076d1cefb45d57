"""Part-of-speech tagging of single words from a lexicon, with suffix rules for unknown words.

The lexicon is ``(word, pos_tags array<string>)`` and may be dirty: repeated words, case and
space variants, null or empty tag lists.  Tagging never uses context, so a word always gets the
same tags; it is done once per distinct word and joined back, never once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.functions.tags import UNKNOWN_TAG, is_noun_tag_list, rule_is_noun, rule_tags, tags_sort_key


def noun_flags(lexicon: DataFrame) -> DataFrame:
    """``(word, lex_noun)``: one row per exact lexicon word; true when any of its rows is
    exactly ``[NOUN]`` or ``[PROPN]``."""
    return (lexicon.filter(F.col("word").isNotNull())
            .groupBy("word").agg(F.max(is_noun_tag_list(F.col("pos_tags"))).alias("lex_noun")))


def mark_nouns(df: DataFrame, lexicon: DataFrame, col: str = "word") -> DataFrame:
    """Add ``is_noun``: the lexicon decides for words it has, the suffix rules for the rest."""
    flags = noun_flags(lexicon).withColumnRenamed("word", "_lw")
    joined = df.join(flags, df[col] == flags["_lw"], "left")
    return (joined.withColumn("is_noun", F.when(F.col("_lw").isNotNull(), F.col("lex_noun"))
                              .otherwise(rule_is_noun(F.col(col))))
            .drop("_lw", "lex_noun"))


def keep_nouns(df: DataFrame, lexicon: DataFrame, col: str = "word") -> DataFrame:
    """Rows whose ``col`` is a noun (see ``mark_nouns``)."""
    return mark_nouns(df, lexicon, col).filter(F.col("is_noun")).drop("is_noun")


def lexicon_choice(lexicon: DataFrame) -> DataFrame:
    """``(word, pos_tags)``: one row per exact word; among its rows with a non-null list, the
    list whose comma-joined tags sort first; null when every row's list is null."""
    return (lexicon.filter(F.col("word").isNotNull())
            .groupBy("word")
            .agg(F.min_by(F.col("pos_tags"),
                          F.when(F.col("pos_tags").isNotNull(), F.struct(F.lit(0), tags_sort_key(F.col("pos_tags"))))
                          .otherwise(F.struct(F.lit(1), F.lit(None).cast("string")))).alias("pos_tags")))


def tag_vocabulary(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(word, pos_tags, in_lexicon)`` for each distinct ``word`` of ``words``."""
    choice = lexicon_choice(lexicon).withColumnRenamed("word", "_lw").withColumnRenamed("pos_tags", "_lt")
    distinct = words.select("word").distinct()
    joined = distinct.join(choice, distinct["word"] == choice["_lw"], "left")
    in_lex = F.col("_lw").isNotNull()
    return joined.select("word",
                         F.when(in_lex, F.col("_lt")).otherwise(rule_tags(F.col("word"))).alias("pos_tags"),
                         in_lex.alias("in_lexicon"))


def first_tag_of(tags: F.Column) -> F.Column:
    """The first tag of a list, ``X`` when the list is null or empty."""
    return F.coalesce(F.get(tags, 0), F.lit(UNKNOWN_TAG))


def tag_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``pos_tag`` (the first tag of the word's tag list) to token rows."""
    vocab = tag_vocabulary(tokens.select("word"), lexicon).select(
        F.col("word").alias("_tw"), first_tag_of(F.col("pos_tags")).alias("pos_tag"))
    return tokens.join(vocab, tokens["word"] == vocab["_tw"], "left").drop("_tw")


def tag_text(comments: DataFrame, tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(comment_id, tagged)``: each comment's ``(word, pos_tag)`` pairs in token order.

    ``comments`` are the current versions with a body (so comments without tokens get an empty
    list); ``tokens`` their word rows with ``pos``.
    """
    tagged = tag_tokens(tokens, lexicon)
    lists = (tagged.groupBy("comment_id")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "word", "pos_tag"))).alias("_l")))
    ids = comments.select("comment_id").distinct()
    out = ids.join(lists, "comment_id", "left")
    pair = "struct<word:string,pos_tag:string>"
    return out.select("comment_id", F.coalesce(
        F.transform(F.col("_l"), lambda e: F.struct(e["word"].alias("word"), e["pos_tag"].alias("pos_tag"))),
        F.array().cast(f"array<{pair}>")).alias("tagged"))


def first_tag(comments: DataFrame, tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The first word of each comment with its tag; nulls for a comment without words.

    Only the earliest token of each comment is kept before anything is tagged.
    """
    earliest = tokens.groupBy("comment_id").agg(F.min_by("word", "pos").alias("word"))
    tagged = tag_tokens(earliest, lexicon).select("comment_id", F.col("word").alias("first_word"), F.col("pos_tag").alias("first_tag"))
    return comments.select("comment_id").distinct().join(tagged, "comment_id", "left")


def tag_distribution(tagged_tokens: DataFrame) -> DataFrame:
    """Occurrences and distinct words per tag over tagged token rows."""
    return (tagged_tokens.groupBy("pos_tag")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("word").alias("words")))


def count_tags(vocabulary: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Distinct words and their mentions per whole tag list (null lists form their own group)."""
    joined = vocabulary.join(word_counts, "word", "left")
    return (joined.groupBy("pos_tags")
            .agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("mentions")))


def _trim_ws(c: F.Column) -> F.Column:
    # Trim any white space (not only spaces) from both ends.
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def lexicon_conflicts(lexicon: DataFrame) -> DataFrame:
    """Normalized words with more than one lexicon row: row, spelling and tag-list counts."""
    lx = lexicon.filter(F.col("word").isNotNull()).withColumn("norm", F.lower(_trim_ws(F.col("word"))))
    # A null list counts as one value among the distinct lists.
    tag_key = F.when(F.col("pos_tags").isNull(), F.lit(None)).otherwise(F.to_json(F.col("pos_tags")))
    return (lx.groupBy("norm")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("word").alias("spellings"),
                 (F.countDistinct(tag_key) + F.max(F.col("pos_tags").isNull().cast("int"))).cast("long").alias("tag_lists"))
            .filter(F.col("rows") > 1))


def lexicon_clean(lexicon: DataFrame) -> DataFrame:
    """A lexicon unique on normalized word: the most frequent clean tag list per word.

    Rows with a blank word are dropped; null elements are removed from lists, and rows whose list
    is then null or empty are dropped.  Ties between lists go to the smallest comma-joined form.
    """
    lx = (lexicon.filter(F.col("word").isNotNull())
          .withColumn("norm", F.lower(_trim_ws(F.col("word"))))
          .filter(F.col("norm") != "")
          .withColumn("tags", F.filter(F.col("pos_tags"), lambda t: t.isNotNull()))
          .filter(F.col("tags").isNotNull() & (F.size("tags") > 0)))
    per_list = lx.groupBy("norm", "tags").agg(F.count(F.lit(1)).alias("_n"))
    best = (per_list.groupBy("norm")
            .agg(F.min_by(F.col("tags"), F.struct(-F.col("_n"), F.array_join(F.col("tags"), ","))).alias("pos_tags"),
                 F.sum("_n").alias("rows")))
    return best.select(F.col("norm").alias("word"), "pos_tags", F.col("rows").cast("long").alias("rows"))
