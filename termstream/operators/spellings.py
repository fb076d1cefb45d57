"""Words that are spelled alike: search despite typing errors, and spellings of one noun.

Both find words within a small edit distance by the strings that remain when letters are taken out,
never by comparing a word with the whole vocabulary, and then check the distance itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termstream.operators.graph import connected_components
from termstream.sources.workdirs import ensure_checkpoint_dir

GREATEST_DISTANCE = 2
#: Letters are taken out of the first so many letters of a word, which bounds the index for long words.
#: Words within a distance have equal beginnings of this length once as many letters are taken out of each.
INDEXED_LETTERS = 7
#: Shorter words have too many unrelated neighbours to be spellings of one name.
LEAST_LETTERS = 6
#: Stands for any letter; no word contains it.
ANY_LETTER = "*"


def without_letter(word: Column, instead: str = "") -> Column:
    """The word once for each of its letters, with ``instead`` in that letter's place."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(word), F.lit(1)))
    return F.transform(places, lambda k: F.concat(F.substring(word, F.lit(1), k - 1), F.lit(instead), F.substring(word, k + 1, F.char_length(word))))


def shortened(word: Column, distance: int) -> Column:
    """What is left of the word's beginning when up to ``distance`` letters are taken out."""
    found = F.array(F.substring(word, F.lit(1), F.lit(INDEXED_LETTERS)))
    for _ in range(distance):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, lambda word: without_letter(word)))))
    return found


def spelling_index(words: DataFrame, distance: int = GREATEST_DISTANCE) -> DataFrame:
    """``(piece, word)``: the lower-cased words by every string left of their beginnings."""
    distinct = words.select(F.lower("word").alias("word")).distinct()
    return distinct.select(F.explode(shortened(F.col("word"), distance)).alias("piece"), "word")


def write_spelling_index(words: DataFrame, folder: str, distance: int = GREATEST_DISTANCE) -> None:
    """``spelling_index`` as a table sorted by piece, for searches up to ``distance``."""
    spelling_index(words, distance).repartitionByRange("piece").sortWithinPartitions("piece").write.parquet(folder)


def search_spellings(index: DataFrame, searched: DataFrame, distance: int = GREATEST_DISTANCE) -> DataFrame:
    """``(search_word, word, distance)``: the indexed words within ``distance`` of each ``searched.word``."""
    pieces = spelling_index(searched, distance).withColumnRenamed("word", "search_word")
    apart = F.levenshtein("search_word", "word")
    return (index.join(pieces, "piece").select("search_word", "word").distinct()
            .withColumn("distance", apart).where(F.col("distance") <= distance))


def spelling_links(words: DataFrame) -> DataFrame:
    """``(word_a, word_b)``: links that connect all distinct ``words`` one letter apart, though not each pair directly.

    Words that are equal but for the letter at one place are all linked with the first of them.
    """
    masked = words.select("word", F.explode(without_letter(F.col("word"), ANY_LETTER)).alias("mask"))
    first = F.min("word").over(Window.partitionBy("mask"))
    replaced = masked.select(F.col("word").alias("word_a"), first.alias("word_b"))
    longer = words.select(F.col("word").alias("word_a"), F.explode(F.array_distinct(without_letter(F.col("word")))).alias("word_b"))
    return replaced.where("word_a != word_b").unionByName(longer.join(words.withColumnRenamed("word", "word_b"), "word_b", "left_semi"))


def merged_counts(counts: DataFrame) -> DataFrame:
    """``(word, count, spellings)``: noun ``counts`` added up over the spellings of one name.

    Spellings are words of ``LEAST_LETTERS`` letters or more without digits, connected by steps of one
    inserted, deleted or replaced letter; the most used one names the group.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.select("word", "count").checkpoint()
    names = counts.where((F.char_length("word") >= LEAST_LETTERS) & ~F.col("word").rlike(r"\p{N}")).select("word")
    groups = connected_components(spelling_links(names)).select(F.col("node").alias("word"), "label")
    return (counts.join(groups, "word", "left").groupBy(F.coalesce("label", "word").alias("label"))
            .agg(F.min_by("word", F.struct(-F.col("count"), "word")).alias("word"), F.sum("count").alias("count"),
                 F.array_sort(F.collect_list("word")).alias("spellings")).drop("label"))
