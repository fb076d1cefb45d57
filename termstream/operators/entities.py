"""Named entities: runs of neighbouring name words, such as the first and last name of a player."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termstream.functions.text import WORD_PATTERN, normalize_text, word_array
from termstream.operators.tokens import stop_list

NAME_TAGS = ["PROPN"]


def name_words(stop_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The words that the lexicon tags as names only, in some row, and that are no stop words."""
    names = lexicon.filter((F.col("word") != "") & (F.col("pos_tags") == F.array(*map(F.lit, NAME_TAGS)))).select("word").distinct()
    return names.join(stop_list(stop_words), "word", "left_anti")


def phrases(text: Column) -> Column:
    """The words of a text, one space between those that only spaces part and a line end between others."""
    gaps = F.slice(F.split(normalize_text(text), WORD_PATTERN, -1), 2, F.size(word_array(text)))
    ends = F.transform(gaps, lambda gap: F.when(gap.rlike(r"\A +\z"), " ").otherwise("\n"))
    return F.array_join(F.zip_with(word_array(text), ends, lambda word, end: F.concat(word, end)), "")


def record_entities(comments: DataFrame, stop_words: DataFrame, lexicon: DataFrame, text_col: str = "body") -> DataFrame:
    """``(entity, mentions)`` for each distinct entity of each row of ``comments``.

    An entity is a longest run of name words with only spaces between them, joined by one space.
    The names are a word list that is sent to every task; texts are never grouped or shuffled, so
    this also works on a stream.
    """
    names = frozenset(row["word"] for row in name_words(stop_words, lexicon).toLocalIterator())

    @F.pandas_udf("array<struct<entity: string, mentions: long>>")
    def entities(texts: pd.Series) -> pd.Series:
        def found(text: str) -> list[dict]:
            runs = Counter(" ".join(run) for phrase in text.split("\n")
                           for named, run in groupby(phrase.split(" "), names.__contains__) if named)
            return [{"entity": entity, "mentions": mentions} for entity, mentions in runs.items()]

        return texts.map(found)

    return comments.filter(F.col(text_col).isNotNull()).select(F.inline(entities(phrases(F.col(text_col)))))
