"""Tokenizing comment text into word rows, and the stop list.

Tokens come out as one row per word occurrence with its position in the text, so counts,
co-occurrences, bigrams and search all start from the same rows.  Positions are numbered before
stop words are removed, so they keep gaps where stop words were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstream.functions.envelope import STATUS_OK, decode_text
from termstream.functions.text import ENVELOPE_KEY, fold_case, split_pieces, strip_symbols, word_array
from termstream.operators.comments import current_versions
from termstream.operators.counts import count_words
from termstream.operators.records import POSITION, distinct_records, with_decoded


def stop_list(stop_words: DataFrame) -> DataFrame:
    """The distinct stop words as a one-column ``word`` frame."""
    return stop_words.select("word").filter(F.col("word").isNotNull()).distinct()


def drop_stop_words(tokens: DataFrame, stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Remove rows whose ``col`` equals a stop word exactly (an anti join)."""
    stops = stop_list(stop_words).withColumnRenamed("word", "_stop")
    return tokens.join(stops, tokens[col] == stops["_stop"], "left_anti")


def explode_words(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """One row per parsed-profile word of ``text_col`` with its 0-based ``pos``; null text gives none."""
    return df.select(*keep, F.posexplode(word_array(F.col(text_col))).alias("pos", "word"))


def tokenize_comments(comments: DataFrame, stop_words: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Word rows ``(comment_id, pos, word, *extra)`` of the current version of each comment."""
    extra = list(extra or [])
    cur = current_versions(comments, ["comment_id", "body", *extra])
    toks = explode_words(cur, "body", ["comment_id", *extra])
    return drop_stop_words(toks, stop_words).select("comment_id", F.col("pos").cast("int").alias("pos"), "word", *extra)


def record_words(records: DataFrame, stop_words: DataFrame, extra: list[str] | None = None,
                 dedupe: bool = True) -> DataFrame:
    """Parsed-profile word rows of comment-topic records; records that are not envelopes give none.

    ``extra`` record columns (for example ``topic`` or ``publish_ts``) are carried along.
    """
    extra = list(extra or [])
    cols = list(dict.fromkeys([*POSITION, "value", *extra]))
    recs = records.select(*cols)
    if dedupe:
        recs = distinct_records(recs)
    ok = with_decoded(recs).filter(F.col("status") == STATUS_OK)
    toks = explode_words(ok, "body", list(dict.fromkeys([*POSITION, *extra])))
    return drop_stop_words(toks, stop_words)


def wire_pieces(records: DataFrame, stop_words: DataFrame, extra: list[str] | None = None,
                dedupe: bool = True) -> DataFrame:
    """Words as the original job made them from the raw envelope text.

    Split on single spaces (empty pieces kept), lower-case each piece, drop stop words, delete
    everything but ASCII letters, digits and white space, then drop ``comment`` and empty results.
    Output: ``(*POSITION, piece, word, *extra)``.

    Case and symbols are dealt with once for a whole text, not for each piece: neither step touches
    spaces, so the text splits into the same pieces before and after symbols are deleted.
    """
    extra = list(extra or [])
    cols = list(dict.fromkeys([*POSITION, "value", *extra]))
    recs = records.select(*cols)
    if dedupe:
        recs = distinct_records(recs)
    recs = recs.filter(F.col("value").isNotNull())
    kept = list(dict.fromkeys([*POSITION, *extra]))
    text = fold_case(decode_text(F.col("value")))
    both = F.arrays_zip(split_pieces(text).alias("whole"), split_pieces(strip_symbols(text)).alias("word"))
    pieces = recs.select(*kept, F.posexplode(both).alias("piece", "_p")).select(*kept, "piece", "_p.whole", "_p.word")
    pieces = drop_stop_words(pieces, stop_words, "whole")
    pieces = pieces.filter((F.col("word") != ENVELOPE_KEY) & (F.col("word") != ""))
    return pieces.select(*POSITION, F.col("piece").cast("int").alias("piece"), "word", *[c for c in extra if c not in POSITION])


def wire_word_counts(records: DataFrame, stop_words: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(*keys, word, count)``: occurrences of each word that ``wire_pieces`` gives.

    Pieces are counted as they stand and cleaned afterwards, so symbols are deleted once from each
    distinct piece, not from every occurrence.
    """
    keys = list(keys or [])
    recs = distinct_records(records.select(*dict.fromkeys([*POSITION, "value", *keys]))).filter(F.col("value").isNotNull())
    pieces = recs.select(*keys, F.explode(split_pieces(fold_case(decode_text(F.col("value"))))).alias("whole"))
    counts = drop_stop_words(count_words(pieces, keys, "whole"), stop_words, "whole")
    # Unlike a plain column, a generated one is not moved below the count when it is filtered.
    words = counts.select(*keys, "count", F.explode(F.array(strip_symbols(F.col("whole")))).alias("word"))
    words = words.filter((F.col("word") != ENVELOPE_KEY) & (F.col("word") != ""))
    return words.groupBy(*keys, "word").agg(F.sum("count").alias("count"))


def raw_pieces(records: DataFrame) -> DataFrame:
    """Lower-cased space-split pieces of the raw record text, with no cleaning (empty pieces kept)."""
    recs = distinct_records(records.select(*POSITION, "value")).filter(F.col("value").isNotNull())
    return recs.select(F.explode(split_pieces(F.col("value").cast("string"))).alias("_raw")).select(
        fold_case(F.col("_raw")).alias("word"))
