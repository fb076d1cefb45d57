"""The noun-count pipeline as batch operators: tokens, stop list, noun test, counts.

The noun test runs on distinct words after counting wherever the grouping allows it, so the
lexicon join sees one row per word (per group) rather than one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from termstream.operators.counts import count_words
from termstream.operators.lexicon import keep_nouns
from termstream.operators.tokens import record_words, wire_pieces, wire_word_counts

PROFILES = ("parsed", "wire")


def topic_words(records: DataFrame, stop_words: DataFrame, profile: str = "parsed",
                extra: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Word rows of comment-topic records in the given tokenizer profile."""
    if profile == "parsed":
        return record_words(records, stop_words, extra=extra, dedupe=dedupe)
    if profile == "wire":
        return wire_pieces(records, stop_words, extra=extra, dedupe=dedupe)
    raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")


def topic_word_counts(records: DataFrame, stop_words: DataFrame, profile: str = "parsed",
                      keys: list[str] | None = None) -> DataFrame:
    """``(*keys, word, count)`` of the words of comment-topic records (each position once)."""
    if profile == "wire":
        return wire_word_counts(records, stop_words, keys)
    return count_words(topic_words(records, stop_words, profile, extra=keys), keys)


def noun_counts(records: DataFrame, stop_words: DataFrame, lexicon: DataFrame,
                profile: str = "parsed", keys: list[str] | None = None) -> DataFrame:
    """``(*keys, word, count)`` of nouns over comment-topic records (each position once)."""
    return keep_nouns(topic_word_counts(records, stop_words, profile, keys), lexicon)


def comment_nouns(tokens: DataFrame, lexicon: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(*keys, word, count)`` of nouns over comment token rows."""
    return keep_nouns(count_words(tokens, keys), lexicon)


def noun_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Token rows whose word is a noun.

    The lexicon's noun flags are broadcast (after a size check), so the test is a hash lookup
    inside the token scan, one pass with no shuffle of the tokens.
    """
    return keep_nouns(tokens, lexicon)
