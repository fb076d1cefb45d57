"""Part-of-speech rules for single lower-case words, used where the lexicon has no row.

The first matching rule wins:

====================================  =====
word                                   tag
====================================  =====
all ASCII digits                       NUM
ends in ``ly``                         ADV
ends in ``ing`` or ``ed``              VERB
ends in ``ous``, ``ful``, ``ive``,
``ble``                                ADJ
anything else                          NOUN
====================================  =====
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix rules, in the order they are tried: (suffixes, tag).
SUFFIX_RULES = (
    (("ly",), "ADV"),
    (("ing", "ed"), "VERB"),
    (("ous", "ful", "ive", "ble"), "ADJ"),
)
# Tag lists that make a lexicon word a noun.
NOUN_TAGS = ("NOUN", "PROPN")
# Tag given when neither lexicon nor rules give one.
UNKNOWN_TAG = "X"


def _ends_with_any(word: Column, suffixes) -> Column:
    cond = None
    for s in suffixes:
        c = word.endswith(s)
        cond = c if cond is None else (cond | c)
    return cond


def is_all_digits(word: Column) -> Column:
    # \z, not $: in Java regex $ also matches before a final line break.
    return word.rlike(r"^[0-9]+\z")


def rule_tag(word: Column) -> Column:
    """The single tag the suffix rules give a word."""
    expr = F.when(is_all_digits(word), F.lit("NUM"))
    for suffixes, tag in SUFFIX_RULES:
        expr = expr.when(_ends_with_any(word, suffixes), F.lit(tag))
    return expr.otherwise(F.lit("NOUN"))


def rule_tags(word: Column) -> Column:
    """The rule tag as a one-element list, the shape of a lexicon entry."""
    return F.array(rule_tag(word))


def rule_is_noun(word: Column) -> Column:
    """True when the suffix rules tag a word NOUN."""
    return rule_tag(word) == F.lit("NOUN")


def is_noun_tag_list(tags: Column) -> Column:
    """True for exactly ``[NOUN]`` or ``[PROPN]``; false for null, empty or multi-tag lists."""
    cond = None
    for t in NOUN_TAGS:
        c = F.coalesce(tags == F.array(F.lit(t)), F.lit(False))
        cond = c if cond is None else (cond | c)
    return cond


def tags_sort_key(tags: Column) -> Column:
    """Tags joined by commas, null elements as empty strings; orders rival lexicon rows."""
    return F.array_join(tags, ",", "")
