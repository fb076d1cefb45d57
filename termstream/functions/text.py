"""Tokenizers and text clean-up as Spark column expressions.

Two tokenizer profiles exist:

* ``parsed`` (the default) works on the comment text: Unicode lower-case, curly apostrophe
  folded to a straight one, then every maximal run of letters and digits, with inner
  apostrophes kept (``don't``).
* ``wire`` reproduces the original streaming job, which split the raw envelope text on single
  spaces, lower-cased each piece, applied the stop list, and only then deleted every character
  that is not an ASCII letter, digit or white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word of the parsed profile: letters/digits with inner apostrophes.
WORD_PATTERN = r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)*"
# Characters the wire profile keeps: ASCII letters, ASCII digits and white space.
WIRE_KEPT_PATTERN = r"[a-zA-Z0-9\s]+"
# The curly apostrophe and its straight replacement.
CURLY_APOSTROPHE = "’"
STRAIGHT_APOSTROPHE = "'"
# The wire profile drops this piece, the key of the JSON envelope.
ENVELOPE_KEY = "comment"
# A character code that lost its backslash, ``u00e9``; four letters, as in ``ufaced``, are no code.
LOST_ESCAPE = r"u(?![a-f]{4})[0-9a-f]{4}"


def fold_case(c: Column) -> Column:
    """Unicode lower-case."""
    return F.lower(c)


def normalize_text(c: Column) -> Column:
    """Lower-case and fold the curly apostrophe, the first step of the parsed profile."""
    return F.replace(F.lower(c), F.lit(CURLY_APOSTROPHE), F.lit(STRAIGHT_APOSTROPHE))


def word_array(c: Column) -> Column:
    """Array of parsed-profile words of a text column, in order (null text gives null)."""
    return F.regexp_extract_all(normalize_text(c), F.lit(WORD_PATTERN), 0)


def spaced_words(c: Column) -> Column:
    """``word_array`` with, for each word, whether nothing but spaces parts it from the next: ``(word, joined)``."""
    gaps = F.slice(F.split(normalize_text(c), WORD_PATTERN, -1), 2, F.greatest(F.size(word_array(c)), F.lit(0)))
    return F.zip_with(word_array(c), gaps, lambda word, gap: F.struct(word.alias("word"), gap.rlike(r"\A +\z").alias("joined")))


def split_pieces(c: Column) -> Column:
    """Split on each single space, keeping empty pieces (the wire profile's split)."""
    return F.split(c, " ", -1)


def strip_symbols(c: Column) -> Column:
    """Delete everything except ASCII letters, digits and white space (``2-1`` becomes ``21``).

    The runs that stay are joined, which takes a fraction of the time of replacing each symbol."""
    return F.array_join(F.regexp_extract_all(c, F.lit(WIRE_KEPT_PATTERN), 0), "")


def squeeze_space(c: Column) -> Column:
    """Replace each run of white space by one space and trim the ends."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def repair_escapes(c: Column) -> Column:
    """Words with the codes of letters turned back into letters (``cafu00e9`` into ``café``).

    Codes are read from left to right.  Those of letters beyond ASCII become the lower-case letter
    and that of the curly apostrophe a straight one; all others stay.  Apostrophes at either end
    are then removed, which may leave an empty word.
    """

    def repaired(piece: Column) -> Column:
        code = F.substring(piece, 2, 4)
        # Half of a surrogate pair is no character and can't be decoded.
        whole = F.when((F.length(piece) == 5) & ~code.rlike("^d[89a-f]"), code).otherwise("0000")
        letter = F.decode(F.unhex(whole), "UTF-16BE")
        return (F.when(letter == CURLY_APOSTROPHE, STRAIGHT_APOSTROPHE)
                .when(letter.rlike(r"^[\p{L}&&[^\x00-\x7F]]$"), F.lower(letter)).otherwise(piece))

    pieces = F.regexp_extract_all(c, F.lit(f"(?s){LOST_ESCAPE}|."), 0)
    return F.btrim(F.array_join(F.transform(pieces, repaired), ""), F.lit(STRAIGHT_APOSTROPHE))
