"""Codecs for the two message formats: comment envelopes and count messages.

A comment envelope is UTF-8 JSON ``{"comment": body}``.  A count message has the word as its
key and compact JSON ``{"word": ..., "count": N}`` as its value.  Decoding never fails: each
record gets a status that says why it is not usable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decode statuses of comment envelopes, in the order they are tested.
STATUS_OK = "ok"
STATUS_NULL_VALUE = "null_value"
STATUS_BAD_UTF8 = "bad_utf8"
STATUS_BAD_JSON = "bad_json"
STATUS_NOT_OBJECT = "not_object"
STATUS_NO_COMMENT = "no_comment"

# Reasons a count message cannot be indexed, in the order they are tested.
REASON_NULL_VALUE = "null_value"
REASON_BAD_JSON = "bad_json"
REASON_BAD_FIELDS = "bad_fields"
REASON_KEY_MISMATCH = "key_mismatch"


# Follows the payload in an array, to tell that the parser read all of it.
JSON_END = "~end~of~payload~"


def with_json(df: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` with a variant column ``name`` of the payload parsed as JSON, null when it is not.

    Spark's parser stops after the first JSON value and would pass over what follows, so the
    payload is parsed as an array's first element and only accepted when the end mark is the
    second.  Of repeated keys the last counts.  The parse sits in a generator, which the optimizer
    neither repeats nor moves, so it runs once per row however often the result is used.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.concat(F.lit("["), value.cast("string"), F.lit(f',"{JSON_END}"]'))
    held = df.select("*", F.explode_outer(F.array(F.try_parse_json(text))).alias(name))
    whole = (F.try_variant_get(name, "$[1]", "string") == JSON_END) & F.variant_get(name, "$[2]", "variant").isNull()
    return held.withColumn(name, F.when(whole, F.variant_get(name, "$[0]", "variant")))


def envelope_status(value: Column, parsed: Column) -> Column:
    """Decode status of an envelope, given the payload and its parsed variant column."""
    comment_type = F.schema_of_variant(F.variant_get(parsed, "$.comment", "variant"))
    return (
        F.when(value.isNull(), F.lit(STATUS_NULL_VALUE))
        .when(~F.is_valid_utf8(value.cast("string")), F.lit(STATUS_BAD_UTF8))
        .when(parsed.isNull(), F.lit(STATUS_BAD_JSON))
        .when(~F.schema_of_variant(parsed).startswith("OBJECT<"), F.lit(STATUS_NOT_OBJECT))
        .when(F.coalesce(comment_type == F.lit("STRING"), F.lit(False)), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_NO_COMMENT))
    )


def envelope_body(status: Column, parsed: Column) -> Column:
    """The comment string when the status is ok, else null."""
    return F.when(status == STATUS_OK, F.variant_get(parsed, "$.comment", "string"))


def bare_comment(value: Column, status: Column, parsed: Column) -> Column:
    """The comment in a payload that is no envelope, or null.

    A JSON string is taken as the text that it holds.  Other text is a comment as it stands, unless
    it begins like an object or a string: that is a broken or foreign envelope, which may hold only
    part of a comment.
    """
    text = value.cast("string")
    return (F.when(status.isin(STATUS_NULL_VALUE, STATUS_BAD_UTF8), F.lit(None).cast("string"))
            .when(F.schema_of_variant(parsed) == "STRING", F.try_variant_get(parsed, "$", "string"))
            .when(~text.rlike(r'^[ \t\r\n]*[{"]'), text))


def decode_envelope_columns(df):
    """``df`` with ``status`` and ``body`` decoded from its binary ``value`` column."""
    withjson = with_json(df, F.col("value"), "_json")
    withstatus = withjson.withColumn("status", envelope_status(F.col("value"), F.col("_json")))
    return withstatus.withColumn("body", envelope_body(F.col("status"), F.col("_json"))).drop("_json")


def decode_text(value: Column) -> Column:
    """A binary payload as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def encode_envelope(body: Column, wire: bool = False) -> Column:
    """Binary JSON envelope ``{"comment": body}``.

    With ``wire`` the envelope is spelled as a default Python JSON encoder writes it: a space
    after the colon and every non-ASCII character as a lower-case ``\\uXXXX`` escape (characters
    above U+FFFF as surrogate pairs).  Otherwise Spark's compact JSON is used; both parse back
    to exactly the body.
    """
    if not wire:
        return F.to_json(F.struct(body.alias("comment"))).cast("binary")
    # to_json escapes quotes, backslashes and control characters; non-ASCII is escaped by
    # writeNonAsciiCharacterAsCodePoint, then hex digits are lower-cased and DEL escaped.
    js = F.to_json(
        F.struct(body.alias("comment")),
        {"writeNonAsciiCharacterAsCodePoint": "true"},
    )
    js = F.regexp_replace(js, r"^\{\"comment\":", '{"comment": ')
    js = _lower_hex(js)
    js = F.replace(js, F.lit("\u007f"), F.lit("\\u007f"))
    return js.cast("binary")


def _lower_hex(js: Column) -> Column:
    """Lower-case the hex digits of every ``\\uXXXX`` escape of JSON text.

    Escaped backslashes (two backslash characters) are first swapped for NUL, which JSON text
    never holds raw, so every backslash-u left is a real escape; they are swapped back after.
    """
    guarded = F.replace(js, F.lit("\\\\"), F.lit("\u0000"))
    parts = F.split(guarded, r"(?=\\u[0-9A-Fa-f]{4})", -1)
    fixed = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(r"^\\u[0-9A-Fa-f]{4}"),
            F.concat(F.lower(F.substring(p, 1, 6)), F.substring(p, 7, 1 << 30)),
        ).otherwise(p),
    )
    return F.replace(F.array_join(fixed, ""), F.lit("\u0000"), F.lit("\\\\"))


def encode_count(word: Column, count: Column) -> Column:
    """Compact JSON ``{"word":...,"count":N}`` of a count message value."""
    return F.to_json(F.struct(word.alias("word"), count.cast("long").alias("count")))


def with_count_value(messages: DataFrame, name: str = "_p") -> DataFrame:
    """``messages`` with the struct of ``parse_count_value`` for their ``value``."""
    return (with_json(messages, F.col("value"), "_j")
            .withColumn(name, parse_count_value(F.col("value"), F.col("_j"))).drop("_j"))


def parse_count_value(value: Column, parsed: Column) -> Column:
    """Struct ``(word, count, reason)`` of a count message value.

    ``reason`` is null for a value that parses as a JSON object with a string ``word`` and an
    integer ``count >= 0``, else the first failing reason.  The key check is done by callers.
    ``parsed`` holds the value's JSON (see ``with_json``).
    """
    word_t = F.schema_of_variant(F.variant_get(parsed, "$.word", "variant"))
    count_t = F.schema_of_variant(F.variant_get(parsed, "$.count", "variant"))
    count = F.try_variant_get(parsed, "$.count", "bigint")
    fields_ok = (
        F.coalesce(word_t == F.lit("STRING"), F.lit(False))
        & F.coalesce(count_t == F.lit("BIGINT"), F.lit(False))
        & F.coalesce(count >= 0, F.lit(False))
    )
    reason = (
        F.when(value.isNull(), F.lit(REASON_NULL_VALUE))
        .when(parsed.isNull() | ~F.schema_of_variant(parsed).startswith("OBJECT<"), F.lit(REASON_BAD_JSON))
        .when(~fields_ok, F.lit(REASON_BAD_FIELDS))
    )
    word = F.when(reason.isNull(), F.variant_get(parsed, "$.word", "string"))
    return F.struct(word.alias("word"), F.when(reason.isNull(), count).alias("count"), reason.alias("reason"))
