"""Operators over pulled forum comments (``forum_comments``).

The polling client pulls the same comment many times; an edit gives a new version with a later
``fetched_ts``.  Most jobs want the current version of each comment: the row with the greatest
``fetched_ts`` (rows equal in ``comment_id`` and ``fetched_ts`` are copies).  All of it is done
with aggregates (``max_by``) rather than ranking windows, so a comment pulled very often or a
hot channel never lands in one task without map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termstream.functions.envelope import encode_envelope
from termstream.functions.text import squeeze_space
from termstream.functions.timebuckets import seconds_between, utc_day
from termstream.operators.quantiles import exact_quantile

COMMENT_COLUMNS = ["comment_id", "channel", "author", "parent_id", "ts", "fetched_ts", "edited_ts", "score", "body"]
# Bodies the forum shows in place of removed text.
PLACEHOLDER_BODIES = ("[deleted]", "[removed]")
# A comment pulled more than this many seconds after it was written counts as late.
LATE_FETCH_SECONDS = 3600


def current_versions(comments: DataFrame, columns=None) -> DataFrame:
    """The current version (greatest ``fetched_ts``) of each comment, with the given columns."""
    cols = [c for c in (columns or COMMENT_COLUMNS) if c != "comment_id"]
    if "fetched_ts" not in cols:
        cols = cols + ["fetched_ts"]
    latest = (comments.select("comment_id", *cols)
              .groupBy("comment_id")
              .agg(F.max_by(F.struct(*cols), F.col("fetched_ts")).alias("_v")))
    keep = [c for c in (columns or COMMENT_COLUMNS) if c != "comment_id"]
    return latest.select("comment_id", *[F.col(f"_v.{c}").alias(c) for c in keep])


def latest_comment_versions(comments: DataFrame) -> DataFrame:
    """The comment table: current version of each comment, version count and first pull time."""
    cols = [c for c in COMMENT_COLUMNS if c != "comment_id"]
    return (comments.groupBy("comment_id")
            .agg(F.max_by(F.struct(*cols), F.col("fetched_ts")).alias("_v"),
                 F.countDistinct("fetched_ts").alias("versions"),
                 F.min("fetched_ts").alias("first_fetched_ts"))
            .select("comment_id", *[F.col(f"_v.{c}").alias(c) for c in cols], "versions", "first_fetched_ts"))


def select_comments(comments: DataFrame, channel: str, since) -> DataFrame:
    """Current versions of one channel's comments written at or after ``since``.

    The filter is on columns every version shares, so it is applied before (and pushed below)
    the de-duplication, down to the parquet scan.
    """
    picked = comments.filter((F.col("channel") == F.lit(channel)) & (F.col("ts") >= F.lit(since)))
    return current_versions(picked, ["comment_id", "channel", "ts", "fetched_ts", "body"])


def publish_comments(comments: DataFrame, channel: str, since, wire: bool = False) -> DataFrame:
    """Keyless envelopes ``{"comment": body}`` for one channel's comments since a time.

    Null bodies are skipped; placeholder and empty bodies are published as they are.
    """
    picked = select_comments(comments, channel, since).filter(F.col("body").isNotNull())
    return picked.select("comment_id", F.lit(None).cast("binary").alias("key"),
                         encode_envelope(F.col("body"), wire=wire).alias("value"))


def topic_records(comments: DataFrame, channels: DataFrame) -> DataFrame:
    """Every comment as first pulled, as a record of each topic that its channel publishes to.

    The comment's id is the record's offset, so a comment published again takes the same position
    and counts once.  Null bodies and channels without a topic publish nothing.
    """
    first = (comments.groupBy("comment_id")
             .agg(F.min_by(F.struct("channel", "body", F.col("fetched_ts").alias("publish_ts")), "fetched_ts").alias("_f"))
             .select("comment_id", "_f.*").filter(F.col("body").isNotNull()))
    topics = channels.filter(F.col("topic").isNotNull()).select(F.col("name").alias("channel"), "topic").distinct()
    return first.join(topics, "channel").select(
        F.lit(None).cast("binary").alias("key"), encode_envelope(F.col("body")).alias("value"), "topic",
        F.lit(0).alias("topic_partition"), F.col("comment_id").alias("topic_offset"), "publish_ts", F.lit(0).alias("ts_type"))


def first_pulls(comments: DataFrame) -> DataFrame:
    """The first pull (least ``fetched_ts``) of each comment with its fetch lag in seconds."""
    first = (comments.select("comment_id", "channel", "ts", "fetched_ts")
             .groupBy("comment_id")
             .agg(F.min_by(F.struct("channel", "ts", "fetched_ts"), F.col("fetched_ts")).alias("_f")))
    return first.select("comment_id", F.col("_f.channel").alias("channel"),
                        seconds_between(F.col("_f.fetched_ts"), F.col("_f.ts")).alias("lag"))


def comment_fetch_lag(comments: DataFrame) -> DataFrame:
    """Per channel: comments, late pulls, greatest lag and the exact lower median lag."""
    lags = first_pulls(comments)
    stats = lags.groupBy("channel").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(F.col("lag") > LATE_FETCH_SECONDS, 1)).alias("late"),
        F.max("lag").alias("max_lag"))
    median = exact_quantile(lags, ["channel"], "lag", 0.5).withColumnRenamed("value", "median_lag")
    return stats.join(median, "channel").select("channel", "comments", "late", "max_lag", "median_lag")


def approx_fetch_lag_quantiles(comments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per channel: comment count and approximate 50th, 90th and 99th percentile lags.

    ``percentile_approx`` keeps a mergeable summary per channel; its rank error is at most
    ``comments / accuracy``.
    """
    lags = first_pulls(comments)
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (lags.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("comments"), q.alias("_q"))
            .select("channel", "comments", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def author_activity(comments: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per author: comments, channels, tokens, share of all authored comments, first and last time.

    ``tokens`` are the token rows of the current versions (``comment_id`` column).  The share's
    denominator is one scalar computed up front.
    """
    cur = current_versions(comments, ["comment_id", "channel", "author", "ts"]).filter(F.col("author").isNotNull())
    tok = tokens.groupBy("comment_id").agg(F.count(F.lit(1)).alias("_n"))
    per = cur.join(tok, "comment_id", "left")
    all_comments = cur.count()
    return (per.groupBy("author")
            .agg(F.countDistinct("comment_id").alias("comments"),
                 F.countDistinct("channel").alias("channels"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("tokens"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .select("author", "comments", "channels", "tokens",
                    (F.col("comments") / F.lit(max(all_comments, 1))).cast("double").alias("share"),
                    "first_ts", "last_ts"))


def repeated_bodies(comments: DataFrame, min_comments: int = 3) -> DataFrame:
    """Normalized texts used by at least ``min_comments`` distinct comments (templates, copy-paste)."""
    cur = current_versions(comments, ["comment_id", "channel", "author", "ts", "body"]).filter(F.col("body").isNotNull())
    normed = cur.withColumn("norm", normalized_body(F.col("body")))
    normed = normed.filter((F.col("norm") != "") & ~F.col("norm").isin(*PLACEHOLDER_BODIES))
    return (normed.groupBy("norm")
            .agg(F.countDistinct("comment_id").alias("comments"),
                 F.countDistinct("author").alias("authors"),
                 F.countDistinct("channel").alias("channels"),
                 F.min("ts").alias("first_ts"))
            .filter(F.col("comments") >= min_comments))


def normalized_body(body: Column) -> Column:
    """Runs of white space squeezed to one space, trimmed and lower-cased: the key under which
    copies of one text (templates, copy-paste) are grouped."""
    return F.lower(squeeze_space(body))


def without_repeated_bodies(current: DataFrame, min_comments: int = 3) -> DataFrame:
    """Current comment versions whose normalized body is used by fewer than ``min_comments``
    comments (bot templates and copy-paste removed); placeholder and empty bodies are kept.

    Texts are grouped and joined by their SHA-256 digest, so that no text moves between tasks only to be compared.
    """
    norm = normalized_body(F.col("body"))
    keyed = current.withColumn("_text", F.unhex(F.sha2(norm, 256)))
    repeated = (keyed.filter((norm != "") & ~norm.isin(*PLACEHOLDER_BODIES))
                .groupBy("_text").agg(F.countDistinct("comment_id").alias("_n"))
                .filter(F.col("_n") >= min_comments)
                .select("_text"))
    return keyed.join(repeated, "_text", "left_anti").drop("_text")


def channel_activity(comments: DataFrame, channels: DataFrame) -> DataFrame:
    """Comments and authors per channel and UTC day, with zero rows for quiet days.

    The day range is two scalars; each channel row is expanded over it with ``sequence``, so the
    calendar is built without a join.
    """
    cur = current_versions(comments, ["comment_id", "channel", "author", "ts"]).withColumn("day", utc_day(F.col("ts")))
    bounds = cur.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    per_day = cur.groupBy("channel", "day").agg(
        F.countDistinct("comment_id").alias("comments"),
        F.countDistinct("author").alias("authors"))
    if bounds is None or bounds["lo"] is None:
        return channels.select("channel_id", "name", F.lit(None).cast("date").alias("day"),
                               F.lit(0).cast("long").alias("comments"), F.lit(0).cast("long").alias("authors")).limit(0)
    cal = channels.select("channel_id", "name",
                          F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("day"))
    joined = cal.join(per_day, (cal["name"] == per_day["channel"]) & (cal["day"] == per_day["day"]), "left")
    return joined.select("channel_id", "name", cal["day"],
                         F.coalesce(per_day["comments"], F.lit(0)).cast("long").alias("comments"),
                         F.coalesce(per_day["authors"], F.lit(0)).cast("long").alias("authors"))
