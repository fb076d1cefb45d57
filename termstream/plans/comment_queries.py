"""Batch queries over the pulled comment table (``forum_comments``).

All of them start from the current version of each comment (greatest ``fetched_ts``) and the
parsed-profile tokens of its body with stop words removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstream.functions.timebuckets import utc_day
from termstream.operators import comments as C
from termstream.operators import communities as CO
from termstream.operators import graph as G
from termstream.operators import relevance as V
from termstream.operators import trends as TR
from termstream.operators.counts import count_words, top_k, top_k_per_group
from termstream.operators.lexicon import first_tag as first_tag_op
from termstream.operators.lexicon import tag_distribution as tag_distribution_op
from termstream.operators.lexicon import tag_text as tag_text_op
from termstream.operators.lexicon import tag_tokens
from termstream.operators.nouns import comment_nouns, noun_tokens
from termstream.operators.sketches import approx_distinct
from termstream.operators.threads import thread_overview as thread_overview_op
from termstream.operators.threads import thread_roots
from termstream.operators.tokens import tokenize_comments as tokenize_op
from termstream.plans.common import channels, comments, lexicon, stops

# Defaults of the parameterized queries.
TOP_NOUNS_K = 20
CHANNEL_TOP_K = 10
DISTINCTIVE_K = 10
UNKNOWN_WORDS_K = 100
TRENDING_MIN = 5
TRENDING_K = 20
CLUSTER_MIN_COMMENTS = 5
SEARCH_WORDS = ("Roar", "Bricklee")


def _tokens(spark, d, extra=None) -> DataFrame:
    return tokenize_op(comments(spark, d), stops(spark, d), extra=extra)


def tokenize_comments(spark: SparkSession, d: str) -> DataFrame:
    """``(comment_id, pos, word)``: cleaned word occurrences of each comment's current version."""
    return _tokens(spark, d)


def latest_comment_versions(spark: SparkSession, d: str) -> DataFrame:
    """The comment table: the current version of each comment with its version count."""
    return C.latest_comment_versions(comments(spark, d))


def comment_noun_counts(spark: SparkSession, d: str) -> DataFrame:
    """Noun counts over the current comment versions."""
    return comment_nouns(_tokens(spark, d), lexicon(spark, d))


def top_nouns(spark: SparkSession, d: str, k: int = TOP_NOUNS_K) -> DataFrame:
    """The k most mentioned nouns of the comment table."""
    return top_k(comment_noun_counts(spark, d), k).select("position", "word", "count")


def channel_noun_counts(spark: SparkSession, d: str) -> DataFrame:
    """Noun counts per channel."""
    return comment_nouns(_tokens(spark, d, ["channel"]), lexicon(spark, d), keys=["channel"]).select(
        "channel", "word", "count")


def channel_top_nouns(spark: SparkSession, d: str, k: int = CHANNEL_TOP_K) -> DataFrame:
    """The k most mentioned nouns of each channel."""
    return top_k_per_group(channel_noun_counts(spark, d), ["channel"], k).select("channel", "position", "word", "count")


def daily_noun_counts(spark: SparkSession, d: str) -> DataFrame:
    """Noun counts per UTC day the comment was written."""
    toks = _tokens(spark, d, ["ts"]).withColumn("day", utc_day(F.col("ts")))
    return comment_nouns(toks, lexicon(spark, d), keys=["day"]).select("day", "word", "count")


def language_noun_counts(spark: SparkSession, d: str) -> DataFrame:
    """Noun counts per channel language (a comment counts once under each language of its channel)."""
    per_channel = comment_nouns(_tokens(spark, d, ["channel"]), lexicon(spark, d), keys=["channel"])
    langs = channels(spark, d).select(F.col("name").alias("channel"), "lang").distinct()
    joined = per_channel.join(langs, "channel", "left")
    return joined.groupBy("lang", "word").agg(F.sum("count").cast("long").alias("count"))


def hourly_term_counts(spark: SparkSession, d: str) -> DataFrame:
    """Word counts per whole UTC hour of comment creation (all words, no tagging)."""
    return TR.hourly_counts(_tokens(spark, d, ["ts"]))


def sliding_term_trend(spark: SparkSession, d: str) -> DataFrame:
    """Noun counts in one-hour windows sliding every fifteen minutes."""
    nouns = noun_tokens(_tokens(spark, d, ["ts"]), lexicon(spark, d))
    return TR.sliding_counts(nouns, "ts", "60 minutes", "15 minutes")


def trending_nouns(spark: SparkSession, d: str, day=None, min_today: int = TRENDING_MIN,
                   k: int = TRENDING_K) -> DataFrame:
    """Nouns that grew most from the day before ``day`` (default: the latest day with comments)."""
    daily = daily_noun_counts(spark, d)
    if day is None:
        day = comments(spark, d).agg(F.max(utc_day(F.col("ts"))).alias("d")).first()["d"]
    return TR.trending(daily, day, min_today, k)


def term_bursts(spark: SparkSession, d: str) -> DataFrame:
    """Hours in which a noun is mentioned far more than over the preceding day."""
    nouns = noun_tokens(_tokens(spark, d, ["ts"]), lexicon(spark, d))
    return TR.bursts(TR.hourly_counts(nouns, name="hour"))


def thread_noun_counts(spark: SparkSession, d: str) -> DataFrame:
    """Noun counts per discussion thread (all replies below a root comment)."""
    cur = C.current_versions(comments(spark, d), ["comment_id", "parent_id", "body"])
    roots = thread_roots(cur)
    toks = _tokens(spark, d).join(roots, "comment_id")
    return comment_nouns(toks, lexicon(spark, d), keys=["root_id"]).select("root_id", "word", "count")


def thread_overview(spark: SparkSession, d: str) -> DataFrame:
    """Each discussion thread's size, people, depth, time span and most mentioned noun."""
    cur = C.current_versions(comments(spark, d), ["comment_id", "parent_id", "channel", "author", "ts"])
    # Mentions are counted by thread; few words repeat within a comment, so counting by comment first would only hold them in memory.
    return thread_overview_op(cur, _noun_rows(spark, d).select("comment_id", "word", F.lit(1).alias("count")))


def document_frequency(spark: SparkSession, d: str) -> DataFrame:
    """Comments using each word and its occurrences."""
    return V.document_frequency(_tokens(spark, d))


def channel_distinctive_terms(spark: SparkSession, d: str, k: int = DISTINCTIVE_K) -> DataFrame:
    """The k words of each channel with the highest tf-idf against the other channels."""
    return V.distinctive_terms(_tokens(spark, d, ["channel"]), "channel", k)


def bigram_counts(spark: SparkSession, d: str) -> DataFrame:
    """Counts of consecutive word pairs within comments."""
    return V.bigrams(_tokens(spark, d))


def unknown_words(spark: SparkSession, d: str, k: int = UNKNOWN_WORDS_K) -> DataFrame:
    """The k most frequent words the lexicon lacks, with the comments using them."""
    toks = _tokens(spark, d)
    known = lexicon(spark, d).select("word").filter(F.col("word").isNotNull()).distinct()
    unknown = toks.join(known, "word", "left_anti")
    per = unknown.groupBy("word").agg(F.count(F.lit(1)).alias("count"), F.countDistinct("comment_id").alias("comments"))
    return top_k(per, k, position_type="int").select("position", "word", "count", "comments")


def lexicon_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Share of each channel's word occurrences that the lexicon has an entry for."""
    toks = _tokens(spark, d, ["channel"])
    known = lexicon(spark, d).select(F.col("word").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    marked = toks.join(known, toks["word"] == known["_k"], "left")
    return (marked.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("tokens"), F.count("_k").alias("covered"))
            .withColumn("share", (F.col("covered") / F.col("tokens")).cast("double")))


def tag_text(spark: SparkSession, d: str) -> DataFrame:
    """Each comment's (word, tag) pairs in order."""
    cur = C.current_versions(comments(spark, d), ["comment_id", "body"]).filter(F.col("body").isNotNull())
    return tag_text_op(cur, _tokens(spark, d), lexicon(spark, d))


def first_tag(spark: SparkSession, d: str) -> DataFrame:
    """The first tagged word of each comment."""
    cur = C.current_versions(comments(spark, d), ["comment_id", "body"]).filter(F.col("body").isNotNull())
    return first_tag_op(cur, _tokens(spark, d), lexicon(spark, d))


def tag_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Word occurrences and distinct words per part-of-speech tag."""
    return tag_distribution_op(tag_tokens(_tokens(spark, d), lexicon(spark, d)))


def search_comments(spark: SparkSession, d: str, words=SEARCH_WORDS) -> DataFrame:
    """Comments that use every search word, with the number of hits."""
    cur = C.current_versions(comments(spark, d), ["comment_id", "channel", "ts", "body"])
    return V.search_comments(_tokens(spark, d), cur, list(words))


def term_comment_index(spark: SparkSession, d: str) -> DataFrame:
    """Inverted index from each word to the comments using it."""
    return V.term_comment_index(_tokens(spark, d, ["channel", "ts"]))


def comment_fetch_lag(spark: SparkSession, d: str) -> DataFrame:
    """How long after writing comments are first pulled, per channel."""
    return C.comment_fetch_lag(comments(spark, d))


def approx_fetch_lag_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile fetch lags per channel."""
    return C.approx_fetch_lag_quantiles(comments(spark, d))


def author_activity(spark: SparkSession, d: str) -> DataFrame:
    """Comments, channels, tokens and time span per author."""
    return C.author_activity(comments(spark, d), _tokens(spark, d))


def repeated_bodies(spark: SparkSession, d: str) -> DataFrame:
    """Texts posted by three or more comments (bot templates, copy-paste)."""
    return C.repeated_bodies(comments(spark, d))


def channel_activity(spark: SparkSession, d: str) -> DataFrame:
    """Daily comments and authors per channel, zero on quiet days."""
    return C.channel_activity(comments(spark, d), channels(spark, d))


def approx_distinct_words(spark: SparkSession, d: str) -> DataFrame:
    """Approximate vocabulary size per channel and day, with the exact token count."""
    toks = _tokens(spark, d, ["channel", "ts"]).withColumn("day", utc_day(F.col("ts")))
    return toks.groupBy("channel", "day").agg(F.count(F.lit(1)).alias("tokens"),
                                             approx_distinct("word").alias("distinct_words"))


def approx_distinct_authors(spark: SparkSession, d: str) -> DataFrame:
    """Per noun: exact mentions and approximate distinct authors (comments with an author)."""
    toks = _tokens(spark, d, ["author"]).filter(F.col("author").isNotNull())
    nouns = noun_tokens(toks, lexicon(spark, d))
    return nouns.groupBy("word").agg(F.count(F.lit(1)).alias("mentions"), approx_distinct("author").alias("authors"))


def _noun_rows(spark, d) -> DataFrame:
    return noun_tokens(_tokens(spark, d), lexicon(spark, d))


def term_cooccurrence(spark: SparkSession, d: str) -> DataFrame:
    """Noun pairs mentioned together in at least two comments."""
    return G.cooccurrence(_noun_rows(spark, d), 2)


def term_clusters(spark: SparkSession, d: str, min_comments: int = CLUSTER_MIN_COMMENTS) -> DataFrame:
    """Connected groups of nouns that co-occur in at least ``min_comments`` comments."""
    edges = G.cooccurrence(_noun_rows(spark, d), min_comments)
    return G.clusters(edges)


def textrank_keywords(spark: SparkSession, d: str) -> DataFrame:
    """Nouns ranked by TextRank centrality in the co-occurrence graph."""
    return G.textrank(G.cooccurrence(_noun_rows(spark, d), 2))


def word_totals(spark: SparkSession, d: str) -> DataFrame:
    """Occurrences of each cleaned word over the comment table (no tagging)."""
    return count_words(_tokens(spark, d))


def human_noun_counts(spark: SparkSession, d: str) -> DataFrame:
    """Noun counts over comments whose text is not a template or copy-paste (a normalized body
    used by three or more comments), the counts bots and copy-paste do not inflate."""
    from termstream.operators.tokens import drop_stop_words, explode_words

    cur = C.current_versions(comments(spark, d), ["comment_id", "body"])
    kept = C.without_repeated_bodies(cur)
    toks = drop_stop_words(explode_words(kept, "body", ["comment_id"]), stops(spark, d))
    return comment_nouns(toks, lexicon(spark, d))


def channel_overlap(spark: SparkSession, d: str) -> DataFrame:
    """Authors and nouns shared between each pair of channels."""
    nouns = comment_nouns(_tokens(spark, d, ["channel"]), lexicon(spark, d), keys=["channel"])
    return CO.channel_overlap(C.current_versions(comments(spark, d), ["comment_id", "channel", "author"]), nouns)


def comment_sentiment_terms(spark: SparkSession, d: str) -> DataFrame:
    """Nouns most mentioned in comments voted up and in comments voted down."""
    return CO.score_terms(comment_nouns(_tokens(spark, d, ["score"]), lexicon(spark, d), keys=["score"]))
