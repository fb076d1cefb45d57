"""Allow and block rules for urls, matched by a sorted sweep over reversed host names.

With its labels reversed, each closed by a dot, a host starts with every domain that it belongs to:
``com.example.www.``.  The hosts under a rule's domain so form one interval of the sorted keys, and
the intervals of rules nest.  Interval bounds and hosts are sorted together; each bound carries the
stack of rules that are active from there on, and each host takes the stack of the last bound
before it.  Only distinct hosts are sorted, so a host with very many urls is one row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termstream.llm.frames import saved, small_side

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UNJUDGED = "allow"


def url_host(url: str) -> Column:
    """The part from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), URL_PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), URL_PARTS, 2)


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def rule_bounds(rules: DataFrame) -> DataFrame:
    """``(key, stack)``: the rules that are active from each bound on.

    A domain's interval starts at its key and ends where the closing dot becomes the next
    character.  At its start its own rules and those of the domains above it are active; at its
    end, those of the domains above it.
    """
    unique = (rules.where("host is not null and path is not null")
              .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))  # of equal rules, block wins
              .select(host_key(F.col("host")).alias("domain"),
                      F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                               F.concat("host", "path").alias("rule"), "path", "verdict").alias("entry")))
    own = unique.groupBy("domain").agg(F.collect_list("entry").alias("entries"))
    labels = F.split("domain", r"\.")
    above = own.select("domain", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1),
        lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))).alias("upper"))
    active = (above.join(own.withColumnRenamed("domain", "upper"), "upper").groupBy("domain").agg(
        F.flatten(F.collect_list("entries")).alias("opened"),
        F.flatten(F.collect_list(F.when(F.col("upper") != F.col("domain"), F.col("entries")))).alias("left")))
    closed = F.concat(F.expr("left(domain, length(domain) - 1)"), F.lit("/"))
    return active.select(F.inline(F.array(F.struct(F.col("domain").alias("key"), F.col("opened").alias("stack")),
                                          F.struct(closed.alias("key"), F.col("left").alias("stack")))))


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, stack)`` for the distinct ``hosts`` that lie in some rule's domain."""
    bounds = rule_bounds(rules)
    points = hosts.select("host", host_key(F.col("host")).alias("key"))
    both = points.unionByName(bounds, allowMissingColumns=True)
    # Saved, as the partitions that the sort makes are the unit of the sweep.
    partitions = int(hosts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    swept = saved(both.repartitionByRange(partitions, "key").withColumn("part", F.spark_partition_id()))
    carried = (swept.where("stack is not null").groupBy("part").agg(F.max_by("stack", "key").alias("last_stack"))
               .join(swept.select("part").distinct(), "part", "right"))
    # One row per partition: what is active when a partition begins.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begin = carried.select("part", F.last("last_stack", ignorenulls=True).over(before).alias("first_stack"))
    along = Window.partitionBy("part").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (swept.withColumn("stack", F.last("stack", ignorenulls=True).over(along)).where("host is not null")
             .join(F.broadcast(begin), "part")  # a row per partition
             .select("host", F.coalesce("stack", "first_stack").alias("stack")))
    return found.where(F.size("stack") > 0)


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` per row of ``urls``.

    ``rules`` holds ``(host, path, verdict)``.  A rule fits its host and all subdomains when the
    url's path starts with the rule's.  The rule of the longest text wins, of equals the one with
    the longer host.  Urls that no rule fits, null urls and urls without ``://`` are allowed.
    """
    parts = urls.select(F.col(id_col).alias("id"), url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    stacks = saved(active_rules(parts.where("host != ''").select("host").distinct(), rules))
    fitting = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(fitting)
    return (parts.join(small_side(stacks), "host", "left").withColumn("best", best)
            .select("id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(UNJUDGED)).alias("verdict")))
