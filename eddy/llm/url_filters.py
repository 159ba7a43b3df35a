"""Allow and block rules for URLs as a sort-merge range join.

Hosts are written with their labels reversed (``net.example.``), so that a
host and its subdomains form one interval of the sorted keys.  The ends of all
intervals cut the key space into segments, each with the stack of rules active
there.  A sweep over rules and URLs in key order hands every URL the stack of
its segment, from which the longest rule with a fitting path decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.words import table

#: Rules of the page filter: host, path, verdict.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
UNLISTED = "allow"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with
    A-Z in lower case; empty for null and for URLs without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _key(host: Column, end: str = ".") -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(end))


def _parents(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def _segments(rules: DataFrame) -> DataFrame:
    """Where stacks of active rules begin: (top, key, stack).

    A host's interval begins at its own key with its rules and those of all
    domains above it, and ends past its last subdomain, where the rules of
    the domains above it remain.
    """
    hosts = rules.select(F.col("host").alias("of")).distinct()
    above = hosts.select("of", F.explode(_parents(F.col("of"))).alias("host")).join(rules, "host")
    entry = F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
        (F.col("verdict") == "block").alias("blocks"), "host", "path", "verdict",
    )
    stacks = above.groupBy("of").agg(F.sort_array(F.collect_set(entry), asc=False).alias("stack"))
    begin = stacks.select(_key(F.col("of")).alias("key"), "stack")
    # "/" follows "." in key order, and no key has both in this place.
    end = stacks.select(_key(F.col("of"), "/").alias("key"), F.filter("stack", lambda r: r["host"] != F.col("of")).alias("stack"))
    return begin.union(end).withColumn("top", F.regexp_extract("key", r"^([^./]*)", 1))


def judge_urls(urls: DataFrame, rules: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """``urls`` (with a column ``url``) as rows (row, host, path, rule,
    verdict), where ``row`` is a struct of all columns of the input.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule
    fits its host and all subdomains if the URL's path starts with the
    rule's; the longest rule wins, then the one with the longer host, then a
    blocking one.  A URL that no rule fits has a null rule and the verdict
    ``unlisted``.  Rows with a null rule host or path are ignored.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    # URLs of one top-level domain are dealt out; its few segments go to every share.
    shares = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    judged = urls.select(F.struct("*").alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    swept = judged.withColumn("key", _key(F.col("host"))).select(
        F.regexp_extract("key", r"^([^./]*)", 1).alias("top"), F.pmod(F.xxhash64("row"), F.lit(shares)).cast("int").alias("share"), "key",
        F.lit(1).alias("kind"), "row", "host", "path",
    )
    segments = _segments(rules).select("top", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "key", F.lit(0).alias("kind"), "stack")
    events = swept.unionByName(segments, allowMissingColumns=True)
    active = F.expr("last(stack, true) OVER (PARTITION BY top, share ORDER BY key, kind ROWS UNBOUNDED PRECEDING)")
    found = events.withColumn("stack", active).where("kind = 1")
    fitting = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    found = found.withColumn("best", F.get(fitting, F.lit(0)))
    return found.select(
        "row", "host", "path",
        F.concat("best.host", "best.path").alias("rule"), F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    pages = table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")
