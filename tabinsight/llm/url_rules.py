"""Verdicts on URLs from a list of host and path rules.

Each URL is expanded into every host suffix joined with every path prefix that a rule could
have.  The expansions meet the rules in an equi-join on a short hash prefix; the full
digest then confirms a match, and the longest fitting rule decides.  All of it is built
from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rule lists up to this many rows are broadcast; longer ones are joined by shuffling.
BROADCAST_RULES = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """A rule table from (verdict, rule) pairs; a rule is a host and a path, like ``net/es/``."""
    df = spark.createDataFrame(list(rules), "verdict string, rule string")
    at = F.instr("rule", "/")
    return df.select(
        "verdict",
        F.when(at > 0, F.substring("rule", F.lit(1), at - 1)).otherwise(F.col("rule")).alias("host"),
        F.when(at > 0, F.substring("rule", at, F.length("rule"))).otherwise("").alias("path"),
    )


def judged_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on every URL: page_id, host, path, rule (null if none fits), verdict.

    ``rules`` has verdict ('allow' or 'block'), host and path.  A rule fits its host and all
    subdomains where the URL's path starts with its path.  The longest fitting rule wins; of
    two equally long ones the one with the longer host, then 'block'.  Without a fitting
    rule the verdict is ``default``.  A null URL, or one without ``://``, has an empty host
    and path.  Rows that repeat both id and URL give one row.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    folder = F.regexp_extract("path", r"^([^\x00]*/)?", 0)
    # One row: how many rules there are, and how deep expansions must go to meet them all.
    size = rules.agg(F.count("*"), F.max(F.size(F.split("host", r"\."))), F.max(F.length("path") - F.length(F.replace("path", F.lit("/"))))).first()
    n_rules, labels, slashes = size[0], size[1] or 0, size[2] or 0
    rules = rules.select(
        F.sha2(F.concat("host", folder), 256).alias("rule_digest"),
        F.col("path").alias("rule_path"),
        (
            F.shiftleft((F.length("host") + F.length("path")).cast("long"), 32)
            + F.shiftleft(F.length("host").cast("long"), 1)
            + (F.col("verdict") == "block").cast("long")
        ).alias("strength"),
    ).withColumn("short", F.substring("rule_digest", 1, 8))

    host_parts, path_parts = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(host_parts), F.lit(max(labels, 1)))),
        lambda n: F.array_join(F.slice(host_parts, -n, n), "."),
    )
    folders = F.transform(
        F.sequence(F.lit(0), F.least(F.size(path_parts) - 1, F.lit(slashes))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(path_parts, 1, n), "/"), F.lit("/"))),
    )
    urls = pages.select(pages[id_col].alias("page_id"), pages[url_col].cast("string").alias("url"))
    parted = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    expanded = (
        parted.withColumns({"hosts": hosts, "folders": folders})
        .select("page_id", "url", "path", F.explode("hosts").alias("part"), "folders")
        .select("page_id", "url", "path", "part", F.explode("folders").alias("folder"))
        .withColumn("digest", F.sha2(F.concat("part", "folder"), 256))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    fits = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    met = expanded.join(F.broadcast(rules) if n_rules <= BROADCAST_RULES else rules, "short", "left")
    best = met.groupBy("page_id", "url").agg(F.max(F.when(fits, F.col("strength"))).alias("strength"))
    # The winner's lengths say which ends of the URL's own host and path are its text.
    total, host_length = F.shiftright("strength", 32).cast("int"), (F.shiftright("strength", 1) % (1 << 31)).cast("int")
    return best.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("strength").isNotNull(), F.concat(F.right("host", host_length), F.left("path", total - host_length))).alias("rule"),
        F.when(F.col("strength").isNull(), default).when(F.col("strength") % 2 == 1, "block").otherwise("allow").alias("verdict"),
    )
