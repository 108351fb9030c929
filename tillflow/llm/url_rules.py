"""Allow and block rules for URLs, matched by hashed host and path expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8  # hexadecimal digits of a digest that serve as join key


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    scheme_end = F.instr(url, "://")
    rest = F.when(scheme_end > 0, F.substr(url, scheme_end + F.lit(3)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _expressions(host: Column, path: Column, rules: DataFrame) -> Column:
    """Every host suffix joined to every path prefix of a shape that some rule has.

    Only label counts and path lengths that occur among the rules are
    expanded, so a URL gives no more expressions than there are such shapes.
    """
    labels = [r[0] for r in rules.select(F.size(F.split("host", r"\."))).distinct().collect()]
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    parts = F.size(F.split(host, r"\."))
    made = [
        F.when((parts >= k) & (F.length(path) >= n), F.concat(F.substring_index(host, ".", -k), F.substring(path, 1, n)))
        for k in sorted(labels)
        for n in sorted(lengths)
    ]
    return F.array_compact(F.array(*made)) if made else F.array().cast("array<string>")


def judge_urls(pages: DataFrame, rules: DataFrame, id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """Give each row of ``pages`` the verdict of the longest rule that fits its URL.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule fits
    its host and all subdomains when the URL's path starts with the rule's
    path.  Of rules equally long in all, the one with the longer host wins, and
    ``block`` wins over ``allow`` for the same host and path.  Rules holding a
    NULL are ignored.  Without a fitting rule, or without a host, ``rule`` is
    NULL and the verdict is ``default``.

    Returns id, host, path, rule, verdict: one row per input row, repeated and
    NULL ids included.  URLs are judged once per distinct host and path, so a
    page that is listed very often costs one lookup.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    host, path = host_and_path(F.col(url))
    pages = pages.select(F.col(id), host.alias("host"), path.alias("path"))

    rule = F.concat("host", "path")
    listed = rules.select(
        F.sha2(rule, 256).alias("rule_digest"),
        F.substring(F.sha2(rule, 256), 1, PREFIX_DIGITS).alias("prefix"),
        F.struct(F.length(rule), F.length("host"), F.col("verdict") == "block", rule.alias("rule"), "verdict").alias("match"),
    )
    sought = (
        pages.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), rules)).alias("expression"))
        .select("host", "path", F.sha2("expression", 256).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    judged = (
        sought.join(listed, "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max("match").alias("match"))
    )
    return pages.join(judged, ["host", "path"], "left").select(
        id, "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", F.lit(default)).alias("verdict")
    )
