"""Allow and block rules for URLs, matched by short hash prefixes first.

A rule is a host and a path, written ``host/path/``. It fits its host and every
subdomain, where the URL's path begins with the rule's path. Each URL is expanded into
the expressions a rule could have (each host suffix with each path prefix that ends in a
slash). Expressions meet rules in an equi-join on the first bytes of their digests; the
full digests then confirm the match, and the longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.scaled_sketch import once

ALLOW, BLOCK = "allow", "block"

#: Hex digits of a digest that the join compares.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.

    Null and URLs without ``://`` give an empty host.
    """
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for ``url_host``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _beginnings(parts: Column, longest: Column) -> Column:
    """Every join of the first 1, 2, ... parts, up to ``longest`` parts."""
    counts = F.sequence(F.lit(1), F.least(F.size(parts), longest))
    return F.when(longest > 0, F.transform(counts, lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))


def _endings(labels: Column, longest: Column) -> Column:
    """Every join of the last 1, 2, ... labels, up to ``longest`` labels."""
    counts = F.sequence(F.lit(1), F.least(F.size(labels), longest))
    return F.when(longest > 0, F.transform(counts, lambda n: F.array_join(F.slice(labels, -n, n), ".")))


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Rules (host, path, verdict) with digests and depths; ``path`` must begin and end with a slash.

    Of rules repeated with different verdicts, ``block`` holds. Rules with a null are left out.
    """
    rules = (
        rules.select("host", "path", "verdict").dropna()
        .withColumn("rule", F.concat("host", "path"))
        .groupBy("host", "path", "rule").agg(F.max("verdict").alias("verdict"))
    )
    checked = F.when(
        F.col("path").startswith("/") & F.col("path").endswith("/"), F.sha2("rule", 256)
    ).otherwise(F.raise_error(F.concat(F.lit("rule path must begin and end with a slash: "), "rule")))
    return rules.withColumn("digest", checked).select(
        "rule", "verdict", "digest",
        F.substring("digest", 1, PREFIX_DIGITS).alias("prefix"),
        F.size(F.split("host", r"\.")).alias("labels"),
        (F.size(F.split("path", "/")) - 1).alias("folders"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", default: str = ALLOW) -> DataFrame:
    """Each row's host, path, deciding rule and verdict.

    Returns (key, host, path, rule, verdict), one row per input row, repeated keys included.
    URLs that no rule fits get a null rule and the ``default`` verdict. Only expressions as deep as some rule are made:
    deeper ones could match nothing.
    """
    rules = prepare_rules(rules)
    depth = rules.agg(
        F.coalesce(F.max("labels"), F.lit(0)).alias("_labels"),
        F.coalesce(F.max("folders"), F.lit(0)).alias("_folders"),
    )
    urls = pages.select(
        F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"),
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
    )
    folders = F.split("path", "/")
    urls = once(urls.join(F.broadcast(depth)), "_parts", F.slice(folders, 1, F.size(folders) - 1))
    urls = once(urls, "_ends", _endings(F.split("host", r"\."), F.col("_labels")))
    urls = once(urls, "_starts", F.when(F.size("_parts") > 0, _beginnings(F.col("_parts"), F.col("_folders"))))
    expanded = (
        urls.withColumn(
            "_expressions",
            F.flatten(F.transform("_ends", lambda h: F.transform("_starts", lambda p: F.concat(h, p)))),
        )
        .select("_row", "_key", "host", "path", F.explode_outer("_expressions").alias("_expression"))
        .withColumn("_digest", F.sha2("_expression", 256))
    )
    matched = expanded.join(
        rules,
        # A URL without expressions keeps its row; a key of its own spreads such rows.
        (F.coalesce(F.substring("_digest", 1, PREFIX_DIGITS), F.concat(F.lit("-"), F.col("_row").cast("string")))
         == rules["prefix"]) & (F.col("_digest") == F.col("digest")),
        "left",
    )
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("length"), "rule", "verdict")))
    return (
        matched.groupBy("_row", "_key", "host", "path").agg(best.alias("_best"))
        .select(
            F.col("_key").alias(key), "host", "path", F.col("_best.rule").alias("rule"),
            F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
        )
    )
