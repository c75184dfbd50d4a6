"""Allow and block URLs by host and path rules.

Each URL is expanded into the host suffixes and path prefixes that a rule
could name, joined to the rules on a short hash prefix of that expression, and
confirmed by the full digest. The longest rule that fits decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.sources.tables import read_table

# (host, path, verdict): a rule fits its host and all subdomains, where the path starts with its path.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Hex digits of a digest that the join compares first.
HASH_PREFIX = 8

URL_VERDICTS_SQL = """
WITH u AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages
), h AS (SELECT page_id, rest, regexp_extract(rest, '^[^/?#]*') AS raw_host FROM u),
p AS (
    SELECT page_id, translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(substr(rest, length(raw_host) + 1), '^[^?#]*') AS path FROM h
), r(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(max_by(verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM p LEFT JOIN r ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _expression(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict of the longest fitting rule for the URL of every page.

    Reads ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and ``verdict``. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (host and path as one text, or null) and
    ``verdict`` (``default`` where no rule fits), one row per input row. A null URL
    or one without ``://`` has empty host and path. Of rules of equal length the
    one with the longer host wins, then ``block`` over ``allow``. Rules with a null
    host or path are ignored. Only suffixes and prefixes of lengths that occur
    in the rules are expanded; rules of any number may be given, as the join
    sends them to all tasks only while Spark finds them small.
    """
    digest = _expression(F.col("host"), F.col("path"))
    known = (rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull())
             .select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
                     digest.alias("rule_digest"), F.substring(digest, 1, HASH_PREFIX).alias("prefix")))
    shapes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                       F.collect_set(F.length("path")).alias("lengths")).first()
    host, path = split_url(F.col("url"))
    # substring_index keeps the whole host where it has fewer labels than asked for; array_distinct drops those repeats.
    hosts = F.array_distinct(F.array(F.lit(""), *[F.substring_index("host", ".", -n) for n in shapes.labels]))
    paths = F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in shapes.lengths]))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path"))
    expanded = (urls.withColumn("host_suffix", F.explode(hosts))
                .select("*", F.explode_outer(paths).alias("path_prefix"))
                .withColumn("digest", _expression(F.col("host_suffix"), F.col("path_prefix")))
                .withColumn("short", F.substring("digest", 1, HASH_PREFIX)))
    found = expanded.join(known, (F.col("short") == F.col("prefix")) & (F.col("digest") == F.col("rule_digest")), "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule"), "host_length",
                                                            (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")))
    return (found.groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
            .select("page_id", "host", "path", "best.rule",
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """``rules`` as a table for :func:`judge_urls`."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the URL of every page by the site rules."""
    return judge_urls(read_table(spark, base_dir, "pages"), rule_table(spark, SITE_RULES))
