"""Judge URLs by a list of host and path rules.

Every URL is expanded into the (host suffix, path prefix) expressions that a rule could
have; they meet the rules in an equi-join on a short prefix of their SHA-256 digest, the
full digest confirms the match, and the longest matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DIGEST_PREFIX = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z as a-z; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Every row of ``pages`` with its ``host``, ``path``, deciding ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its
    host and all subdomains if the URL's path starts with the rule's. The longest rule wins;
    between rules of one length the longer host wins, then ``block``. URLs that no rule fits,
    null ones included, have a null ``rule`` and the ``default`` verdict. Repeated rows are
    judged alike and all returned; other columns are ignored.
    """
    parsed = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    listed = rules.where("host is not null and path is not null").select(
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
            F.col("verdict"),
        ).alias("hit"),
        _digest(F.col("host"), F.col("path")).alias("digest"),
    )
    hits = (
        _expressions(parsed.where("host != ''").select("host", "path").distinct(), rules)
        .withColumn("short", F.substring("digest", 1, DIGEST_PREFIX))
        .join(listed.withColumn("short", F.substring("digest", 1, DIGEST_PREFIX)).withColumnRenamed("digest", "full"), "short")
        .where("digest = full")
        .groupBy("host", "path")
        .agg(F.max("hit").alias("hit"))
    )
    return parsed.join(hits, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(default)).alias("verdict")
    )


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def _expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """A row for each (host suffix, path prefix) of a URL whose shape some rule has.

    A shape is a number of host labels and a path length, so a list of any size has few of
    them: they are bounded by the lengths of hosts and paths, not by the number of rules.
    """
    shapes = (
        rules.where("host is not null and path is not null")
        .select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length"))
        .distinct()
        .collect()
    )
    if not shapes:
        return urls.limit(0).withColumn("digest", F.lit(""))
    found = [
        F.when(
            F.length("path") >= s.length,
            _digest(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.length)),
        )
        for s in shapes
    ]
    digests = F.array_compact(F.array_distinct(F.array(*found)))
    return urls.select("host", "path", F.explode(digests).alias("digest"))
