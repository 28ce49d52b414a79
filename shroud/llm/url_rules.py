"""Allow and block rules for URLs, by host and leading path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.tables import read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_RULES = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""
PREFIX_DIGITS = 8  # hexadecimal digits of a digest that rules are looked up by


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, without query and fragment;
    both are empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: ``<id_col>, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all its
    subdomains if the URL's path starts with the rule's, which is empty or begins
    and ends with ``/``.  Of several that fit, the longest wins (then the one
    with the longer host, then ``block``).  Pages that no rule fits get a null
    ``rule`` and the ``default`` verdict.

    Every distinct URL is expanded into its host suffixes and leading
    directories, no deeper than the deepest rule.  Expressions meet rules on a
    short prefix of their digest, and equal digests confirm the match.

    Repeated pages stay repeated; null ids and null URLs are judged like others;
    other columns are not read.  A rule with a null host or path, or one whose
    path is no directory, raises ``ValueError``.
    """
    bad = F.col("host").isNull() | F.col("path").isNull() | ~F.col("path").rlike(r"^(/([^?#]*/)?)?$")
    labels, depth, wrong = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.length("path") - F.length(F.replace("path", F.lit("/")))), F.count_if(bad)
    ).first()
    if wrong:
        raise ValueError(f"{wrong} rules have no host or a path that is no directory")
    rule_host = F.translate("host", UPPER, LOWER)
    known = rules.select(
        _digest(rule_host, F.col("path")).alias("digest"),
        F.struct(
            F.length(F.concat("host", "path")).alias("size"),
            F.length("host").alias("host_size"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat(rule_host, "path").alias("rule"),
            "verdict",
        ).alias("found"),
    ).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))

    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    steps = F.split("path", "/", (depth or 0) + 1)
    suffixes = F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.lit(labels or 1)), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i))
    )
    directories = F.concat(
        F.array(F.lit("")),
        F.transform(
            F.slice(F.sequence(F.lit(0), F.size(steps)), 2, F.size(steps) - 1),
            lambda j: F.concat(F.array_join(F.slice(steps, 1, j), "/"), F.lit("/")),
        ),
    )
    matched = (
        judged.select("host", "path")
        .distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("directory", F.explode(directories))
        .select("host", "path", _digest(F.col("suffix"), F.col("directory")).alias("full"))
        .withColumn("short", F.substring("full", 1, PREFIX_DIGITS))
        .join(known, "short")
        .filter(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max("found").alias("found"))
    )
    return judged.join(matched, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )


def judge_pages(spark: SparkSession, base: str) -> DataFrame:
    """The verdict of the default rules on every page."""
    return judge_urls(read(spark, base, "pages", "page_id", "url"), spark.sql(DEFAULT_RULES))
