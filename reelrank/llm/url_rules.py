"""URL filtering by allow and block rules on hosts and path prefixes.

A rule names a host, which stands for all its subdomains, and the start of a path. Each
URL is expanded into the expressions that could name it: every suffix of its host with
every prefix of its path, in just the shapes (number of host labels, path length) that
some rule has. Expressions and rules meet on a short prefix of their SHA-256 digests, an
equi-join that Spark broadcasts or shuffles by the size of the rule list; the full digests
then confirm a match and the longest rule decides. Equal URLs are looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import ascii_lower, table

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for text without ``://``."""
    parts = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return ascii_lower(parts), path


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws(" ", host, path), 256)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule per distinct (host, path) of ``urls`` that any rule fits: ``rule``, ``verdict``.

    Of several rules the longest wins, then the one with the longer host, then block."""
    keyed = rules.select(_digest(F.col("host"), F.col("path")).alias("digest"),
                         F.concat("host", "path").alias("rule"), F.char_length("host").alias("_host_chars"), "verdict",
                         F.size(F.split("host", r"\.")).alias("labels"), F.char_length("path").alias("path_chars"))
    keyed = keyed.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    # At most the host labels times the path lengths that rules have: a short list, whatever their number.
    shapes = [F.struct(F.lit(r["labels"]).alias("labels"), F.lit(r["path_chars"]).alias("chars"))
              for r in keyed.select("labels", "path_chars").distinct().collect()]
    if not shapes:
        return urls.select("host", "path").limit(0).withColumns({"rule": F.lit(""), "verdict": F.lit("")})
    labels = F.split("host", r"\.")
    fitting = F.filter(F.array(*shapes), lambda s: (s["labels"] <= F.size(labels)) & (s["chars"] <= F.char_length("path")))
    expressions = F.transform(fitting, lambda s: _digest(
        F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]), F.substring(F.col("path"), F.lit(1), s["chars"])))
    return (urls.select("host", "path").distinct()
            .select("host", "path", F.explode(expressions).alias("_digest"))
            .withColumn("prefix", F.substring("_digest", 1, PREFIX_DIGITS))
            .join(keyed, "prefix").where("_digest = digest")
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.char_length("rule").alias("n"), "_host_chars", (F.col("verdict") == "block").alias("b"),
                                "rule", "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` plus ``host``, ``path``, the deciding ``rule`` (NULL if none fits) and ``verdict``.

    ``pages`` has a column ``url``, and its columns named like the new ones are replaced.
    ``rules`` has (host, path, verdict). Repeated rows are each judged; nothing is dropped."""
    host, path = split_url(F.col("url"))
    urls = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    found = match_rules(urls, rules)
    return (urls.join(found, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))


def judge_pages(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL under ``RULES``; what no rule fits is allowed."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return (judge_urls(table(spark, base, "pages").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))
