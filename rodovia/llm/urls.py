"""Allow or block web addresses by rules on their hosts and paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.frames import PAGES, fresh_name, replace_columns
from rodovia.llm.lines import LOWER, UPPER
from rodovia.sources.tables import load_table

RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
DEFAULT = "allow"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = DEFAULT) -> DataFrame:
    """``pages`` with host, path, rule and verdict of each address; columns of these names are replaced.

    ``rules`` has rows (verdict, rule), a rule being a host and a path that begins with ``/``,
    such as ``example.com/en/``. It fits its host and all subdomains, if the address's path
    begins with the rule's. Of several the longest wins, of equally long ones that with the
    longer host, and of equal ones ``block``. Without a rule, ``rule`` is null and the verdict
    is ``default``. An address that is null or has no ``://`` has an empty host and path.

    Each different address is expanded into the ends of its host and the beginnings of its
    path, as far as rules have such lengths. Their digests meet those of the rules: first the
    leading 32 bits, as an equi-join, then all.
    """
    digest = F.sha2("rule", 256)
    known = (
        rules.select("verdict", "rule")
        .filter("instr(rule, '/') > 0")
        .groupBy("rule")
        .agg(F.max("verdict").alias("verdict"))
        .select("rule", "verdict", digest.alias("digest"), F.substring(digest, 1, 8).alias("short"))
    )
    host_of_rule, path_length = F.substring_index("rule", "/", 1), F.char_length("rule") - F.instr("rule", "/") + 1
    # Numbers of labels and path lengths: as many at most as the longest rule has characters.
    limits = known.agg(
        F.max(F.size(F.split(host_of_rule, r"\."))).alias("labels"), F.collect_set(path_length).alias("lengths")
    ).first()
    address = pages.select(pages[f"`{url_col}`"].alias("url")).distinct()
    parts = address.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    ends = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(limits["labels"] or 0)))
    lengths = F.array(*map(F.lit, limits["lengths"])).cast("array<int>")
    expanded = (
        parts.filter("path <> ''")
        .select("url", "host", "path", F.explode(ends).alias("end"))
        .select("url", "host", "path", "end", F.explode(lengths).alias("length"))
        .filter(F.char_length("path") >= F.col("length"))
        .select("url", F.concat(F.expr("substring_index(host, '.', -end)"), F.expr("left(path, length)")).alias("rule"))
        .select("url", digest.alias("found"), F.substring(digest, 1, 8).alias("short"))
    )
    longest = F.max_by(
        F.struct("rule", "verdict"), F.struct(F.char_length("rule"), F.char_length(F.substring_index("rule", "/", 1)))
    )
    judged = (
        expanded.join(known, "short").filter("found = digest").groupBy("url").agg(longest.alias("best")).select("url", "best.*")
    )
    names = {c: fresh_name(pages, f"judged_{c}") for c in ("url", "rule", "verdict")}
    judged = judged.toDF(*names.values())
    joined = pages.join(judged, pages[f"`{url_col}`"] == judged[names["url"]], "left")
    url = joined[f"`{url_col}`"]
    return replace_columns(
        joined,
        {
            "host": url_host(url),
            "path": url_path(url),
            "rule": joined[names["rule"]],
            "verdict": F.coalesce(joined[names["verdict"]], F.lit(default)),
        },
    ).drop(*names.values())


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    rules = spark.createDataFrame(RULES, "verdict string, rule string")
    pages = load_table(spark, data_dir, PAGES).select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
