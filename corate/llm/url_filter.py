"""Allows or blocks web addresses by rules, and by where they lead.

A rule names a host and the start of a path, and holds for subdomains too; the
longest that fits decides. Addresses that redirect to each other, or name each
other as their canonical form, are aliases: one that no rule covers is blocked if
a rule blocks any of its aliases. A rule for the address itself always comes
first, so an allowed address stays open whatever redirects to it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.texts import small
from corate.operators.components import connected_components
from corate.session import checkpointed

ALLOW, BLOCK = "allow", "block"
#: (verdict, host, start of the path)
RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_URL = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the query; both empty if there is no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def address(url: Column) -> Column:
    """``url`` without its fragment, which no server sees."""
    return F.substring_index(url, "#", 1)


def page_links(pages: DataFrame) -> DataFrame:
    """``a, b``: the address of each page, and the one its HTML names as canonical or redirects to.

    Addresses from the root of the same host are completed; others that are not whole are left out.
    """
    named = lambda tag, target: F.replace(F.regexp_extract(F.regexp_extract("html", tag, 0), target, 1), F.lit("&amp;"), F.lit("&"))
    links = pages.select("url", F.explode(F.array(named(CANONICAL, HREF), named(REFRESH, REFRESH_URL))).alias("to"))
    site = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*", 0)
    whole = F.when(F.col("to").rlike("^/(?!/)"), F.concat(site, "to")).when(F.col("to").contains("://"), F.col("to"))
    return links.select(address(F.col("url")).alias("a"), address(whole).alias("b")).dropna()


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, action``: the longest rule for each ``host, path`` of ``urls`` that has one.

    Every ending of the host and every start of the path that is as long as some
    rule's are looked up, so no address is compared with all the rules of its host.
    """
    lengths = [r.n for r in rules.select(F.length("rule_path").alias("n")).distinct().collect()]
    endings = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> array_join(slice(split(host, '[.]'), i, 1000000), '.'))")
    starts = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)).cast("array<string>")
    tried = urls.select("host", "path").distinct().select("host", "path", F.explode(endings).alias("rule_host"))
    tried = tried.select("*", F.explode(starts).alias("rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("action") == ALLOW).alias("allows"), rule.alias("rule"), F.col("action").alias("action")))
    found = tried.join(small(rules), ["rule_host", "rule_path"]).groupBy("host", "path").agg(best.alias("best"))
    return found.select("host", "path", "best.rule", "best.action")


def blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``: every address that leads, over any number of ``links(a, b)`` either way, to a blocked one."""
    classes = connected_components(links)
    host, path = host_and_path(F.col("node"))
    classes = checkpointed(classes.select("node", "component", host.alias("host"), path.alias("path")))
    blocked = matching_rules(classes, rules).where(F.col("action") == BLOCK)
    components = checkpointed(classes.join(blocked, ["host", "path"], "left_semi").select("component").distinct())
    return classes.join(small(components), "component", "left_semi").select(F.col("node").alias("url"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: tuple[tuple[str, str, str], ...] | DataFrame = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, ``allow`` or ``block``; columns so named are replaced.

    ``rules`` are rows of verdict, host and start of path, or a table ``action,
    rule_host, rule_path`` of any length. Of rules equally long, one that allows comes
    first. ``links`` has the addresses ``a`` and ``b`` of redirects and canonical forms,
    which need not be pages; nulls in it are ignored. A null address, or one without
    ``://``, has an empty host and path and is allowed. Repeated rows are judged each.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), "action string, rule_host string, rule_path string")
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    links = links.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b"))
    aliases = blocked_aliases(links, rules).select(F.col("url").alias("_address"), F.lit(True).alias("_blocked"))
    judged = pages.join(matching_rules(pages, rules), ["host", "path"], "left").withColumn("_address", address(F.col("url")))
    verdict = F.coalesce("action", F.when(F.col("_blocked"), BLOCK).otherwise(ALLOW)).alias("verdict")
    return judged.join(aliases, "_address", "left").select(*pages.columns, "rule", verdict)
