"""Judge URLs by allow and block rules, and carry blocks over to their aliases.

URLs that redirect to each other or name the same canonical page are one page.
Connected components over those links find the URLs of each page. A URL with a
rule of its own follows it. Any other URL is blocked if a rule blocks one of its
aliases and no rule allows another of them, and allowed otherwise.

A rule such as ``example.org/es/`` holds for the host and its subdomains where
the URL's path starts with the rule's path. The longest rule that fits wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components


def host(url: str) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add rule and own_verdict (null without a rule) to rows with host, path.
    ``rules`` maps rules to ``allow`` or ``block``."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):  # a longer rule wraps, and so overrides, the shorter ones
        name, slash, start = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return urls.withColumns({"rule": rule, "own_verdict": verdict})


def resolved(target: str, page: str) -> Column:
    """The URL that ``target`` means on ``page``: as it is with a scheme, else
    relative to the page's scheme, host and path. Null if the page has no host."""
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    own, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.regexp_replace(path(page), r"[^/]*$", "")
    whole = F.when(own == "", path(page)).when(own.startswith("/"), own).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), own))
    parts = F.split(F.regexp_replace(whole, r"/\.{1,2}$", "$0/"), "/")
    climbed = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda kept, part: F.when(part == ".", kept).when(
        part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))).otherwise(F.concat(kept, F.array(part))))
    straight = F.when(whole.rlike(r"/\.{1,2}(/|$)"), F.concat(F.lit("/"), F.array_join(climbed, "/"))).otherwise(whole)
    return F.when(F.col(target).rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.col(target)).when(site == "", None).when(
        F.col(target).startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), target)).when(
        F.col(target).startswith("#"), F.concat(F.regexp_replace(page, r"(?s)#.*$", ""), target)).otherwise(F.concat(site, straight, rest))


def canonical_links(pages: DataFrame) -> DataFrame:
    """(source, target) for each page (url, html) that names its canonical URL
    in a link element or moves on with a refresh element. Relative targets are
    resolved, so that the same path on two hosts is not one page."""
    tag = F.regexp_extract("html", r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    canonical = F.regexp_extract(tag, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract("html", r"(?is)<meta\b[^>]*http-equiv\s*=\s*[\"']?refresh\b[^>]*\burl\s*=\s*([^\"'\s>]+)", 1)
    targets = pages.select(F.col("url").alias("source"), F.explode(F.array(canonical, refresh)).alias("target"))
    return targets.where("target != '' and source is not null").withColumn("target", resolved("target", "source")).where("target is not null")


def judge_urls(urls: DataFrame, links: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``urls`` (url and any other columns) with host, path, rule and verdict,
    which replace columns of these names.

    ``links`` (source, target) are redirects and canonical links, also between
    URLs that ``urls`` lacks. A null URL has no host, path or alias and is
    allowed. Repeated rows get the same verdict.
    """
    links = links.where("source is not null and target is not null")
    nodes = connected_components(links.select(F.xxhash64("source").alias("a"), F.xxhash64("target").alias("b")))
    linked = links.select("source").union(links.select("target")).distinct().withColumnRenamed("source", "url")
    judged = with_rule(linked.select(F.xxhash64("url").alias("node"), host("url").alias("host"), path("url").alias("path")), rules)
    pages = judged.where("own_verdict is not null").join(nodes, "node").groupBy("component").agg(
        F.bool_or(F.col("own_verdict") == "block").alias("blocked"), F.bool_or(F.col("own_verdict") == "allow").alias("allowed"))
    blocked = nodes.join(pages.where("blocked and not allowed"), "component", "left_semi").select("node", F.lit("block").alias("inherited"))
    named = urls.select(F.struct(*urls.columns).alias("row"), F.xxhash64("url").alias("node"), host("url").alias("host"),
                        path("url").alias("path"))
    return with_rule(named, rules).join(blocked, "node", "left").select(
        *[f"row.{c}" for c in urls.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", "rule",
        F.coalesce("own_verdict", "inherited", F.lit("allow")).alias("verdict"))


#: Example policy: what to keep and leave out by registry, site and section.
PAGE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judge_pages(pages: DataFrame, redirects: DataFrame, rules: dict[str, str] = PAGE_RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) of crawled pages, linked by their
    canonical links and by ``redirects`` (source, target)."""
    links = canonical_links(pages.select("url", "html")).union(redirects.select("source", "target"))
    return judge_urls(pages.select("page_id", "url"), links, rules).select("page_id", "host", "path", "rule", "verdict")
