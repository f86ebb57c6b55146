"""Judge web pages by URL rules that also reach aliases of a page.

A rule names a host and the start of a path, and holds for the host's
subdomains; the longest rule that fits decides. Addresses that lead to the same
page through redirects or canonical links form a component of a graph. A page
without a rule of its own is blocked if an alias is blocked, unless another
alias is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.operators.graph import connected_components
from cadastra.sources.workspace import checkpoint_root, store

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = "(?s)^.*?://([^/?#]*)([^?#]*)"
# Query parameters that only say where a visitor came from.
TRACKING = "(?<=[?&])(?:utm_[^=&#]*|ref|fbclid|gclid)=[^&#]*&?"


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def address(url: Column) -> Column:
    """One spelling for URLs that servers redirect to each other as a rule:
    without scheme, ``www.`` or ``m.``, default port, final slash, fragment and
    tracking parameters. Null if there is no host."""
    host = F.regexp_replace(host_of(url), "^(?:www|m)\\.|:(?:80|443)$", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, "^[^?#]*(\\?[^#]*)", 1), TRACKING, ""),
                             "[?&]$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), query))


def _target(html: Column, url: Column) -> Column:
    """Where a page says it really lives: canonical link or immediate refresh."""
    tag = F.regexp_extract(html, "(?i)<link\\b(?=[^>]*\\brel=[\"']?canonical\\b)[^>]*>", 0)
    link = F.regexp_extract(tag, "(?i)\\bhref=[\"']?([^\"'\\s>]+)", 1)
    tag = F.regexp_extract(html, "(?i)<meta\\b(?=[^>]*\\bhttp-equiv=[\"']?refresh\\b)[^>]*>", 0)
    refresh = F.regexp_extract(tag, "(?i)\\burl=[\"']?([^\"'\\s>]+)", 1)
    found = F.when(link != "", link).when(refresh != "", refresh)
    return (F.when(found.contains("://"), found)
            .when(found.startswith("//"), F.concat(F.lit("http:"), found))
            .when(found.startswith("/"), F.concat(F.lit("http://"), host_of(url), found)))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict."""
    best = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        best = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                     F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES,
               redirects: DataFrame | None = None, page_id: str = "page_id", url: str = "url",
               html: str = "html") -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row per page.

    ``rules`` are triples of verdict, host and path; ``redirects`` adds links
    ``(source_url, target_url)`` that a crawl has followed. Pages with a null URL
    or one without a host have no aliases; without a rule they are allowed, like
    every page that no block reaches.
    """
    checkpoint_root(pages.sparkSession)
    target = F.when(F.col(html).rlike("(?i)canonical|refresh"), address(_target(F.col(html), F.col(url))))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    judged = store(pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"),
                                path_of(F.col(url)).alias("path"), address(F.col(url)).alias("address"),
                                target.alias("target"))
                   .withColumn("found", found), "judged-urls")
    edges = judged.select(F.col("address").alias("src"), F.col("target").alias("dst"))
    if redirects is not None:
        edges = edges.union(redirects.select(address(F.col("source_url")), address(F.col("target_url"))))
    labels = connected_components(edges.dropna().where("src != dst").distinct())
    judged = (judged.join(labels, F.col("address") == F.col("vertex"), "left")
              .withColumn("alias", F.coalesce("label", "address")))
    # An alias group blocks only if some member is blocked and none allowed.
    blocked = (judged.where("found is not null and alias is not null").groupBy("alias")
               .agg(F.max(F.col("found.verdict") == "allow").alias("allowed"))
               .where("not allowed").select(F.col("alias").alias("blocked_alias")))
    return judged.join(blocked, F.col("alias") == F.col("blocked_alias"), "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.when(F.col("blocked_alias").isNotNull(), "block"),
                   F.lit("allow")).alias("verdict"))
