"""Allow and block pages by address rules, and carry decisions over to aliases.

A page that no rule fits takes the decision of the addresses it is known to be
the same as: those it redirects to or names as canonical, directly or through
others.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.components import connected_components
from quern.sources.tables import read_table


class Rule(NamedTuple):
    """A decision for ``host`` with all its subdomains, on paths starting with ``path``."""

    verdict: str
    host: str
    path: str


#: The site policy applied to the crawl.
SITE_POLICY = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, in lower case; empty without one."""
    host = F.regexp_extract(url, _PARTS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of an address without its query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def address_key(url: Column) -> Column:
    """One spelling per address: no scheme, ``www.``, fragment or closing slash. Null without a host."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    query = F.regexp_extract(url, r"(?s)^[^#?]*(\?[^#]*)", 1)
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), query))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule); null if none does."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule"))).otherwise(out)
    return out


def whole_address(target: Column, url: Column) -> Column:
    """The address that a link on the page ``url`` means, which may be relative to it. Null for mail and the like."""
    site = F.concat(F.lit("http://"), url_host(url))
    path = F.when(target.startswith("/"), target).when(
        target.startswith("?"), F.concat(url_path(url), target)
    ).otherwise(F.concat(F.regexp_replace(url_path(url), "[^/]*$", ""), target))
    query = F.regexp_extract(path, r"(?s)^[^?#]*(.*)$", 1)
    steps = F.filter(F.split(F.regexp_extract(path, r"^[^?#]*", 0), "/"), lambda s: s != ".")
    up = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, s: F.when(s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.array_append(done, s)),
    )
    named = F.regexp_replace(F.array_join(up, "/"), "^/?", "/")
    return (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(~target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat(site, named, query))
    )


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target`` addresses of the canonical links and refresh redirects pages declare."""
    found = F.array(F.regexp_extract(html_col, _CANONICAL, 1), F.regexp_extract(html_col, _REFRESH, 1))
    links = pages.select(F.col(url_col).alias("source"), F.explode(found).alias("target")).filter("target != ''")
    return links.select("source", whole_address(F.col("target"), F.col("source")).alias("target")).filter("target is not null")


def filter_urls(
    pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...], id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per page: id, ``host, path, rule, verdict``.

    ``links`` holds ``source, target`` address pairs that mean the same page.
    A rule that fits decides. Any other page is allowed if an address it is
    connected to is allowed by a rule, else blocked if one is blocked by a
    rule, else allowed. Null addresses and those without ``://`` have empty
    host and path, fit no rule and are allowed. Repeated rows give repeated
    results.
    """
    url = F.col(url_col)
    judged = (
        pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"), address_key(url).alias("key"))
        .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
        .select(id_col, "host", "path", "key", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("ruled"))
    )
    edges = links.select(address_key(F.col("source")).alias("u"), address_key(F.col("target")).alias("v"))
    groups = connected_components(edges)
    group = F.coalesce("component", "key")
    decided = (
        judged.filter("ruled is not null")
        .groupBy("key")
        .agg(F.min("ruled").alias("ruled"))
        .join(groups, F.col("key") == F.col("node"), "left")
        .groupBy(group.alias("group"))
        .agg(F.min("ruled").alias("inherited"))  # allow sorts before block
    )
    return (
        judged.join(groups, F.col("key") == F.col("node"), "left")
        .withColumn("group", group)
        .join(decided, "group", "left")
        .select(id_col, "host", "path", "rule", F.coalesce("ruled", "inherited", F.lit("allow")).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site policy's verdict on every crawled page, aliases included."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, page_links(pages), SITE_POLICY)
