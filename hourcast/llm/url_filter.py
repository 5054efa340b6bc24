"""Block and allow decisions for page urls, shared between urls that lead to one page.

A rule names a host and the start of a path.  It fits the host itself and its
subdomains, and the longest fitting rule decides.  Urls without a rule take
the decision of their aliases: redirects and canonical links are edges of a
graph, and each connected component is one page under several urls.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.components import connected_components
from hourcast.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
REST = r"^([^/?#]*)([^?#]*)"
CANONICAL_TAG = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH_TAG = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""
#: Query parameters that only tell where a visitor came from.
TRACKING = r"(^|&)(utm_[a-z]+|ref|fbclid|gclid)=[^&]*"


class Rule(NamedTuple):
    """``verdict`` is "allow" or "block"; ``path`` starts with a slash."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for null or a url without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), REST, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path, up to a query or fragment; empty for null or a url without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), REST, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (size, allow, rule) of the longest fitting rule, or null; of equally long ones an allow rule wins.

    The rules become one expression, which suits lists of up to some thousand entries.
    """
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.host + r.path)).alias("size"),
                F.lit(r.verdict == "allow").alias("allow"),
                F.lit(r.host + r.path).alias("rule"),
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits))


def redirect_target(url: Column) -> Column:
    """Where a site's usual redirects lead.

    They go to https, to the host without ``www.`` or ``m.``, to the path
    without a final slash or ``.html``, and drop tracking parameters and the
    fragment.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(url_path(url), r"(/|\.html?)$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), TRACKING, "")
    query = F.regexp_replace(query, "^&", "")
    return F.concat(F.lit("https://"), host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _absolute(link: Column, url: Column) -> Column:
    """``link`` as found on the page ``url``; null if it is empty or leads to no page, like ``mailto:``."""
    scheme = F.regexp_extract(url, r"^[^:]*:", 0)
    root = F.concat(scheme, F.lit("//"), url_host(url))
    page = F.regexp_extract(url, r"^[^:]*://[^/?#]*([^?#]*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(page, r"^/(.*/)?", 1))
    path, rest = F.regexp_extract(link, r"^[^?#]*", 0), F.regexp_extract(link, r"^[^?#]*(.*)$", 1)
    # the first part is the empty one before the first slash and stays
    up = lambda parts: F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(1)))
    step = lambda parts, x: F.when(x == "..", up(parts)).when(x == ".", parts).otherwise(F.concat(parts, F.array(x)))
    parts = F.aggregate(F.split(F.concat(folder, path), "/"), F.array().cast("array<string>"), step)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (link == ""), None)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("/"), F.concat(root, link))
        .when(path == "", F.concat(root, page, rest))
        .otherwise(F.concat(root, F.array_join(parts, "/"), rest))
    )


def alias_edges(pages: DataFrame) -> DataFrame:
    """(src, dst) edges from each page's url to its redirect targets and its canonical link."""
    url = F.col("url")
    canonical = F.regexp_extract(F.regexp_extract("html", CANONICAL_TAG, 0), HREF, 1)
    refresh = F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), REFRESH_URL, 1)
    named = F.filter(F.array(_absolute(canonical, url), _absolute(refresh, url)), lambda x: x.isNotNull())
    found = pages.filter(url.contains("://")).select(url, named.alias("named"))
    # a named target is itself redirected to the usual form of its url
    steps = F.concat(
        F.array(F.struct(url.alias("src"), redirect_target(url).alias("dst"))),
        F.transform("named", lambda x: F.struct(url.alias("src"), x.alias("dst"))),
        F.transform("named", lambda x: F.struct(x.alias("src"), redirect_target(x).alias("dst"))),
    )
    return found.select(F.inline(steps)).filter("src != dst").distinct()


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` (page_id, url, html) with a decision for every row.

    Adds ``host``, ``path``, ``rule`` (the longest fitting rule or null) and
    ``verdict``.  A url that a rule fits has that rule's verdict.  Any other
    url is blocked if one of its aliases is blocked by a rule and none is
    allowed by one; otherwise it is allowed.

    A null url, or one without ``://``, has an empty host and path, no
    aliases and, where no rule fits, the verdict "allow".  Repeated rows stay
    repeated; other columns are dropped.
    """
    pages = pages.select("page_id", "url", "html")
    found = lambda url: longest_rule(url_host(url), url_path(url), rules)
    groups = connected_components(alias_edges(pages), at_once=False)
    known = groups.withColumn("found", found(F.col("node")))
    decided = known.groupBy("component").agg(
        F.coalesce(F.bool_or("found.allow"), F.lit(True)).alias("shared_allow")
    )
    shared = groups.join(decided, "component").filter("not shared_allow").select(F.col("node").alias("url"), "shared_allow")
    url = F.col("url")
    return (
        pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"), found(url).alias("found"))
        .join(shared, "url", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.when(F.coalesce("found.allow", "shared_allow", F.lit(True)), "allow").otherwise("block").alias("verdict"),
        )
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page of the ``pages`` table under the site rules."""
    return judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)
