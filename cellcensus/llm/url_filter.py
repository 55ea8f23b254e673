"""Block or allow pages by rules on their URL, and carry blocks over to other addresses of the same page.

A rule names a host and the start of a path, and decides for that host and its
subdomains; the longest fitting rule wins. Where no rule fits, the page's
equivalents decide: pages that redirect to each other (``meta`` refresh) or
name each other as canonical address form a group, found as a connected
component over all such links. A group with a blocked address blocks its pages
without a rule, unless another address in it is explicitly allowed.

A null URL, or one without ``://``, has an empty host and path, fits no rule
and is allowed. Repeated pages are judged each on their own. A null page text
has no links. Link targets need not be stored pages themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.llm.components import connected_components
from cellcensus.sources.tables import read_table

#: Host and path start of each rule, and its decision.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest of ``rules`` that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(inside & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def address(url: Column) -> Column:
    """A URL's identity in links: its host in lower case, path and query, without scheme and fragment."""
    return F.concat(host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def alias_links(pages: DataFrame) -> DataFrame:
    """``a, b``: addresses joined by a redirect or canonical link in ``pages(url, html)``; relative targets are resolved."""
    html = F.col("html")
    targets = F.filter(
        F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1)), lambda t: t != ""
    )
    target = F.replace(F.col("target"), F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract("url", r"(?s)^(.*?)://", 1)
    folder = F.regexp_replace(path_of(F.col("url")), r"[^/]*$", "")
    whole = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(scheme, F.lit("://"), host_of(F.col("url")), target))
        .otherwise(F.concat(scheme, F.lit("://"), host_of(F.col("url")), F.when(folder == "", "/").otherwise(folder), target))
    )
    linked = pages.where(F.col("url").contains("://")).select("url", F.explode(targets).alias("target"))
    return linked.select(address(F.col("url")).alias("a"), address(whole).alias("b"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url, html)``."""
    decisions = F.create_map(*[F.lit(x) for item in rules.items() for x in item])
    groups = connected_components(alias_links(pages))
    url = F.concat(F.lit("://"), "node")
    decided = groups.withColumn("_decision", decisions[matching_rule(host_of(url), path_of(url), rules)])
    blocked = decided.groupBy("component").agg(
        F.max(F.col("_decision") == "block").alias("_block"), F.max(F.col("_decision") == "allow").alias("_allow")
    ).where(F.col("_block") & ~F.coalesce("_allow", F.lit(False)))
    aliases = groups.join(blocked, "component").select(F.col("node").alias("_address"), F.lit("block").alias("_inherited"))

    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("_address"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(aliases, "_address", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce(decisions[F.col("rule")], "_inherited", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every stored page."""
    return judge_urls(read_table(spark, root, "pages"))
