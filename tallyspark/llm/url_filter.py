"""Allow and block rules for pages by address, extended to a page's aliases.

A rule names a host with its subdomains and the beginning of a path; the
longest that fits an address decides. Addresses that redirect to each other
or name the same canonical page are one page under several names, so where
no rule fits, an address takes the decision of its aliases: allowed if any of
them is allowed by a rule, else blocked if any is blocked, else allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.operators.joins import bounded

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Where a page names the address it redirects to, or its canonical address.
_LINKS = [
    r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
    r"""(?is)<meta\b(?=[^>]*\bproperty\s*=\s*["']?og:url\b)[^>]*\bcontent\s*=\s*["']?([^"'\s>]+)""",
]


def url_host(url: Column) -> Column:
    """Host of an address, A-Z lower-cased; empty for null or an address without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of an address, without query and fragment; empty for null or an address without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``a`` and ``b``: a page's address and one that its markup redirects to or calls canonical.

    Addresses are written as host and path, so scheme, query and fragment make no
    difference. Relative links count from the page's own address; links to other
    things than pages, such as mail addresses, are left out.
    """
    html = F.col(html_col)
    found = F.flatten(F.array(*[F.regexp_extract_all(html, F.lit(p), F.lit(1)) for p in _LINKS]))
    likely = html.rlike("(?i)canonical|http-equiv|og:url")
    links = pages.where(likely).select(
        url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), F.explode(found).alias("to")
    )
    to = F.col("to")
    whole = F.when(to.startswith("//"), F.concat(F.lit("http:"), to)).when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to)
    own = F.regexp_extract(to, "^[^?#]*", 0)
    folder = F.when(own.startswith("/"), "").when(own == "", F.col("path")).otherwise(F.regexp_extract("path", "(?s)^.*/", 0))
    base = F.when((folder == "") & (own != "") & ~own.startswith("/"), "/").otherwise(folder)
    there = (
        F.when(whole.isNotNull(), F.concat(url_host(whole), url_path(whole)))
        .when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .otherwise(F.concat("host", _without_dots(F.concat(base, own))))
    )
    return links.where("host <> ''").select(F.concat("host", "path").alias("a"), there.alias("b")).where("b is not null")


def _without_dots(path: Column) -> Column:
    """A path with its steps ``.`` and ``..`` taken."""
    up = lambda steps: F.slice(steps, 1, F.greatest(F.size(steps) - 1, F.lit(1)))
    step = lambda steps, x: F.when(x == "..", up(steps)).when(x == ".", steps).otherwise(F.concat(steps, F.array(x)))
    walked = F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")
    whole = F.when(path.rlike(r"/\.\.?$"), F.concat(walked, F.lit("/"))).otherwise(walked)
    return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), whole).otherwise(path)


def judge_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` that fits (null if none) and ``verdict``.

    ``rules`` has ``host``, ``path`` (from its ``/`` on) and ``action`` (allow or
    block), with equal actions for equal rules. ``links`` joins aliases ``a`` and
    ``b``, addresses written as host and path. A null or malformed address fits no
    rule and has no aliases; repeated pages are judged alike.
    """
    judged = pages.select(F.col(id_col).alias("_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    # Addresses the links mention need a decision too, for a page may only be blocked under its other name.
    ends = links.select(F.explode(F.array("a", "b")).alias("_address")).distinct()
    ends = ends.select(F.regexp_extract("_address", "^[^/]*", 0).alias("host"), F.regexp_extract("_address", "(?s)/.*$", 0).alias("path"))
    addresses = judged.select("host", "path").union(ends).where("host <> ''").distinct()
    # A host belongs to every domain that its last labels spell.
    domains = F.expr("transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))")
    own = rules.select(F.col("host").alias("_domain"), F.col("path").alias("_begin"), F.col("action").alias("_action"))
    fits = (
        addresses.withColumn("_domain", F.explode(domains))
        .join(bounded(own), "_domain")
        .where(F.col("path").startswith(F.col("_begin")))
        .withColumn("_rule", F.concat("_domain", "_begin"))
    )
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("_rule").alias("n"), "_rule", "_action")).alias("_best"))
    ruled = best.select("host", "path", F.col("_best._rule").alias("rule"), F.col("_best._action").alias("_action"))

    component = connected_components(links, "a", "b")
    members = component.select("node", "component").union(component.select("component", "component").distinct())
    decided = (
        ruled.withColumn("node", F.concat("host", "path"))
        .join(members, "node")
        .groupBy("component")
        .agg(F.min("_action").alias("_shared"))  # "allow" sorts before "block"
    )
    aliases = members.join(decided, "component").select(F.col("node").alias("_node"), "_shared")
    return (
        judged.join(ruled, ["host", "path"], "left")
        .join(aliases, F.concat("host", "path") == F.col("_node"), "left")
        .select(
            F.col("_id").alias(id_col), "host", "path", "rule", F.coalesce("_action", "_shared", F.lit("allow")).alias("verdict")
        )
    )
