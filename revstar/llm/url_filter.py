"""Block and allow rules for URLs that also reach a page's aliases.

Rules name a host and the beginning of a path. Addresses that lead to one
another by a redirect or a canonical link are one page under several names, so
a decision on one of them holds for the others, found as connected components.
An explicit rule on an address always wins over what it would inherit, and
within a component an allow wins over a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from .expressions import let

#: (verdict, host, path): a rule fits its host and all its subdomains.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its leading slash, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or NULL."""
    out = F.lit(None)
    for verdict, own, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def redirect_target(url: Column) -> Column:
    """The address that servers usually redirect ``url`` to.

    That is https, without default port, fragment, tracking parameters, index
    page or closing slash.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda part: ~part.rlike(
        r"^$|^(?i)(utm_[a-z]+|gclid|fbclid|ref)(=|$)"))), "&")
    host = F.regexp_replace(url_host(url), r":(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"(/index\.html?)?/*$", "")
    return F.when(host == "", None).otherwise(F.concat(
        F.lit("https://"), host, path, F.when(kept == "", "").otherwise(F.concat(F.lit("?"), kept))))


def _without_dots(address: Column) -> Column:
    """``address`` (from the path on) with ``.`` and ``..`` steps carried out."""
    path = F.regexp_extract(address, r"^[^?#]*", 0)
    steps = F.aggregate(F.split(path, "/", -1), F.array().cast("array<string>"), lambda done, one: F.when(
        one == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).when(
        one == ".", done).otherwise(F.concat(done, F.array(one))))
    return F.concat(F.array_join(steps, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""),
                    F.substr(address, F.length(path) + 1))


def linked_address(link: Column, url: Column) -> Column:
    """The whole address that ``link`` means on the page ``url``; NULL if it names only the page itself."""
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when((site == "") | link.rlike("^(#|$)"), None)
            .when(link.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), link))
            .when(link.startswith("/"), F.concat(site, _without_dots(link)))
            .when(link.startswith("?"), F.concat(site, path, link))
            .otherwise(F.concat(site, _without_dots(F.concat(F.regexp_replace(path, "[^/]*$", ""), link)))))


def named_targets(html: Column, url: Column) -> Column:
    """Addresses that a page names as its canonical form or sends its readers to."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    wanted = F.filter(tags, lambda tag: tag.rlike(r"""(?i)\brel\s*=\s*["']?canonical\b|http-equiv\s*=\s*["']?refresh\b"""))
    links = F.transform(wanted, lambda tag: F.regexp_extract(
        tag, r"""(?i)(?:\bhref\s*=\s*["']?|\burl\s*=\s*["']?)([^"'>\s]+)""", 1))
    return F.filter(F.transform(links, lambda link: linked_address(link, url)), lambda link: link.contains("://"))


def judge_urls(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``verdict`` is that of the longest fitting rule. Pages without one follow
    their aliases: allow if any is allowed by a rule, else block if any is
    blocked, else allow. NULL and malformed addresses have no aliases and are
    allowed. ``html`` may be NULL.
    """
    url = F.col("url")
    judged = (pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    named = pages.select("url", F.explode(named_targets(F.col("html"), url)).alias("named"))
    edges = (pages.select(url.alias("src"), redirect_target(url).alias("dst"))
             .unionByName(named.select(F.col("url").alias("src"), F.col("named").alias("dst")))
             .unionByName(named.select(F.col("named").alias("src"), redirect_target(F.col("named")).alias("dst")))
             .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    labels = component_labels(edges)
    named_rule = let(F.struct(url_host(F.col("node")).alias("host"), url_path(F.col("node")).alias("path")),
                     lambda x: matching_rule(x["host"], x["path"], rules)["verdict"])
    # "allow" sorts before "block", so the smallest verdict of a component is the one that wins.
    inherited = (labels.withColumn("own", named_rule).groupBy("label").agg(F.min("own").alias("inherited"))
                 .filter(F.col("inherited").isNotNull()))
    aliases = labels.join(inherited, "label").select(F.col("node").alias("url"), "inherited")
    return (judged.join(aliases, "url", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict")))
