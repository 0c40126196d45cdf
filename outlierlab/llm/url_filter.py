"""Filtering pages by URL rules, also under their other addresses.

Redirects and canonical links say that two addresses show the same page. Connected
components over these links carry a block decision from one address to all its aliases.
An address that a rule allows or blocks itself keeps that decision, and an allowed alias
takes precedence over blocked ones.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierlab.llm.components import connected_components
from outlierlab.operators.lineage import checkpointed


def _after_scheme(url: F.Column) -> F.Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.lit(2**31 - 1)))


def lower_ascii(text: F.Column) -> F.Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: F.Column) -> F.Column:
    """From behind the first ``://`` to the path; empty without one."""
    return F.coalesce(lower_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: F.Column) -> F.Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_address(url: F.Column) -> F.Column:
    """What identifies the page: host, path and query, without scheme and fragment."""
    rest = F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^#]*)", 1)
    return F.concat(url_host(url), rest)


_ATTRIBUTE = r"""(?is)\b{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""


def _attribute(tag: F.Column, name: str) -> F.Column:
    pattern = _ATTRIBUTE.format(name=name)
    return F.concat(*[F.regexp_extract(tag, pattern, i) for i in (1, 2, 3)])


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(url, target) for pages that name a canonical address or redirect by a refresh tag.
    Relative targets are resolved against the page's own address."""
    html = F.col(html_col)
    canonical = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    moved = F.regexp_extract(_attribute(refresh, "content"), r"""(?i)url\s*=\s*['"]?([^'"]+)""", 1)
    targets = F.filter(F.array(F.trim(_attribute(canonical, "href")), F.trim(moved)), lambda to: to != "")
    found = pages.select(F.col(url_col).alias("url"), F.explode(targets).alias("to")).filter("url IS NOT NULL")
    site = F.regexp_extract("url", r"^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"^(.*?://[^?#]*/)", 1)
    full = (
        F.when(F.col("to").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
        .when(F.col("to").startswith("/"), F.concat(site, F.col("to")))
        .otherwise(F.concat(F.when(folder == "", F.concat(site, F.lit("/"))).otherwise(folder), F.col("to")))
    )
    return found.select("url", full.alias("target"))


def rule_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for each distinct host and path of ``urls`` that a rule
    fits. ``rules`` has columns host, path and verdict. A rule fits its host and all
    subdomains if the path starts with the rule's; the longest one wins."""
    places = urls.select("host", "path").distinct()
    parts = F.split("host", r"\.")
    # example.org is reached from www.example.org by dropping leading labels.
    suffix = F.explode(
        F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    )
    rules = rules.select(
        lower_ascii(F.col("host")).alias("suffix"), F.col("path").alias("start"), F.col("verdict").alias("said")
    )
    fits = places.withColumn("suffix", suffix).join(rules, "suffix").filter(F.col("path").startswith(F.col("start")))
    rule = F.concat("suffix", "start")
    best = F.max(F.struct(F.char_length(rule).alias("size"), rule.alias("rule"), F.col("said").alias("verdict")))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """``pages`` without ``html_col``, with url_host, url_path, url_rule and url_verdict in
    place of any columns of these names.

    ``url_rule`` is the rule that fits the page's own address, null if none does. Pages
    without a rule are blocked if an alias is blocked by a rule and none is allowed by
    one, and allowed otherwise. ``redirects`` adds links (url, target) known from
    crawling. A url that is null or has no ``://`` has an empty host and path; no rule
    fits it, and without links it is allowed. Repeated pages are judged alike."""
    links = alias_links(pages, url_col, html_col)
    links = links if redirects is None else links.union(redirects.select("url", "target"))
    links = checkpointed(links.distinct())
    kept = [c for c in pages.columns if c not in (html_col, "url_host", "url_path", "url_rule", "url_verdict")]
    url = F.col(url_col)
    # In a struct, the pages' columns can have any name.
    judged = pages.select(F.struct(*kept).alias("page"), url_host(url).alias("url_host"), url_path(url).alias("url_path"))
    ends = links.select(F.col("url").alias("end")).union(links.select("target"))
    ends = ends.select(url_address(F.col("end")).alias("address"), url_host(F.col("end")).alias("host"), url_path(F.col("end")).alias("path"))
    verdicts = rule_verdicts(judged.select(F.col("url_host").alias("host"), F.col("url_path").alias("path")), rules)
    verdicts = verdicts.toDF("at_host", "at_path", "url_rule", "own_verdict")
    here = (F.col("url_host") == F.col("at_host")) & (F.col("url_path") == F.col("at_path"))
    judged = judged.join(verdicts, here, "left")
    alias_verdict = F.lit(None).cast("string")
    if not links.isEmpty():
        groups = connected_components(links.select(url_address(F.col("url")), url_address(F.col("target"))).toDF("a", "b"))
        groups = checkpointed(groups.toDF("address", "page_group"))
        ruled = ends.distinct().join(rule_verdicts(ends, rules), ["host", "path"]).join(groups, "address")
        # "allow" sorts before "block", so the smallest verdict gives it precedence.
        decided = ruled.groupBy("page_group").agg(F.min("verdict").alias("alias_verdict"))
        aliases = groups.join(decided, "page_group").select("address", "alias_verdict")
        judged = judged.join(aliases, url_address(F.col("page")[url_col]) == F.col("address"), "left")
        alias_verdict = F.col("alias_verdict")
    verdict = F.coalesce("own_verdict", alias_verdict, F.lit("allow"))
    return judged.select(*[F.col("page")[c].alias(c) for c in kept], "url_host", "url_path", "url_rule", verdict.alias("url_verdict"))
