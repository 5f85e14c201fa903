"""URL filtering that carries block decisions over to a page's other addresses.

Pages are equivalent if they share an address: their own, the one they redirect to
or the one they name as canonical. An address without a rule of its own is blocked
if any equivalent address is; an explicit allow rule always wins for its addresses.
"""

from __future__ import annotations

import html
import re
import string
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.tables import written

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]
RULES_SCHEMA = "action string, rule_host string, rule_path string"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def resolve(link: str, url: str | None) -> str:
    """The address that ``link``, as written in HTML, has on the page at ``url``; as it stands if it can't be resolved."""
    link = html.unescape(link).strip(" \t\r\n\f\"'")
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", link):
        return link
    try:
        return urljoin(url or "", link)
    except ValueError:
        return link


def _resolved(links: Column, url: Column) -> Column:
    @F.pandas_udf("array<string>")
    def resolve_all(links: pd.Series, urls: pd.Series) -> pd.Series:
        return pd.Series([None if own is None else [resolve(link, url) for link in own]
                          for own, url in zip(links, urls, strict=True)], dtype=object)
    return resolve_all(links, url)


def linked_addresses(page: Column, url: Column) -> Column:
    """The canonical addresses and redirect targets that a page names, made absolute."""
    tags = F.regexp_extract_all(page, F.lit(r"(?is)<(?:link|meta)\b[^>]*+>"), F.lit(0))
    canonical = F.filter(tags, lambda t: t.rlike(r"(?is)^<link\b.*\brel\s*=\s*[\"']?canonical\b"))
    refresh = F.filter(tags, lambda t: t.rlike(r"(?is)^<meta\b.*\bhttp-equiv\s*=\s*[\"']?refresh\b"))
    named = F.concat(
        F.transform(canonical, lambda t: F.regexp_extract(t, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)),
        F.transform(refresh, lambda t: F.regexp_extract(t, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)))
    return F.filter(_resolved(F.filter(named, lambda a: a != ""), url), lambda a: a.contains("://"))


def address(url: Column) -> Column:
    """The URL as sent to a server: host in lower case, no fragment. Null without ``://``."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    scheme = F.regexp_extract(url, r"(?s)^(.*?://)", 1)
    return F.when(url.contains("://"), F.concat(_lower_ascii(scheme), host_of(url), path_of(url), query))


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``address``, with its action; addresses without one are left out.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    An address is compared only with the rules of its own host's suffixes.
    """
    labels = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    parts = F.split(host_of(F.col("address")), r"\.")
    last = F.slice(F.reverse(parts), 1, labels)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(last)),
                           lambda n: F.array_join(F.reverse(F.slice(last, 1, n)), "."))
    rule = F.concat("rule_host", "rule_path")
    return (addresses.select("address", path_of(F.col("address")).alias("path"), F.explode(suffixes).alias("suffix"))
            .join(rules, F.col("suffix") == F.col("rule_host"))
            .where(F.col("path").startswith(F.col("rule_path")))
            .groupBy("address")
            .agg(F.max(F.struct(F.length(rule).alias("size"), F.length("rule_host"), rule.alias("rule"), "action"))
                 .alias("best"))
            .select("address", "best.rule", "best.action"))


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Allow or block every page.

    ``pages`` has page_id, url and html; ``rules`` has action (allow or block),
    rule_host and rule_path. Returns page_id, host, path, rule (the longest that
    fits, or null) and verdict. Null urls and those without ``://`` have an empty
    host and path and fit no rule. Repeated rows each get a row, other columns are
    ignored, and an empty table gives an empty result.
    """
    known = written(pages.select(
        pages["page_id"].alias("page_id"), host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"),
        address(pages["url"]).alias("address"),
        F.coalesce(linked_addresses(pages["html"], pages["url"]), F.array().cast("array<string>")).alias("linked")),
        "page-addresses")
    aliases = known.select("page_id", F.explode(F.concat(
        F.array("address"), F.transform("linked", address))).alias("address")).where("address is not null").distinct()
    first = aliases.groupBy("address").agg(F.min("page_id").alias("first_page"))
    judged = written(first.join(fitting_rules(first.select("address"), rules), "address", "left"), "judged-addresses")
    shared = aliases.join(judged, "address")
    groups = connected_components(shared.select(F.col("page_id").alias("a"), F.col("first_page").alias("b")))
    blocked = (shared.where("action = 'block'").select(F.col("first_page").alias("node")).distinct()
               .join(groups, "node", "left").select(F.coalesce("component", "node").alias("component")).distinct())
    tainted = groups.join(blocked, "component", "left_semi").select("node").unionByName(
        blocked.select(F.col("component").alias("node"))).select(F.col("node").alias("page_id"),
                                                                 F.lit("block").alias("carried"))
    return (known.join(judged.select("address", "rule", "action"), "address", "left").join(tainted, "page_id", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("action", "carried", F.lit("allow")).alias("verdict")))
