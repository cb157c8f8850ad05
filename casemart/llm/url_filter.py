"""Allowlist and blocklist filtering of pages by their URL and its aliases.

A blocked page can reappear under another URL that redirects to it or declares it as canonical. These
links form the edges of a graph, and the verdict for one URL propagates to its connected component.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.graph import connected_components
from casemart.operators.joins import splittable_join
from casemart.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HIDDEN_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?([^"'\s<>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s<>]+)"""
# Query parameters that track the traffic source and do not affect the page content.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(utm_\w+|gclid|fbclid)=[^&]*&?"


class Rule(NamedTuple):
    """Allow or block the paths that start with ``path``, on ``host`` and all its subdomains."""

    action: str
    host: str
    path: str


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a DataFrame from a small list of rules. Read large rule sets from files with the same schema."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<action: string, host: string, path: string>>"))
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate allow and block rules for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_of``. ``rule`` is the longest
    rule matching the page's own URL and always takes precedence; allow wins ties. A page with no matching
    rule is blocked if at least one of its aliases is blocked by a rule and none is allowed by one.
    ``alias_of`` is the lexicographically smallest URL among those aliases.

    Aliases are linked transitively, in both directions, by canonical links, meta refresh tags and the
    optional ``redirects`` (``url``, ``target``) recorded by a crawler. They need not appear in ``pages``.
    URLs that differ only in scheme, default port, fragment or tracking parameters are treated as equal.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases, and is
    allowed. Null HTML yields no links. Each input row produces one output row, even if its id is null or
    duplicated, and empty input produces an empty result.
    """
    page_links = pages.select(
        "page_id",
        F.col("url").cast("string"),
        _link_targets(F.col("html")).alias("targets"),
    )
    page_links = materialize(page_links, "page-links")
    links = page_links.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = links.select(
        "url", _resolve_url(F.col("target"), F.col("url")).alias("target")
    )
    aliases = connected_components(
        links.select(_normalise_url(F.col("url")), _normalise_url(F.col("target")))
    )

    page_urls = page_links.select("page_id", *_parse_url(F.col("url")))
    link_urls = links.select(F.explode(F.array("url", "target")).alias("url")).select(
        *_parse_url(F.col("url"))
    )
    urls = (
        page_urls.drop("page_id")
        .unionByName(link_urls)
        .where("node IS NOT NULL")
        .distinct()
    )
    urls = splittable_join(
        _with_rules(urls, rules), aliases.drop("size"), "node", "left"
    )
    urls = materialize(
        urls.withColumn("alias_of", F.coalesce("component", "node")), "judged-addresses"
    )
    # "allow" sorts before "block", so min() gives it precedence.
    alias_actions = (
        urls.where("action IS NOT NULL")
        .groupBy("alias_of")
        .agg(F.min("action").alias("inherited"))
    )
    url_actions = splittable_join(urls, alias_actions, "alias_of", "left")
    verdict = F.coalesce("action", "inherited", F.lit(ALLOW)).alias("verdict")
    page_actions = splittable_join(
        page_urls, url_actions, ["host", "path", "node"], "left"
    )
    return page_actions.select("page_id", "host", "path", "rule", verdict, "alias_of")


def _with_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``action`` by joining the rules on each host suffix."""
    action = F.when(F.col("action").isin(ALLOW, BLOCK), F.col("action")).otherwise(
        F.raise_error(F.lit(f"the action of a rule must be {ALLOW} or {BLOCK}"))
    )
    rules = rules.select(
        action.alias("action"),
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    max_depth = rules.agg(F.max(F.array_size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    candidates = splittable_join(
        urls.withColumn("domain", F.explode(domains)), rules, "domain", "left"
    )
    rule_name = F.concat("domain", "prefix")
    sort_key = F.struct(
        (-F.length(rule_name)).alias("shortness"), "action", rule_name.alias("rule")
    )
    best_match = F.min(
        F.when(F.col("path").startswith(F.col("prefix")), sort_key)
    ).alias("best")
    return (
        candidates.groupBy(*urls.columns)
        .agg(best_match)
        .select(*urls.columns, "best.rule", "best.action")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _parse_url(url: Column) -> list[Column]:
    return [
        _ascii_lower(_extract_url_part(url, 1)).alias("host"),
        _extract_url_part(url, 2).alias("path"),
        _normalise_url(url).alias("node"),
    ]


def _normalise_url(url: Column) -> Column:
    """Return the normalised URL that identifies a page, or null if the URL has no host."""
    host = F.regexp_replace(_ascii_lower(_extract_url_part(url, 1)), r":(80|443)\z", "")
    path = F.coalesce(F.nullif(_extract_url_part(url, 2), F.lit("")), F.lit("/"))
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return F.concat(F.nullif(host, F.lit("")), path, query)


def _link_targets(html: Column) -> Column:
    cleaned_html = F.regexp_replace(html.cast("string"), _HIDDEN_MARKUP_PATTERN, "")
    return F.concat(
        *(
            F.regexp_extract_all(cleaned_html, F.lit(pattern), 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )


def _resolve_url(target: Column, base_url: Column) -> Column:
    """Resolve a link to an absolute URL against ``base_url``, or return null if it points to no other page."""
    target = F.replace(target, F.lit("&amp;"), F.lit("&"))
    path, suffix = (
        F.regexp_extract(target, r"(?s)([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.regexp_extract(_extract_url_part(base_url, 2), r"(?s)^(.*)/", 1)
    absolute_path = (
        F.when(path == "", _extract_url_part(base_url, 2))
        .when(path.startswith("/"), path)
        .otherwise(F.concat(base_dir, F.lit("/"), path))
    )
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#)"), None)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .otherwise(
            F.concat(
                F.lit("http://"),
                _extract_url_part(base_url, 1),
                _remove_dot_segments(absolute_path),
                suffix,
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
