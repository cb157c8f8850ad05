"""Tests for URL filter rules and alias propagation. All URLs and HTML are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from casemart.llm.jobs import URL_RULES
from casemart.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, rule_table
from tests.llm.corpora import read_sample_rows, with_clashing_columns
from tests.support import create_df, collect_by_key, collect_row_counts

BLOCKED = "https://a.net/es/"
ALLOWED = "https://a.com/"


def reference_url_verdict(url):
    """Return the expected host, path, matched rule and verdict for a URL, ignoring aliases."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        r
        for r in URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
    return (
        (host, path, rule.host + rule.path, rule.action)
        if rule
        else (host, path, None, ALLOW)
    )


def create_pages_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def make_canonical_link_html(target):
    return f'<head><LINK href="{target}" rel=canonical></head>'


def odd_urls():
    hosts = [
        "Example.COM",
        "www.example.com",
        "m.www.example.com",
        "notexample.com",
        "com",
        "xcom",
        ".com",
        "É.net",
    ]
    hosts += ["a.net:8080", "ann@b.net", "", "a." * 3000 + "net"]
    urls = [
        f"http://{host}{suffix}"
        for host in hosts
        for suffix in ("/en/1", "/EN/", "/en", "/es/?x#y", "/fr/\n://")
    ]
    urls += [
        None,
        "",
        "example.com/en/",
        "://b.com",
        "x://c.com?/en/",
        "x://d.com#/en/",
    ]
    return [
        *((n, url, None) for n, url in enumerate(urls)),
        (None, BLOCKED, ""),
        *[(1, BLOCKED, "<link " * 9000)] * 2,
    ]


@pytest.mark.parametrize("rows", [odd_urls, list])
def test_longest_matching_rule_takes_precedence(spark, computed, rows):
    def run_filter(rows):
        return collect_row_counts(
            filter_urls(
                create_pages_df(spark, rows()), rule_table(spark, URL_RULES)
            ).drop("alias_of")
        )

    assert computed(run_filter) == Counter(
        (page_id, *reference_url_verdict(url)) for page_id, url, _ in rows()
    )


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    pages = {
        "http://a.org/canonical": (make_canonical_link_html(f"{BLOCKED}1"), BLOCK),
        "https://A.org:443/canonical?utm_source=feed#top": (None, BLOCK),
        "http://a.org/canonical?page=2": (None, ALLOW),
        "http://a.org/deep/er/relative": (
            make_canonical_link_html("../.././canonical"),
            BLOCK,
        ),
        "http://b.org/refresh": (
            "<meta content='0; URL=//a.org/canonical' http-equiv='Refresh'>",
            BLOCK,
        ),
        "http://b.org/comment": (
            f"<!-- {make_canonical_link_html(BLOCKED)} -->",
            ALLOW,
        ),
        f"{BLOCKED}2": (
            make_canonical_link_html("http://c.org/target?a=1&amp;b=2"),
            BLOCK,
        ),
        "http://c.org/target?a=1&b=2": (make_canonical_link_html("#self"), BLOCK),
        f"{ALLOWED}3": (make_canonical_link_html(f"{BLOCKED}3"), ALLOW),
        f"{BLOCKED}3": (make_canonical_link_html("http://d.org/both"), BLOCK),
        "http://d.org/both": (None, ALLOW),
        "http://e.org/0": (None, BLOCK),
        "http://tie.org/": (None, ALLOW),
        "no address": (make_canonical_link_html(BLOCKED), ALLOW),
    }
    redirect_cycle = [
        (f"http://e.org/{n}", f"http://e.org/{(n + 1) % 9}") for n in range(9)
    ]
    redirects_df = create_df(
        spark,
        "url string, target string",
        [*redirect_cycle, ("http://e.org/5", f"{BLOCKED}4"), (None, None)],
    )
    rules_df = rule_table(
        spark, [*URL_RULES, Rule(BLOCK, "tie.org", "/"), Rule(ALLOW, "TIE.org", "/")]
    )
    rows = [(n, url, html) for n, (url, (html, _)) in enumerate(pages.items())]
    verdicts = collect_by_key(
        filter_urls(create_pages_df(spark, rows), rules_df, redirects_df).select(
            "page_id", "verdict"
        )
    )
    assert {url: verdicts[n] for n, url, _ in rows} == {
        url: verdict for url, (_, verdict) in pages.items()
    }


def test_propagation_matches_connected_components_on_random_graph(spark):
    rng = random.Random(1)
    prefixes = rng.choices([BLOCKED, ALLOWED, "http://x.org/"], [2, 1, 12], k=400)
    urls = [f"{prefix}{n}" for n, prefix in enumerate(prefixes)]
    canonicals = {url: rng.choice(urls) for url in rng.sample(urls[:300], 110)}
    redirects = [tuple(rng.sample(urls, 2)) for _ in range(80)]
    aliases = {url: {url} for url in urls}
    for a, b in [*canonicals.items(), *redirects]:
        aliases |= dict.fromkeys(aliases[a] | aliases[b], aliases[a] | aliases[b])
    rule_verdicts = {
        url: verdict
        for url in urls
        for *_, rule, verdict in [reference_url_verdict(url)]
        if rule
    }
    alias_verdicts = {
        url: {rule_verdicts[alias] for alias in aliases[url] & rule_verdicts.keys()}
        for url in urls
    }
    expected = [
        rule_verdicts.get(url, BLOCK if alias_verdicts[url] == {BLOCK} else ALLOW)
        for url in urls[:300]
    ]

    pages = [
        (n, url, make_canonical_link_html(canonicals[url]) if url in canonicals else "")
        for n, url in enumerate(urls[:300])
    ]
    redirects_df = create_df(spark, "url string, target string", redirects)
    verdicts_df = filter_urls(
        create_pages_df(spark, pages), rule_table(spark, URL_RULES), redirects_df
    )
    assert collect_by_key(verdicts_df.select("page_id", "verdict")) == dict(
        enumerate(expected)
    )


def test_job_returns_verdict_for_every_page(results, sample):
    pages = read_sample_rows(sample, "pages", "page_id", "url")
    assert collect_by_key(results["url_verdicts"]) == {
        page_id: reference_url_verdict(url) for page_id, url in pages
    }
