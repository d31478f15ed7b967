"""Test indexed URL rule matching against a brute-force check of every rule on every URL."""

import re
from collections import Counter
from itertools import product

import pytest

from tests.llm.support import table
from tests.support import collect_rows
from tillstar.llm import queries, urls
from tillstar.schemas import LONG, TEXT

pytestmark = pytest.mark.usefixtures("built_ins_only")

HOSTS = (
    "com a.com WWW.Example.COM xwww.example.com myexample.com É.net a.net:80".split()
)
PATHS = ["", "/", "/en", "/en/x?y#z", "/EN/", "/es/\n", "?/fr/", "/x/example.com/en/"]
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme.com/en/",
    "://",
    "a://b://c.com/",
    f"http://{'a.' * 50_000}com/",
]


def make_pages_df(spark, page_urls):
    rows = [(i % 50 or None, url) for i, url in enumerate(page_urls)]
    return table(spark, rows + rows[:1], page_id=LONG, url=TEXT)


def expected_verdict(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_sites = [
        site
        for site in queries.SITE_POLICY
        for domain, _, path_prefix in [site.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")
    ]
    rule = max(matching_sites, key=len, default=None)
    return host, path, rule, queries.SITE_POLICY.get(rule, "allow")


def test_longest_matching_site_rule_takes_precedence(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [*map("".join, product(["https://"], HOSTS, PATHS)), *EDGE_CASE_URLS]
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = collect_rows(queries.url_verdicts(spark, str(tmp_path)).drop("pattern"))
    expected = [
        (page.page_id, *expected_verdict(page.url)) for page in pages_df.collect()
    ]
    assert Counter(actual) == Counter(expected)


def test_handles_patterns_priorities_and_rules_without_index_tokens(spark, as_if_large):
    rules = urls.spam_rules() + [
        urls.site_rule("allow", "museum.org/"),
        ("block", "track", None),
        ("block", "/a+b(c)/*=1|", 0),
        *[(action, "/tie/", 0) for action in ("allow", "block", "block", None)],
        ("block", None, 9),
        ("block", "", 9),
    ]
    expected = {
        "http://casino-win.org/": ("^casino^", "block"),
        "http://a.org/?q=casino": ("^casino^", "block"),
        "http://occasino.org/casinos": (None, "allow"),
        "http://museum.org/casino/": ("||museum.org/", "allow"),
        "http://a.org/setup.exe": ("/*.exe|", "block"),
        "http://a.org/setup.exe.html": (None, "allow"),
        "http://a.org/backtracking": ("track", "block"),
        "http://a.org/a+b(c)/d?e=1": ("/a+b(c)/*=1|", "block"),
        "http://a.org/aab(c)/d?e=1": (None, "allow"),
        "http://a.org/tie/": ("/tie/", "block"),
    }
    classified_df = urls.classify_urls(
        make_pages_df(spark, expected), urls.create_rule_table(spark, rules)
    )
    assert {
        row.url: (row.pattern, row.verdict) for row in classified_df.collect()
    } == expected


def test_indexes_rule_by_rarest_token(spark):
    rules_df = urls._compile_rules(
        urls.create_rule_table(spark, [urls.site_rule("block", "example.com/fr/")])
    )
    tokens_df = spark.sql(
        "SELECT explode(array('example', 'example', 'com', 'com', 'fr')) AS token"
    )
    assert collect_rows(urls._build_token_index(rules_df, tokens_df), "token") == [
        ("fr",)
    ]


def test_handles_empty_pages_and_rules(spark):
    empty_rules_df = urls.create_rule_table(spark, [])
    assert urls.classify_urls(
        make_pages_df(spark, []), urls.create_rule_table(spark, urls.spam_rules())
    ).isEmpty()
    classified_df = urls.classify_urls(
        make_pages_df(spark, ["http://a.com/"]), empty_rules_df, default="block"
    )
    assert collect_rows(classified_df, "verdict") == [("block",)] * 2
