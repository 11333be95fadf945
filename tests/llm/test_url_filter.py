"""Tests for URL rules and block propagation through redirects and canonical links. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import assert_matches_corpus_sql, pages, with_conflicting_columns
from tests.samples import table
from tillroll.llm import queries, queries_sql
from tillroll.llm.settings import URL_RULES
from tillroll.llm.url_filter import filter_urls
from tillroll.llm.url_rules import ALLOW, BLOCK, Rule, build_matcher


def canonical(target: str) -> str:
    return f'<link href="{target}" rel="canonical">'


def make_rules_df(spark, rules):
    return with_conflicting_columns(
        table(spark, rules, "verdict string, site string, prefix string")
    ).withColumns({"host": F.col("site"), "path": F.col("prefix")})


def find_best_rule(rules, host: str, path: str) -> tuple | None:
    normalised = [
        (verdict, site.lower(), prefix or "") for verdict, site, prefix in rules
    ]
    matching = [
        rule
        for rule in normalised
        if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
    ]
    best = min(
        matching,
        key=lambda rule: (-len(rule[1] + rule[2]), rule[0] == BLOCK, rule),
        default=None,
    )
    return best and (best[1] + best[2], best[0])


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.COM/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("https://badexample.com/en/1", "badexample.com", "/en/1", "com/", ALLOW),
        ("https://example.com/EN/1", "example.com", "/EN/1", "com/", ALLOW),
        ("https://example.com?/en/", "example.com", "", None, ALLOW),
        ("https://example.net:80/fr/", "example.net:80", "/fr/", None, ALLOW),
        ("x://net/fr/a\nb://c", "net", "/fr/a\nb://c", "net/fr/", BLOCK),
        ("http://É.org/tie", "É.org", "/tie", "org/t", ALLOW),
        ("example.net/fr/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rules = [*URL_RULES, Rule(BLOCK, "org", "/t"), Rule(ALLOW, "org", "/t")]
    rows = [(page_id, url, None) for url, *_ in cases for page_id in (None, 1, 1)]
    expected = [
        (page_id, *fields, None) for _, *fields in cases for page_id in (None, 1, 1)
    ]
    assert_rows_equal(filter_urls(pages(spark, rows), rules).collect(), expected)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, join_strategy):
    cases = [
        (
            "http://a.org/1",
            "x" * 10**6 + canonical("https://unfetched.net/es/1#top"),
            "unfetched.net/es/1",
        ),
        ("https://A.org/1#same-page", None, "unfetched.net/es/1"),
        (
            "http://a.org/b/2",
            "<META CONTENT='0; URL=../1' HTTP-EQUIV=Refresh>",
            "unfetched.net/es/1",
        ),
        (
            "http://b.org",
            '<base href="//a.org/b/">' + canonical("2"),
            "unfetched.net/es/1",
        ),
        ("http://allowed.com/", canonical("http://b.org/"), None),
        ("http://logged.org/?a=1&b=2", "", "spam.net/fr/"),
        ("http://c.org/", canonical("http://logged.org/?a=1&amp;b=2"), "spam.net/fr/"),
        (
            "http://d.org/",
            f"<!-- {canonical('http://a.org/1')} --><a href='http://a.org/1'>refresh</a>",
            None,
        ),
        (
            "http://e.org/",
            canonical("http://[broken") + canonical("/") + canonical("http://d.org/"),
            None,
        ),
        (None, canonical("http://a.org/1"), None),
    ]
    redirects = [
        ("http://spam.net/fr/", "http://hop.org/"),
        ("http://hop.org/", "http://logged.org/?a=1&b=2"),
        (None, "x"),
    ]
    rows = [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    actual = filter_urls(
        pages(spark, rows),
        URL_RULES,
        table(spark, redirects, "url string, target string"),
    )
    assert [row[-2:] for row in sorted(actual.collect())] == [
        (BLOCK if source else ALLOW, source) for *_, source in cases
    ]


def test_list_and_dataframe_rules_match_brute_force(spark, join_strategy):
    rng = random.Random(4)

    def generate_url(max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_length))
        )
        return host, "".join(rng.choices("/xé", k=rng.randint(1, max_length)))

    rules = [Rule(rng.choice([ALLOW, BLOCK]), *generate_url(3)) for _ in range(80)]
    rules += [
        *rules[:5],
        Rule(BLOCK, "A.B", None),
        Rule(ALLOW, "a.b", ""),
        Rule(BLOCK, "a", "b/"),
    ]
    urls = [
        *(generate_url(4) for _ in range(400)),
        ("", ""),
        ("a.b", ""),
        ("a." * 50_000 + "b", "/" * 50_000),
    ] * 2
    expected = [(*url, find_best_rule(rules, *url)) for url in urls]
    for rule_source in (rules, make_rules_df(spark, rules)):
        actual = build_matcher(rule_source)(
            table(spark, urls, "host string, path string")
        ).collect()
        assert sorted(
            (host, path, match and tuple(match)) for host, path, match in actual
        ) == sorted(expected)


def test_large_blocklist_with_skewed_host_propagates_to_aliases(spark):
    host_expr = "IF(id % 3 = 0, 'forum.org', concat('site', id, '.org')) AS host"
    rules = spark.range(300_000).selectExpr(
        "'block' AS verdict", host_expr, "IF(id % 3 = 0, '/' || id || '/', NULL) path"
    )
    urls = [
        "http://forum.org/9/x",
        "http://forum.org/10/x",
        "http://www.site7.org",
        "http://site9.org/",
    ]
    rows = [
        *((n, url, None) for n, url in enumerate(urls)),
        (4, "http://mirror.org/", canonical("//site8.org/a")),
    ]
    assert [
        row[3:] for row in sorted(filter_urls(pages(spark, rows), rules).collect())
    ] == [
        ("forum.org/9/", BLOCK, None),
        (None, ALLOW, None),
        ("site7.org", BLOCK, None),
        (None, ALLOW, None),
        (None, BLOCK, "site8.org/a"),
    ]


def test_handles_empty_pages_and_rules(spark):
    assert filter_urls(pages(spark, []), []).collect() == []
    urls = table(spark, [("a.org", "/")], "host string, path string")
    assert build_matcher(make_rules_df(spark, []))(urls).collect() == [
        ("a.org", "/", None)
    ]


def test_rejects_rule_with_invalid_or_null_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(pages(spark, []), [Rule("maybe", "org")])
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(pages(spark, []), make_rules_df(spark, [(None, "org", "/")]))


def test_query_matches_reference_sql(spark, data_root):
    result = queries.url_verdicts(spark, str(data_root / "sf0.01")).drop("blocked_by")
    assert_matches_corpus_sql(
        result, queries_sql.URL_RULE_VERDICTS_SQL, data_root / "sf0.01"
    )
