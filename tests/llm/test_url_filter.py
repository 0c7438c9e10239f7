"""Tests for the URL rule trie against brute-force matching. All URLs are synthetic."""

import random

import pytest

from almoner.llm import sql
from almoner.llm.queries import URL_RULES, url_verdicts
from almoner.llm.url_filter import RuleTrie, UrlRule, evaluate_urls
from tests.llm.corpus import write_data_dir, run_duckdb_query, with_conflicting_columns
from tests.support import assert_same, make_dataframe, rows

PAGES_SCHEMA = "page_id bigint, url string"
URL_CASES = {
    "https://WWW.Example.ORG/en/17?x=/es/": (
        "www.example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/EN/1#top": ("example.org", "/EN/1", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://a.com/de": ("a.com", "/de", None, "allow"),
    "x://É.com/de/\nb://c.org/": ("É.com", "/de/\nb://c.org/", "com/de/", "block"),
    "http://me@example.org.:8080/es/": ("me@example.org.:8080", "/es/", None, "block"),
    "://" + "a." * 5000 + "com/fr/": ("a." * 5000 + "com", "/fr/", "com/fr/", "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_sample_table_matches_sql(spark, medium_dir):
    assert_same(
        url_verdicts(spark, medium_dir),
        run_duckdb_query(sql.URL_VERDICTS, medium_dir, "pages"),
    )


def test_edge_case_and_duplicate_urls_match_sql(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        pages=make_dataframe(
            spark, PAGES_SCHEMA, [(None, url) for url in URL_CASES] * 2
        ),
    )
    assert_same(
        url_verdicts(spark, data_dir),
        run_duckdb_query(sql.URL_VERDICTS, data_dir, "pages"),
    )


@pytest.mark.parametrize("rules_per_trie", [2, 100])
def test_returns_expected_verdicts_with_single_or_multiple_tries(spark, rules_per_trie):
    pages = with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, enumerate(URL_CASES))
    )
    result = evaluate_urls(pages, URL_RULES, rules_per_trie=rules_per_trie)
    assert {
        url: tuple(rest)
        for url, *rest in rows(result.select("url", "host", "path", "rule", "verdict"))
    } == URL_CASES
    assert sorted(result.columns) == sorted(pages.columns)


def test_trie_returns_longest_matching_rule():
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        path = "/" + "".join(rng.choices("ab/", k=4))
        return (
            ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))),
            path[: rng.randint(0, 5)],
        )

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(150)
    ]
    trie = RuleTrie(rules)
    for host, path in (generate_host_and_path() for _ in range(3000)):
        matching_rules = (
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        )
        expected = max(
            (
                (len(r.host), len(r.path), r.verdict, r.host + r.path)
                for r in matching_rules
            ),
            default=None,
        )
        assert trie.longest_match(host, path) == expected


def test_rejects_malformed_rules():
    with pytest.raises(ValueError, match="starts with /"):
        UrlRule("block", "example.org", "es")
