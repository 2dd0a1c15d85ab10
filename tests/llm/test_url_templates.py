import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import generate_text, table
from tests.support import assert_matches_sql, get_executed_plan
from wardflow.crosscheck import get_reference_sql
from wardflow.llm.jobs import URL_RULES, url_verdicts
from wardflow.llm.url_templates import TreeSettings, UrlRule, filter_urls

PAGE_SCHEMA = "page_id long, url string, label int"


def run_url_filter(spark, pages, *args):
    pages_df = table(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    return {
        pages[row.page_id][0]: row for row in filter_urls(pages_df, *args).collect()
    }


def test_rules_match_reference_sql_without_python_udfs(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_verdicts_df, sample_dir, get_reference_sql("url_rules"))
    assert "Python" not in get_executed_plan(verdicts_df)


def test_blocks_low_quality_branch_including_unlabelled_pages(spark):
    slugs = generate_text(1, 60).split()
    pages = [
        (f"https://a.test/{section}/{slug}", 1)
        for section in ("news", "sport")
        for slug in slugs
    ]
    pages += [(f"https://a.test/tag/{slug}", 0) for slug in slugs[:20]]
    pages += [
        ("https://a.test/tag/unseen", None),
        ("https://a.test/news/poor", 0),
        ("https://b.test/tag/x", None),
    ]
    pages += [("https://a.test/tag", 1)] * 8
    results = run_url_filter(spark, pages)
    assert results["https://a.test/tag/unseen"][-3:] == (
        "block",
        "/tag/*",
        pytest.approx(5 * (128 / 149) / 25),
    )
    assert {url for url, row in results.items() if row.verdict == "block"} == {
        u for u in results if "a.test/tag/" in u
    }


def test_merges_similar_branches_and_pools_labels(spark):
    users = generate_text(2, 40).split()
    pages = [
        (f"http://a.test/{user}/{section}", int(section == "posts"))
        for user in users
        for section in ("posts", "ads")
    ]
    pages += [
        ("http://a.test/newcomer/ads", None),
        ("http://c.test/p/17-0123456789abcdef/x/y/z", 1),
    ]
    results = run_url_filter(spark, pages, (), TreeSettings(levels=3))
    assert results["http://a.test/newcomer/ads"][-3:-1] == ("block", "/*/ads")
    assert results[f"http://a.test/{users[0]}/posts"].verdict == "allow"
    assert results[pages[-1][0]].template == "/p/{n}-{id}/x/y/z"


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://NET": ("net", "", None, "allow"),
        "http://net?a=/b": ("net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.Example.NET/EN/#/x": ("É.example.net", "/EN/", "net/", "block"),
        "x://m.example.net/en/a\nb?u=http://org/": (
            "m.example.net",
            "/en/a\nb",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://x.org/fr/"
        + "a" * 100_000: ("x.org", "/fr/" + "a" * 100_000, "x.org/f", "block"),
    }
    results = run_url_filter(
        spark,
        [(url, None) for url in expected],
        (*URL_RULES, UrlRule("block", "x.org", "/f")),
    )
    assert {url: tuple(row[1:5]) for url, row in results.items()} == expected


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    pages_df = table(
        spark,
        [(None, "http://a/b", 7)] * 2 + [(1, "http://a/b", None)] * 2,
        PAGE_SCHEMA,
    )
    colliding_df = pages_df.withColumns(
        dict.fromkeys(["host", "path", "shape", "template", "verdict"], lit(0))
    )
    assert [row.verdict for row in filter_urls(colliding_df).collect()] == ["allow"] * 4
    assert filter_urls(table(spark, [], PAGE_SCHEMA), URL_RULES).count() == 0
