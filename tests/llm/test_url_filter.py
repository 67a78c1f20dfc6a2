"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest

from fieldlake.llm.jobs import URL_RULES, read_corpus_table, url_verdicts
from fieldlake.llm.url_filter import bloom_filter, apply_url_rules, probe_bloom_filter
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import get_physical_plan, add_conflicting_columns

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/de/",
        "://",
        "x://net",
        "x://net/",
        "x://.net/",
        "x://a..net/",
    ),
    *("HTTP://WWW.Example.NET/en/x", "http://example.net/EN/", "http://example.net/en"),
    *(
        "http://badexample.com/de/",
        "http://example.net:80/",
        "http://user@example.net./",
    ),
    *(
        "http://É.org/fr/é",
        "http://a.org?/fr/",
        "http://a.org/fr/#x?y",
        "http://a.net/\nline",
    ),
    *("/go?to=http://example.com/de/", "http://a.com/http://b.net/"),
    "http://a.org/fr/" + "x" * 10**5,
]


def reference_verdict(url, rules):
    without_scheme = (url or "").partition("://")[2]
    host, path = re.match("([^/?#]*)([^?#]*)", without_scheme).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (host, path, *max(matches, default=(0, 0, None, "allow"))[2:])


def make_page_and_rule_dfs(spark, urls, rules):
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    return pages, spark.createDataFrame(
        rules, "host string, path string, verdict string"
    )


def test_handles_edge_case_and_duplicate_urls(spark):
    urls = EDGE_CASE_URLS * 2
    pages, rules = make_page_and_rule_dfs(spark, urls, URL_RULES)
    pages = add_conflicting_columns(pages, "block", "labels")
    result_df = apply_url_rules(
        pages.selectExpr("*", "'old' AS host"),
        add_conflicting_columns(rules, "rule_host"),
    )
    assert result_df.columns == [*pages.columns, "host", "path", "rule", "verdict"]
    actual = collect_rows(result_df, "url", "host", "path", "rule", "verdict")
    assert_same_rows(
        actual, [(url, *reference_verdict(url, URL_RULES)) for url in urls]
    )


@pytest.mark.parametrize(
    "options", [{}, {"max_filter_bytes": 64, "max_broadcast_bytes": 0}]
)
def test_verdicts_are_exact_even_with_saturated_bloom_filter(spark, options):
    rng = random.Random(1)

    def generate_host_and_path(min_labels):
        host = ".".join(rng.choices("abcd", k=rng.randint(min_labels, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(min_labels - 1, 4)))

    rules = [
        (*generate_host_and_path(2), rng.choice(["allow", "block"])) for _ in range(500)
    ]
    urls = ["https://" + "".join(generate_host_and_path(1)) for _ in range(1_500)]
    actual = collect_rows(
        apply_url_rules(*make_page_and_rule_dfs(spark, urls, rules), **options)
    )
    assert_same_rows(actual, [(url, *reference_verdict(url, rules)) for url in urls])
    assert 300 < sum(row[3] is None for row in actual) < 1_200


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr(
        "id", "string(id) AS rule_host", "'/' AS rule_path"
    )
    num_blocks = 10_000 * 16 // 512
    probe_df = keys.selectExpr("id", "array(struct(rule_host, rule_path)) AS forms")
    bloom = bloom_filter(keys.filter("id < 10000"), num_blocks)
    hits = probe_bloom_filter(probe_df, bloom).filter("size(hits) > 0")
    assert hits.filter("id < 10000").count() == 10_000
    assert hits.filter("id >= 10000").count() < 0.003 * 30_000


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_bloom_filter_misses_are_not_shuffled(spark, sample_dir, max_broadcast_bytes):
    pages, (_, rules) = read_corpus_table(
        spark, sample_dir, "pages"
    ), make_page_and_rule_dfs(spark, [], URL_RULES)
    plan = get_physical_plan(
        apply_url_rules(pages, rules, max_broadcast_bytes=max_broadcast_bytes)
    )
    hits_plan, misses_plan = plan.split("\n   +- ")
    assert (
        "html" in misses_plan and "Exchange" not in misses_plan and "Python" not in plan
    )
    assert ("Exchange hashpartitioning" in hits_plan) == (not max_broadcast_bytes)


def test_incomplete_rules_and_empty_tables(spark):
    rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("a", "/", None),
        ("B", None, "allow"),
    ]
    result_df = apply_url_rules(
        *make_page_and_rule_dfs(spark, ["x://a/", "x://b", None], rules),
        default="block",
    )
    assert collect_rows(result_df, "host", "verdict") == [
        ("", "block"),
        ("a", "block"),
        ("b", "allow"),
    ]
    assert collect_rows(
        apply_url_rules(*make_page_and_rule_dfs(spark, ["x://a/"], [])), "verdict"
    ) == [("allow",)]
    assert (
        collect_rows(apply_url_rules(*make_page_and_rule_dfs(spark, [], rules))) == []
    )


def test_url_verdicts_match_reference_on_sample_corpus(spark, sample_dir):
    pages = collect_rows(
        read_corpus_table(spark, sample_dir, "pages"), "page_id", "url"
    )
    expected = [(page_id, *reference_verdict(url, URL_RULES)) for page_id, url in pages]
    assert collect_rows(url_verdicts(spark, sample_dir)) == expected
