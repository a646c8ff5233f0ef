"""Tests for URL allow/block rules. All URLs are synthetic."""

import random

from skytypes.frames import create_local_dataframe
from skytypes.llm import jobs
from skytypes.llm.jobs_sql import URL_VERDICTS
from skytypes.llm.url_rules import apply_url_rules
from tests.llm.corpora import assert_matches_sql, write_table

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net/",
    "HTTP://WWW.Example.NET/en/x?a=://b/",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://notexample.net/en/",
    "http://example.network/",
    "http://example.com/de/#/fr/",
    "http://example.com?/de/",
    "http://a..ÉX.org/fr/é\nnext",
    "http://" + "a." * 3000 + "example.com/de/" + "p" * 50_000,
]


def run_url_rules(spark, urls, rules):
    pages_df = create_local_dataframe(
        spark, urls, "page_id long, url string"
    ).repartition(3)
    rules_df = create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    conflicting_cols = ["*", "1 AS key", "2 AS rule", "3 AS depth"]
    result_df = apply_url_rules(
        pages_df.selectExpr(*conflicting_cols, "4 AS host"),
        rules_df.selectExpr(*conflicting_cols),
    )
    return result_df.sort("page_id").collect()


def test_verdicts_match_reference_sql(spark, sample_dir, tmp_path):
    column_types = dict(page_id="int64", url="string")
    edge_case_dir = write_table(
        tmp_path, "pages", column_types, [*enumerate(EDGE_CASE_URLS)] * 2
    )
    for data_dir in (sample_dir, edge_case_dir):
        assert_matches_sql(
            jobs.url_verdicts(spark, data_dir), data_dir, "pages", URL_VERDICTS
        )


def test_overlapping_rules_match_brute_force(spark):
    rng = random.Random(0)

    def make_address(min_labels):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(min_labels, 4))
        )
        return host, "/" + "".join(rng.choices("x/!é", k=rng.randint(0, 4)))

    rules = [(*make_address(2), rng.choice(["allow", "block"])) for _ in range(400)]
    rules += (
        [(make_address(2)[0], "", "block") for _ in range(20)]
        + [("a", "", "block")]
        + rules[:30]
    )
    addresses = [make_address(1) for _ in range(1200)] + [rules[0][:2]] * 600

    def find_longest_match(host, path):
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches, default=(0, 0, "allow", None))[2:]

    results = run_url_rules(
        spark, enumerate(f"https://{host}{path}" for host, path in addresses), rules
    )
    assert [(row.verdict, row.rule) for row in results] == [
        find_longest_match(*address) for address in addresses
    ]


def test_port_userinfo_and_trailing_dot_do_not_bypass_rules(spark):
    urls = [
        "http://a.net:8080/x",
        "http://me@a.net./",
        "http://a.net",
        "http://a.net@b.org/",
    ]
    results = run_url_rules(spark, enumerate(urls), jobs.URL_RULES)
    assert [row[-3:] for row in results] == [(None, "net/", "block")] * 3 + [
        (None, None, "allow")
    ]


def test_handles_nulls_duplicates_and_ties(spark):
    urls = [(None, "http://a.org/"), (1, "http://b.org/x"), (1, "http://b.org/x")]
    rules = [("a.org", None, "block"), (None, "/", "block"), ("b.org", "/x", None)]
    rules += [("B.org", "/", "block"), ("b.org", "/", "allow")]
    results = [
        (row.page_id, row.rule, row.verdict)
        for row in run_url_rules(spark, urls, rules)
    ]
    assert results == [
        (None, "a.org", "block"),
        (1, "b.org/", "block"),
        (1, "b.org/", "block"),
    ]


def test_handles_empty_rules_and_pages(spark):
    assert [
        row.verdict for row in run_url_rules(spark, [(1, "http://a.net/")], [])
    ] == ["allow"]
    assert (
        run_url_rules(spark, [], jobs.URL_RULES) == run_url_rules(spark, [], []) == []
    )
