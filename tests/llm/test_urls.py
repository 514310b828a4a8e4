"""Tests that the hash-prefix join returns the same verdicts as brute-force URL rule matching."""

import itertools
import re
from collections import Counter

import pyarrow as pa
import pytest

from spokeledger.llm.queries import URL_RULES
from spokeledger.llm.urls import apply_url_rules, build_rule_table
from tests.llm.support import table, with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_as_dict,
    get_physical_plan,
    session_settings,
)

# Synthetic URLs and rules.
HOSTS = [
    "com",
    "example.com",
    "WWW.Example.com",
    "a.b.www.example.com",
    "notexample.com",
    "x.net",
]
HOSTS += ["example.com.", "example.com:80", "\u00c9.org", "", "." * 300 + "net"]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/a",
    "/en/a/b?x=/",
    "/es/1#/fr/",
    "?/en/",
    "/watch1",
]
PATHS += ["/fr/" * 2_000]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
URLS += [None, "", "example.com/en/", "://", "a?b://x.net/es/\nc://com/"]
EXTRA_RULES = [
    ("block", "x.net", "/wat"),
    ("block", "org", ""),
    ("allow", "x.net", "/e"),
    ("allow", "notexample.com", "/en/a/"),
    ("block", "notexample.com", "/en/a/"),
    *[("block", f"site{n}.example", "/") for n in range(150)],
]


def match_rules_by_brute_force(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def make_pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string())
    )


@pytest.mark.parametrize(
    ("rules", "prefix_bytes", "settings"),
    [
        (URL_RULES, 4, {}),
        ([*URL_RULES, *URL_RULES, *EXTRA_RULES], 1, LARGE_DATA_SETTINGS),
        ([], 4, {}),
    ],
    ids=["usual", "colliding prefixes", "no rules"],
)
def test_verdicts_match_brute_force(spark, rules, prefix_bytes, settings):
    rows = [*enumerate(URLS), (13, URLS[13]), (13, URLS[23]), (None, URLS[13])]
    invalid_rules = [("block", None, "/"), ("block", "", ""), (None, "com", "/en/a")]
    with session_settings(spark, settings):
        rules_df = build_rule_table(spark, [*rules, *invalid_rules])
        result_df = apply_url_rules(
            make_pages(spark, rows), rules_df, prefix_bytes=prefix_bytes
        )
        assert not re.findall(
            "Python|NestedLoop|Cartesian", get_physical_plan(result_df)
        )
        expected = Counter(
            (page_id, *match_rules_by_brute_force(url, rules)) for page_id, url in rows
        )
        assert Counter(map(tuple, result_df.collect())) == expected


def test_allowlist_blocks_unmatched_urls(spark):
    pages_df = make_pages(
        spark, [(1, "http://a.com/"), (2, "http://a.org/"), (3, None)]
    )
    result_df = apply_url_rules(
        pages_df, build_rule_table(spark, URL_RULES), default="block"
    )
    assert collect_as_dict(result_df, "page_id", "verdict") == {
        1: "allow",
        2: "block",
        3: "block",
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_url_rules(make_pages(spark, []), build_rule_table(spark, [])).collect()
        == []
    )
