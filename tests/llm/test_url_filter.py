"""Tests for URL rules and their propagation across aliases. All URLs and pages are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tapefit.functions.literals import create_local_dataframe
from tapefit.llm import queries, urls
from tapefit.llm.url_filter import apply_url_rules
from tests.llm.support import (
    get_physical_plan,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, pages, rules=None, redirects=None):
    pages_df = create_local_dataframe(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    rules = (
        spark.sql(queries.URL_RULES)
        if rules is None
        else create_local_dataframe(spark, rules, RULES_SCHEMA)
    )
    redirects = redirects and create_local_dataframe(
        spark, redirects, "source string, target string"
    )
    conflicting_df = with_conflicting_columns(
        pages_df, "host", "path", "rule", "verdict", "address"
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            apply_url_rules(conflicting_df, with_conflicting_columns(rules), redirects)
        )
    ]


def make_canonical_link_html(target):
    return f'<head><link href="{target}" rel="canonical"></head>'


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/y#z": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=http://b.net/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.example.com/de/\nx": (
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "file:///net/": ("", "/net/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, [(url, None) for url in cases]) == [
        (*row, None) for row in cases.values()
    ]


def test_blocks_propagate_across_aliases_and_allow_rules_take_precedence(spark):
    meta_refresh = (
        "<META content='0; URL=//blocked.net/x?a=1&amp;b=2' HTTP-EQUIV=Refresh>"
    )
    ignored_link = make_canonical_link_html("http://blocked.net/")
    cases = [
        ("http://a.com/1", make_canonical_link_html("../two/./2"), "block", "net/"),
        ("https://A.com/two/2#top", "<p>" * 100_000 + meta_refresh, "block", "net/"),
        ("http://c.com/", "", "block", "net/"),
        ("http://d.net/", make_canonical_link_html("http://e.com/"), "block", None),
        ("http://e.com/", make_canonical_link_html("/"), "block", "net/"),
        ("http://e.com/?other", "", "allow", None),
        ("http://f.net/", make_canonical_link_html("http://g.org/fr/"), "block", None),
        ("http://g.org/fr/", "", "allow", None),
        (
            "http://h.com/",
            make_canonical_link_html("http://f.net/"),
            "allow",
            "org/fr/",
        ),
        (
            "http://i.com/",
            f"<!-- {ignored_link} --><script>{ignored_link}</script>",
            "allow",
            None,
        ),
        (
            "http://j.com/",
            '<link rel="icon" href="http://blocked.net/">',
            "allow",
            None,
        ),
        ("no address", ignored_link, "allow", None),
    ]
    redirects = [
        ("http://c.com/", "http://unfetched.com/"),
        (None, "http://blocked.net/"),
    ]
    redirects += [("http://unfetched.com/", "https://blocked.net/x?a=1&b=2")]
    actual = run_url_filter(spark, [case[:2] for case in cases], redirects=redirects)
    assert [row[3:] for row in actual] == [case[2:] for case in cases]


@pytest.mark.parametrize(
    ("reference", "address"),
    [
        ("g", "://a/b/c/g"),
        ("../../../g/?x=/../", "://a/g/?x=/../"),
        ("..", "://a/b/"),
        ("?y", "://a/b/c/d?y"),
        ("#s", "://a/b/c/d?q"),
        ("/g#s", "://a/g"),
        ("HTTPS://B/C", "://b/C"),
        ("mailto:someone", None),
    ],
)
def test_references_resolve_against_base_url(spark, reference, address):
    resolved = urls.resolve_url(lit("http://a/b/c/d?q"), lit(reference))
    assert spark.range(1).select(resolved).first()[0] == address


def test_handles_tied_invalid_and_missing_rules(spark):
    pages = [("http://a.b.com/x/y", "")]
    rules = [
        ("b.com", "/x/", "block"),
        ("A.b.com", "/", "allow"),
        ("a.b.com", "/x/y", "maybe"),
    ]
    rules += [(None, "/x/y", "block"), ("a.b.com", None, "block"), rules[0]]
    assert run_url_filter(spark, pages, rules)[0][2:4] == ("a.b.com/", "allow")
    assert run_url_filter(spark, pages, [])[0][2:4] == (None, "allow")
    assert run_url_filter(spark, []) == []


def test_preserves_duplicate_rows_and_null_ids(spark):
    pages_df = create_local_dataframe(
        spark, [(1, "x://a.net/", ""), (None, "x://a.net/", "")] * 2, PAGES_SCHEMA
    )
    verdicts_df = apply_url_rules(pages_df, spark.sql(queries.URL_RULES)).select(
        "page_id", "verdict"
    )
    assert (
        collect_sorted_tuples(verdicts_df) == [(1, "block")] * 2 + [(None, "block")] * 2
    )


def test_query_applies_rules_without_python_udfs(spark, sample_data, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = queries.page_url_verdicts(spark, sample_data)
    plans.append(get_physical_plan(result_df))
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian", "".join(plans))

    rules = spark.sql(queries.URL_RULES).collect()
    expected = []
    for page in (
        queries.read_table(spark, sample_data, "pages").orderBy("page_id").collect()
    ):
        host, path = re.search("://([^/?#]*)([^?#]*)", page.url).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in rules
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page.page_id, host.lower(), path, *longest_match, None))
    assert collect_sorted_tuples(result_df) == expected
