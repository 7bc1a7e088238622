"""Tests that hash-based URL matching selects the same rule as a direct comparison."""

from collections import Counter
from itertools import product

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    collect_row_counts,
    stored,
    table,
    add_passthrough_columns,
)
from tests.plans import get_plan_operators
from wattline.errors import InvalidInputError
from wattline.llm import queries, queries_sql
from wattline.llm.url_filter import drop_blocked, classify_urls, create_rule_table

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_query_matches_sql_without_python_udfs(spark, sample):
    result = queries.url_verdicts(spark, sample.path)
    expected = run_sql(
        queries_sql.URL_VERDICTS, sample.path, pages=stored(sample.path, "pages")
    )
    assert {"allow", "block"} == set(expected["verdict"].to_pylist())
    assert not [
        name
        for name in get_plan_operators(result)
        if "Python" in name or "Nested" in name
    ]
    assert_same_rows(result, expected)


def test_parses_and_matches_edge_case_urls(spark):
    long_path = "/es/" + "x" * 500_000
    cases = {
        "HTTP://A.Example.ORG/en/12?q=/es/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org": ("example.org", "", None),
        "http://example.org#/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "x://com/de/?u=http://a.org/": ("com", "/de/", "com/de/"),
        "http://É.com/fr/é\nx": ("É.com", "/fr/é\nx", "com/fr/"),
        "http://example.org" + long_path: ("example.org", long_path, "example.org/es/"),
        ":///de/": ("", "/de/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    result = classify_urls(
        table(spark, enumerate(cases), PAGES_SCHEMA),
        create_rule_table(spark, queries.URL_RULES),
    )
    assert {
        row.url: (row.host, row.path, row.rule) for row in result.collect()
    } == cases


@pytest.mark.parametrize(
    "options", [{}, {"prefix_bytes": 1}, {"prefix_bytes": 1, "max_broadcast_rules": 0}]
)
def test_many_rules_with_ties_and_colliding_prefixes(spark, options):
    hosts = [".".join(labels) for n in (1, 2, 3) for labels in product("abé", repeat=n)]
    paths = [
        "",
        *("/" + "".join(chars) for n in range(4) for chars in product("x/", repeat=n)),
    ]
    host_paths = list(product(hosts, paths))
    rules = [("allow", *host_path) for host_path in host_paths[7::5]] + [
        ("block", *host_path) for host_path in host_paths[9::7]
    ]

    def resolve_rule(host: str, path: str) -> tuple:
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[1] + r[2]), len(r[1]), r[0]),
            default=None,
        )
        return (
            (best_rule[1] + best_rule[2], best_rule[0])
            if best_rule
            else (None, "block")
        )

    pages = table(
        spark,
        enumerate(f"http://{host}{path}" for host, path in host_paths),
        PAGES_SCHEMA,
    )
    result = collect_by_id(
        classify_urls(pages, table(spark, rules * 2, RULES_SCHEMA), "block", **options),
        "page_id",
    )
    actual = [(result[i]["rule"], result[i]["verdict"]) for i in range(len(host_paths))]
    assert actual == [resolve_rule(*host_path) for host_path in host_paths]


def test_handles_nulls_duplicate_rows_and_column_collisions(spark):
    rows = [
        (1, "http://a/"),
        (1, "http://a/"),
        (1, "http://b/"),
        (None, "http://b/"),
        (None, None),
    ]
    pages = add_passthrough_columns(
        table(spark, rows, PAGES_SCHEMA), "host", "verdict", "page", "blocked"
    )
    rules = table(
        spark,
        [("block", "B", None), ("block", None, "/"), (None, "a", "/")],
        RULES_SCHEMA,
    )
    expected = Counter([(1, "allow"), (1, "block"), (None, "block"), (None, "allow")])
    assert (
        collect_row_counts(classify_urls(pages, rules), "page_id", "verdict")
        == expected
    )
    allowed_df = drop_blocked(pages, rules)
    assert collect_row_counts(allowed_df, "page_id", "url") == {
        (1, "http://a/"): 2,
        (None, None): 1,
    }
    assert_columns_preserved(allowed_df, pages, "host", "verdict", "page", "blocked")


def test_empty_tables(spark):
    assert classify_urls(
        table(spark, [], PAGES_SCHEMA), create_rule_table(spark, queries.URL_RULES)
    ).isEmpty()
    unmatched_df = classify_urls(
        table(spark, [(1, "http://a.org/")], PAGES_SCHEMA), create_rule_table(spark, [])
    )
    assert collect_row_counts(unmatched_df, "rule", "verdict") == {(None, "allow"): 1}


@pytest.mark.parametrize(
    "rule", [("deny", "a", "/"), ("block", "a/b", "/"), ("block", "a", "b")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(InvalidInputError):
        classify_urls(table(spark, [], PAGES_SCHEMA), create_rule_table(spark, [rule]))
