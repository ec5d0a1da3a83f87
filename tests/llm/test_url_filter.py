import re

import duckdb
import pytest

from recallhouse import plain_sql
from recallhouse.llm import queries
from recallhouse.llm.url_filter import drop_blocked, classify_urls
from tests.comparing import assert_same_table, rows
from tests.llm.corpora import create_df, get_executed_plan

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs with their expected host, path, rule and verdict under the sample rules.
CASES = [
    (
        "http://A.Example.NET/en/X?q#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.com/de/#x", "example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("x://É.org/fr/a://b.net/\nc", "É.org", "/fr/a://b.net/\nc", "org/fr/", "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("file:///net/", "", "/net/", None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (
        f"a://{'b.' * 9999}net{'/c' * 99999}",
        f"{'b.' * 9999}net",
        "/c" * 99999,
        "net/",
        "block",
    ),
]


def test_sample_verdicts_match_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/sf0.1/pages.parquet").create_view("pages")
    result_df = queries.url_verdicts(spark, f"{data_dir}/sf0.1")
    expected = connection.sql(
        plain_sql.build_statement("url_verdicts")
    ).to_arrow_table()
    assert_same_table(result_df.toArrow(), expected)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian|html", get_executed_plan(result_df)
    )


def test_handles_edge_case_urls_null_ids_and_duplicates(spark):
    pages = [(n, case[0]) for n, case in enumerate(CASES)] * 2 + [(None, CASES[0][0])]
    classified_df = classify_urls(
        create_df(spark, pages, PAGES_SCHEMA), spark.sql(queries.URL_RULES)
    )
    expected = [(n, *case) for n, case in enumerate(CASES)] + [(None, *CASES[0])]
    assert (
        rows(classified_df, "page_id", "url", "host", "path", "rule", "verdict")
        == expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_handles_prefix_collisions_ties_and_edge_case_rules(spark):
    rules = [(f"h{n}.test", "/", "block") for n in range(0, 1200, 2)]
    rules += [("a.tie", "/", "allow"), ("tie", "/xy", "block"), ("Both", "ad", "allow")]
    rules += [("both", "/ad", "block"), ("all", None, "block"), (None, "/", "block")]
    rules += [("tie", "/xyz", None)]
    urls = [f"http://h{n}.test/" for n in range(40)] + [
        "a://a.tie/xyz",
        "a://both/ads",
        "a://all",
    ]
    pages_df = create_df(spark, list(enumerate(urls)), PAGES_SCHEMA)
    classified_df = classify_urls(
        pages_df, create_df(spark, rules, RULES_SCHEMA), prefix_bytes=1
    )
    verdicts = [verdict for _, verdict in rows(classified_df, "page_id", "verdict")]
    assert verdicts == ["block", "allow"] * 20 + ["allow", "block", "block"]


def test_filter_preserves_columns_and_duplicates(spark):
    pages_df = create_df(
        spark,
        [(1, "a://x.net/"), (2, None), (2, None), (1, "a://x.org/")],
        PAGES_SCHEMA,
    )
    allowed_df = drop_blocked(pages_df, spark.sql(queries.URL_RULES))
    assert allowed_df.columns == pages_df.columns
    assert rows(allowed_df, "page_id", "url") == [
        (1, "a://x.org/"),
        (2, None),
        (2, None),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            create_df(spark, [], PAGES_SCHEMA), spark.sql(queries.URL_RULES)
        ).count()
        == 0
    )
    classified_df = classify_urls(
        create_df(spark, [(1, "a://b/")], PAGES_SCHEMA),
        create_df(spark, [], RULES_SCHEMA),
        "block",
    )
    assert rows(classified_df, "rule", "verdict") == [(None, "block")]
