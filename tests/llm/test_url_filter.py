"""Tests for URL filtering by site rules and the term blocklist. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, when

from questlens.llm.queries import SITE_RULES, url_verdicts
from questlens.llm.url_filter import TermBlocklist, classify_urls
from tests.compare import assert_same_table
from tests.llm.helpers import collect_by_key, make_df, run_sql_file

PAGES_SCHEMA = "page_id long, url string"


def run_url_filter(spark, urls, *args):
    rows = collect_by_key(
        classify_urls(make_df(spark, list(enumerate(urls)), PAGES_SCHEMA), *args),
        "page_id",
    )
    return {url: rows[page_id] for page_id, url in enumerate(urls)}


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "ftp://M.Example.ORG/en/12?x#y": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://porn.example.org/de/": ("porn.example.org", "/de/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x://É.com/de/http://b.org/": (
            "É.com",
            "/de/http://b.org/",
            "com/de/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(spark, list(expected), SITE_RULES)
    columns = ("host", "path", "rule", "verdict")
    assert {
        url: tuple(row[name] for name in columns) for url, row in rows.items()
    } == expected


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://a.test/XXX2": "block",
        "http://a.test/%70orn": "block",
        "http://online-casino.test/": "block",
        "http://onlinecasino.test/": "block",
        "http://casino.test/?q=win": "block",
        "http://a.test/" + "b/" * 200_000 + "xxx": "block",
        "http://essex.test/specialist/alphabets": "allow",
        "http://casino.test/casino/casino": "allow",
        "http://free.test/cheap": "allow",
    }
    rows = run_url_filter(spark, list(expected))
    assert [row["verdict"] for row in rows.values()] == list(expected.values())
    blocked = rows["http://casino.test/?q=win"]
    assert (blocked["strict_hits"], blocked["soft_hits"], blocked["soft_weight"]) == (
        0,
        2,
        1.0,
    )
    assert blocked["terms"] == ["casino", "win"]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    pages_df = make_df(spark, [(None, "http://xxx.test/")] * 2, PAGES_SCHEMA)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "judgement"], lit(1))
    )
    assert (
        classify_urls(pages_df).select("page_id", "verdict").collect()
        == [(None, "block")] * 2
    )
    assert classify_urls(pages_df, {}, TermBlocklist((), {})).first().verdict == "allow"
    assert classify_urls(pages_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="allow"):
        classify_urls(pages_df, {"test/": "deny"})


def test_url_verdicts_query_matches_reference_sql(spark, sample_dir):
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("rule_verdict")
    result_df = url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_same_table(
        result_df.toArrow(), run_sql_file("url_rules", sample_dir, "pages")
    )
