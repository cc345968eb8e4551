"""Test Bloom filter cascades and URL classification. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from marginwise.errors import InputError
from marginwise.llm.bloom import BloomFilter, FilterCascade
from marginwise.llm.queries import URL_RULES
from marginwise.llm.url_filter import build_domain_blocklist, classify_urls
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_pages_df
from tests.physical_plans import get_physical_plan

LONG_HOST = "a." * 50_000 + "example.org"
CASES = [
    ("https://example.org/es/1", "example.org", "/es/1", "example.org/es/", "block"),
    (
        "http://A.Example.ORG/en/12?x#y",
        "a.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://É.net/r/http://x.com/de/", "É.net", "/r/http://x.com/de/", None, "allow"),
    (
        "http://m.free-bets.example.com/fr/",
        "m.free-bets.example.com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
    (
        "http://m.free-bets.example.com/en/",
        "m.free-bets.example.com",
        "/en/",
        None,
        "block",
    ),
    (
        "http://alphabets.example.com/en/",
        "alphabets.example.com",
        "/en/",
        None,
        "allow",
    ),
    (f"x://{LONG_HOST}/es/\n", LONG_HOST, "/es/\n", "example.org/es/", "block"),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("keys_per_pass", [3, 1000])
def test_applies_longest_matching_rule_then_falls_back_to_blocklist(
    spark, keys_per_pass
):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages_df = make_pages_df(spark, [(page_id, case[0]) for page_id, case in cases])
    classified_df = classify_urls(
        pages_df, spark.sql(URL_RULES), build_domain_blocklist(pages_df), keys_per_pass
    )
    assert_rows_equal(classified_df, [(page_id, *case[1:]) for page_id, case in cases])
    assert not any(
        keyword in get_physical_plan(classified_df)
        for keyword in ("Join", "Python", "Arrow")
    )


def test_handles_conflicting_and_edge_case_rules(spark):
    rules = spark.sql(
        "VALUES ('allow', 'A.net', NULL), ('block', 'a.net', ''), ('block', NULL, '/') "
        "AS rules(verdict, host, path)"
    )
    pages_df = make_pages_df(spark, [(1, "http://a.net"), (2, "file:///x")])
    classified_df = classify_urls(pages_df, rules).select("page_id", "rule", "verdict")
    assert_rows_equal(classified_df, [(1, "a.net", "block"), (2, None, "allow")])
    assert_rows_equal(
        classify_urls(pages_df, rules.limit(0)).select("verdict"), [("allow",)] * 2
    )
    assert classify_urls(make_pages_df(spark, []), rules).isEmpty()
    with pytest.raises(InputError):
        classify_urls(pages_df, rules.withColumn("verdict", lit("deny")))


def test_bloom_filter_has_no_false_negatives_and_expected_false_positive_rate(spark):
    might_contain_id = BloomFilter.of(spark.range(5_000), 5_000, 0.01).might_contain(
        col("id")
    )
    assert spark.range(5_000).filter(~might_contain_id).isEmpty()
    assert 50 < spark.range(5_000, 15_000).filter(might_contain_id).count() < 200


def test_cascade_of_high_error_rate_filters_is_exact_over_its_universe(spark):
    universe = spark.range(6_000)
    cascade = FilterCascade.of(spark.range(0, 9_000, 3), universe, error_rate=0.1)
    assert len(cascade.levels) > 3
    assert_rows_equal(
        universe.filter(cascade.contains(col("id"))), zip(range(0, 6_000, 3))
    )
