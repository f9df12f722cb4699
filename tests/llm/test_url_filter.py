import pytest
from pyspark.sql.functions import format_string, lit

from streamtally.llm.common.bloom import BlockedBloomFilter
from streamtally.llm.common.urls import canonical_url
from streamtally.llm.url_filter import SiteRule, classify_urls
from tests.support import bag, create_df, get_physical_plan

# All URLs and credentials in this module are synthetic test data.
SITE_RULES = [
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "a.example.net", "/e"),
]


def create_url_df(spark, urls):
    return create_df(spark, [(url,) for url in urls], "url string")


def test_canonical_url_normalizes_url_variants(spark):
    expected = {
        "HTTPS://user:pw@WWW.Example.org.:443/A/b/": "example.org/A/b",
        "http://example.org/a?z=1&utm_source=x&a=2#top": "example.org/a?a=2&z=1",
        "http://m.example.org?gclid=1": "example.org",
        "http://m.org:8080/#?a=1": "m.org:8080",
        "http://É.example.org/x?next=http://y": "É.example.org/x?next=http://y",
        "example.org/x": None,
        "file:///x": None,
        None: None,
    }
    assert (
        dict(
            create_url_df(spark, expected).select("url", canonical_url("url")).collect()
        )
        == expected
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    long_path = "/" + "x" * 200_000
    expected = [
        (
            "http://B.Example.NET/en/1?q#f",
            "b.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (
            "http://a.example.net/en/1",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block"),
        ("http://example.net?x=/", "example.net", "", None, "allow"),
        ("https://www.example.org/bad/", "www.example.org", "/bad/", None, "block"),
        ("https://www.example.org/bad/", "www.example.org", "/bad/", None, "block"),
        (f"x://y{long_path}", "y", long_path, None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_url_df(spark, [row[0] for row in expected])
    pages_df = pages_df.withColumns({"listed": lit("x"), "HOST": lit(1)})
    blocklist = [
        "http://example.org/bad",
        "http://example.org/bad#2",
        "http://b.example.net/en/1?q",
    ]
    classified_df = classify_urls(
        pages_df, create_url_df(spark, [*blocklist, None, ""]), SITE_RULES
    )
    assert bag(classified_df.select("url", "host", "path", "rule", "verdict")) == bag(
        expected
    )


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20])
def test_bloom_filter_false_positives_do_not_affect_result(spark, filter_bytes):
    pages_df = spark.range(3000).withColumn(
        "url", format_string("http://example.org/%d", "id")
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id < 1000"), filter_bytes=filter_bytes
    )
    assert "ShuffledHashJoin" in get_physical_plan(classified_df)
    assert bag(classified_df.select("id", "listed")) == bag(
        (page_id, page_id < 1000) for page_id in range(3000)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(spark.range(20_000), "id")
    candidates_df = spark.range(120_000).filter(bloom.might_contain("id"))
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert candidates_df.count() < 20_000 + 300


def test_handles_empty_inputs(spark):
    urls_df = create_url_df(spark, ["http://example.org/"])
    empty_df = create_url_df(spark, [])
    assert [row.verdict for row in classify_urls(urls_df, empty_df).collect()] == [
        "allow"
    ]
    assert classify_urls(empty_df, urls_df, SITE_RULES).collect() == []
