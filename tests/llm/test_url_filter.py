"""Test URL rules, canonicalization and the Bloom filter. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.support import collect_by_key
from wardmetrics.llm.url_filter import (
    ALLOW,
    BLOCK,
    BlockedBloomFilter,
    UrlRule,
    filter_urls,
    flag_listed_urls,
)
from wardmetrics.operators.frames import literal_table


def make_urls_df(spark, urls):
    return literal_table(spark, zip(urls), "url string")


def test_longest_matching_rule_applies_with_blocklist_fallback(spark):
    rules = [UrlRule(BLOCK, "net"), UrlRule(ALLOW, "example.net", "/en/")]
    expected = {
        "HTTP://WWW.Example.NET/en/x?q#f": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://a.net?u=http://b.net/": ("a.net", "", None, ALLOW),
        "x://É.planet/\n": ("É.planet", "/\n", None, ALLOW),
        "a.net/x": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "ftp://www.b.org:80/a/?y=2&utm_id=3&x=1#top": (
            "www.b.org:80",
            "/a/",
            None,
            BLOCK,
        ),
        "https://b.org/a?x=1": ("b.org", "/a", None, ALLOW),
    }
    blocklist_df = make_urls_df(
        spark, ["https://B.org/a/index.html?x=1&y=2", "http://example.net/en/x?q", None]
    )
    result_df = filter_urls(make_urls_df(spark, expected), blocklist_df, rules)
    assert (
        collect_by_key(result_df, "url", "host", "path", "rule", "verdict") == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(22_000).withColumn("key", col("id").cast("string"))
    bloom = BlockedBloomFilter.build(keys_df.filter("id < 2000"), 16, 1 << 20)
    matched_ids = {
        row.id
        for row in bloom.probe(keys_df, col("key"), "passes").filter("passes").collect()
    }
    assert matched_ids >= set(range(2000)) and len(matched_ids) < 2100


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20], ids=["saturated", "roomy"])
def test_join_removes_false_positives(spark, capsys, max_filter_bytes):
    pages_df = spark.range(3000).withColumn("url", concat(lit("http://a.org/"), "id"))
    flagged_df = flag_listed_urls(
        pages_df, pages_df.filter("id % 3 = 0"), max_filter_bytes=max_filter_bytes
    )
    assert collect_by_key(flagged_df, "id", "listed") == {
        i: i % 3 == 0 for i in range(3000)
    }
    flagged_df.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Python" not in plan
