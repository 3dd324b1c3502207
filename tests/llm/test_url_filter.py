"""Test URL rules, canonicalization and the Bloom filter. All URLs are synthetic."""

import posixpath
from itertools import product
from urllib.parse import quote

import pytest
from pyspark.sql.functions import col, concat, lit

from orderloom.llm.bloom import BloomFilter
from orderloom.llm.url_filter import UrlRule, classify_urls
from orderloom.sources.tables import create_local_dataframe
from tests.llm.corpus import collect_by_id, make_pages


def run_url_filter(spark, urls, listed=(), rules=(), **options):
    block_list = create_local_dataframe(spark, "url string", [[url] for url in listed])
    pages_df = make_pages(
        spark, [(page_id, url, None) for page_id, url in enumerate(urls)]
    )
    result = collect_by_id(classify_urls(pages_df, block_list, rules, **options))
    return [result[page_id] for page_id in range(len(result))]


def test_extracts_host_path_and_canonical_url(spark):
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "example.com/a": ("", "", None),
        "file:///a": ("", "/a", None),
        "http://É.Example.COM": ("É.example.com", "", "É.example.com"),
        "https://u@www.a.test.:443//A/./b/": (
            "u@www.a.test.:443",
            "//A/./b/",
            "a.test/A/b",
        ),
        "http://a.test/?z=1&utm_source=x&a=2#c": ("a.test", "/", "a.test?a=2&z=1"),
        "http://a.test:8080?next=http://b.test/": (
            "a.test:8080",
            "",
            "a.test:8080?next=http://b.test/",
        ),
        "http://a.test#/x?y": ("a.test", "", "a.test"),
        f"http://a.test/{'x' * 100_000}": (
            "a.test",
            f"/{'x' * 100_000}",
            f"a.test/{'x' * 100_000}",
        ),
    }
    rows = run_url_filter(spark, cases, listed=[None, "", "example.com/a"])
    assert [(row.host, row.path, row.canonical_url) for row in rows] == list(
        cases.values()
    )
    assert {row.verdict for row in rows} == {"allow"}


def test_percent_encoding_and_dot_segment_normalization_match_stdlib(spark):
    paths = [
        "/x/" + "/".join(segments)
        for segments in product(["a", "...", "", ".", ".."], repeat=4)
    ]
    cases = {path: posixpath.normpath(path).rstrip("/") for path in paths}
    cases |= {
        f"/é%{byte:02x}y": f"/é{quote(bytes([byte]), safe='')}y" for byte in range(256)
    }
    cases |= {
        "/100%": "/100%",
        "/%zz%4": "/%zz%4",
        "/%2541": "/%2541",
        "/a" * 5000 + "/.." * 4999: "/a",
    }
    rows = run_url_filter(spark, [f"http://a.test{path}" for path in cases])
    assert [row.canonical_url for row in rows] == [
        f"a.test{path}" for path in cases.values()
    ]


def test_block_list_matches_equivalent_urls(spark):
    equivalent = [
        "/%6Fffer?id=1",
        "/x/../offer?%69d=1",
        "/x/%2e%2E/offer?id=%31&%75tm_source=x",
    ]
    different = ["/x%2F../offer?id=1", "/offer/..?id=1", "/offer?id=1%26utm_source=x"]
    rows = run_url_filter(
        spark,
        [f"http://spam.test{suffix}" for suffix in equivalent + different],
        ["http://spam.test/offer?id=1"],
    )
    assert [row.verdict for row in rows] == ["block"] * 3 + ["allow"] * 3


def test_applies_longest_matching_rule_and_falls_back_to_block_list(spark):
    rules = [
        UrlRule("allow", "com"),
        UrlRule("block", "example.com", "/en/"),
        UrlRule("allow", "www.example.com", "/en/"),
        UrlRule("allow", "a.org"),
        UrlRule("block", "org", "/ab"),
    ]
    cases = {
        "http://example.com/en/1": ("example.com/en/", "block"),
        "http://m.WWW.example.com/en/": ("www.example.com/en/", "allow"),
        "http://badexample.com/en/1": ("com/", "allow"),
        "http://example.com/EN/listed": ("com/", "allow"),
        "http://example.com": (None, "allow"),
        "http://a.org/ab": ("org/ab", "block"),
        "HTTPS://www.spam.test/offer/?ref=mail#top": (None, "block"),
        "http://spam.test/Offer": (None, "allow"),
    }
    listed = [
        "http://example.com/EN/listed",
        "http://spam.test/offer",
        "http://spam.test/offer",
    ]
    assert [
        (row.rule, row.verdict) for row in run_url_filter(spark, cases, listed, rules)
    ] == list(cases.values())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select(
        col("id"), concat(lit("a.test/"), "id").alias("key")
    )
    marked_df = BloomFilter.of(keys_df.where("id < 20000").select("key"), 20_000).mark(
        keys_df, "key", "hit"
    )
    true_positives, false_positives = marked_df.selectExpr(
        "count_if(hit AND id < 20000)", "count_if(hit AND id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives / 80_000 == pytest.approx(
        0.001, abs=0.0007
    )


def test_join_removes_false_positives_from_undersized_bloom_filter(
    spark, no_broadcasts, many_partitions
):
    urls = [f"http://a.test/{number}" for number in [*range(3000), *[0] * 1500]]
    rows = run_url_filter(spark, urls, listed=urls[:1000], bits_per_key=2)
    assert sum(row.possible_hit for row in rows[1000:3000]) > 500
    assert [row.listed for row in rows] == [True] * 1000 + [False] * 2000 + [
        True
    ] * 1500


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    pages_df = make_pages(
        spark, [(page_id, "http://a.test/", None) for page_id in (1, 1, None)]
    )
    assert [row.verdict for row in classify_urls(pages_df, pages_df).collect()] == [
        "block"
    ] * 3
    assert run_url_filter(spark, [], listed=["http://a.test/"]) == []
