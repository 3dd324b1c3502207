"""URL filtering with a small rule set and a block list of any size.

Most URLs aren't listed, and a broadcast Bloom filter of the block list rules out nearly all of them without
a shuffle. Only the possible hits are hash-joined against the list itself to remove false positives.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from orderloom.llm.bloom import BITS_PER_KEY, BloomFilter
from orderloom.llm.urls import canonical_url, extract_host, extract_path
from orderloom.operators.joins import join_lookup
from orderloom.workspace import materialize, materialize_with_aggregates


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Iterable[UrlRule] = (),
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Classify each ``url`` in ``pages`` as allowed or blocked. ``block_list`` also needs a ``url`` column.

    Returns ``page_id``, ``host``, ``path``, ``canonical_url``, the longest matching ``rule`` or null,
    ``possible_hit`` (Bloom filter match), ``listed`` (block list match) and ``verdict``. A matching rule takes
    precedence; otherwise only listed URLs are blocked. Block rules win ties between rules of equal length.

    A null URL or one without ``://`` has an empty host and path and is allowed. Such URLs and duplicates are
    ignored in the block list. Null or duplicate ids get no special handling, and empty input gives empty output.
    """
    url, join_key = col("url"), "canonical_url"
    entries = block_list.select(canonical_url(url).alias(join_key)).distinct().dropna()
    entries, entry_count = materialize_with_aggregates(entries, count(lit(1)))
    url_cols = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical_url(url).alias(join_key),
    )
    parsed = pages.select("page_id", *url_cols)
    probed = materialize(
        BloomFilter.of(entries, entry_count, bits_per_key).mark(
            parsed, join_key, "possible_hit"
        )
    )

    candidates = probed.where("possible_hit")
    misses = probed.where("NOT possible_hit")
    candidate_keys = candidates.select(join_key, lit(True).alias("listed")).distinct()
    matched_keys = entries.join(candidate_keys.hint("shuffle_hash"), join_key)
    checked = join_lookup(candidates, matched_keys, [join_key], "left").unionByName(
        misses, allowMissingColumns=True
    )
    with_rule = checked.withColumn("rule", _longest_rule(rules))
    return with_rule.selectExpr(
        "page_id",
        "host",
        "path",
        "rule.name AS rule",
        "coalesce(rule.verdict, IF(listed, 'block', 'allow')) AS verdict",
        join_key,
        "possible_hit",
        "listed IS NOT NULL AS listed",
    )


def _longest_rule(rules: Iterable[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
