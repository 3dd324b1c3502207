"""Compare distributed operators with brute-force results, using low thresholds to exercise large-data code paths."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead, row_number, spark_partition_id

from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import find_frequent_pairs
from orderloom.operators.itemsets import find_frequent_itemsets
from orderloom.operators.joins import join_lookup
from orderloom.operators.ordering import order_within_groups, with_global_position
from orderloom.operators.periods import build_validity_periods
from orderloom.operators.quantiles import compute_medians
from orderloom.sources.tables import create_local_dataframe
from tests.helpers import collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_df(num_rows=1500):
    """Return (id, key, value) tuples. About half share a hot key, a sixth have a null key, and some values are null."""
    rng = random.Random(3)
    keys = (
        rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(9)}", f"k{row_id}"])
        for row_id in range(num_rows)
    )
    return [
        (row_id, key, rng.choice([None, 1, 1, 1, 2, 70]))
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture
def skewed(spark):
    return create_local_dataframe(
        spark, "id bigint, key string, value bigint", make_skewed_df()
    )


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("by", [["key"], []])
def test_partitioned_scan_matches_window_functions(skewed, by):
    scanned = order_within_groups(skewed, [desc("id")], by).scan(
        running={"place": "1", "so_far": "value"},
        total={"whole": "value"},
        previous={"before": "value"},
        following={"after": "value"},
    )
    window = Window.partitionBy(*by).orderBy(desc("id"))
    expected = skewed.select(
        "*",
        row_number().over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*by)),
        lag("value").over(window),
        lead("value").over(window),
    )
    assert collect_sorted(scanned.rows) == collect_sorted(expected)


def test_global_positions_are_contiguous_across_partitions(skewed):
    numbered = with_global_position(skewed, [desc("id")]).select("id", "position")
    assert collect_sorted(numbered) == [
        (row_id, 1500 - row_id) for row_id in range(1500)
    ]


def test_scan_spreads_hot_key_across_partitions(skewed, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    assert (
        max_partition_size(
            order_within_groups(skewed, ["id"], ["key"])
            .scan(running={"n": "1"})
            .rows.where("n > 0")
        )
        < 100
    )


def test_validity_periods_of_hot_key_span_partitions(skewed):
    expected = []
    for key, history in grouped(make_skewed_df()).items():
        runs = [
            list(run) for _, run in itertools.groupby(history, key=lambda row: row[1])
        ]
        for i, run in enumerate(runs):
            previous_value = runs[i - 1][0][1] if i else None
            valid_to = runs[i + 1][0][0] if i + 1 < len(runs) else None
            expected.append(
                (key, i + 1, run[0][1], previous_value, run[0][0], valid_to, len(run))
            )
    assert Counter(
        collect_sorted(build_validity_periods(skewed, "key", "value", "id", ["id"]))
    ) == Counter(expected)


def test_medians_are_exact(skewed):
    expected = {
        key: statistics.median(row_id % 97 for row_id, _ in rows)
        for key, rows in grouped(make_skewed_df()).items()
    }
    assert (
        dict(
            compute_medians(
                skewed.selectExpr("key", "id % 97 AS x"), "x", ["key"]
            ).collect()
        )
        == expected
    )


def grouped(rows):
    groups = defaultdict(list)
    for row_id, key, value in rows:
        groups[key].append((row_id, value))
    return groups


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, no_broadcasts, how):
    lookup = create_local_dataframe(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d")],
    )
    assert collect_sorted(join_lookup(skewed, lookup, ["key"], how)) == collect_sorted(
        skewed.join(lookup, "key", how)
    )


def test_salted_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, configure, no_broadcasts
):
    configure({"spark.sql.shuffle.partitions": "32"})
    joined = join_lookup(
        skewed, create_local_dataframe(spark, "key string", [("hot",)]), ["key"], "left"
    )
    assert max_partition_size(joined) < 200


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 950)),
        (2000, 2001),
        (2001, 2000),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(500, 600)) for _ in range(120)]
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    assert collect_sorted(
        connected_components(create_local_dataframe(spark, "a int, b int", edges))
    ) == sorted(labels.items())


def make_baskets():
    """Return small baskets of correlated items, plus two baskets containing all or nearly all items."""
    rng = random.Random(5)
    items = [f"i{i:02d}" for i in range(12)]
    small_baskets = [
        set(rng.sample(items[:5] if i % 2 else items, rng.randint(1, 5)))
        for i in range(300)
    ]
    return [*small_baskets, {*items, "rare", "rarer"}, {*items[1:], "rare", "rarer"}]


def make_basket_items_df(spark):
    rows = [
        (f"b{i}", item) for i, basket in enumerate(make_baskets()) for item in basket
    ]
    return create_local_dataframe(spark, "basket string, item string", rows)


@pytest.mark.parametrize(("min_shared", "block_items"), [(1, 100), (2, 4), (3, 5)])
def test_frequent_pairs_match_brute_force_counts(spark, min_shared, block_items):
    item_counts = Counter(item for basket in make_baskets() for item in basket)
    pair_counts = Counter(
        pair
        for basket in make_baskets()
        for pair in itertools.combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    ]
    assert collect_sorted(
        find_frequent_pairs(
            make_basket_items_df(spark), min_shared, block_items, shard_rows=200
        )
    ) == sorted(expected)


@pytest.mark.parametrize("shard_rows", [10_000, 100])
def test_frequent_itemsets_are_complete_and_exact(spark, shard_rows):
    counts = Counter(
        itemset
        for basket in make_baskets()
        for size in range(1, len(basket) + 1)
        for itemset in itertools.combinations(sorted(basket), size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 31
    )
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert (
        collect_sorted(
            find_frequent_itemsets(make_basket_items_df(spark), 31, shard_rows)
        )
        == expected
    )
