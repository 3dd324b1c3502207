"""Test that sketch and sample estimates match exact results within their error bounds."""

import itertools
import math

import numpy as np
import pytest

from orderloom.analytics import estimates
from orderloom.plans import analytics
from orderloom.plans.inputs import load_orders
from tests.helpers import collect_sorted, stated_orders, to_pandas


def test_unique_customers_are_within_five_percent(spark, any_dir, tmp_path):
    orders = stated_orders(any_dir)
    customers_by_group = {}
    for month, category, customer in zip(
        orders["date"], orders.category, orders.customer_id
    ):
        for group_key in itertools.product([month[:7], None], [category, None]):
            customers_by_group.setdefault(group_key, []).append(customer)

    estimated = collect_sorted(
        analytics.approx_unique_customers(spark, any_dir, str(tmp_path))
    )
    assert len(estimated) == len(customers_by_group)
    for month, category, count, unique_customers in estimated:
        assert count == len(customers_by_group[month, category])
        assert unique_customers == pytest.approx(
            len(set(customers_by_group[month, category])), rel=0.05, abs=3
        )
    assert (
        spark.read.parquet(f"{tmp_path}/customer_sketches")
        .where("length(sketch) > 17000")
        .isEmpty()
    )


def test_quantiles_are_observed_revenues_within_rank_error(spark, any_dir):
    orders = stated_orders(any_dir)
    sorted_revenues = {
        category: np.sort(group.revenue)
        for category, group in orders.groupby("category")
    }
    sorted_revenues |= {None: np.sort(orders.revenue)} if sorted_revenues else {}
    estimated = collect_sorted(analytics.approx_order_value_quantiles(spark, any_dir))
    assert {row[:2] for row in estimated} == set(
        itertools.product(sorted_revenues, [25, 50, 75, 90, 99])
    )
    for category, percentile, count, revenue in estimated:
        ranks = (
            np.flatnonzero(
                np.isclose(sorted_revenues[category], revenue, rtol=1e-14, atol=0)
            )
            + 1
        )
        assert count == len(sorted_revenues[category])
        assert np.abs(ranks - percentile * count / 100).min() <= 0.001 * count + 1


def test_quantiles_stay_accurate_after_tree_merge_of_full_sketches(spark, monkeypatch):
    monkeypatch.setattr(estimates, "_PARTITIONS_PER_MERGE", 4)
    category = "IF(id < 2000000, 'cheap', 'dear') AS category"
    orders = spark.range(3_000_000, numPartitions=24).selectExpr(
        category, "id + 1 AS revenue"
    )
    ranges = {
        "cheap": (0, 2_000_000),
        "dear": (2_000_000, 1_000_000),
        None: (0, 3_000_000),
    }
    estimated = estimates.order_value_quantiles(orders).collect()
    assert len(estimated) == 15
    for category, percentile, count, revenue in estimated:
        offset, size = ranges[category]
        assert (
            count == size
            and abs(revenue - offset - percentile * size / 100) <= 0.001 * size
        )


def test_finds_all_heavy_hitters_with_bounded_count_error(spark, any_dir):
    orders = stated_orders(any_dir)
    exact_counts = (
        orders.melt(value_vars=["product_name", "customer_id", "city"])
        .value_counts()
        .to_dict()
    )
    heavy_hitters = {
        (row.dimension, row.value): row
        for row in analytics.approx_heavy_hitters(spark, any_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(orders)
    } <= heavy_hitters.keys()
    for key, row in heavy_hitters.items():
        assert row.total_orders == len(orders) and exact_counts[key] >= 0.004 * len(
            orders
        )
        assert abs(row.approx_count - exact_counts[key]) <= 0.001 * len(orders)


def test_heavy_hitters_stay_accurate_when_sketch_exceeds_capacity(spark):
    city_expr = "CASE WHEN id < 2000 THEN 'early' WHEN id >= 398401 THEN 'too rare' ELSE string(id) END AS city"
    [heavy_hitter] = estimates.heavy_hitters(
        spark.range(400_000, numPartitions=3).selectExpr(city_expr), ["city"]
    ).collect()
    assert (
        heavy_hitter.value == "early" and abs(heavy_hitter.approx_count - 2000) <= 400
    )


def test_stratified_sample_covers_each_category_and_estimates_revenue(spark, any_dir):
    orders = stated_orders(any_dir).set_index("record_id")
    sampled_orders = to_pandas(analytics.weighted_order_sample(spark, any_dir))
    sample = sampled_orders.astype({"revenue": float}).set_index("record_id")
    assert sample.index.is_unique and np.allclose(
        sample.revenue, orders.revenue[sample.index]
    )
    for category, group in orders.groupby("category"):
        group_sample = sample[sample.category == category]
        fraction = min(1, max(0.1, 200 / len(group)))
        assert group_sample.index.isin(group.index).all() and np.allclose(
            group_sample.weight, 1 / fraction
        )
        assert abs(len(group_sample) - len(group) * fraction) <= 6 * math.sqrt(
            len(group) * fraction * (1 - fraction)
        )
        tolerance = (
            6 * math.sqrt((group.revenue**2).sum() * (1 - fraction) / fraction)
            + group.revenue.max()
        )
        assert (
            abs(
                (group_sample.weight * group_sample.revenue).sum() - group.revenue.sum()
            )
            <= tolerance
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    orders = load_orders(spark, small_dir, "record_id", "category", "revenue")
    baseline, repartitioned, other_seed = (
        collect_sorted(estimates.weighted_sample(df, 0.2, seed, min_expected=5))
        for df, seed in [(orders, 1), (orders.repartition(5), 1), (orders, 2)]
    )
    assert baseline == repartitioned != other_seed
