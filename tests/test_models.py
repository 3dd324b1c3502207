"""Compare models with simple baselines on holdout orders, and check output shape on edge-case and empty tables."""

import datetime
import itertools

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from orderloom.models.returns import ReturnModel
from orderloom.models.segments import MEASURES, Segmentation
from orderloom.models.training import LogisticModel
from orderloom.plans import models
from orderloom.plans.inputs import load_dated_orders
from tests.helpers import (
    assert_same_rows,
    record,
    collect_sorted,
    run_named_query,
    stated_orders,
    to_pandas,
    write_tables,
)


def load_orders_with_age(data_dir):
    return stated_orders(data_dir).dropna(subset="age")


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_segments_are_kmeans_clusters_ordered_by_spend(spark, any_dir, tmp_path):
    segmented = models.customer_segments(spark, any_dir, str(tmp_path))
    measures = run_named_query("customer_rfm_scores", any_dir).select(
        ["customer_id", *MEASURES]
    )
    assert_same_rows(segmented.drop("segment").toArrow(), measures)
    assert collect_sorted(
        Segmentation.load(spark, str(tmp_path)).assign(segmented.drop("segment"))
    ) == collect_sorted(segmented)
    if measures.num_rows:
        customers = to_pandas(segmented)
        log_features = np.log1p(customers[list(MEASURES)])
        scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
        centroids = scaled.groupby(customers.segment).mean()
        nearest = (
            np.linalg.norm(
                scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
            ).argmin(axis=1)
            + 1
        )
        assert (
            list(centroids.index) == [1, 2, 3, 4, 5]
            and centroids.monetary.is_monotonic_increasing
        )
        assert (nearest == customers.segment).mean() >= 0.99


def test_segments_are_independent_of_partitioning(spark, small_dir, configure):
    expected = collect_sorted(models.customer_segments(spark, small_dir, seed=3))
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_sorted(models.customer_segments(spark, small_dir, seed=3)) == expected
    )


@pytest.mark.parametrize("quantities", [[1], [1, 1, 1, 9], [1] * 200 + [2, 3, 4, 9000]])
def test_fewer_than_k_distinct_points_get_one_segment_each(spark, tmp_path, quantities):
    records = [
        record(i, customer_id=f"C{i}", quantity=quantity)
        for i, quantity in enumerate(quantities)
    ]
    segmented = models.customer_segments(
        spark, write_tables(tmp_path, order_records=records)
    )
    expected = [
        (30.0 * quantity, segment)
        for segment, quantity in enumerate(sorted(set(quantities)), 1)
    ]
    assert (
        collect_sorted(segmented.select("monetary", "segment").distinct()) == expected
    )


def test_churn_model_meets_recency_baseline_and_is_calibrated(
    spark, any_dir, tmp_path, log
):
    orders = load_orders_with_age(any_dir)
    scored = to_pandas(
        models.churn_prediction(spark, any_dir, str(tmp_path))
    ).set_index("customer_id")
    recency = orders[orders.age >= 90].groupby("customer_id").age.min() - 90
    assert scored.index.is_unique and scored.recency_days.to_dict() == recency.to_dict()
    assert (
        scored.churned != scored.index.isin(orders[orders.age < 90].customer_id)
    ).all()
    assert scored.churn_probability.between(0, 1).all()
    assert (
        LogisticModel.load(spark, f"{tmp_path}/churn_model").weights
        and "area_under_roc" in log.text
    )
    if min(scored.churned.sum(), (~scored.churned).sum()) >= 400:
        baseline_auc = area_under_roc(scored.recency_days, scored.churned)
        assert area_under_roc(scored.churn_probability, scored.churned) >= baseline_auc
        assert abs(scored.churn_probability.mean() - scored.churned.mean()) <= 0.1


def test_return_model_meets_product_return_rate_baseline(spark, any_dir, tmp_path, log):
    orders = (
        load_orders_with_age(any_dir)
        .query("order_status in ['Delivered', 'Returned']")
        .set_index("record_id")
    )
    orders = orders.assign(
        returned=orders.order_status == "Returned", age=orders.age - orders.age.min()
    )
    train = orders[orders.age >= 90]
    holdout = orders[orders.age < 90]
    scored = to_pandas(
        models.return_risk_scores(spark, any_dir, str(tmp_path))
    ).set_index("record_id")
    assert (
        scored.index.is_unique
        and scored.returned.to_dict() == holdout.returned.to_dict()
    )
    assert (
        scored.return_probability.between(0, 1).all() and "area_under_roc" in log.text
    )

    input_df = load_dated_orders(
        spark, any_dir, "record_id", "product_id", "quantity", "discount"
    )
    rescored = to_pandas(
        ReturnModel.load(spark, f"{tmp_path}/return_model").score(input_df)
    ).set_index("record_id")
    assert np.allclose(
        rescored.return_probability[scored.index], scored.return_probability
    )
    if scored.returned.sum() >= 1000:
        rates = holdout.product_id.map(
            train.groupby("product_id").returned.mean()
        ).fillna(train.returned.mean())
        assert area_under_roc(
            scored.return_probability, scored.returned
        ) >= area_under_roc(rates, holdout.returned)


def test_rating_estimates_beat_product_mean_baseline(spark, any_dir):
    orders = stated_orders(any_dir).set_index("record_id")
    is_estimated = orders.rating.isna() | (orders.age < 90)
    train = orders[~is_estimated]
    holdout = orders[is_estimated].dropna(subset="rating")
    estimated = (
        to_pandas(models.rating_estimates(spark, any_dir))
        .set_index("record_id")
        .sort_index()
    )
    assert estimated.rating.equals(orders[is_estimated].rating.sort_index())
    assert estimated.estimated_rating.between(1, 5).all()
    if len(holdout) >= 1000:
        means = holdout.product_id.map(
            train.groupby("product_id").rating.mean()
        ).fillna(train.rating.mean())
        assert ((estimated.estimated_rating - estimated.rating) ** 2).mean() < (
            (means - holdout.rating) ** 2
        ).mean()


def test_forecast_beats_trailing_mean_baseline(spark, any_dir):
    orders = load_orders_with_age(any_dir)
    train = orders[orders.age >= 28]
    forecast = to_pandas(models.category_revenue_forecast(spark, any_dir)).set_index(
        ["category", "order_day"]
    )
    days = [
        orders.order_day.max() - datetime.timedelta(age)
        for age in range(28)
        if len(orders)
    ]
    assert sorted(forecast.index) == sorted(
        (category, day) for category in set(train.category) for day in days
    )

    actual = orders.groupby(["category", "order_day"]).revenue.sum().to_dict()
    trailing_revenue = train[train.age < 56].groupby("category").revenue.sum().to_dict()
    assert np.allclose(
        forecast.actual_revenue, [actual.get(key, 0) for key in forecast.index]
    )
    assert np.allclose(
        forecast.baseline_revenue,
        [trailing_revenue.get(category, 0) / 28 for category, _ in forecast.index],
    )
    assert (
        np.isfinite(forecast.forecast_revenue).all()
        and (forecast.forecast_revenue >= 0).all()
    )
    if len(train) >= 100_000:
        errors = forecast.sub(forecast.actual_revenue, axis=0).abs().sum()
        assert errors.forecast_revenue < errors.baseline_revenue


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, any_dir
):
    orders = load_orders_with_age(any_dir)
    train = orders[orders.age >= 90]
    holdout = orders[orders.age < 90]
    train_items, holdout_items = (
        df.groupby("customer_id").product_id.agg(set).to_dict()
        for df in (train, holdout)
    )
    popular = list(
        train.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recs_by_customer = {}
    for customer, *rec in collect_sorted(
        models.product_recommendations(spark, any_dir)
    ):
        recs_by_customer.setdefault(customer, []).append(rec)
    assert recs_by_customer.keys() == {
        customer
        for customer, products in train_items.items()
        if len(products) < len(popular)
    }

    hits = baseline_hits = 0
    known_products = set(popular)
    for customer, recs in recs_by_customer.items():
        ranks, products, scores = zip(*recs)
        best_sellers = list(
            itertools.islice(
                (
                    product
                    for product in popular
                    if product not in train_items[customer]
                ),
                5,
            )
        )
        assert ranks == tuple(range(1, len(best_sellers) + 1)) and list(
            scores
        ) == sorted(scores, reverse=True)
        assert len(
            known_products.intersection(products) - train_items[customer]
        ) == len(products)
        hits += not holdout_items.get(customer, set()).isdisjoint(products)
        baseline_hits += not holdout_items.get(customer, set()).isdisjoint(best_sellers)
    assert hits > baseline_hits or baseline_hits < 500


@pytest.mark.parametrize(
    ("plan", "held_out_days", "change", "columns"),
    [
        (
            models.churn_prediction,
            90,
            {"customer_id": "NEWCOMER"},
            ["customer_id", "churn_probability"],
        ),
        (
            models.return_risk_scores,
            90,
            {"order_status": "Returned"},
            ["record_id", "return_probability"],
        ),
        (
            models.rating_estimates,
            90,
            {"rating": 1.0},
            ["record_id", "estimated_rating"],
        ),
        (
            models.category_revenue_forecast,
            28,
            {"quantity": 99},
            ["category", "order_day", "forecast_revenue"],
        ),
        (
            models.product_recommendations,
            90,
            {"product_id": "NOVELTY"},
            ["customer_id", "rank", "product_id", "score"],
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, small_dir, tmp_path, plan, held_out_days, change, columns
):
    completed = load_orders_with_age(small_dir).query(
        "order_status in ['Delivered', 'Returned'] and rating > 0"
    )
    ages = completed.drop_duplicates("transaction_id").set_index("record_id").age
    is_held_out = (ages - ages.min() < held_out_days).to_dict()
    table = pq.read_table(f"{small_dir}/order_records.parquet")
    records = [row for row in table.to_pylist() if row["record_id"] in is_held_out]
    modified = [
        row | change if is_held_out[row["record_id"]] else row for row in records
    ]
    before, after = (
        plan(spark, write_tables(tmp_path / name, order_records=rows))
        .select(*columns)
        .toArrow()
        for name, rows in {"before": records, "after": modified}.items()
    )
    assert before.num_rows > 0
    assert_same_rows(after, before)


def write_orders_since(start_date, data_dir, folder):
    orders = pq.read_table(f"{data_dir}/order_records.parquet")
    pq.write_table(
        orders.filter(pc.field("date") >= start_date),
        f"{write_tables(folder)}/order_records.parquet",
    )
    return str(folder)


@pytest.mark.parametrize("first_day", ["2024-07-10", "2024-08-20"])
def test_churn_model_trains_on_short_history(
    spark, large_dir, tmp_path, log, first_day
):
    scored = to_pandas(
        models.churn_prediction(
            spark, write_orders_since(first_day, large_dir, tmp_path)
        )
    )
    assert abs(scored.churn_probability.mean() - scored.churned.mean()) <= 0.1
    baseline_auc = area_under_roc(scored.recency_days, scored.churned)
    assert area_under_roc(scored.churn_probability, scored.churned) > baseline_auc
    assert "WARNING" not in log.text


def test_forecast_beats_trailing_mean_with_partial_year_of_history(
    spark, large_dir, tmp_path, log
):
    forecast = to_pandas(
        models.category_revenue_forecast(
            spark, write_orders_since("2024-01-01", large_dir, tmp_path)
        )
    )
    errors = (
        forecast[["forecast_revenue", "baseline_revenue"]]
        .sub(forecast.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert (
        errors.forecast_revenue < errors.baseline_revenue
        and "yearly season" in log.text
    )


def test_forecast_extrapolates_trend(spark, tmp_path):
    days = [
        datetime.date(2024, 1, 1) + datetime.timedelta(n)
        for n in range(300)
        for _ in range(round(5 * 1.01**n))
    ]
    data_dir = write_tables(
        tmp_path, order_records=[record(n, date=str(day)) for n, day in enumerate(days)]
    )
    forecast = to_pandas(models.category_revenue_forecast(spark, data_dir)).sort_values(
        "order_day"
    )
    weekly_revenue = forecast.forecast_revenue.to_numpy().reshape(4, 7).sum(axis=1)
    assert (
        np.diff(weekly_revenue) > 0
    ).all() and weekly_revenue.sum() > forecast.baseline_revenue.sum()


@pytest.mark.parametrize("plan", [models.churn_prediction, models.return_risk_scores])
def test_warns_on_insufficient_training_data(spark, tmp_path, log, plan):
    plan(
        spark,
        write_tables(tmp_path, order_records=[record(1, date="2023-01-01"), record(2)]),
    )
    assert "WARNING" in log.text
