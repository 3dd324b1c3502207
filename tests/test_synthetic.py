"""Tests for synthetic orders and injected corruption: row counts, distributions and seed determinism."""

import csv
import datetime
import io
import re
from collections import Counter

import pytest

from orderloom.operators.cleaning import clean_orders
from orderloom.plans import synthetic
from orderloom.schema import HEADER, ORDER_COLUMNS, ORDER_SCHEMA
from orderloom.sources.csv_files import read_csv
from orderloom.sources.tables import read_table
from orderloom.synthetic import dirt
from orderloom.synthetic.dirt import CorruptionRates, corrupt_orders
from tests.helpers import (
    assert_binomial_count,
    assert_frequencies,
    uniform_distribution,
    read_part_files,
    collect_sorted,
    run_sql,
    run_named_query,
)

PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "UPI", "Net Banking"]


def as_dicts(df):
    return df.toArrow().to_pylist()


def count_value_combinations(rows, *columns, keep=lambda value: True):
    values = (tuple(row[name] for name in columns) for row in rows)
    non_null_values = (
        value if len(columns) > 1 else value[0] for value in values if None not in value
    )
    return Counter(filter(keep, non_null_values))


def query_probabilities(query, data_dir):
    """Map each value combination in a query result to the probability in its last column."""
    return {
        tuple(values): prob
        for *values, prob in map(dict.values, run_sql(query, data_dir).to_pylist())
    }


def rounded_uniform_probabilities(steps):
    """Return the distribution of a rounded uniform sample, where each endpoint is half as likely as other values."""
    return {
        step: (0.5 if step in (steps[0], steps[-1]) else 1) / (len(steps) - 1)
        for step in steps
    }


@pytest.fixture(scope="module")
def shop(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shop")
    return (
        as_dicts(
            synthetic.generate_raw_dataset(
                spark, medium_dir, str(output_dir), rows=60_099
            )
        ),
        output_dir,
    )


def test_shop_orders_have_sequential_ids_and_one_percent_duplicates(shop):
    orders, _ = shop
    assert len(orders) == 60_099 + 600
    assert {order["transaction_id"] for order in orders} == {
        f"TXN{number:07d}" for number in range(1, 60_100)
    }
    assert len({tuple(order.values()) for order in orders}) == 60_099


def test_shop_orders_match_expected_distributions(shop, medium_dir):
    orders, _ = shop
    statuses = {
        "Delivered": 0.55,
        "Shipped": 0.2,
        "Processing": 0.1,
        "Cancelled": 0.1,
        "Returned": 0.05,
    }
    discounts = {
        0.0: 0.35,
        0.05: 0.2,
        0.1: 0.2,
        0.15: 0.1,
        0.2: 0.08,
        0.25: 0.04,
        0.3: 0.03,
    }
    dates = [
        str(datetime.date(2023, 1, 1) + datetime.timedelta(days)) for days in range(731)
    ]
    ratings = rounded_uniform_probabilities([tenths / 10 for tenths in range(10, 51)])
    locations = query_probabilities(
        "SELECT city, state, 1 / count(*) OVER () FROM city_list", medium_dir
    )
    assert_frequencies(count_value_combinations(orders, "order_status"), statuses)
    assert_frequencies(
        count_value_combinations(
            orders, "discount", keep=lambda value: 0 <= value <= 1
        ),
        discounts,
    )
    assert_frequencies(
        count_value_combinations(orders, "quantity", keep=lambda value: value > 0),
        uniform_distribution(range(1, 6)),
    )
    assert_frequencies(
        count_value_combinations(orders, "rating", keep=lambda value: 1 <= value <= 5),
        ratings,
    )
    assert_frequencies(
        count_value_combinations(orders, "payment_method"),
        uniform_distribution([*PAYMENT_METHODS, "Cash on Delivery"]),
    )
    assert_frequencies(
        count_value_combinations(orders, "date"), uniform_distribution(dates)
    )
    assert_frequencies(
        count_value_combinations(orders, "customer_id"),
        uniform_distribution([f"CUST{number:05d}" for number in range(1, 3001)]),
    )
    assert_frequencies(count_value_combinations(orders, "city", "state"), locations)


def test_shop_orders_sample_category_then_product(shop, medium_dir):
    orders, _ = shop
    products = run_sql(
        "SELECT product_name, category, list_price FROM product_list", medium_dir
    ).to_pylist()
    assert set(
        count_value_combinations(
            orders,
            "product_name",
            "category",
            "unit_price",
            keep=lambda value: value[2] > 0,
        )
    ) <= {tuple(product.values()) for product in products}
    assert_frequencies(
        count_value_combinations(orders, "category"),
        uniform_distribution({product["category"] for product in products}),
    )
    assert len(count_value_combinations(orders, "product_name", "product_id")) == len(
        count_value_combinations(orders, "product_name")
    )


def test_shop_csv_contains_same_orders_shuffled(spark, shop):
    orders, output_dir = shop
    csv_orders = as_dicts(
        read_csv(spark, str(output_dir), "generated_orders", ORDER_SCHEMA)
    )
    assert Counter(tuple(order.values()) for order in csv_orders) == Counter(
        tuple(order.values()) for order in orders
    )
    for text in read_part_files(output_dir / "generated_orders"):
        ids = [
            row["transaction_id"]
            for row in csv.DictReader(io.StringIO(text), strict=True)
        ]
        assert text.startswith(HEADER + "\n")
        assert_binomial_count(
            sum(prev_id < next_id for prev_id, next_id in zip(ids, ids[1:])),
            len(ids) - 1,
            0.5,
        )


@pytest.mark.parametrize(
    "generate", [synthetic.generate_raw_dataset, synthetic.catalog_ingest_run]
)
def test_generated_rows_depend_on_seed_not_partitioning(
    spark, odd_dir, configure, generate
):
    expected, other_seed_rows = (
        collect_sorted(generate(spark, odd_dir, rows=300, seed=seed)) for seed in (1, 2)
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_sorted(generate(spark, odd_dir, rows=300, seed=1))
        == expected
        != other_seed_rows
    )


def test_catalog_orders_match_expected_distributions(spark, medium_dir, tmp_path, log):
    orders = as_dicts(synthetic.catalog_ingest_run(spark, medium_dir, str(tmp_path)))
    products = {
        product["product_id"]: product
        for product in run_named_query(
            "catalog_mapped_products", medium_dir
        ).to_pylist()
    }
    assert sorted(order["transaction_id"] for order in orders) == [
        f"TXN{n + 1:06d}" for n in range(20 * len(products))
    ]
    assert f"Found {len(products)} products" in log.text
    for order in orders:
        product = products[order["product_id"]]
        assert (order["product_name"], order["rating"]) == (
            product["product_name"],
            product["rating"],
        )
        assert order["category"] in ("", product["category"]) and abs(
            order["unit_price"]
        ) == abs(product["unit_price"])

    [[last_day]] = query_probabilities(
        "SELECT max(fetched_at)::DATE, 1 FROM catalog_pages", medium_dir
    )
    states = query_probabilities(
        "SELECT state, 1 / count(*) OVER () FROM city_list GROUP BY state", medium_dir
    )
    negated_count = sum(
        order["unit_price"] != products[order["product_id"]]["unit_price"]
        for order in orders
    )
    assert_binomial_count(negated_count, len(orders), 0.02)
    assert_binomial_count(
        count_value_combinations(orders, "category")[""], len(orders), 0.05
    )
    assert_frequencies(
        count_value_combinations(orders, "date"),
        uniform_distribution(
            [str(last_day - datetime.timedelta(n)) for n in range(366)]
        ),
    )
    assert_frequencies(
        count_value_combinations(orders, "discount"),
        rounded_uniform_probabilities([percent / 100 for percent in range(31)]),
    )
    assert_frequencies(
        count_value_combinations(orders, "payment_method"),
        uniform_distribution(PAYMENT_METHODS),
    )
    assert_frequencies(
        count_value_combinations(orders, "order_status"),
        uniform_distribution(["Delivered", "Shipped", "Processing", "Cancelled"]),
    )
    assert_frequencies(
        count_value_combinations(orders, "state"),
        {state: prob for (state,), prob in states.items()},
    )
    assert set(count_value_combinations(orders, "city", "state")) <= set(
        query_probabilities("SELECT city, state, 1 FROM city_list", medium_dir)
    )
    assert all(
        re.fullmatch(r"C[1-9]\d{3}", customer_id)
        for customer_id in count_value_combinations(orders, "customer_id")
    )
    assert read_csv(
        spark, str(tmp_path), "catalog_orders", ORDER_SCHEMA
    ).count() == len(orders)


def test_empty_catalog_writes_nothing(spark, empty_dir, tmp_path, log):
    orders = synthetic.catalog_ingest_run(spark, empty_dir, str(tmp_path))
    assert orders.isEmpty() and orders.columns == list(ORDER_COLUMNS)
    assert not list(tmp_path.iterdir()) and "no products" in log.text


@pytest.mark.parametrize(
    "plan", [synthetic.generate_raw_dataset, synthetic.dirty_data_injection]
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).isEmpty()


def test_generating_orders_from_empty_lookup_tables_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no product"):
        synthetic.generate_raw_dataset(spark, empty_dir, rows=5)


def test_injects_only_expected_corruptions_at_configured_rates(spark, large_dir):
    clean = {
        order["record_id"]: order
        for order in run_named_query("clean_order_records", large_dir).to_pylist()
    }
    dirty = as_dicts(synthetic.dirty_data_injection(spark, large_dir))
    originals = {order["record_id"]: order for order in dirty if not order["is_copy"]}
    duplicates = [order for order in dirty if order["is_copy"]]
    assert (
        originals.keys() == clean.keys()
        and len(dirty) - len(clean) == len(duplicates) == len(clean) // 100
    )
    assert all(
        {**duplicate, "is_copy": False} == originals[duplicate["record_id"]]
        for duplicate in duplicates
    )

    corruption_counts = Counter(
        (
            name,
            (
                "negated"
                if name == "unit_price" and order[name] == -clean[key][name]
                else order[name]
            ),
        )
        for key, order in originals.items()
        for name in ORDER_COLUMNS
        if order[name] != clean[key][name]
    )
    invalid_values = {
        "unit_price": ["negated"],
        "rating": [0, 6.5, -1],
        "quantity": [-1, 0],
        "discount": [-0.1, 1.5],
    }
    probs = {
        (name, value): 0.015 / 4 / len(values)
        for name, values in invalid_values.items()
        for value in values
    }
    probs |= {
        (name, None): 0.02 / 5
        for name in ("rating", "payment_method", "city", "state", "discount")
    }
    assert corruption_counts.keys() == probs.keys()
    for corruption, prob in probs.items():
        assert_binomial_count(corruption_counts[corruption], len(clean), prob)


def test_corruption_is_independent_of_partitioning(spark, odd_dir, many_partitions):
    orders = clean_orders(read_table(spark, odd_dir, "order_records"))
    rates = CorruptionRates(0.5, 0.5, 0.5)
    coalesced, repartitioned = (
        corrupt_orders(df, "record_id", rates, 9)
        for df in (orders.coalesce(1), orders.repartition(5))
    )
    assert collect_sorted(coalesced) == collect_sorted(repartitioned)


def test_corruption_expands_undersized_candidate_sample(spark, small_dir, monkeypatch):
    orders = clean_orders(read_table(spark, small_dir, "order_records"))
    expected = collect_sorted(corrupt_orders(orders, "record_id"))
    monkeypatch.setattr(dirt, "_MARGIN", -4)
    assert collect_sorted(corrupt_orders(orders, "record_id")) == expected


def test_product_codes_depend_only_on_full_name(spark, small_dir, medium_dir, odd_dir):
    ids_by_name = {}
    for data_dir in (odd_dir, small_dir, medium_dir):
        codes = as_dicts(synthetic.product_codes(spark, data_dir))
        names = set(
            run_named_query("clean_order_records", data_dir)["product_name"].to_pylist()
        )
        assert sorted(code["product_name"] for code in codes) == sorted(names)
        hash_counts = count_value_combinations(codes, "hash_id")
        for name, slug, slug_id, hash_id, names_per_hash in map(dict.values, codes):
            assert (
                slug == name.upper().replace(" ", "_")[:8]
                and names_per_hash == hash_counts[hash_id]
            )
            assert re.fullmatch(
                rf"PROD_{re.escape(slug)}_[1-9]\d{{3}} PROD[1-9]\d{{4}}",
                f"{slug_id} {hash_id}",
            )
            assert ids_by_name.setdefault(name, (slug_id, hash_id)) == (
                slug_id,
                hash_id,
            )
    assert_frequencies(
        Counter(hash_id[4] for _, hash_id in ids_by_name.values()),
        uniform_distribution("123456789"),
    )
    assert_frequencies(
        Counter(slug_id[-4] for slug_id, _ in ids_by_name.values()),
        uniform_distribution("123456789"),
    )
