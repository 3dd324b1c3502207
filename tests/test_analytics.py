"""Test analytics against hand-computed results, using synthetic orders at window and class boundaries."""

import datetime

import pytest

from orderloom.analytics import customers, products, sales
from orderloom.operators.cleaning import clean_orders, filter_dated_orders
from orderloom.reporting import extracts
from tests.helpers import make_dataframe, record, collect_sorted


@pytest.fixture
def orders(spark):
    """Return a factory that builds cleaned orders from columns and rows. Defaults to quantity 1 and no discount."""

    def build(columns, rows):
        row_overrides = (
            {"quantity": 1, "discount": 0.0} | dict(zip(columns.split(), row))
            for row in rows
        )
        records = [
            record(index, **overrides) for index, overrides in enumerate(row_overrides)
        ]
        return clean_orders(make_dataframe(spark, "order_records", records))

    return build


def day(offset):
    return str(datetime.date(2024, 1, 1) + datetime.timedelta(offset))


def test_revenue_cube_counts_distinct_customers_in_subtotals(orders):
    cube = sales.revenue_cube(
        orders("customer_id category", [("A", "Toys"), ("A", "Books"), ("B", "Books")])
    )
    by_category = cube.where("coalesce(year_month, state, payment_method) IS NULL")
    assert cube.count() == 3 * 8
    assert collect_sorted(
        by_category.select("category", "transaction_count", "unique_customers")
    ) == [
        (None, 3, 2),
        ("Books", 2, 2),
        ("Toys", 1, 1),
    ]


def test_growth_ratio_is_null_when_prior_period_has_no_orders(orders):
    orders_df = orders(
        "date unit_price",
        [
            ("2023-02-01", 10),
            ("2023-12-31", 40),
            ("2024-02-01", 30),
            ("2024-03-01", 15),
        ],
    )
    growth = sales.category_growth(filter_dated_orders(orders_df)).select(
        "year_month", "month_ratio", "year_ratio", "year_to_date"
    )
    assert collect_sorted(growth) == [
        ("2023-02", None, None, 10),
        ("2023-12", None, None, 50),
        ("2024-02", None, 3.0, 30),
        ("2024-03", 0.5, None, 45),
    ]


def test_previous_rank_can_fall_outside_top_n(orders):
    rows = [
        ("2023-12-01", "A", 9),
        ("2023-12-01", "B", 9),
        ("2024-01-01", "B", 1),
        ("2024-03-01", "B", 1),
    ]
    top_products = sales.top_products_by_state_month(
        filter_dated_orders(orders("date product_name unit_price", rows)), n=1
    )
    assert collect_sorted(
        top_products.select(
            "year_month", "product_name", "revenue_share", "previous_rank"
        )
    ) == [
        ("2023-12", "A", 0.5, None),
        ("2024-01", "B", 1.0, 2),
        ("2024-03", "B", 1.0, None),
    ]


def test_daily_trend_rolling_window_boundaries(orders):
    rows = [
        (day(0), "A", 98),
        (day(6), "B", 7),
        (day(7), "B", 14),
        (day(27), "C", 7),
        (day(28), "C", 7),
    ]
    trend = sales.daily_trend(
        filter_dated_orders(orders("date customer_id unit_price", rows))
    )
    metrics = [
        row[1:]
        for row in collect_sorted(
            trend.select("order_day", "avg_revenue_7d", "customers_28d", "is_spike")
        )
    ]
    assert metrics == [
        (14, 1, False),
        (15, 2, False),
        (3, 2, True),
        (1, 3, False),
        (2, 2, False),
    ]


def test_discount_response_handles_linear_flat_and_undefined_fits(orders):
    rows = [
        ("line", 0.0, 1),
        ("line", 0.5, 3),
        ("flat", 0.1, 2),
        ("flat", 0.3, 2),
        ("none", 0.1, 1),
        ("none", 0.1, 5),
    ]
    assert collect_sorted(
        sales.discount_response(orders("category discount quantity", rows))
    ) == [
        ("flat", 2, 2.0, 0.0, None),
        ("line", 2, 1.0, 4.0, pytest.approx(1.0)),
        ("none", 2, None, None, None),
    ]


def test_spend_class_uses_cumulative_share_of_higher_ranked_customers(orders):
    spends = [("A", 70), ("B", 10), ("C", 10), ("D", 5), ("E", 5)]
    ranking = customers.spend_ranking(orders("customer_id unit_price", spends)).drop(
        "customer_id", "total_spend"
    )
    assert collect_sorted(ranking) == [
        (1, 0.7, "A"),
        (2, 0.8, "A"),
        (3, 0.9, "B"),
        (4, 0.95, "B"),
        (5, 1.0, "C"),
    ]


def test_tied_customers_get_equal_rfm_scores(orders):
    rows = [
        ("A", day(0), 9),
        ("B", day(1), 5),
        ("C", day(2), 5),
        ("D", day(3), 5),
        ("E", day(3), 1),
    ]
    scores = customers.rfm_scores(
        filter_dated_orders(orders("customer_id date unit_price", rows))
    )
    assert [row[-3:] for row in collect_sorted(scores)] == [
        (1, 1, 5),
        (2, 1, 2),
        (3, 1, 2),
        (4, 1, 2),
        (4, 1, 1),
    ]


def test_cohort_retention_uses_calendar_months(orders):
    rows = [
        ("A", "2023-12-31"),
        ("B", "2023-12-01"),
        ("A", "2024-01-01"),
        ("A", "2024-01-31"),
        ("C", "2024-01-02"),
    ]
    assert collect_sorted(
        customers.cohort_retention(
            filter_dated_orders(orders("customer_id date", rows))
        )
    ) == [
        ("2023-12", 0, 2, 2, 1.0, 80),
        ("2023-12", 1, 1, 2, 0.5, 80),
        ("2024-01", 0, 1, 1, 1.0, 40),
    ]


def test_repurchase_intervals_ignore_same_day_repeat_orders(orders):
    rows = [("A", day(offset)) for offset in (0, 0, 1, 3, 6, 16)] + [("B", day(5))]
    intervals = customers.repurchase_intervals(
        filter_dated_orders(orders("customer_id date", rows))
    )
    assert collect_sorted(intervals) == [("Kitchen", 2, 1, 4, 4.0, 2, 10)]


def test_affinity_groups_link_products_transitively(orders):
    baskets = ["ab"] * 3 + ["bc"] * 3 + ["cd"] * 2
    orders_df = orders(
        "customer_id product_id",
        [(f"C{n}", item) for n, basket in enumerate(baskets) for item in basket],
    )
    groups = products.affinity_groups(orders_df)
    assert collect_sorted(groups) == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("d", "d", 1, 0),
    ]


def test_pagination_preserves_all_payment_values_in_order(orders):
    orders_df = orders("unit_price", [[price] for price in (5, 1, 3, 3, 2)])
    assert collect_sorted(
        extracts.collect_payment_values(orders_df).select("revenues")
    ) == [([1, 2, 3, 3, 5],)]
    pages = extracts.payment_value_pages(orders_df, page_size=3)
    assert collect_sorted(pages.select("page", "revenues")) == [
        (1, [1, 2, 3]),
        (2, [3, 5]),
    ]
