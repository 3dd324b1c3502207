"""Edge-case tests for each job, with hand-calculated expected results. The default order has $60 in revenue."""

import datetime
import math
from datetime import date

import pytest

from orderloom.plans import (
    analytics,
    catalog,
    quality,
    reports,
    runs,
    streams,
    warehouse,
)
from orderloom.schema import HEADER
from tests.helpers import (
    make_archive_rows,
    timestamp_at,
    line,
    record,
    collect_sorted,
    make_update,
    write_tables,
)

MIDNIGHT = datetime.datetime(2024, 1, 1)
ONE_MICROSECOND = datetime.timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on the given tables and return its sorted rows, optionally selecting a subset of columns."""

    def run_plan(plan, *columns, **tables):
        return collect_sorted(
            plan(spark, write_tables(tmp_path, **tables)).select(*columns or ["*"])
        )

    return run_plan


def make_records(*overrides):
    """Build one record per dictionary of field overrides, with record IDs starting at 1."""
    return [
        record(record_id, **fields) for record_id, fields in enumerate(overrides, 1)
    ]


def test_largest_orders_keeps_all_ties(run):
    orders = make_records(
        {},
        {},
        {"quantity": 1},
        {"category": "kitchen", "quantity": 3},
        {"transaction_id": "TXN1"},
    )
    largest = run(
        reports.largest_orders,
        "record_id",
        "revenue",
        "is_overall_max",
        order_records=orders,
    )
    assert largest == [(1, 60, False), (2, 60, False), (4, 90, True)]


def test_delivered_orders_requires_exact_status_match(run):
    other_statuses = (
        {"order_status": status, "transaction_id": "TXN1"}
        for status in ("delivered", "Delivered ", "Returned")
    )
    orders = make_records({"rating": None}, *other_statuses, {"quantity": 0})
    assert run(
        reports.delivered_orders, "record_id", "rating", "revenue", order_records=orders
    ) == [(1, None, 60)]


def test_dimension_values_distinguishes_case_whitespace_and_unicode_form(run):
    orders = make_records(
        *(
            {"city": city}
            for city in ("Nîmes", "Nîmes", "Ni\u0302mes", "nîmes", "Nîmes ")
        )
    )
    values = run(reports.dimension_values, order_records=orders)
    assert len(values) == 9 and ("category", "Kitchen", 5, 1) in values
    cities = {row[1:] for row in values if row[0] == "city"}
    assert cities == {
        ("Nîmes", 2, 4),
        ("Ni\u0302mes", 1, 4),
        ("nîmes", 1, 4),
        ("Nîmes ", 1, 4),
    }


def test_pivot_has_two_rows_per_year_and_zero_fills_missing_months(run):
    days = ("2023-12-31", "2024-01-01", "2024-01-31", "2024-02-29", "2023-02-29")
    assert run(
        analytics.monthly_metric_pivot,
        order_records=make_records(*({"date": day} for day in days)),
    ) == [
        ("Kitchen", 2023, "count", *[0] * 11, 1, 1),
        ("Kitchen", 2023, "revenue", *[0] * 11, 60, 60),
        ("Kitchen", 2024, "count", 2, 1, *[0] * 10, 3),
        ("Kitchen", 2024, "revenue", 120, 60, *[0] * 10, 180),
    ]


def test_sample_sorts_by_code_point_then_record_id(run):
    transaction_ids = ("a", "TXN9", "TXN10", "TXN10", "TXN2", "B")
    orders = make_records(
        *(
            {"transaction_id": txn_id, "quantity": quantity}
            for quantity, txn_id in enumerate(transaction_ids, 1)
        )
    )
    sample = run(
        reports.sample_records,
        "position",
        "transaction_id",
        "revenue",
        order_records=orders,
    )
    assert sample == [
        (1, "B", 180),
        (2, "TXN10", 90),
        (3, "TXN10", 120),
        (4, "TXN2", 150),
        (5, "TXN9", 60),
    ]


def test_fulfilment_rates_treats_unknown_status_as_open(run):
    statuses = ("Delivered", "Shipped", "Cancelled", "Returned", "delivered")
    orders = make_records(*({"order_status": status} for status in statuses))
    rates = run(analytics.fulfilment_rates, order_records=orders)
    assert rates == [("Northshire", "Voucher", 5, 0.4, 0.2, 0.2, 120, 120, 60)]


def test_scorecard_weights_discounts_and_keeps_unsold_products(run):
    product_fields = {"product_name": "Pot", "category": "Pots", "list_price": 1.0}
    products = [
        {"product_id": f"PROD{number}", **product_fields} for number in (3, 2, 1)
    ]
    returned_order = {
        "quantity": 6,
        "discount": 0.5,
        "rating": None,
        "order_status": "Returned",
    }
    orders = make_records({}, returned_order, {"product_id": "unlisted"})
    assert run(
        analytics.product_scorecard, order_records=orders, product_list=products
    ) == [
        ("PROD1", "Pot", "Pots", 2, 8, 180, 1, 1, 0.4375, 4.0, 1),
        ("PROD2", "Pot", "Pots", 0, 0, 0, 0, 0, None, None, 2),
        ("PROD3", "Pot", "Pots", 0, 0, 0, 0, 0, None, None, 3),
    ]


def test_column_profile_counts_null_and_invalid_values_separately(run):
    pairs = zip(
        (None, "", "", "b", "😀😀", "B"), (None, math.nan, math.inf, -0.0, 0.0, 1.5)
    )
    orders = make_records(
        *({"city": city, "discount": discount} for city, discount in pairs)
    )
    profile = {
        row[0]: row[1:] for row in run(quality.column_profile, order_records=orders)
    }
    assert profile["city"] == (1, 2, 3, None, None, 2, "B", 1)
    assert profile["discount"] == (1, 2, 2, 0.0, 1.5, None, None, None)


def test_validation_counts_total_and_exclusive_failures_per_rule(run):
    orders = make_records(
        {"rating": 5.0, "discount": 1.0},
        {"quantity": 0},
        {"quantity": 0, "city": ""},
        {"rating": 5.01},
    )
    failed_rules = [
        row
        for row in run(quality.validation_rule_counts, order_records=orders)
        if row[1]
    ]
    assert failed_rules == [
        ("city", 1, 0, 0.25),
        ("quantity", 2, 1, 0.5),
        ("rating", 1, 1, 0.25),
    ]


def test_quality_counts_reports_dropped_rows_per_stage(run):
    lines = make_archive_rows(
        [
            HEADER,
            line(),
            line(quantity=" 2 "),
            line(discount=""),
            "",
            f"{line()},",
            line(city=""),
            HEADER,
        ]
    )
    assert run(
        quality.quality_counts,
        export_lines=lines,
        order_records=make_records({}, {"discount": None}),
    ) == [
        ("catalog_lines", 0, 0, 0, 0, 0, 0),
        ("export_lines", 6, 2, 1, 3, 1, 2),
        ("order_records", 2, 0, 1, 1, 0, 1),
    ]


def test_customer_profiles_breaks_ties_deterministically(run):
    orders = make_records(
        {
            "date": "2024-01-02",
            "category": "Toys",
            "quantity": 4,
            "received_at": timestamp_at(9),
        },
        {
            "date": "unknown",
            "rating": None,
            "city": "Last",
            "state": "Place",
            "received_at": timestamp_at(9),
        },
        {"product_name": "Pan", "rating": 1.0},
    )
    expected_profile = (
        "CUST1",
        3,
        240,
        2,
        date(2024, 1, 2),
        date(2024, 3, 15),
        2.5,
        "Kitchen",
        "Last",
        "Place",
    )
    assert run(analytics.customer_profiles, order_records=orders) == [expected_profile]


def test_running_spend_is_ordered_by_date_then_record_id(run):
    march_order = {"date": "2024-03-01"}
    orders = make_records(
        march_order,
        {"date": "2024-02-28", "category": "Toys"},
        march_order,
        {"date": "?"},
    )
    assert run(analytics.customer_running_spend, order_records=orders) == [
        (1, "CUST1", date(2024, 3, 1), 2, 120, 2, "Toys"),
        (2, "CUST1", date(2024, 2, 28), 1, 60, None, None),
        (3, "CUST1", date(2024, 3, 1), 3, 180, 0, "Kitchen"),
    ]


def test_overview_lists_first_twelve_months_and_keeps_orders_without_product_id(run):
    monthly_lines = [
        line(date=f"2024-{month:02d}", product_id="") for month in range(1, 13)
    ]
    lines = make_archive_rows([line(date="2025-01-01", quantity=1), *monthly_lines])
    rows = run(runs.notebook_run, export_lines=lines)
    assert {row[1:4] for row in rows if row[0] == "months"} == {
        (n, f"2024-{n:02d}", 60) for n in range(1, 13)
    }
    assert [row[3] for row in rows if row[0] == "totals"] == [
        750,
        13,
        25,
        57.69,
        1,
        1,
        1,
    ]
    assert ("payment", 1, "Voucher", 750, 13, 57.69) in rows


def test_dashboard_lists_top_fifteen_states_in_ascending_order(run):
    lines = make_archive_rows(
        [
            line(state=f"S{n:02d}", payment_method="Card" if n else "Cash")
            for n in range(16)
        ]
    )
    rows = run(runs.dashboard_feeds, export_lines=lines)
    assert {row[1:4] for row in rows if row[0] == "top_states"} == {
        (n + 1, f"S{n:02d}", 60) for n in range(15)
    }
    assert [row[2:] for row in rows if row[0] == "payment"] == [
        ("Card", 900, 93.8),
        ("Cash", 60, 6.3),
    ]
    assert [row[3] for row in rows if row[0] in ("kpi", "status")] == [
        960,
        16,
        60,
        1,
        1,
        16,
    ]


def test_order_in_both_feeds_is_attributed_to_export(run):
    feeds = {
        "export_lines": make_archive_rows([line()]),
        "catalog_lines": make_archive_rows([line(), line(quantity=1)]),
    }
    assert run(runs.combined_sources_run, **feeds) == [
        ("all", "2024-03", 2, 3, 90, 1),
        ("catalog", "2024-03", 1, 1, 30, 1),
        ("export", "2024-03", 1, 2, 60, 1),
    ]


def test_status_history_merges_repeated_statuses_and_allows_zero_length_periods(run):
    shipped_update = make_update(1, order_status="Shipped")
    updates = [
        shipped_update,
        shipped_update,
        make_update(2, order_status="Shipped"),
        make_update(3, is_deleted=True),
        make_update(4, quantity=0),
    ]
    base_orders = make_records({"received_at": timestamp_at(9)})
    assert run(
        warehouse.order_status_history, order_records=base_orders, order_updates=updates
    ) == [
        ("TXN1", 1, "Delivered", timestamp_at(1), timestamp_at(1), 1),
        ("TXN1", 2, "Shipped", timestamp_at(1), timestamp_at(3), 2),
        ("TXN1", 3, None, timestamp_at(3), None, 1),
    ]


def test_table_version_midnight_cutoff_is_exclusive(run):
    orders = make_records(
        {"received_at": MIDNIGHT - ONE_MICROSECOND}, {"received_at": MIDNIGHT}
    )
    updates = [
        make_update(
            1, order_status="Returned", changed_at=datetime.datetime(2024, 7, 1)
        ),
        make_update(
            2,
            transaction_id="TXN2",
            is_deleted=True,
            changed_at=datetime.datetime(2025, 1, 1),
        ),
    ]
    assert run(
        warehouse.order_table_versions, order_records=orders, order_updates=updates
    ) == [
        (2, "Delivered", 1, 60),
        (3, "Delivered", 2, 120),
        (4, "Delivered", 1, 60),
        (4, "Returned", 1, 60),
        (5, "Returned", 1, 60),
    ]


def test_products_bought_together_computes_confidence_and_lift(run):
    purchases = {"C1": "ABB", "C2": "ABC", "C3": "A", "C4": "A", "C5": "C"}
    orders = make_records(
        *(
            {"customer_id": customer, "product_id": product}
            for customer in purchases
            for product in purchases[customer]
        )
    )
    pairs = run(analytics.products_bought_together, order_records=orders)
    assert pairs == [("A", 1, "B", 2, 0.5, 1.25), ("B", 1, "A", 2, 1.0, 1.25)]


def test_late_orders_count_in_order_month_and_late_duplicates_are_dropped(run):
    late_lines = make_archive_rows(
        [line(), line(quantity=1), line(date="2024-05-01"), line(date="unknown!")],
        "b.csv",
        timestamp_at(99_999),
        2,
    )
    monthly_revenue = run(
        streams.stream_monthly_revenue,
        export_lines=make_archive_rows([line()]) + late_lines,
    )
    assert monthly_revenue == [
        ("2024-03", 90, 2),
        ("2024-05", 60, 1),
        ("unknown", 60, 1),
    ]


def test_weekly_window_includes_start_and_excludes_end(run):
    duplicate = {"transaction_id": "TXN1"}
    orders = make_records(
        {"received_at": MIDNIGHT - ONE_MICROSECOND},
        {"received_at": MIDNIGHT, "quantity": 1},
        duplicate,
    )
    assert run(streams.stream_weekly_category_revenue, order_records=orders) == [
        (date(2023, 12, 25), "Kitchen", 1, 2, 60),
        *((date(2023, 12, day), "Kitchen", 2, 3, 90) for day in range(26, 32)),
        (date(2024, 1, 1), "Kitchen", 1, 1, 30),
    ]


def test_revenue_bridge_rounds_revenue_at_prior_price_once(run):
    orders = make_records(
        {"date": "2023-03-01", "unit_price": 5.005, "discount": 0.0},
        {"date": "2023-03-01", "product_id": "lost"},
        {"quantity": 1},
        {"product_id": "gained", "quantity": 3},
        {"date": "2024-04-01"},
    )
    bridge = run(analytics.revenue_change_bridge, order_records=orders)
    assert bridge == [("Kitchen", "2024-03", 70.01, -5.0, 24.99, 90, 60, 120)]


def test_crawl_audit_counts_new_removed_and_returning_products(run):
    responses = [
        (1, 200, '{"products": [{"id": 1}, {"id": 1}, {"id": 2}, {}]}'),
        (2, 200, '{"products": [{"id": 2}'),
        (2, 500, '{"products": [{"id": 2}]}'),
        (2, None, None),
        (5, 200, '{"products": [{"id": 2}, {"id": 3}]}'),
    ]
    pages = [
        {
            "page_id": page_id,
            "fetched_at": MIDNIGHT.replace(month=month),
            "http_status": status,
            "body": body,
        }
        for page_id, (month, status, body) in enumerate(responses)
    ]
    assert run(catalog.catalog_crawl_audit, catalog_pages=pages) == [
        ("2024-01", 1, 0, 0, 4, 2, 2, 0, 0),
        ("2024-02", 3, 2, 1, 0, 0, 0, 0, 2),
        ("2024-05", 1, 0, 0, 2, 2, 1, 1, 0),
    ]


def test_orders_with_hash_collisions_are_not_deduplicated(run):
    # These names were constructed to collide under xxHash64 with two different seeds.
    colliding_names = (
        "L0i00E01xxxxxxxxxxxxxxxxxxxxxxxx0000N0p0xxxxxxxxxxxxxxxxxxxxxxxx",
        "0c0KX0haxxxxxxxxxxxxxxxxxxxxxxxx00000Q0txxxxxxxxxxxxxxxxxxxxxxxx",
    )
    lines = make_archive_rows(
        [line(product_name=colliding_names[0])]
    ) + make_archive_rows(
        [line(product_name=colliding_names[1])], "b.csv", timestamp_at(200_000), 2
    )
    orders = make_records(
        *({"transaction_id": "TXN1", "product_name": name} for name in colliding_names)
    )
    assert run(reports.revenue_by_category, order_records=orders) == [("Kitchen", 120)]
    assert run(
        quality.quality_counts, "final_rows", export_lines=lines, order_records=orders
    ) == [(0,), (2,), (2,)]
    assert run(warehouse.incremental_file_load, "table_rows", export_lines=lines) == [
        (1,),
        (2,),
    ]
    assert run(streams.stream_monthly_revenue, export_lines=lines) == [
        ("2024-03", 120, 2)
    ]
