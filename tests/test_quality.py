"""Test the data quality checks on handcrafted rows at their exact thresholds."""

from orderloom.operators.cleaning import clean_orders
from orderloom.quality import lines, records
from orderloom.schema import HEADER
from tests.helpers import (
    make_archive_rows,
    timestamp_at,
    make_dataframe,
    line,
    record,
    collect_sorted,
)


def test_file_passes_at_ten_percent_invalid_lines_and_orders_count_toward_earliest_file(
    spark,
):
    valid_lines = [line(quantity=quantity) for quantity in range(1, 10)]
    archive = [
        *make_archive_rows(
            [*valid_lines[:3], line(state="", city=""), line(rating=9)],
            "later.csv",
            timestamp_at(5),
        ),
        *make_archive_rows(
            [HEADER, *valid_lines, "cut off"],
            "earlier.csv",
            timestamp_at(0),
            first_id=10,
        ),
        *make_archive_rows([HEADER], "empty.csv", first_id=30),
    ]
    assert collect_sorted(
        lines.check_file_quality(make_dataframe(spark, "export_lines", archive))
    ) == [
        ("earlier.csv", 10, 1, 0, 9, 0.1, "field_count", True),
        ("empty.csv", 0, 0, 0, 0, 0.0, None, True),
        ("later.csv", 5, 2, 3, 0, 0.4, "city", False),
    ]


def test_duplicate_groups_count_copies_raw_variants_and_files(spark):
    archive = make_archive_rows(
        [line(), line(), line(rating=1), "", ""]
    ) + make_archive_rows(["\t" + line()], "b.csv", timestamp_at(9), 10)
    groups = lines.duplicate_groups(make_dataframe(spark, "export_lines", archive))
    assert collect_sorted(groups) == [
        (1, "TXN1", 3, 2, 2, timestamp_at(0), timestamp_at(9), 120)
    ]


def test_reconciliation_accounts_for_all_lines_and_revenue(spark):
    raw_lines = [
        HEADER,
        line(),
        line(quantity=" 2"),
        line(unit_price=-40, city=""),
        line(product_name='"a,b"'),
        "",
    ]
    assert collect_sorted(
        lines.reconcile_revenue(
            make_dataframe(spark, "export_lines", make_archive_rows(raw_lines))
        )
    ) == [
        ("field_count", 2, 1, 60.0, 0),
        ("kept", 1, 1, 60.0, 60),
        ("repeat", 1, 1, 60.0, 0),
        ("unit_price", 1, 1, -60.0, 0),
    ]


def test_late_arriving_duplicate_does_not_become_latest_version(spark):
    rows = [
        record(1),
        record(2, transaction_id="TXN1", quantity=1, rating=None),
        record(3, transaction_id="TXN1"),
    ]
    rows += [
        record(4),
        record(5, transaction_id="TXN4"),
        record(6, transaction_id="TXN4", quantity=0),
    ]
    conflicts = records.conflicting_transactions(
        make_dataframe(spark, "order_records", rows)
    )
    assert collect_sorted(conflicts) == [("TXN1", 2, "quantity,rating", 30, 60, 2, 60)]


def test_reference_check_accepts_any_state_listed_for_city(spark):
    product = {
        "product_id": "PROD1",
        "product_name": "Copper Kettle",
        "category": "Kitchen",
    }
    cities = [
        {"city": "Eastwick", "state": state} for state in ("Northshire", "Fenland")
    ]
    rows = [
        record(1),
        record(2, category="kitchen", state="Moor"),
        record(3, product_id="X", city="Y", category="Z"),
    ]
    tables = {"order_records": rows, "product_list": [product], "city_list": cities}
    assert collect_sorted(
        records.find_reference_mismatches(
            *(make_dataframe(spark, *table) for table in tables.items())
        )
    ) == [
        (2, "category", "kitchen", "Kitchen"),
        (2, "state", "Moor", "Fenland"),
        (3, "unknown_city", "Y", None),
        (3, "unknown_product", "X", None),
    ]


def test_price_exactly_at_outlier_threshold_is_not_flagged(spark):
    rows = [
        record(i, unit_price=price)
        for i, price in enumerate([9.99, 10, 30, 50, 160, 160.01])
    ]
    outliers = records.price_outliers(
        clean_orders(make_dataframe(spark, "order_records", rows))
    )
    assert collect_sorted(outliers) == [
        (0, "PROD1", 9.99, 40.0, "low"),
        (5, "PROD1", 160.01, 40.0, "high"),
    ]
