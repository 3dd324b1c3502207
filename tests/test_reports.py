"""Test the reports and their output files against hand-calculated results for a few orders."""

import csv
import datetime
import io
from decimal import Decimal

import pytest
from pyspark.sql.functions import substring_index

from orderloom.operators.cleaning import clean_orders
from orderloom.operators.parsing import parse_lines
from orderloom.plans import runs
from orderloom.reporting import feeds, reports
from orderloom.reporting.executive import write_executive_report
from orderloom.schema import CLEAN_COLUMNS, HEADER
from orderloom.sources.raw_files import read_cleaned_csv, write_cleaned_csv
from orderloom.sources.tables import read_table
from tests.helpers import (
    make_archive_rows,
    make_dataframe,
    line,
    read_part_files,
    record,
    collect_sorted,
    all_strings,
)

_COLUMNS = "date customer_id product_name category quantity unit_price discount payment_method city state order_status"
_SALES = [
    (
        "2024-01-10",
        "C1",
        "Oven",
        "Kitchen",
        2,
        500.0,
        0.1,
        "Card",
        "Ash",
        "North",
        "Delivered",
    ),
    (
        "2024-02-15",
        "C2",
        "Hose",
        "Garden",
        3,
        20.0,
        0.0,
        "Voucher",
        "Birch",
        "South",
        "Shipped",
    ),
    (
        "2024-01-20",
        "C1",
        "Atlas",
        "Books",
        1,
        29.99,
        0.05,
        "Card",
        "Ash",
        "South",
        "Cancelled",
    ),
    (
        "unknown date",
        "C3",
        "Oven",
        "Kitchen",
        1,
        500.0,
        0.88,
        "Cash",
        "Cedar",
        "West",
        "Delivered",
    ),
]

EXPECTED_FILES = {
    "summary_statistics": (
        "metric,value|Total Transactions,4|Total Revenue ($),1048.49|Total Quantity Sold,7|"
        "Average Order Value ($),262.12|Unique Products,3|Unique Customers,3"
    ),
    "revenue_by_category": "category,total_revenue|Books,28.49|Garden,60.0|Kitchen,960.0",
    "top_products": "rank,product_name,total_revenue|1,Oven,960.0|2,Hose,60.0|3,Atlas,28.49",
    "top_customers": "rank,customer_id,total_spend|1,C1,928.49|2,C2,60.0",
    "revenue_by_city": "city,total_revenue|Ash,928.49|Birch,60.0|Cedar,60.0",
    "revenue_by_state": "state,total_revenue|North,900.0|South,88.49|West,60.0",
    "payment_method_analysis": (
        "payment_method,transaction_count,total_revenue,avg_transaction_value|"
        "Card,2,928.49,464.25|Cash,1,60.0,60.0|Voucher,1,60.0,60.0"
    ),
    "order_status_analysis": (
        "order_status,total_revenue,transaction_count|Delivered,960.0,2|Shipped,60.0,1|Cancelled,28.49,1"
    ),
    "monthly_revenue": "year_month,total_revenue,transaction_count|2024-01,928.49,2|2024-02,60.0,1|unknown,60.0,1",
    "quantity_by_product": "product_name,total_quantity|Hose,3|Oven,3|Atlas,1",
}


def make_clean_orders(spark, row_overrides):
    records = [record(i, **overrides) for i, overrides in enumerate(row_overrides)]
    return clean_orders(make_dataframe(spark, "order_records", records))


@pytest.fixture(scope="module")
def orders(spark):
    return make_clean_orders(
        spark, [dict(zip(_COLUMNS.split(), sale)) for sale in _SALES]
    )


@pytest.fixture(scope="module")
def written(orders, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports") / "not" / "there"
    reports.write_reports(
        orders, str(output_dir), reports.all_reports(top_customers_n=2)
    )
    return output_dir


@pytest.mark.parametrize("name", EXPECTED_FILES)
def test_report_file_has_expected_header_rows_and_sort_order(written, name):
    assert read_part_files(written / name) == [
        EXPECTED_FILES[name].replace("|", "\n") + "\n"
    ]


def test_report_overwrites_previous_output(spark, orders, tmp_path, log):
    reports.BY_CATEGORY.write(orders, str(tmp_path))
    reports.BY_CATEGORY.write(orders.where("category = 'Books'"), str(tmp_path))
    assert read_part_files(tmp_path / "revenue_by_category") == [
        "category,total_revenue\nBooks,28.49\n"
    ]
    assert (
        "revenue_by_category: 3 rows" in log.text
        and "revenue_by_category: 1 rows" in log.text
    )


def test_report_is_readable_with_success_markers_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    reports.BY_CATEGORY.write(make_clean_orders(session, [{}]), str(tmp_path))
    assert collect_sorted(reports.BY_CATEGORY.read(session, str(tmp_path))) == [
        ("Kitchen", 60)
    ]


def test_large_report_preserves_sort_order_across_part_files(
    spark, tmp_path, many_partitions
):
    reports.BY_CITY.write(
        make_clean_orders(
            spark, [{"city": f"C{n}", "quantity": n} for n in range(1, 201)]
        ),
        str(tmp_path),
    )
    files = read_part_files(tmp_path / "revenue_by_city")
    cities = [
        row["city"] for text in files for row in csv.DictReader(io.StringIO(text))
    ]
    assert len(files) > 1 and cities == [f"C{n}" for n in range(200, 0, -1)]
    assert [
        row.city
        for row in reports.BY_CITY.read_in_order(spark, str(tmp_path)).collect()
    ] == cities


def test_labels_with_special_characters_round_trip(spark, tmp_path):
    labels = ["null", *all_strings('a",\n\r \\#\x00\ufeff', 4)[1:]]
    reports.BY_CITY.write(
        make_clean_orders(spark, [{"city": label} for label in labels]), str(tmp_path)
    )
    assert sorted(
        row.city for row in reports.BY_CITY.read(spark, str(tmp_path)).collect()
    ) == sorted(labels)
    files = (
        io.StringIO(text, newline="")
        for text in read_part_files(tmp_path / "revenue_by_city")
    )
    assert [row["city"] for file in files for row in csv.DictReader(file)] == sorted(
        labels
    )


def test_report_totals_reconcile_with_summary(spark, small_dir):
    bundle = runs.report_bundle(spark, small_dir).toPandas()
    totals = bundle.groupby("report")[["value", "transaction_count"]].sum()
    summary = bundle[bundle.report == "summary_statistics"].set_index("label").value
    reports_with_counts = [
        "payment_method_analysis",
        "order_status_analysis",
        "monthly_revenue",
    ]
    for name in [
        "revenue_by_category",
        "revenue_by_city",
        "revenue_by_state",
        *reports_with_counts,
    ]:
        assert totals.value[name] == pytest.approx(
            summary["Total Revenue ($)"], abs=1e-6
        )
    assert set(totals.transaction_count[reports_with_counts]) == {
        summary["Total Transactions"]
    }
    assert totals.value["quantity_by_product"] == summary["Total Quantity Sold"]


def test_writes_one_sorted_file_per_chart(spark, written):
    feeds.write_chart_data(spark, str(written))
    assert len(list((written / "chart_data").glob("chart=*"))) == 6
    [status_csv] = read_part_files(written / "chart_data" / "chart=status")
    points = [
        (row["label"], row["share_pct"])
        for row in csv.DictReader(io.StringIO(status_csv))
    ]
    assert points == [("Delivered", "50.0"), ("Shipped", "25.0"), ("Cancelled", "25.0")]


def test_skips_charts_and_panels_for_missing_reports(spark, orders, tmp_path, log):
    reports.write_reports(orders, str(tmp_path), [reports.SUMMARY, reports.MONTHS])
    assert {
        row.chart for row in feeds.write_chart_data(spark, str(tmp_path)).collect()
    } == {"monthly"}
    assert log.text.count("Skipping chart") == 5
    assert {
        row.panel for row in feeds.build_dashboard_data(spark, str(tmp_path)).collect()
    } == {"kpi", "monthly"}


def test_dashboard_requires_summary_report(spark, tmp_path):
    with pytest.raises(feeds.MissingReportError, match="No summary report"):
        feeds.build_dashboard_data(spark, str(tmp_path))


def test_cleaned_csv_is_unquoted_with_header_in_each_part_file(spark, tmp_path):
    row_overrides = [
        {"product_name": 'The "Big" Pan', "rating": None, "discount": -0.0},
        {"unit_price": 2.5e-7},
    ]
    write_cleaned_csv(
        make_clean_orders(spark, row_overrides).repartitionByRange(2, "record_id"),
        str(tmp_path),
    )
    header = f"{HEADER},revenue\n"
    common_fields = "Voucher,Eastwick,Northshire,Delivered"
    assert read_part_files(tmp_path / "cleaned_data") == [
        f'{header}TXN0,2024-03-15,CUST1,PROD1,The "Big" Pan,Kitchen,2,40.0,0.0,{common_fields},None,80.0\n',
        f"{header}TXN1,2024-03-15,CUST1,PROD1,Copper Kettle,Kitchen,2,2.5e-07,0.25,{common_fields},4.0,0.0\n",
    ]


def test_cleaned_csv_is_header_only_for_empty_input(spark, tmp_path):
    write_cleaned_csv(make_clean_orders(spark, []), str(tmp_path))
    assert read_part_files(tmp_path / "cleaned_data") == [f"{HEADER},revenue\n"]


def test_cleaning_is_idempotent_across_csv_round_trip(spark, odd_dir, tmp_path):
    cleaned = clean_orders(
        parse_lines(read_table(spark, odd_dir, "export_lines")), CLEAN_COLUMNS
    )
    write_cleaned_csv(cleaned, str(tmp_path))
    lines_without_revenue = read_cleaned_csv(spark, str(tmp_path)).select(
        substring_index("line", ",", 14).alias("line")
    )
    assert collect_sorted(
        clean_orders(parse_lines(lines_without_revenue), CLEAN_COLUMNS)
    ) == collect_sorted(cleaned)


def test_executive_report_includes_duplicates_and_negative_prices(spark, tmp_path):
    raw_lines = [
        HEADER,
        *[line(quantity=100)] * 2,
        line(unit_price=-1, category='"Pots, pans"'),
        line(quantity="two"),
    ]
    (tmp_path / "analysis_report.md").write_text("an earlier report\n" * 100)
    write_executive_report(
        make_dataframe(spark, "export_lines", make_archive_rows(raw_lines)),
        str(tmp_path),
        datetime.date(2025, 1, 2),
    )
    assert (tmp_path / "analysis_report.md").read_text().split("\n\n") == [
        "# E-Commerce Sales Analysis Report",
        "**Generated on:** 2025-01-02",
        "## 1. Executive Summary\n- **Total Valid Transactions:** 3\n- **Total Revenue:** $5,998.50",
        "## 2. Top Performing Categories\n- **Kitchen**: $6,000.00\n- **Pots, pans**: $-1.50",
        "## 3. Top Performing States\n- **Northshire**: $5,998.50\n",
    ]


def test_revenue_sums_have_no_floating_point_error(spark):
    row_overrides = [
        {"quantity": 10**6, "unit_price": 9e9},
        *[{"quantity": 1, "unit_price": 0.01}] * 3,
    ]
    orders = make_clean_orders(
        spark, [{**overrides, "discount": 0.0} for overrides in row_overrides]
    )
    assert collect_sorted(reports.revenue_by(orders, "category")) == [
        ("Kitchen", Decimal("9000000000000000.03"))
    ]
