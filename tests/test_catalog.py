"""Test catalog page parsing and price history. Responses are synthetic, and some are intentionally malformed."""

import json

from orderloom.catalog.pages import parse_catalog_entries, read_and_log_entries
from orderloom.catalog.products import (
    get_latest_products,
    check_order_prices,
    price_history,
)
from tests.helpers import (
    make_archive_rows,
    timestamp_at,
    make_dataframe,
    line,
    collect_sorted,
)

MINUTES_PER_DAY = 24 * 60


def make_product(**overrides):
    return {
        "id": 7,
        "title": "Mug",
        "category": "tea",
        "price": 5,
        "rating": 4.5,
    } | overrides


def make_response_body(*products):
    return json.dumps({"products": products})


def make_pages(spark, *bodies, status=200):
    """Build a catalog_pages DataFrame with one page per day, starting on 2024-03-15."""
    rows = [
        {
            "page_id": day,
            "fetched_at": timestamp_at(day * MINUTES_PER_DAY),
            "http_status": status,
            "body": body,
        }
        for day, body in enumerate(bodies)
    ]
    return make_dataframe(spark, "catalog_pages", rows)


def test_body_must_be_single_valid_json_object(spark, log):
    valid_body = make_response_body(make_product())
    malformed_bodies = [
        None,
        "",
        "<html>",
        valid_body[:-1],
        valid_body + " and more",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
    ]
    malformed_bodies += [valid_body.replace('"', "'"), valid_body.replace("4.5", "NaN")]
    without_products = [
        "{}",
        '{"products": null}',
        make_response_body(),
        '{"products": "none"}',
        f'{{"data": {valid_body}}}',
    ]
    entries = read_and_log_entries(
        make_pages(spark, f"\n{valid_body}\n", *malformed_bodies, *without_products)
    )
    assert collect_sorted(entries) == [
        (0, 1, timestamp_at(0), 7, "Mug", "tea", 5.0, 4.5)
    ]
    assert (
        f"Skipped {len(malformed_bodies)} unreadable catalogue pages; the first is page 1"
        in log.text
    )


def test_skips_pages_with_http_error_status(spark):
    assert parse_catalog_entries(
        make_pages(spark, make_response_body(make_product()), status=404)
    ).isEmpty()


def test_invalid_field_becomes_null_without_affecting_others(spark):
    body = make_response_body(
        make_product(id="7", price="2.50"),
        None,
        make_product(title=12, price="ask us", rating={"stars": 4}),
    )
    assert collect_sorted(
        parse_catalog_entries(make_pages(spark, body)).drop("page_id", "fetched_at")
    ) == [
        (1, None, "Mug", "tea", 2.5, 4.5),
        (2, None, None, None, None, None),
        (3, 7, None, "tea", None, None),
    ]


def test_latest_products_use_last_complete_entry(spark):
    latest = make_product(
        title=" Mug, large", category="baker's wall-art", price=2.675, rating=None
    )
    pages_df = make_pages(
        spark,
        make_response_body(make_product(), make_product(id=123456)),
        make_response_body(make_product(price=9), latest),
        make_response_body(make_product(price=None)),
    )
    assert collect_sorted(get_latest_products(parse_catalog_entries(pages_df))) == [
        ("P0007", " Mug large", "Baker'S Wall-Art", 2.68, None),
        ("P123456", "Mug", "Tea", 5.0, 4.5),
    ]


def test_reverted_price_starts_new_validity_period(spark):
    pages_df = make_pages(
        spark,
        make_response_body(make_product()),
        make_response_body(),
        *(make_response_body(make_product(price=price)) for price in (5.001, 6, 5)),
    )
    assert collect_sorted(
        price_history(parse_catalog_entries(pages_df)).drop("product_id")
    ) == [
        (1, 5.0, None, timestamp_at(0), timestamp_at(3 * MINUTES_PER_DAY), 2),
        (
            2,
            6.0,
            5.0,
            timestamp_at(3 * MINUTES_PER_DAY),
            timestamp_at(4 * MINUTES_PER_DAY),
            1,
        ),
        (3, 5.0, 6.0, timestamp_at(4 * MINUTES_PER_DAY), None, 1),
    ]


def test_price_check_uses_catalog_price_as_of_order_date(spark):
    entries = parse_catalog_entries(
        make_pages(
            spark,
            make_response_body(make_product()),
            make_response_body(make_product(price=6)),
        )
    )
    cases = [
        ("P7", "2024-03-15", 5, "unknown_product"),
        ("P0007", "2024/03/15", 5, "undated"),
        ("P0007", "2024-03-14", 5, "not_yet_listed"),
        ("P0007", "2024-03-15", 5, "match"),
        ("P0007", "2024-03-16", 5, "different"),
        ("P0007", "2030-01-01", -6, "negated"),
    ]
    lines = make_archive_rows(
        line(product_id=product_id, date=date, unit_price=price)
        for product_id, date, price, _ in cases
    )
    checked_df = check_order_prices(
        make_dataframe(spark, "catalog_lines", lines), entries
    )
    assert [verdict for *_, verdict in collect_sorted(checked_df)] == [
        verdict for *_, verdict in cases
    ]


def test_writes_unreadable_pages_with_failure_cause(spark, tmp_path):
    pages_df = make_pages(spark, make_response_body(make_product()), "<html>").union(
        make_pages(spark, "{}", status=503)
    )
    read_and_log_entries(
        pages_df.union(make_pages(spark, None, status=None)), str(tmp_path)
    )
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_pages").select(
        "page_id", "cause"
    )
    assert collect_sorted(unreadable_df) == [
        (0, "no response"),
        (0, "status 503"),
        (1, "broken body"),
    ]
