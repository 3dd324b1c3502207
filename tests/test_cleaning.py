"""Test parsing, validation and deduplication. The malformed lines are synthetic."""

import math
from decimal import Decimal

import pytest

from orderloom.operators.cleaning import StageCounts, clean_lines, clean_orders
from orderloom.operators.parsing import parse_lines, drop_headers
from orderloom.operators.validation import is_invalid, is_valid, order_rejection_reasons
from orderloom.quality.lines import validate_lines, quarantine, recover_quoted_lines
from orderloom.schema import HEADER, ORDER_COLUMNS, TEXT_COLUMNS
from orderloom.sources.raw_files import read_lines, restore_files
from tests.helpers import (
    make_archive_rows,
    timestamp_at,
    make_dataframe,
    line,
    order,
    record,
    collect_sorted,
)

EXPECTED_REASONS_BY_LINE = {
    line(): None,
    line(rating=""): None,
    line(rating="n/a"): None,
    line(discount=""): None,
    line(discount=1, unit_price="0.00001"): None,
    line(date="someday"): None,
    line(product_name='The "Big" Pan'): None,
    "": "field_count",
    "only,three,fields": "field_count",
    line() + ",": "field_count",
    line(product_name='"Pots, set"'): "field_count",
    line(quantity="abc"): "quantity",
    line(quantity="2.0"): "quantity",
    line(quantity=0): "quantity",
    line(quantity=-1): "quantity",
    line(unit_price=0): "unit_price",
    line(unit_price=-50): "unit_price",
    line(unit_price="1e10"): "unit_price",
    line(unit_price="nan"): "unit_price",
    line(discount=1.5): "discount",
    line(discount=-0.1): "discount",
    line(discount="10%"): "discount",
    line(rating=0): "rating",
    line(rating=5.00001): "rating",
    line(city="\t "): "city",
    line(quantity=0, city="", payment_method=""): "quantity,payment_method,city",
    line(quantity=10**18): "revenue",
    line(quantity=10**18, unit_price=1e300, discount=-1e300): "unit_price,discount",
    "\ufeff" + HEADER: "quantity,unit_price,discount",
}


def make_lines_df(spark, raw_lines):
    return make_dataframe(spark, "export_lines", make_archive_rows(raw_lines))


def test_parse_lines_trims_and_casts_fields(spark):
    padded = (
        " "
        + line(quantity="\u00a02 ", city="\tEastwick\x1f", discount="", rating="")
        + "\u3000"
    )
    [parsed] = (
        parse_lines(make_lines_df(spark, [HEADER, padded, HEADER]))
        .select(*ORDER_COLUMNS)
        .collect()
    )
    assert parsed.asDict() == order(discount=0.0, rating=None)


def test_wrong_field_count_parses_to_nulls(spark):
    parsed_df = parse_lines(make_lines_df(spark, ["", line() + ",extra"])).select(
        "field_count", *ORDER_COLUMNS
    )
    assert collect_sorted(parsed_df) == [(1, *[None] * 14), (15, *[None] * 14)]


def test_validate_lines_reports_all_rejection_reasons(spark):
    validated_df = validate_lines(make_lines_df(spark, EXPECTED_REASONS_BY_LINE))
    assert (
        dict(validated_df.select("line", "reasons").collect())
        == EXPECTED_REASONS_BY_LINE
    )
    assert validated_df.where(
        is_invalid() != validated_df.reasons.isNotNull()
    ).isEmpty()


def test_rejects_nulls_and_non_finite_numbers(spark):
    invalid_fields = [(name, None) for name in ORDER_COLUMNS if name != "rating"]
    invalid_fields += [
        (name, value)
        for name in ("unit_price", "discount", "rating")
        for value in (math.nan, math.inf)
    ]
    rows = [
        record(index, **{name: value})
        for index, (name, value) in enumerate(invalid_fields)
    ]
    records_df = make_dataframe(spark, "order_records", rows)
    assert records_df.where(is_valid()).isEmpty()
    assert collect_sorted(
        records_df.select("record_id", order_rejection_reasons())
    ) == list(enumerate(name for name, _ in invalid_fields))


def test_clean_lines_returns_and_logs_stage_counts(spark, tmp_path, log):
    equivalent_lines = [
        line(discount=0.0),
        line(quantity=" 2 ", discount=""),
        line(unit_price="4e1", discount="-0"),
    ]
    lines_df = make_lines_df(
        spark, [HEADER, *equivalent_lines, line(rating=3), line(quantity=0), "", HEADER]
    )
    orders_df, counts = clean_lines(lines_df, str(tmp_path))
    assert counts == StageCounts(
        raw_rows=6,
        malformed_rows=1,
        invalid_rows=1,
        valid_rows=4,
        duplicate_rows=2,
        final_rows=2,
    )
    assert collect_sorted(orders_df.select("revenue")) == [
        (Decimal("60.00"),),
        (Decimal("80.00"),),
    ]
    assert "6 raw rows: 4 valid, 2 dropped, 2 duplicates, 2 final" in log.text


def test_archived_lines_round_trip_through_files(spark, tmp_path):
    raw_lines = ["\ufeff" + HEADER, "", ' "unclosed', "\u2028\x00", line()]
    restored_df = read_lines(
        spark, restore_files(make_lines_df(spark, raw_lines), str(tmp_path), "raw")
    )
    assert collect_sorted(drop_headers(restored_df)) == [
        (text,) for text in sorted(raw_lines)
    ]


def test_required_columns_are_configurable(spark, tmp_path):
    lines_df = make_lines_df(spark, [line(product_id=""), line(city="")])
    required_columns = [name for name in TEXT_COLUMNS if name != "product_id"]
    assert collect_sorted(
        clean_lines(
            lines_df, str(tmp_path), columns=["product_id"], required=required_columns
        ).orders
    ) == [("",)]
    with pytest.raises(ValueError, match="colour"):
        is_valid(["colour"])


def test_deduplication_keeps_lowest_id_and_earliest_received_at(spark):
    shared_fields = {"transaction_id": "TXN1", "rating": None}
    rows = [
        record(1, **shared_fields, received_at=timestamp_at(9), discount=-0.0),
        record(2, **shared_fields, received_at=timestamp_at(3), discount=0.0),
    ]
    cleaned_df = clean_orders(
        make_dataframe(spark, "order_records", rows), ["record_id", "received_at"]
    )
    assert collect_sorted(cleaned_df) == [(1, timestamp_at(3))]


def test_deduplication_compares_all_order_columns(spark):
    variants = [{name: order()[name] + " "} for name in TEXT_COLUMNS]
    variants += [
        {"quantity": 3},
        {"unit_price": 40.000001},
        {"discount": 0.250001},
        {"rating": None},
        {},
    ]
    variants += [
        {"city": "EastwickNorth", "state": "shire"},
        {"city": "X", "state": None},
        {"city": None, "state": "X"},
    ]
    rows = [
        record(index, **{"transaction_id": "TXN1", **overrides})
        for index, overrides in enumerate(variants * 2)
    ]
    cleaned_df = clean_orders(
        make_dataframe(spark, "order_records", rows),
        ["record_id"],
        required=["transaction_id"],
    )
    assert collect_sorted(cleaned_df) == [(index,) for index in range(len(variants))]


def test_clean_orders_is_idempotent(spark, odd_dir):
    cleaned_df = clean_orders(spark.read.parquet(f"{odd_dir}/order_records.parquet"))
    assert collect_sorted(clean_orders(cleaned_df)) == collect_sorted(cleaned_df)


def test_quarantine_writes_all_invalid_lines_and_logs_reason_counts(
    spark, tmp_path, log
):
    quarantine(
        make_lines_df(spark, [HEADER, line(), "", "", line(quantity=0, city="")]),
        str(tmp_path),
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "line_no", "reasons"
    )
    assert collect_sorted(quarantined_df) == [
        (3, "field_count"),
        (4, "field_count"),
        (5, "quantity,city"),
    ]
    assert all(
        entry in log.text for entry in ("field_count: 2", "quantity: 1", "city: 1")
    )


def test_recovers_only_correctly_quoted_rejected_lines(spark):
    raw_lines = [
        line(product_name='" Pots, ""XL"" "'),
        line(product_name='"Pots, set'),
        line(product_name='"Pots, set" '),
        line(unit_price='"1,040.00"'),
        line(product_name='"Pots"'),
        line(quantity='"3"'),
    ]
    recovered_df = recover_quoted_lines(make_lines_df(spark, raw_lines)).select(
        "line_id", "product_name", "quantity"
    )
    assert collect_sorted(recovered_df) == [
        (1, 'Pots, "XL"', 2),
        (6, "Copper Kettle", 3),
    ]
