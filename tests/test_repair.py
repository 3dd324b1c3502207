"""Test repairing order records using the product and city reference tables."""

import pytest

from orderloom.plans.quality import order_repair_run
from orderloom.quality.repair import apply_repairs
from orderloom.sources.tables import read_table
from tests.helpers import record, collect_sorted, write_tables

CITY_STATE_PAIRS = [
    ("Eastwick", "Northshire"),
    ("Nîmes", "Gard"),
    ("Twin", "East"),
    ("Twin", "West"),
]


@pytest.fixture
def data_dir(tmp_path):
    records = [
        record(1, product_name=None, discount=None),
        record(2, transaction_id="TXN1", discount=0.0),
        record(3, city="NI\u0302MES", state=None, date="2024/02/29"),
        record(4, city="twin", state="West", date="2024-03-15T?"),
        record(
            5,
            city="twin",
            state="North",
            date="2023/02/29",
            product_id="unlisted",
            category="x",
        ),
        record(6, city="Twin", state=""),
        record(7, city="Nîmes ", date="2024/03/15T00"),
    ]
    product = {
        "product_id": "PROD1",
        "product_name": "Copper Kettle",
        "category": "Kitchen",
        "list_price": 1.0,
    }
    cities = [{"city": city, "state": state} for city, state in CITY_STATE_PAIRS]
    return write_tables(
        tmp_path / "in", order_records=records, product_list=[product], city_list=cities
    )


def test_repair_run_returns_orders_and_writes_audit_and_quarantine(
    spark, data_dir, tmp_path
):
    orders = order_repair_run(spark, data_dir, str(tmp_path))
    assert collect_sorted(
        orders.select(
            "record_id", "date", "city", "state", "mended_columns", "recovered"
        )
    ) == [
        (1, "2024-03-15", "Eastwick", "Northshire", "product_name,discount", False),
        (3, "2024-02-29", "Nîmes", "Gard", "date,city,state", True),
        (4, "2024-03-15", "Twin", "West", "date,city", False),
        (5, "2023/02/29", "twin", "North", "", False),
        (7, "2024/03/15T00", "Nîmes ", "Northshire", "", False),
    ]
    audit = collect_sorted(spark.read.parquet(f"{tmp_path}/repair_audit"))
    assert len(audit) == 7 and {
        (1, "discount", None, "0.0"),
        (4, "city", "twin", "Twin"),
    } < set(audit)
    quarantine = spark.read.parquet(f"{tmp_path}/repair_quarantine")
    assert collect_sorted(quarantine.select("record_id", "reasons")) == [(6, "state")]


def test_repairs_are_idempotent(spark, data_dir):
    records, *lookups = (
        read_table(spark, data_dir, name)
        for name in ("order_records", "product_list", "city_list")
    )
    assert (
        apply_repairs(
            apply_repairs(records, *lookups).select(records.columns), *lookups
        )
        .where("size(changes) > 0")
        .isEmpty()
    )
