"""Tests for warehouse tables: idempotent reruns, failure recovery and partial overwrites."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from orderloom.functions.money import cast_totals_to_double
from orderloom.operators.cleaning import clean_orders, fingerprint
from orderloom.plans import runs, warehouse
from orderloom.sources.pinned import ChangedInputError
from orderloom.sources.tables import read_table, create_local_dataframe
from orderloom.sources.versioned import KeyedTable
from orderloom.warehouse import current_orders, mart, monthly
from orderloom.warehouse.loads import OrderLoader
from tests.helpers import (
    Stopped,
    make_archive_rows,
    assert_same_rows,
    timestamp_at,
    make_dataframe,
    line,
    record,
    collect_sorted,
    run_named_query,
    stopping_at_commit,
    make_update,
    write_tables,
)

SCHEMA = "key string, value int"
MINUTES_PER_QUARTER = 92 * 24 * 60


def make_keyed_table(spark, folder, **options):
    return KeyedTable(spark, str(folder), SCHEMA, ["key"], **options)


def get_parquet_mtimes(folder: Path):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_all_versions_remain_readable_across_snapshots(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, max_deltas=2)
    states = [{}]
    for version, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"a": 3, "c": None}, {"b": 4}, {"c": 5}], 1
    ):
        table.upsert(create_local_dataframe(spark, SCHEMA, changes.items()), version)
        states.append(states[-1] | changes)
    reopened = make_keyed_table(spark, tmp_path)
    assert [
        collect_sorted(reopened.read(version)) for version in reopened.versions
    ] == [sorted(s.items()) for s in states[1:]]
    assert len(list(tmp_path.glob("*-full-*"))) == 2
    with pytest.raises(LookupError):
        reopened.read(6)


def test_history_expires_updated_and_removed_rows(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(create_local_dataframe(spark, SCHEMA, [("a", 1), ("b", 1)]), 1)
    table.upsert(create_local_dataframe(spark, SCHEMA, [("a", 2)]), 2)
    table.replace(create_local_dataframe(spark, SCHEMA, [("c", 3)]), 3)
    assert collect_sorted(table.history()) == [
        ("a", 1, 1, 2),
        ("a", 2, 2, 3),
        ("b", 1, 1, 3),
        ("c", 3, 3, 4),
    ]


def test_multi_version_upsert_allows_empty_versions(spark, tmp_path):
    make_keyed_table(spark, tmp_path).upsert_versions(
        create_local_dataframe(spark, f"{SCHEMA}, version int", [("a", 1, 2)]), 3
    )
    assert [
        collect_sorted(make_keyed_table(spark, tmp_path).read(version))
        for version in (1, 2, 3)
    ] == [[], [("a", 1)], [("a", 1)]]
    assert len(list(tmp_path.iterdir())) == 3


def test_recommitting_same_version_is_noop(spark, tmp_path):
    for value in (1, 2):
        make_keyed_table(spark, tmp_path).upsert(
            create_local_dataframe(spark, SCHEMA, [("a", value)]), 1
        )
    assert collect_sorted(make_keyed_table(spark, tmp_path).read()) == [("a", 1)]


def test_incomplete_commit_is_not_visible(spark, tmp_path):
    make_keyed_table(spark, tmp_path).upsert(
        create_local_dataframe(spark, SCHEMA, [("a", 1)]), 1
    )
    with pytest.raises(PySparkException):
        make_keyed_table(spark, tmp_path).upsert(
            spark.range(4).selectExpr("string(id) AS key", "6 DIV id AS value"), 2
        )
    make_keyed_table(spark, tmp_path).upsert(
        create_local_dataframe(spark, SCHEMA, [("a", 2)]), 2
    )
    next(tmp_path.glob("*2-delta-*/_SUCCESS")).unlink()
    assert collect_sorted(make_keyed_table(spark, tmp_path).read()) == [("a", 1)]

    make_keyed_table(spark, tmp_path).upsert(
        create_local_dataframe(spark, SCHEMA, [("a", 3)]), 2
    )
    assert collect_sorted(make_keyed_table(spark, tmp_path).read()) == [("a", 3)]


def test_overwrites_only_selected_month_partition(spark, tmp_path):
    def write_orders(dates, months=None):
        records = make_dataframe(
            spark,
            "order_records",
            [record(i, date=date) for i, date in enumerate(dates)],
        )
        monthly.store_by_month(clean_orders(records), str(tmp_path), months)

    write_orders(["2024-01-05", "2024-02-05", "../2023-02-29"])
    mtimes_before = get_parquet_mtimes(tmp_path)
    write_orders(["2024-02-06", "2024-02-07", "2024-03-01"], ["2024-02"])
    unchanged_partitions = {
        path.parent.name
        for path, _ in mtimes_before.items() & get_parquet_mtimes(tmp_path).items()
    }
    assert unchanged_partitions == {"order_month=2024-01", "order_month=undated"}
    manifest = monthly.build_manifest(
        monthly.read_by_month(spark, str(tmp_path))
    ).select("order_month", "row_count")
    assert collect_sorted(manifest) == [("2024-01", 1), ("2024-02", 2), ("undated", 1)]


def test_only_months_with_late_orders_are_restated(spark, tmp_path):
    late_duplicate = record(
        3, transaction_id="TXN1", received_at=timestamp_at(MINUTES_PER_QUARTER)
    )
    data_dir = write_tables(
        tmp_path / "in",
        order_records=[record(1), record(2, date="2024-02-28"), late_duplicate],
    )
    warehouse.monthly_restatement(spark, data_dir, str(tmp_path))
    at_close = monthly.get_metrics_table(spark, str(tmp_path)).read(1)
    restated = spark.read.parquet(str(next(tmp_path.glob("monthly_figures/*-delta-*"))))
    assert collect_sorted(at_close.select("year_month", "restated_revenue")) == [
        ("2024-02", 0),
        ("2024-03", 60),
    ]
    assert collect_sorted(
        restated.select("year_month", "restated_revenue", "max_delay_days")
    ) == [("2024-02", 60, 16)]


@pytest.fixture
def three_quarters(tmp_path):
    batches = [
        [line(), line(), ""],
        [line(quantity=" 2"), line(rating=1)],
        [line(rating=1), line(date="?")],
    ]
    lines = [
        row
        for n, batch in enumerate(batches)
        for row in make_archive_rows(
            batch, f"{n}.csv", timestamp_at(n * MINUTES_PER_QUARTER), 10 * n
        )
    ]
    return write_tables(tmp_path / "in", export_lines=lines)


@pytest.mark.parametrize("table", ["loaded_orders", "load_log"])
def test_incremental_load_resumes_after_crash_and_is_idempotent(
    spark, three_quarters, tmp_path, table
):
    with stopping_at_commit(table, 2), pytest.raises(Stopped):
        warehouse.incremental_file_load(spark, three_quarters, str(tmp_path))
    assert OrderLoader(spark, str(tmp_path)).finished_loads().count() == 1

    loads = warehouse.incremental_file_load(spark, three_quarters, str(tmp_path))
    assert_same_rows(
        loads.toArrow(), run_named_query("incremental_file_load", three_quarters)
    )
    orders = OrderLoader(spark, str(tmp_path)).orders()
    assert_same_rows(
        orders.toArrow(), run_named_query("clean_export_lines", three_quarters)
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    warehouse.incremental_file_load(spark, three_quarters, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_incremental_load_ingests_only_new_lines(spark, three_quarters, tmp_path):
    lines = read_table(spark, three_quarters, "export_lines")
    for available_lines in (lines.where("file_name = '0.csv'"), lines):
        OrderLoader(spark, str(tmp_path)).load(available_lines)
    loads = cast_totals_to_double(OrderLoader(spark, str(tmp_path)).finished_loads())
    assert_same_rows(
        loads.toArrow(), run_named_query("incremental_file_load", three_quarters)
    )


def test_upsert_preserves_base_on_crash_and_is_idempotent(spark, tmp_path):
    updates = [
        make_update(
            1,
            transaction_id="TXN1",
            order_status="Returned",
            changed_at=timestamp_at(-99),
        ),
        make_update(2, transaction_id="TXN2", is_deleted=True),
        make_update(3, transaction_id="TXN3", quantity=0),
        make_update(4, transaction_id="", is_deleted=True),
    ]
    data_dir = write_tables(
        tmp_path / "in", order_records=map(record, (1, 2, 3)), order_updates=updates
    )
    with stopping_at_commit("current_orders", 2), pytest.raises(Stopped):
        warehouse.order_upsert(spark, data_dir, str(tmp_path))
    after_crash = current_orders.current_orders(
        current_orders.get_state_table(spark, str(tmp_path))
    )
    assert (
        collect_sorted(after_crash.select("order_status", "last_update_id"))
        == [("Delivered", None)] * 3
    )

    for _ in range(2):
        merged = warehouse.order_upsert(spark, data_dir, str(tmp_path))
        assert collect_sorted(merged.select("transaction_id", "last_update_id")) == [
            ("TXN1", 1),
            ("TXN3", None),
        ]
        assert collect_sorted(
            spark.read.parquet(f"{tmp_path}/unusable_updates").select("update_id")
        ) == [(3,), (4,)]


def test_restart_writes_only_missing_versions(spark, odd_dir, tmp_path):
    with stopping_at_commit("order_versions", 3), pytest.raises(Stopped):
        warehouse.order_table_versions(spark, odd_dir, str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path)
    versions = warehouse.order_table_versions(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        versions.toArrow(), run_named_query("order_table_versions", odd_dir)
    )
    assert (
        mtimes_before and mtimes_before.items() < get_parquet_mtimes(tmp_path).items()
    )


def test_combined_run_tolerates_missing_catalog_source(
    spark, three_quarters, tmp_path, log
):
    Path(three_quarters, "catalog_lines.parquet").unlink()
    months = runs.combined_sources_run(spark, three_quarters, str(tmp_path))
    assert {row.source for row in months.collect()} == {"export", "all"}
    assert "exports alone" in log.text


def test_late_files_are_loaded_once_with_one_summary_row_per_quarter(spark, tmp_path):
    batches = [
        make_archive_rows([line()]),
        make_archive_rows(
            [line(quantity=1), line()], "same-time.csv", timestamp_at(0), 10
        ),
        make_archive_rows([line(quantity=3)], "older.csv", timestamp_at(-60), 20)
        + make_archive_rows([line(), line(quantity=4)], first_id=30)[1:],
        [],
    ]
    lines = []
    for batch in batches:
        lines += batch
        loads = warehouse.incremental_file_load(
            spark, write_tables(tmp_path / "in", export_lines=lines), str(tmp_path)
        )
    assert collect_sorted(loads) == [("2024-Q1", 3, 5, 0, 1, 4, 4, 300)]
    assert collect_sorted(
        OrderLoader(spark, str(tmp_path)).orders().select("quantity")
    ) == [(1,), (2,), (3,), (4,)]


def test_fingerprint_equality_matches_value_equality(spark):
    variants = [
        {"discount": 0.0},
        {"discount": -0.0},
        {"discount": 0.0, "rating": None},
        {"city": "a,b", "state": "c"},
        {"city": "a", "state": "b,c"},
    ]
    orders = make_dataframe(
        spark, "order_records", [record(1, **overrides) for overrides in variants]
    )
    fingerprints = [row.fingerprint for row in orders.select(fingerprint()).collect()]
    assert [fingerprints.index(value) for value in fingerprints] == [0, 0, 2, 3, 4]


def test_table_versions_reject_changed_input_or_cutoffs(spark, tmp_path):
    original_dir, extended_dir = (
        write_tables(tmp_path / f"in{n}", order_records=map(record, range(n)))
        for n in (1, 2)
    )
    expected = collect_sorted(
        warehouse.order_table_versions(spark, original_dir, str(tmp_path))
    )
    with pytest.raises(ChangedInputError):
        warehouse.order_table_versions(spark, extended_dir, str(tmp_path))
    with pytest.raises(ChangedInputError):
        warehouse.order_table_versions(
            spark, original_dir, str(tmp_path), cutoffs="2024-01-01"
        )
    assert (
        collect_sorted(
            warehouse.order_table_versions(spark, original_dir, str(tmp_path))
        )
        == expected
    )


def test_crash_during_restatement_preserves_previous_restatement(spark, tmp_path):
    late_orders = [record(record_id, date="2024-02-28") for record_id in (1, 2)]
    warehouse.monthly_restatement(
        spark,
        write_tables(tmp_path / "in1", order_records=late_orders[:1]),
        str(tmp_path),
    )
    extended_dir = write_tables(
        tmp_path / "in2", order_records=[*late_orders, record(3)]
    )
    with stopping_at_commit("monthly_figures", 4), pytest.raises(Stopped):
        warehouse.monthly_restatement(spark, extended_dir, str(tmp_path))
    after_crash = monthly.get_metrics_table(spark, str(tmp_path)).read()
    assert collect_sorted(after_crash.select("year_month", "restated_revenue")) == [
        ("2024-02", 60),
        ("2024-03", 60),
    ]
    after_retry = warehouse.monthly_restatement(spark, extended_dir, str(tmp_path))
    assert collect_sorted(after_retry.select("year_month", "restated_revenue")) == [
        ("2024-02", 120),
        ("2024-03", 60),
    ]


def test_small_upserts_do_not_shuffle_or_rewrite_large_table(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = make_keyed_table(spark, tmp_path, max_deltas=2)
    table.upsert(
        spark.range(100_000).selectExpr("string(id) AS key", "hash(id) AS value"), 1
    )
    table.lookup(create_local_dataframe(spark, SCHEMA, [("7", 0)])).explain()
    plan = capsys.readouterr().out
    assert "EqualTo(key,7)" in plan and "hashpartitioning" not in plan

    for version in range(2, 10):
        table.upsert(
            create_local_dataframe(spark, SCHEMA, [(str(version % 3), version)]),
            version,
        )
    assert len(list(tmp_path.glob("*-full-*"))) == 1
    reopened = make_keyed_table(spark, tmp_path)
    assert len({file.split("/")[-2] for file in reopened.read().inputFiles()}) <= 3
    assert collect_sorted(reopened.read().where("key IN ('0', '1', '2')")) == [
        ("0", 9),
        ("1", 7),
        ("2", 8),
    ]
    assert collect_sorted(reopened.read(5).where("key IN ('0', '1', '2')")) == [
        ("0", 3),
        ("1", 4),
        ("2", 5),
    ]
    assert reopened.read().count() == 100_000


def test_mart_surrogate_keys_are_stable_across_loads(spark, tmp_path):
    orders = [
        record(1, customer_id="Z"),
        record(2, customer_id="A", city="B"),
        record(3, customer_id="M", date="?"),
    ]
    first_load, second_load = (
        collect_sorted(
            warehouse.sales_mart_load(
                spark,
                write_tables(tmp_path / "in", order_records=records),
                str(tmp_path),
            )
        )
        for records in (orders[:2], orders[::-1])
    )
    assert second_load[:2] == first_load and [row[:4] for row in second_load] == [
        (1, 1, 1, 1),
        (2, 2, 1, 2),
        (3, 3, 1, 1),
    ]
    facts, customers = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in (mart.FACT_TABLE, "customer_dimension")
    )
    assert collect_sorted(customers) == [(1, "Z"), (2, "A"), (3, "M")]
    assert {"transaction_id", "date", "rating"} < set(
        facts.columns
    ) and "city" not in facts.columns
    for invalid_dimension in (
        customers.where("customer_key > 1"),
        customers.union(customers),
    ):
        with pytest.raises(RuntimeError, match="customer_key"):
            mart.check_keys(facts, invalid_dimension)
