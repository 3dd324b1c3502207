"""Tests for streaming recovery from mid-batch failures and for late or out-of-order data."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.plans import streams
from orderloom.sources.pinned import ChangedInputError
from orderloom.sources.tables import TABLE_SCHEMAS
from orderloom.streaming.cleaning import LineCleaner, QualityMonitor
from orderloom.streaming.customers import CustomerTotals, ShoppingSessions
from orderloom.streaming.updates import OrderUpserts, QuickCancellations
from tests.helpers import (
    make_archive_rows,
    make_arrow_table,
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

# Per stream: (table whose second commit triggers the crash, whether that commit is written first).
STREAM_CRASH_CASES = {
    streams.stream_clean_lines: ("clean_lines", True),
    streams.stream_quality_monitor: ("daily_quality", False),
    streams.stream_monthly_revenue: ("monthly_revenue", True),
    streams.stream_weekly_category_revenue: ("category_windows", False),
    streams.stream_customer_totals: ("customer_totals", True),
    streams.stream_shopping_sessions: ("sessions", False),
    streams.stream_order_upsert: ("current_orders", True),
    streams.stream_quick_cancellations: ("quick_cancellations", False),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Write one file per source, then run the job from its checkpoint on all available data."""

    def write_and_run(job, **sources):
        input_streams = []
        for name, rows in sources.items():
            input_dir = tmp_path / name
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
            input_streams.append(
                spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(str(input_dir))
            )
        for query in job.start(*input_streams, available_now=True):
            query.awaitTermination()
        return job.result()

    return write_and_run


@pytest.fixture(scope="module")
def restarted(spark, odd_dir, tmp_path_factory):
    """Run all streams concurrently until they crash, restart them, and return the futures of both runs."""
    output_dir = tmp_path_factory.mktemp("streams")

    def run_all():
        with ThreadPoolExecutor(4) as pool:
            return {
                plan: pool.submit(plan, spark, odd_dir, f"{output_dir}/{plan.__name__}")
                for plan in STREAM_CRASH_CASES
            }

    with ExitStack() as stack:
        for table, after_write in STREAM_CRASH_CASES.values():
            stack.enter_context(stopping_at_commit(table, 2, after_write))
        first_runs = run_all()
    return first_runs, run_all()


@pytest.mark.parametrize("plan", STREAM_CRASH_CASES)
def test_stream_recovers_exact_result_after_crash_at_commit(restarted, odd_dir, plan):
    first_runs, second_runs = restarted
    with pytest.raises(StreamingQueryException, match="Stopped"):
        first_runs[plan].result()
    assert_same_rows(
        second_runs[plan].result().toArrow(), run_named_query(plan.__name__, odd_dir)
    )


def test_drops_very_late_duplicate_and_quarantines_each_malformed_line(
    spark, tmp_path, deliver
):
    job = LineCleaner(spark, f"{tmp_path}/job")
    deliver(
        job,
        export_lines=make_archive_rows([line(), "cut,off"], landed_at=timestamp_at(5))
        + make_archive_rows([line()], first_id=3),
    )
    orders = deliver(
        job,
        export_lines=make_archive_rows(
            [line(quantity=" 2"), "cut,off"], landed_at=timestamp_at(2e6), first_id=4
        ),
    )
    assert collect_sorted(orders.select("first_landed_at")) == [(timestamp_at(0),)]
    assert collect_sorted(job.quarantine().select("line_id", "reasons")) == [
        (2, "field_count"),
        (5, "field_count"),
    ]


def test_daily_alert_fires_when_threshold_is_exceeded_across_batches(
    spark, tmp_path, deliver, log
):
    job = QualityMonitor(spark, f"{tmp_path}/job")
    daily_quality = deliver(
        job, order_records=[record(n, quantity=n) for n in range(20)]
    )
    assert collect_sorted(
        daily_quality.select("row_count", "invalid_rows", "alert")
    ) == [(20, 1, False)]
    daily_quality = deliver(job, order_records=[record(20, city="")])
    assert collect_sorted(
        daily_quality.select("row_count", "invalid_rows", "alert")
    ) == [(21, 2, True)]
    assert log.text.count("are invalid") == 1


def test_high_value_status_is_reached_and_retained_across_batches(
    spark, tmp_path, deliver
):
    job = CustomerTotals(spark, f"{tmp_path}/job", high_value=120)
    for record_ids in ([1], [3, 2], [4]):
        customers = deliver(job, order_records=map(record, record_ids))
    assert collect_sorted(customers) == [
        ("CUST1", 4, 240, timestamp_at(4), timestamp_at(2))
    ]


def test_late_order_merges_two_sessions(spark, tmp_path, deliver):
    job = ShoppingSessions(spark, f"{tmp_path}/job")
    assert deliver(job, order_records=map(record, (0, 60, 91))).count() == 3
    sessions = deliver(job, order_records=[record(30)])
    assert collect_sorted(sessions) == [
        ("CUST1", timestamp_at(0), timestamp_at(60), 3, 180),
        ("CUST1", timestamp_at(91), timestamp_at(91), 1, 60),
    ]


def test_only_newer_valid_update_restores_deleted_order(spark, tmp_path, deliver):
    job = OrderUpserts(
        spark, f"{tmp_path}/job", make_dataframe(spark, "order_records", [record(1)])
    )
    deletion = make_update(1, is_deleted=True, changed_at=timestamp_at(50))
    assert deliver(job, order_updates=[deletion]).isEmpty()
    assert deliver(
        job,
        order_updates=[
            make_update(2),
            make_update(3, changed_at=timestamp_at(60), quantity=0),
        ],
    ).isEmpty()
    current = deliver(
        job,
        order_updates=[
            deletion,
            make_update(4, changed_at=timestamp_at(50), rating=None),
        ],
    )
    assert collect_sorted(current.select("rating", "last_update_id")) == [(None, 4)]
    assert collect_sorted(job.quarantine.read().select("update_id")) == [(3,)]


def test_cancellation_matches_order_whichever_arrives_first(spark, tmp_path, deliver):
    job = QuickCancellations(spark, f"{tmp_path}/job")
    early, at_cutoff, after_cutoff = (
        make_update(
            update_id,
            transaction_id=f"TXN{record_id}",
            order_status="Cancelled",
            changed_at=timestamp_at(record_id + minutes),
        )
        for update_id, record_id, minutes in [
            (1, 2, 0),
            (2, 1, 48 * 60),
            (3, 1, 48 * 60 + 1),
        ]
    )
    assert deliver(job, order_records=[record(1)], order_updates=[early]).isEmpty()
    duplicate = record(3, transaction_id="TXN1")
    matches = deliver(
        job,
        order_records=[record(2), duplicate],
        order_updates=[early, at_cutoff, after_cutoff],
    )
    assert collect_sorted(matches.select("update_id", "received_at")) == [
        (1, timestamp_at(2)),
        (2, timestamp_at(1)),
    ]


def test_rerun_ingests_only_new_rows(spark, tmp_path):
    for record_ids in ([2], [2, 1, 3], [2, 1, 3]):
        data_dir = write_tables(tmp_path / "in", order_records=map(record, record_ids))
        daily_quality = streams.stream_quality_monitor(
            spark, data_dir, f"{tmp_path}/monitor"
        )
        assert collect_sorted(daily_quality.select("row_count")) == [(len(record_ids),)]
    for record_ids in ([1], [1, 2]):
        data_dir = write_tables(tmp_path / "in", order_records=map(record, record_ids))
        customers = streams.stream_customer_totals(
            spark, data_dir, f"{tmp_path}/totals"
        )
        assert collect_sorted(customers.select("transaction_count")) == [
            (len(record_ids),)
        ]


def test_upsert_stream_accepts_new_updates_but_rejects_changed_base(spark, tmp_path):
    def run_upsert(**tables):
        return streams.stream_order_upsert(
            spark, write_tables(tmp_path / "in", **tables), f"{tmp_path}/job"
        )

    run_upsert(order_records=[record(1)])
    assert collect_sorted(
        run_upsert(order_records=[record(1)], order_updates=[make_update(7)]).select(
            "last_update_id"
        )
    ) == [(7,)]
    with pytest.raises(ChangedInputError):
        run_upsert(order_records=[record(1), record(2)])


def test_batch_writes_only_changed_sessions(spark, tmp_path, deliver):
    job = ShoppingSessions(spark, f"{tmp_path}/job")
    deliver(
        job,
        order_records=[
            record(0),
            record(500),
            *(record(n, customer_id=f"other{n}") for n in range(2, 50)),
        ],
    )
    assert deliver(job, order_records=[record(1)]).count() == 50
    changed_sessions = job.table.history().where("from_version = 2")
    assert collect_sorted(
        changed_sessions.select("customer_id", "first_at", "transaction_count")
    ) == [("CUST1", timestamp_at(0), 2)]
