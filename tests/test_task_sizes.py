"""More rows mean more tasks, not larger ones, and the answers stay the same."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from orderloom.operators import joins, skew
from orderloom.plans import sql, streams
from orderloom.plans.registry import get_all_plans
from orderloom.sources.tables import read_table
from orderloom.sources.versioned import AppendTable
from orderloom.streaming.job import StreamJob
from orderloom.streaming.replay import replay
from orderloom.warehouse.current_orders import (
    current_orders,
    merge_updates,
    get_state_table,
)
from tests.helpers import (
    make_archive_rows,
    assert_same_rows,
    line,
    record,
    run_named_query,
    make_update,
    write_tables,
)

ORDERS, ROWS_PER_TASK = 600, 50

PLANS_WITH_CLEANING = [
    "clean_order_records",
    "quality_counts",
    "customer_running_spend",
    "dirty_data_injection",
    "payment_value_pages",
    "weighted_order_sample",
    "approx_heavy_hitters",
    "approx_order_value_quantiles",
    "approx_unique_customers",
    "discount_response",
    "quantity_by_product",
]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Made-up orders, with copies, invalid rows and updates."""
    records = [
        record(
            n,
            customer_id=f"C{n % 149}",
            product_id=f"P{n % 23}",
            quantity=1 + n % 3,
            discount=n % 4 / 8,
        )
        for n in range(ORDERS)
    ]
    records += [records[n] | {"record_id": ORDERS + n} for n in range(5)]
    records += [
        record(700, transaction_id=None),
        record(701, transaction_id=""),
        record(702, quantity=0),
    ]
    lines = make_archive_rows(
        [
            *(line(transaction_id=f"TXN{n % 70}") for n in range(90)),
            *["no order"] * 60,
            line(quantity=0),
        ]
    )
    updates = [
        make_update(n, transaction_id=f"TXN{n * 7}", order_status="Returned")
        for n in range(100)
    ]
    folder = tmp_path_factory.mktemp("shop")
    return write_tables(
        folder, order_records=records, export_lines=lines, order_updates=updates
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def run_plan(spark, shop_dir):
    """Run a plan, and give its rows and the number of tasks in each of its stages."""
    context = spark.sparkContext
    group = uuid.uuid4().hex

    def run(name, **options):
        rows = get_all_plans()[name](spark, shop_dir, **options).toArrow()
        tracker = context.statusTracker()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return rows, [
            stage.numTasks
            for stage in map(tracker.getStageInfo, sorted(stages))
            if stage
        ]

    context.setLocalProperty("spark.jobGroup.id", group)
    yield run
    context.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("name", PLANS_WITH_CLEANING)
def test_orders_are_cleaned_in_tasks_of_bounded_size(run_plan, shop_dir, name):
    rows, tasks = run_plan(name)
    assert max(tasks) >= ORDERS / ROWS_PER_TASK and rows.num_rows > 0
    if name in sql.names():
        assert_same_rows(rows, run_named_query(name, shop_dir))


@pytest.mark.parametrize("name", ["customer_running_spend", "payment_value_pages"])
def test_ordinary_groups_are_ordered_in_tasks_of_bounded_size(spark, shop_dir, name):
    result = get_all_plans()[name](spark, shop_dir)
    assert result.rdd.getNumPartitions() >= ORDERS / ROWS_PER_TASK
    assert_same_rows(result.toArrow(), run_named_query(name, shop_dir))


def test_spread_rows_are_grouped_without_another_shuffle(spark, capsys):
    skew.repartition_for_grouping(
        spark.range(ORDERS).selectExpr("id DIV 2 AS key", "id"), ["key"]
    ).distinct().explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_a_hot_key_is_shared_among_tasks(spark):
    rows = skew.repartition_for_grouping(
        spark.range(0, ORDERS, 1, 12).selectExpr("greatest(id, 590) AS key"), ["key"]
    )
    assert (
        max(count for _, count in rows.groupBy(spark_partition_id()).count().collect())
        < ORDERS / 2
    )
    assert dict(rows.groupBy("key").count().collect()) == {590: 591} | dict.fromkeys(
        range(591, ORDERS), 1
    )


def test_the_cube_takes_more_tasks_for_the_copies_of_each_visit(run_plan, shop_dir):
    rows, tasks = run_plan("revenue_cube")
    assert max(tasks) >= 4 * ORDERS / ROWS_PER_TASK
    assert_same_rows(rows, run_named_query("revenue_cube", shop_dir))


@pytest.mark.parametrize(
    "plan", [streams.stream_quality_monitor, streams.stream_customer_totals]
)
def test_deliveries_are_written_one_by_one_and_a_stop_between_them_loses_none(
    spark, shop_dir, tmp_path, monkeypatch, plan
):
    write = DataFrameWriter.parquet

    def stopping(writer, path, *options, **named):
        write(writer, path, *options, **named)
        if "delivery=" in path:
            raise InterruptedError(path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", stopping)
        plan(spark, shop_dir, str(tmp_path))
    resumed = plan(spark, shop_dir, str(tmp_path))
    assert_same_rows(resumed.toArrow(), run_named_query(plan.__name__, shop_dir))


def test_a_delivery_is_read_in_tasks_of_bounded_size(spark, tmp_path):
    class RowsByTask(StreamJob):
        table = AppendTable(spark, f"{tmp_path}/counts", "count bigint")

        def changes(self, rows):
            return rows.select(spark_partition_id().alias("task"))

        def commit(self, batch, version):
            self.table.append(batch.groupBy("task").count(), version)

    counted = replay(
        RowsByTask(spark, str(tmp_path)),
        [(spark.range(0, 5 * ORDERS, 1, 1), "id")],
        deliveries=2,
    )
    counts = [count for (count,) in counted.collect()]
    assert sum(counts) == 5 * ORDERS and max(counts) <= 2 * ROWS_PER_TASK


def test_updates_are_merged_in_tasks_of_bounded_size(spark, tmp_path):
    updates = [
        make_update(n, transaction_id=f"TXN{n % ORDERS}") for n in range(ORDERS + 20)
    ]
    folder = write_tables(
        tmp_path, order_updates=[*updates, make_update(9000, transaction_id=None)]
    )
    table = get_state_table(spark, folder)
    merge_updates(table, read_table(spark, folder, "order_updates"), version=1)
    files = tmp_path.glob("current_orders/*/*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in files) < 2 * ROWS_PER_TASK
    assert sorted(
        row.last_update_id for row in current_orders(table).collect()
    ) == list(range(20, ORDERS + 20))


@pytest.mark.parametrize("name", ["order_upsert", "stream_order_upsert"])
def test_the_order_table_is_sorted_and_read_in_tasks_of_bounded_size(
    spark, shop_dir, tmp_path, no_broadcasts, name
):
    result = get_all_plans()[name](spark, shop_dir, str(tmp_path))
    files = tmp_path.glob("current_orders/*-full-*/*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in files) < 2 * ROWS_PER_TASK
    assert result.rdd.getNumPartitions() >= ORDERS / ROWS_PER_TASK
    assert_same_rows(result.toArrow(), run_named_query(name, shop_dir))


def test_the_largest_dimension_is_joined_to_facts_without_the_others_texts(
    spark, shop_dir, tmp_path, monkeypatch
):
    join_to, carried = joins.Lookup.join_to, {}

    def noting_columns(lookup, rows, on, how):
        carried[on[0]] = set(rows.columns)
        return join_to(lookup, rows, on, how)

    monkeypatch.setattr(joins.Lookup, "join_to", noting_columns)
    result = get_all_plans()["sales_mart_load"](spark, shop_dir, str(tmp_path))
    assert not carried["customer_id"] & {
        "product_id",
        "product_name",
        "category",
        "city",
        "state",
    }
    assert pq.read_table(tmp_path / "order_facts").column_names[-4:-1] == [
        "customer_key",
        "product_key",
        "place_key",
    ]
    assert_same_rows(result.toArrow(), run_named_query("sales_mart_load", shop_dir))


def test_recommendations_take_more_tasks_for_their_candidates(
    run_plan, spark, shop_dir, monkeypatch
):
    rows, tasks = run_plan("product_recommendations", held_out_days=0)
    assert max(tasks) >= 5 * ORDERS / ROWS_PER_TASK and rows.num_rows == 5 * 149
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10 * ORDERS)
    assert_same_rows(
        rows,
        get_all_plans()["product_recommendations"](
            spark, shop_dir, held_out_days=0
        ).toArrow(),
    )
