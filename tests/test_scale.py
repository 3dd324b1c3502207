"""Test cluster-scale requirements: efficient physical plans and identical results on large-data code paths."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from orderloom import workspace
from orderloom.operators import cooccurrence, joins
from orderloom.plans.registry import get_all_plans
from tests.helpers import assert_same_rows, collect_sorted, run_named_query

# The JVM doesn't JIT-compile methods above this bytecode size; they run interpreted, several times slower.
JIT_LIMIT_BYTES = 8000

PLANS_WITH_LOOKUPS_OR_SCANS = [
    "catalog_price_check",
    "catalog_price_history",
    "conflicting_transactions",
    "customer_rfm_scores",
    "customer_running_spend",
    "customer_spend_ranking",
    "duplicate_groups",
    "frequent_product_sets",
    "largest_orders",
    "notebook_run",
    "order_status_history",
    "order_upsert",
    "payment_value_pages",
    "price_outliers",
    "product_affinity_groups",
    "products_bought_together",
    "reference_mismatches",
    "stream_customer_totals",
]


@pytest.fixture
def executed_plan(spark, small_dir, capsys):
    """Return a function that runs a named plan and returns its final physical plan."""

    def run_and_explain(name):
        result = get_all_plans()[name](spark, small_dir)
        result.collect()
        result.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def test_results_match_sql_with_salted_joins_and_partitioned_scans(
    spark, odd_dir, many_partitions, no_broadcasts
):
    def assert_matches_sql(name):
        assert_same_rows(
            get_all_plans()[name](spark, odd_dir).toArrow(),
            run_named_query(name, odd_dir),
        )

    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(assert_matches_sql, name)
            for name in PLANS_WITH_LOOKUPS_OR_SCANS
        }
    assert not {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }


@pytest.mark.parametrize("name", ["customer_running_spend", "dirty_data_injection"])
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, odd_dir, many_partitions, no_broadcasts, name
):
    result = get_all_plans()[name](spark, odd_dir)
    expected = collect_sorted(result)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted(result) == expected


def test_validity_and_status_filters_are_pushed_down(executed_plan, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", executed_plan("delivered_orders")
    )[1]
    assert (
        "EqualTo(order_status,Delivered)" in pushed_filters
        and "GreaterThanOrEqual(quantity,1)" in pushed_filters
    )


def test_parsing_prunes_columns_and_avoids_shuffle(executed_plan):
    plan = executed_plan("parse_export_lines")
    assert (
        "ReadSchema: struct<line_id:bigint,line:string>" in plan
        and "Exchange" not in plan
    )


def test_line_is_split_once_for_all_validation_rules(executed_plan):
    assert executed_plan("file_quality_gate").count("split(") == 1


@pytest.mark.parametrize("name", ["revenue_cube", "customer_profiles"])
def test_plan_branches_reuse_cleaning_exchange(executed_plan, name):
    plan = executed_plan(name)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize(
    "name",
    [
        "catalog_mapped_products",
        "clean_order_records",
        "file_quality_gate",
        "largest_orders",
        "quality_counts",
        "quoted_lines_recovered",
        "revenue_reconciliation",
    ],
)
def test_codegen_methods_stay_below_jit_limit(
    spark, small_dir, configure, capsys, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    get_all_plans()[name](spark, small_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT_BYTES
    )


def test_intermediate_results_use_checkpoint_dir(spark):
    assert workspace.new_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert (
        "ReliableCheckpointRDD"
        in workspace.materialize(spark.range(3)).rdd.toDebugString().decode()
    )
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_dir():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(Mock(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "name",
    ["products_bought_together", "product_affinity_groups", "frequent_product_sets"],
)
def test_cooccurrence_counting_uses_all_cores(
    spark, large_dir, tmp_path, monkeypatch, name
):
    original_multiply = cooccurrence._multiply

    def multiply_and_record_partition(blocks):
        (tmp_path / str(TaskContext.get().partitionId())).touch()
        return original_multiply(blocks)

    monkeypatch.setattr(cooccurrence, "_multiply", multiply_and_record_partition)
    assert get_all_plans()[name](spark, large_dir).count() > 0
    assert len(list(tmp_path.iterdir())) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "name", ["conflicting_transactions", "duplicate_groups", "order_upsert"]
)
def test_saturated_duplicate_id_bitmap_does_not_change_results(
    spark, medium_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 1)
    assert_same_rows(
        get_all_plans()[name](spark, medium_dir).toArrow(),
        run_named_query(name, medium_dir),
    )
