"""Jobs that maintain persisted order tables. Each job is safe to rerun on the same ``output_dir``."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_totals_to_double
from orderloom.operators.cleaning import RECORD_COLUMNS
from orderloom.plans.inputs import load_dated_orders, load_orders
from orderloom.sources.pinned import record_or_verify_input
from orderloom.sources.tables import read_table, store_table
from orderloom.warehouse import current_orders, mart, monthly
from orderloom.warehouse.loads import OrderLoader
from orderloom.workspace import new_folder

HALF_YEAR_CLOSES = "2023-07-01,2024-01-01,2024-07-01,2025-01-01"


def monthly_order_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write clean orders partitioned by month, or overwrite one ``month``, and return the table manifest.

    Partitioning lets single-month queries scan only one folder. The manifest is computed from the
    stored files, so it reflects what was actually written.
    """
    folder = output_dir or new_folder(spark, "warehouse")
    monthly.store_by_month(
        load_orders(spark, data_dir, *RECORD_COLUMNS),
        folder,
        [month] if month else None,
    )
    return cast_totals_to_double(
        monthly.build_manifest(monthly.read_by_month(spark, folder))
    )


def monthly_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate closed months to include late-arriving orders, and return the change for each month.

    An order is late if it first arrived after its month had ended. The original month-end totals
    remain available as an earlier version.
    """
    orders = load_dated_orders(spark, data_dir, "revenue", "received_at")
    return cast_totals_to_double(
        monthly.restate_months(
            orders, output_dir or new_folder(spark, "warehouse")
        ).read()
    )


def incremental_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new raw lines into the cleaned table, and return the load log by quarter.

    Files are batched by the calendar quarter in which they landed, and a late-arriving file is added to
    its quarter. Orders already in the table are skipped, and an interrupted run resumes.
    """
    loader = OrderLoader(spark, output_dir or new_folder(spark, "warehouse"))
    loader.load(read_table(spark, data_dir, "export_lines"))
    return cast_totals_to_double(loader.finished_loads())


def order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the order records and then their updates into the current-state table, and return it.

    Each transaction reflects its latest valid update, or its latest record if there is none.
    Invalid updates are written to a separate table.
    """
    folder = output_dir or new_folder(spark, "warehouse")
    records, updates = _load_records_and_updates(spark, data_dir)
    table = current_orders.get_state_table(spark, folder)
    current_orders.merge_records(table, records, table.latest_version + 1)
    store_table(
        updates.where(~current_orders.is_valid_update()), folder, "unusable_updates"
    )
    current_orders.merge_updates(table, updates, table.latest_version + 1)
    return current_orders.current_orders(table)


def order_table_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: str = HALF_YEAR_CLOSES,
) -> DataFrame:
    """Snapshot the current-state table as of each cutoff date and today, and summarise statuses by version.

    A version includes only the records and updates from before its cutoff, so past reports are
    reproducible. ``cutoffs`` is a comma-separated list of dates. Versions are immutable, so a rerun on the
    same ``output_dir`` resumes the previous run, and fails if its input rows or cutoffs differ.
    """
    table = current_orders.get_state_table(
        spark, output_dir or new_folder(spark, "warehouse"), "order_versions"
    )
    cutoff_dates = sorted(map(datetime.date.fromisoformat, cutoffs.split(",")))
    records, updates = _load_records_and_updates(spark, data_dir)
    record_or_verify_input(
        table.path, records, updates, settings=",".join(map(str, cutoff_dates))
    )
    current_orders.commit_versions(table, records, updates, cutoff_dates)
    return cast_totals_to_double(current_orders.statuses_by_version(table))


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order's status periods, built from its first record and subsequent updates.

    Updates that do not change the status extend the current period, and a deleted order has no status.
    The periods show how long each fulfilment step took.
    """
    history = current_orders.build_status_history(
        *_load_records_and_updates(spark, data_dir)
    )
    return store_table(
        history, output_dir or new_folder(spark, "warehouse"), "status_history"
    )


def sales_mart_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the clean orders into a fact table with customer, product and place dimensions.

    The integer surrogate keys are stable across loads, so dashboards can safely reference them.
    """
    facts = mart.load_mart(
        load_orders(spark, data_dir, *RECORD_COLUMNS),
        output_dir or new_folder(spark, "warehouse"),
    )
    return facts.select(
        "record_id",
        "customer_key",
        "product_key",
        "place_key",
        "order_day",
        "quantity",
        "revenue",
    )


def _load_records_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_records"), read_table(
        spark, data_dir, "order_updates"
    )
