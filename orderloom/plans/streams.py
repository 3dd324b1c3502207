"""Streaming jobs that replay their feeds' stored history until all available data is processed.

Rerunning with the same ``output_dir`` incrementally processes rows added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_totals_to_double
from orderloom.sources.pinned import record_or_verify_input
from orderloom.sources.tables import read_table
from orderloom.streaming.cleaning import LineCleaner, QualityMonitor
from orderloom.streaming.customers import CustomerTotals, ShoppingSessions
from orderloom.streaming.job import StreamJob
from orderloom.streaming.replay import replay
from orderloom.streaming.revenue import MonthlyRevenue, RollingCategoryRevenue
from orderloom.streaming.updates import OrderUpserts, QuickCancellations
from orderloom.workspace import new_folder

_DELIVERY_ORDER = {
    "export_lines": "landed_at",
    "order_records": "received_at",
    "order_updates": "update_id",
}


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean raw lines as files arrive, deduplicating orders and quarantining rejected lines.

    Duplicates are detected no matter how late they arrive. Each order includes the timestamp of its
    first arrival.
    """
    return _replay_tables(
        LineCleaner(spark, _resolve_output_dir(spark, output_dir)),
        data_dir,
        "export_lines",
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the order feed's daily data quality and alert when too many records are invalid.

    The alert is set and logged once more than 5% of a day's records are invalid. Undated, late and
    unrated records are also counted.
    """
    return _replay_tables(
        QualityMonitor(spark, _resolve_output_dir(spark, output_dir)),
        data_dir,
        "order_records",
    )


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the monthly revenue report as raw files arrive.

    Late-arriving orders are assigned to the month of their order date, so the result always matches
    the batch report on the same files.
    """
    return _replay_tables(
        MonthlyRevenue(spark, _resolve_output_dir(spark, output_dir)),
        data_dir,
        "export_lines",
    )


def stream_weekly_category_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales per category over a seven-day window that slides daily.

    Each order counts once, at its first arrival. Windows start every midnight and span a full week,
    which smooths out day-of-week effects.
    """
    return _replay_tables(
        RollingCategoryRevenue(spark, _resolve_output_dir(spark, output_dir)),
        data_dir,
        "order_records",
    )


def stream_customer_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each customer's lifetime spend and record when they become a high-value customer.

    ``high_value_at`` is the arrival time of the order that brought the customer's spend to $1,000.
    """
    return _replay_tables(
        CustomerTotals(spark, _resolve_output_dir(spark, output_dir)),
        data_dir,
        "order_records",
    )


def stream_shopping_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each customer's incoming orders into shopping sessions.

    A session ends after more than 30 minutes of inactivity. Each order contains a single product, so
    a session is the closest approximation of a basket.
    """
    return _replay_tables(
        ShoppingSessions(spark, _resolve_output_dir(spark, output_dir)),
        data_dir,
        "order_records",
    )


def stream_order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the order change feed into the current-state table.

    An out-of-order update never overwrites a newer one, so the result matches the batch merge.
    Rerunning with the same ``output_dir`` applies new updates, but fails if the order records differ
    from those used to initialize the table.
    """
    target_dir = _resolve_output_dir(spark, output_dir)
    records = read_table(spark, data_dir, "order_records")
    record_or_verify_input(target_dir, records)
    return _replay_tables(
        OrderUpserts(spark, target_dir, records), data_dir, "order_updates"
    )


def stream_quick_cancellations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect orders that are cancelled within two days of arrival.

    Returns one row per order and cancellation pair, regardless of which arrived first. These orders
    can often be stopped before they ship.
    """
    return _replay_tables(
        QuickCancellations(spark, _resolve_output_dir(spark, output_dir)),
        data_dir,
        "order_records",
        "order_updates",
    )


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_folder(spark, "stream")


def _replay_tables(job: StreamJob, data_dir: str, *table_names: str) -> DataFrame:
    feeds = [
        (read_table(job.spark, data_dir, name), _DELIVERY_ORDER[name])
        for name in table_names
    ]
    return cast_totals_to_double(replay(job, feeds))
