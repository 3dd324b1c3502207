"""Store clean orders partitioned by month, and restate monthly metrics for late-arriving orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lit, when

from orderloom.functions.dates import month_label, month_number, order_day, order_month
from orderloom.functions.money import total
from orderloom.schema import CLEAN_SCHEMA, TOTAL_TYPE
from orderloom.sources.versioned import KeyedTable
from orderloom.workspace import materialize

ORDER_TABLE = "orders_by_month"
METRICS_TABLE = "monthly_figures"

_ORDER_TABLE_SCHEMA = (
    f"record_id bigint, {CLEAN_SCHEMA}, received_at timestamp_ntz, order_month string"
)
_METRICS_SCHEMA = (
    f"year_month string, closed_count bigint, closed_revenue {TOTAL_TYPE}, late_count bigint, "
    f"late_revenue {TOTAL_TYPE}, restated_revenue {TOTAL_TYPE}, max_delay_days bigint"
)


def store_by_month(
    orders: DataFrame, folder: str, months: Sequence[str] | None = None
) -> None:
    """Write Parquet partitioned by order month; orders without a valid date go to the ``undated`` partition.

    If ``months`` is given, overwrite only the listed partitions that have orders and leave the rest untouched.
    Rebalancing writes a small month as one file and splits a large one across many tasks.
    """
    df = orders.withColumn("order_month", order_month())
    if months is not None:
        df = df.where(col("order_month").isin(list(months)))
    writer = (
        df.hint("rebalance", "order_month")
        .write.partitionBy("order_month")
        .mode("overwrite")
    )
    overwrite_mode = "static" if months is None else "dynamic"
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(
        f"{folder}/{ORDER_TABLE}"
    )


def read_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored orders. Filtering on ``order_month`` enables partition pruning."""
    return spark.read.schema(_ORDER_TABLE_SCHEMA).parquet(f"{folder}/{ORDER_TABLE}")


def build_manifest(stored_orders: DataFrame) -> DataFrame:
    """Compute summary statistics for each monthly partition."""
    return (
        stored_orders.withColumn("order_day", order_day())
        .groupBy("order_month")
        .agg(
            count("*").alias("row_count"),
            F.sum("quantity").alias("total_quantity"),
            total("revenue").alias("total_revenue"),
            count_if(col("rating").isNull()).alias("unrated_count"),
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
        )
    )


def get_metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the monthly metrics table maintained by `restate_months`."""
    return KeyedTable(
        spark, f"{folder}/{METRICS_TABLE}", _METRICS_SCHEMA, ["year_month"]
    )


def restate_months(orders: DataFrame, folder: str) -> KeyedTable:
    """Store each month's metrics as of month-end close, then restate months with late-arriving orders.

    A dated order is late if it was first received after its order month. The month-end metrics
    remain readable in the version before the restatement. Subsequent runs close only new months,
    so an interrupted run never reverts a restatement.
    """
    is_late = month_number("received_at") > month_number("order_day")
    revenue = col("revenue")
    monthly_metrics = orders.groupBy(month_number("order_day").alias("month")).agg(
        count_if(~is_late).alias("closed_count"),
        total(when(~is_late, revenue)).alias("closed_revenue"),
        count_if(is_late).alias("late_count"),
        total(when(is_late, revenue)).alias("late_revenue"),
        F.max(when(is_late, datediff("received_at", "order_day"))).alias(
            "max_delay_days"
        ),
    )
    restated_metrics = materialize(
        monthly_metrics.withColumns(
            {
                "year_month": month_label(col("month")),
                "restated_revenue": expr("closed_revenue + late_revenue"),
            }
        )
    )
    month_end_metrics = restated_metrics.withColumns(
        {
            "late_count": lit(0),
            "late_revenue": lit(0),
            "restated_revenue": col("closed_revenue"),
            "max_delay_days": lit(None),
        }
    )
    table = get_metrics_table(orders.sparkSession, folder)
    table.upsert(
        month_end_metrics.join(table.read(), "year_month", "left_anti"),
        table.latest_version + 1,
    )
    stored_metrics = table.read()
    table.upsert(
        restated_metrics.select(stored_metrics.columns).exceptAll(stored_metrics),
        table.latest_version + 1,
    )
    return table
