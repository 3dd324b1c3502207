"""Revenue reports that are updated incrementally as orders arrive."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, lit, sequence

from orderloom.functions.money import total
from orderloom.operators.parsing import parse_lines
from orderloom.reporting.reports import MONTHS
from orderloom.schema import TOTAL_TYPE
from orderloom.sources.versioned import KeyedTable
from orderloom.streaming.job import StreamJob, clean_order_stream


class IncrementalSumJob(StreamJob):
    """Maintains running totals by key. Each batch upserts only the affected keys."""

    table: KeyedTable

    @abstractmethod
    def increments(self, batch_df: DataFrame) -> DataFrame:
        """Return the amounts that the batch adds to each key's totals."""

    def commit(self, batch_df: DataFrame, version: int) -> None:
        with self.staged(self.increments(batch_df)) as increments:
            sum_exprs = (
                F.sum(name).alias(name)
                for name in increments.columns
                if name not in self.table.key
            )
            self.table.upsert(
                increments.unionByName(self.table.lookup(increments))
                .groupBy(*self.table.key)
                .agg(*sum_exprs),
                version,
            )


class MonthlyRevenue(IncrementalSumJob):
    """Maintains the monthly revenue report from a stream of raw lines. Late orders are accepted indefinitely."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/{MONTHS.name}", MONTHS.schema, [MONTHS.label]
        )

    def changes(self, lines: DataFrame) -> DataFrame:
        return clean_order_stream(parse_lines(lines), MONTHS.needs, "landed_at")

    def increments(self, batch_df: DataFrame) -> DataFrame:
        return MONTHS.build(batch_df)


class RollingCategoryRevenue(IncrementalSumJob):
    """Aggregates category sales by arrival time over sliding windows of ``days`` days, one starting each midnight."""

    SCHEMA = (
        "window_start date, category string, "
        f"transaction_count bigint, total_quantity bigint, total_revenue {TOTAL_TYPE}"
    )

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        super().__init__(spark, folder)
        self.days = days
        self.table = KeyedTable(
            spark,
            f"{folder}/category_windows",
            self.SCHEMA,
            ["window_start", "category"],
        )

    def changes(self, records: DataFrame) -> DataFrame:
        return clean_order_stream(
            records, ["category", "quantity", "revenue"], "received_at"
        )

    def increments(self, batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate by day so that daily totals, rather than individual orders, are exploded into each window.
        daily_totals = batch_df.groupBy(
            col("received_at").cast("date").alias("day"), "category"
        ).agg(
            count("*").alias("transaction_count"),
            F.sum("quantity").alias("total_quantity"),
            total("revenue").alias("total_revenue"),
        )
        exploded = daily_totals.withColumn(
            "days_in", explode(sequence(lit(0), lit(self.days - 1)))
        )
        return exploded.withColumn("window_start", date_sub("day", "days_in")).drop(
            "day", "days_in"
        )
