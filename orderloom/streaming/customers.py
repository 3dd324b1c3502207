"""Streaming jobs that maintain customer lifetime totals and shopping sessions from the order feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when, window

from orderloom.functions.money import total
from orderloom.operators.ordering import order_within_groups
from orderloom.schema import TOTAL_TYPE
from orderloom.sources.versioned import KeyedTable
from orderloom.streaming.job import StreamJob, clean_order_stream


class CustomerTotals(StreamJob):
    """Tracks each customer's lifetime spend and when it first reached ``high_value``.

    An out-of-order record counts toward the totals, but never changes an existing ``high_value_at``.
    """

    SCHEMA = (
        f"customer_id string, transaction_count bigint, total_spend {TOTAL_TYPE}, "
        "last_order_at timestamp_ntz, high_value_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str, high_value: int = 1000):
        super().__init__(spark, folder)
        self.high_value = high_value
        self.table = KeyedTable(
            spark, f"{folder}/customer_totals", self.SCHEMA, ["customer_id"]
        )

    def changes(self, records: DataFrame) -> DataFrame:
        return clean_order_stream(records, ["customer_id", "revenue"], "received_at")

    def commit(self, batch_df: DataFrame, version: int) -> None:
        with self.staged(batch_df) as orders:
            self.table.upsert(self._new_totals(orders), version)

    def _new_totals(self, orders: DataFrame) -> DataFrame:
        """Compute updated totals for the customers in ``orders``, starting from their stored totals."""
        increments = orders.selectExpr(
            "customer_id",
            "1L AS transaction_count",
            "revenue AS total_spend",
            "received_at AS last_order_at",
            "true AS is_new",
        )
        combined = increments.unionByName(
            self.table.lookup(orders), allowMissingColumns=True
        )
        ordered = order_within_groups(
            combined, ["is_new", "last_order_at", "total_spend"], ["customer_id"]
        )
        threshold_reached_at = F.min(
            when(col("balance") >= self.high_value, col("last_order_at"))
        )
        return (
            ordered.scan(running={"balance": "total_spend"})
            .rows.groupBy("customer_id")
            .agg(
                F.sum("transaction_count").alias("transaction_count"),
                total("total_spend").alias("total_spend"),
                F.max("last_order_at").alias("last_order_at"),
                coalesce(F.min("high_value_at"), threshold_reached_at).alias(
                    "high_value_at"
                ),
            )
        )


class ShoppingSessions(StreamJob):
    """Sessionizes each customer's orders, allowing an inactivity gap of at most ``gap_minutes``.

    Orders in one tumbling window of that length always share a session, so they are pre-aggregated.
    That leaves a few dozen rows per day even for the guest account, whose session may never end.
    """

    SCHEMA = (
        "customer_id string, first_at timestamp_ntz, last_at timestamp_ntz, "
        f"transaction_count bigint, total_revenue {TOTAL_TYPE}"
    )

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.gap = f"{gap_minutes} minutes"
        self.table = KeyedTable(
            spark, f"{folder}/sessions", self.SCHEMA, ["customer_id", "first_at"]
        )

    def changes(self, records: DataFrame) -> DataFrame:
        return clean_order_stream(records, ["customer_id", "revenue"], "received_at")

    def commit(self, batch_df: DataFrame, version: int) -> None:
        intervals = batch_df.groupBy(
            "customer_id", window("received_at", self.gap)
        ).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("transaction_count"),
            total("revenue").alias("total_revenue"),
        )
        with self.staged(intervals.drop("window")) as staged_intervals:
            self.table.upsert(self._changed_sessions(staged_intervals), version)

    def _changed_sessions(self, intervals: DataFrame) -> DataFrame:
        """Merge each customer's new ``intervals`` with each other and with stored sessions within the gap."""
        gap = expr(f"INTERVAL {self.gap}")
        cutoff = intervals.agg(F.min("first_at") - gap).scalar()
        stored_sessions = self.table.lookup(intervals.select("customer_id"))
        candidate_sessions = stored_sessions.where(col("last_at") >= cutoff).withColumn(
            "is_stored", lit(True)
        )
        combined = intervals.unionByName(candidate_sessions, allowMissingColumns=True)

        customer_window = Window.partitionBy("customer_id").orderBy(
            "first_at", "is_stored"
        )
        prev_expiry = (
            F.max("last_at").over(
                customer_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            + gap
        )
        with_starts = combined.withColumn(
            "opens_at",
            when(
                prev_expiry.isNull() | (col("first_at") > prev_expiry), col("first_at")
            ),
        )
        sessionized = with_starts.withColumn(
            "session", F.max("opens_at").over(customer_window)
        )
        sessions = sessionized.groupBy(
            "customer_id", col("session").alias("first_at")
        ).agg(
            F.max("last_at").alias("last_at"),
            F.sum("transaction_count").alias("transaction_count"),
            total("total_revenue").alias("total_revenue"),
            expr("bool_or(is_stored IS NULL) AS is_changed"),
        )
        # An out-of-order record can merge a stored session into an earlier one; its row becomes a null tombstone.
        tombstones = sessionized.where("is_stored AND first_at <> session").select(
            "customer_id", "first_at"
        )
        return sessions.where("is_changed").unionByName(
            tombstones, allowMissingColumns=True
        )

    def result(self) -> DataFrame:
        return self.table.read().where("last_at IS NOT NULL")
