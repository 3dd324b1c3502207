"""Streaming jobs that consume the order change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from orderloom.schema import REVENUE_TYPE
from orderloom.sources.tables import TABLE_SCHEMAS
from orderloom.sources.versioned import AppendTable, KeyedTable
from orderloom.streaming.job import (
    StreamJob,
    deduplicate_stream,
    fingerprint_valid_orders,
)
from orderloom.warehouse.current_orders import (
    current_orders,
    is_valid_update,
    merge_records,
    merge_updates,
    get_state_table,
)


class OrderUpserts(StreamJob):
    """Upserts order changes into the current-state table, tolerating out-of-order arrival.

    A new table is initialized from ``records``. Invalid updates are written to ``self.quarantine``.
    """

    first_version = 2

    def __init__(self, spark: SparkSession, folder: str, records: DataFrame):
        super().__init__(spark, folder)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", TABLE_SCHEMAS["order_updates"]
        )
        self.table = get_state_table(spark, folder)
        if not self.table.versions:
            merge_records(self.table, records, version=1)

    def changes(self, updates: DataFrame) -> DataFrame:
        return updates

    def commit(self, batch_df: DataFrame, version: int) -> None:
        with self.staged(batch_df) as updates:
            self.quarantine.append(updates.where(~is_valid_update()), version)
            merge_updates(self.table, updates, version)

    def result(self) -> DataFrame:
        return current_orders(self.table)


class QuickCancellations(StreamJob):
    """Joins orders to cancellations made within ``hours`` of the order's arrival.

    Either side may arrive first or arbitrarily late, which a watermarked stream-stream join cannot handle.
    Instead, both sides are persisted in a narrow table, and each batch is joined to the stored rows
    for its transaction IDs.
    """

    SCHEMA = (
        "update_id bigint, transaction_id string, customer_id string, order_status string, "
        f"revenue {REVENUE_TYPE}, received_at timestamp_ntz, changed_at timestamp_ntz"
    )
    _ARRIVALS = f"{SCHEMA}, fingerprint binary, batch bigint"

    def __init__(self, spark: SparkSession, folder: str, hours: int = 48):
        super().__init__(spark, folder)
        self.hours = hours
        self.arrivals = KeyedTable(
            spark,
            f"{folder}/arrivals",
            self._ARRIVALS,
            ["transaction_id", "fingerprint"],
        )
        self.table = AppendTable(spark, f"{folder}/quick_cancellations", self.SCHEMA)

    def changes(self, records: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the deduplicated union of orders (``received_at`` set) and cancellations (``changed_at`` set)."""
        columns = [
            "transaction_id",
            "customer_id",
            "order_status",
            "revenue",
            "received_at",
        ]
        orders = fingerprint_valid_orders(
            records.where("order_status <> 'Cancelled'"), columns
        )
        cancellation_updates = updates.where(
            "NOT is_deleted AND order_status = 'Cancelled' AND transaction_id <> ''"
        )
        cancellations = cancellation_updates.selectExpr(
            "binary(string(update_id)) AS fingerprint",
            "update_id",
            "transaction_id",
            "changed_at",
        )
        return deduplicate_stream(
            orders.unionByName(cancellations, allowMissingColumns=True), "received_at"
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        """Join new cancellations to all orders so far, and new orders to cancellations from earlier batches."""
        with self.staged(batch_df.withColumn("batch", lit(version))) as new_events:
            stored_events = self.arrivals.live_rows(new_events.select("transaction_id"))
            prior_events = stored_events.where(col("batch") < version).select(
                new_events.columns
            )
            matches = self._match(
                prior_events.unionByName(new_events), new_events
            ).unionByName(self._match(new_events, prior_events))
            self.arrivals.upsert(new_events, version)
            self.table.append(matches, version)

    def _match(self, orders: DataFrame, cancellations: DataFrame) -> DataFrame:
        """Join on transaction ID and arrival day, so that even a hot key is only compared to rows close in time."""
        lower_bound_sql = f"changed_at - INTERVAL {self.hours} HOURS"
        orders_by_day = orders.drop("update_id", "changed_at").withColumn(
            "day", expr("unix_date(date(received_at))")
        )
        cancellations_by_day = cancellations.selectExpr(
            "update_id",
            "transaction_id",
            "changed_at",
            f"explode(sequence(unix_date(date({lower_bound_sql})), unix_date(date(changed_at)))) AS day",
        )
        candidate_pairs = orders_by_day.join(
            cancellations_by_day, ["transaction_id", "day"]
        )
        return candidate_pairs.where(
            f"received_at BETWEEN {lower_bound_sql} AND changed_at"
        )
