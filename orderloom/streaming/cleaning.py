"""Streaming jobs for cleaning the order feeds and monitoring their data quality."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import order_day
from orderloom.operators.parsing import parse_lines
from orderloom.operators.validation import is_invalid
from orderloom.quality.lines import QUARANTINE_SCHEMA, get_rejected_lines
from orderloom.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from orderloom.sources.versioned import AppendTable, KeyedTable
from orderloom.streaming.job import StreamJob, clean_order_stream

logger = logging.getLogger(__name__)


class LineCleaner(StreamJob):
    """Parses a stream of raw lines, appends the deduplicated orders and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = AppendTable(
            spark,
            f"{folder}/clean_lines",
            f"{CLEAN_SCHEMA}, first_landed_at timestamp_ntz",
        )

    def changes(self, lines: DataFrame) -> DataFrame:
        orders = clean_order_stream(parse_lines(lines), CLEAN_COLUMNS, "landed_at")
        return orders.withColumnRenamed("landed_at", "first_landed_at")

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.table.append(batch_df, version)

    def start(
        self, lines: DataFrame, available_now: bool = False
    ) -> list[StreamingQuery]:
        """Start the cleaning query and a separate stateless query that writes to the quarantine."""
        quarantine_writer = (
            get_rejected_lines(lines)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/quarantine")
        )
        cleaning_queries = super().start(lines, available_now=available_now)
        return [
            *cleaning_queries,
            self._launch(quarantine_writer, "quarantine_checkpoint", available_now),
        ]

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined so far, with their rejection reasons."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(
            f"{self.folder}/quarantine"
        )


class QualityMonitor(StreamJob):
    """Tracks daily quality metrics for incoming order records and alerts when the invalid rate exceeds a threshold."""

    SCHEMA = (
        "received_day date, row_count bigint, invalid_rows bigint, undated_rows bigint, "
        "late_rows bigint, unrated_rows bigint, invalid_share double, alert boolean"
    )

    def __init__(self, spark: SparkSession, folder: str, max_invalid_percent: int = 5):
        super().__init__(spark, folder)
        self.max_invalid_percent = max_invalid_percent
        self.table = KeyedTable(
            spark, f"{folder}/daily_quality", self.SCHEMA, ["received_day"]
        )

    def changes(self, records: DataFrame) -> DataFrame:
        flagged_records = records.withColumns(
            {
                "received_day": col("received_at").cast("date"),
                "invalid": is_invalid(),
                "day": order_day(),
            }
        )
        daily_metrics = flagged_records.groupBy("received_day").agg(
            expr("count(*) AS row_count"),
            expr("count_if(invalid) AS invalid_rows"),
            expr("count_if(NOT invalid AND day IS NULL) AS undated_rows"),
            expr(
                "count_if(NOT invalid AND datediff(received_day, day) > 1) AS late_rows"
            ),
            expr("count_if(NOT invalid AND rating IS NULL) AS unrated_rows"),
        )
        invalid_count = col("invalid_rows")
        row_count = col("row_count")
        exceeds_threshold = invalid_count * 100 > row_count * self.max_invalid_percent
        return daily_metrics.withColumns(
            {"invalid_share": invalid_count / row_count, "alert": exceeds_threshold}
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        with self.staged(batch_df) as daily_metrics:
            for row in sorted(daily_metrics.where("alert").collect()):
                logger.warning(
                    "%s: %d of %d records are invalid",
                    row.received_day,
                    row.invalid_rows,
                    row.row_count,
                )
            self.table.upsert(daily_metrics.hint("rebalance"), version)
