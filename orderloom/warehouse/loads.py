"""Incrementally load newly landed raw lines into a table of clean orders, one calendar quarter at a time.

Each load commits its new orders before its log entry. The entry lists the ingested files, so a file is marked
as processed only if it was read, regardless of when it landed. A failure between the two commits is
recoverable: the retry skips orders that already exist and logs all rows appended to the table since
the previous entry.
"""

import logging

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    year,
)

from orderloom.functions.dates import order_month
from orderloom.functions.money import revenue, total
from orderloom.operators.cleaning import fingerprint, clean_and_count
from orderloom.operators.joins import join_lookup
from orderloom.operators.parsing import parse_lines
from orderloom.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, HEADER, TOTAL_TYPE
from orderloom.sources.tables import create_local_dataframe, store_table
from orderloom.sources.versioned import AppendTable
from orderloom.workspace import materialize, scratch_folder

logger = logging.getLogger(__name__)

_TABLE_SCHEMA = f"{CLEAN_SCHEMA}, order_month string, fingerprint binary"

# A log entry has one row per ingested file, plus one row for the load's outcome.
_FILE_SCHEMA = (
    "file_name string, landed_at timestamp_ntz, last_line_no bigint, raw_rows bigint"
)
_OUTCOME_SCHEMA = f"load_quarter string, valid_rows bigint, inserted_rows bigint, inserted_revenue {TOTAL_TYPE}, table_version bigint"
_FILE_KEY = ("file_name", "landed_at")


class OrderLoader:
    """Incremental loader that maintains a table of clean orders and its load log under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = AppendTable(spark, f"{folder}/loaded_orders", _TABLE_SCHEMA)
        self.log = AppendTable(
            spark, f"{folder}/load_log", f"{_OUTCOME_SCHEMA}, {_FILE_SCHEMA}"
        )

    def orders(self) -> DataFrame:
        """Return the clean orders loaded so far."""
        return self.table.read().select(*CLEAN_COLUMNS)

    def finished_loads(self) -> DataFrame:
        """Return one row per quarter with its load counts and the table's cumulative row count and revenue."""
        valid_count = F.sum("valid_rows")
        inserted_count = F.sum("inserted_rows")
        cumulative_window = Window.orderBy(F.min("landed_at"))
        return (
            self.log.read()
            .groupBy("load_quarter")
            .agg(
                count_distinct("file_name").alias("files"),
                F.sum("raw_rows").alias("raw_rows"),
                (F.sum("raw_rows") - valid_count).alias("rejected_rows"),
                (valid_count - inserted_count).alias("repeated_rows"),
                inserted_count.alias("inserted_rows"),
                F.sum(inserted_count).over(cumulative_window).alias("table_rows"),
                F.sum(total("inserted_revenue"))
                .over(cumulative_window)
                .alias("table_revenue"),
            )
        )

    def load(self, lines: DataFrame) -> None:
        """Load the lines not yet ingested by a completed load, oldest quarter first."""
        quarter = concat(
            year("landed_at").cast("string"),
            lit("-Q"),
            F.quarter("landed_at").cast("string"),
        )
        pending_lines = self._not_loaded(lines).withColumn("load_quarter", quarter)
        file_stats = materialize(
            pending_lines.groupBy("load_quarter", *_FILE_KEY).agg(
                F.max("line_no").alias("last_line_no"),
                count_if(col("line") != HEADER).alias("raw_rows"),
            )
        )
        with scratch_folder(self.spark, "loads") as staging_dir:
            cleaned_df = clean_and_count(
                parse_lines(pending_lines), by=["load_quarter"]
            ).select(
                "*",
                revenue().alias("revenue"),
                order_month().alias("order_month"),
                fingerprint(),
            )
            sorted_df = cleaned_df.sortWithinPartitions("load_quarter", "order_month")
            staged_df = store_table(
                sorted_df, staging_dir, "staged", split_by="load_quarter"
            ).where("verdict = 'valid'")
            logged_version = self.log.read().agg(F.max("table_version")).first()[0] or 0
            for summary in _summarize_loads(file_stats, staged_df):
                in_quarter = col("load_quarter") == summary.load_quarter
                self._append_new(
                    staged_df.where(in_quarter), summary.order_months or []
                )
                self._log_load(summary, file_stats.where(in_quarter), logged_version)
                logged_version = self.table.latest_version

    def _not_loaded(self, lines: DataFrame) -> DataFrame:
        """Return lines from new files and lines appended to previously loaded files."""
        if not self.log.versions:
            return lines
        high_water_marks = (
            self.log.read()
            .groupBy(*_FILE_KEY)
            .agg(F.max("last_line_no").alias("loaded_to"))
        )
        return join_lookup(lines, high_water_marks, _FILE_KEY, "left").where(
            "loaded_to IS NULL OR line_no > loaded_to"
        )

    def _append_new(self, incoming_df: DataFrame, order_months: list[str]) -> None:
        # Duplicates share the same order month, so only fingerprints from these months need to be read.
        existing_fingerprints = (
            self.table.read()
            .where(col("order_month").isin(order_months))
            .select("fingerprint")
        )
        self.table.append(
            incoming_df.join(existing_fingerprints, "fingerprint", "left_anti"),
            self.table.latest_version + 1,
        )

    def _log_load(
        self, summary: Row, file_stats: DataFrame, logged_version: int
    ) -> None:
        inserted_count, inserted_revenue = (
            self.table.read(after=logged_version)
            .agg(count("*"), total("revenue"))
            .first()
        )
        metrics = (
            summary.load_quarter,
            summary.valid_rows or 0,
            inserted_count,
            inserted_revenue,
            self.table.latest_version,
        )
        outcome_df = create_local_dataframe(self.spark, _OUTCOME_SCHEMA, [metrics])
        self.log.append(
            file_stats.unionByName(outcome_df, allowMissingColumns=True),
            self.log.latest_version + 1,
        )
        logger.info(
            "Loaded %s: %d of %d lines inserted",
            summary.load_quarter,
            inserted_count,
            summary.raw_rows,
        )


def _summarize_loads(file_stats: DataFrame, orders: DataFrame) -> list[Row]:
    """Collect one summary row per quarter that has input lines, oldest first."""
    file_summary = file_stats.groupBy("load_quarter").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.max("landed_at").cast("string").alias("last_landed_at"),
    )
    order_summary = orders.groupBy("load_quarter").agg(
        F.sum("copies").alias("valid_rows"),
        collect_set("order_month").alias("order_months"),
    )
    return sorted(
        file_summary.join(order_summary, "load_quarter", "left").collect(),
        key=lambda row: row.last_landed_at,
    )
