"""Maintain the current state of each transaction from order records and a change data capture (CDC) feed.

Records and updates are both converted to *changes* ordered by ``precedence``: updates take priority over
records, then the later timestamp, then the higher id. A transaction's state is its latest change in this
ordering, so merges are idempotent and independent of arrival order. Deletes are retained as tombstones,
which prevents an older update from restoring a deleted transaction.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from orderloom.functions.money import revenue, total
from orderloom.operators.cleaning import flag_duplicate_ids, filter_valid_orders
from orderloom.operators.joins import join_lookup
from orderloom.operators.periods import build_validity_periods
from orderloom.operators.reuse import enable_shuffle_reuse
from orderloom.operators.skew import repartition_by_row_count, repartition_for_grouping
from orderloom.operators.validation import is_valid
from orderloom.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, ORDER_COLUMNS
from orderloom.sources.versioned import KeyedTable
from orderloom.workspace import materialize

_STATE_SCHEMA = f"{CLEAN_SCHEMA}, is_deleted boolean, precedence struct<is_update: boolean, at: timestamp_ntz, id: bigint>"


def get_state_table(
    spark: SparkSession, folder: str, name: str = "current_orders"
) -> KeyedTable:
    """Return the table that stores the highest-precedence change for each transaction."""
    return KeyedTable(spark, f"{folder}/{name}", _STATE_SCHEMA, ["transaction_id"])


def current_orders(table: KeyedTable, version: int | None = None) -> DataFrame:
    """Read the non-deleted transactions as of ``version``, each with the id of its last applied update."""
    last_update_expr = "IF(precedence.is_update, precedence.id, NULL) AS last_update_id"
    return (
        table.read(version)
        .where("NOT is_deleted")
        .selectExpr(*CLEAN_COLUMNS, last_update_expr)
    )


def is_valid_update() -> Column:
    """Return a predicate matching deletes that have a transaction id and other updates that are valid orders."""
    return coalesce(
        when(col("is_deleted"), col("transaction_id") != "").otherwise(is_valid()),
        lit(False),
    )


def _precedence(is_update: bool, timestamp_col: str, id_col: str) -> Column:
    return expr(
        f"struct({is_update} AS is_update, {timestamp_col} AS at, {id_col} AS id) AS precedence"
    )


def _select_latest_changes(
    changes: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select each transaction's latest change by precedence. Aggregating, unlike a window, combines map-side."""
    key_cols = ["transaction_id", *group_cols]
    latest_change = max_by(struct(*changes.drop(*key_cols).columns), "precedence")
    return (
        changes.groupBy(*key_cols)
        .agg(latest_change.alias("change"))
        .select(*key_cols, "change.*")
    )


def _select_base_records(
    flagged_df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Like `records_to_changes`, but per ``group_cols`` group. Only rows flagged ``shares_id`` need deduplication."""
    valid_df = enable_shuffle_reuse(filter_valid_orders(flagged_df))
    shared_id_df = (
        valid_df.where("shares_id")
        .groupBy(*ORDER_COLUMNS, *group_cols)
        .agg(
            F.min("received_at").alias("received_at"),
            F.min("record_id").alias("record_id"),
        )
    )
    change_cols = [
        *columns,
        *group_cols,
        lit(False).alias("is_deleted"),
        _precedence(False, "received_at", "record_id"),
    ]
    return (
        valid_df.where("NOT shares_id")
        .select(*change_cols)
        .unionByName(
            _select_latest_changes(shared_id_df.select(*change_cols), group_cols)
        )
    )


def records_to_changes(
    records: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Return each transaction's base record, its most recently received clean order, as a change."""
    return _select_base_records(flag_duplicate_ids(records), columns)


def updates_to_changes(
    updates: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Convert valid updates to changes without deduplicating them."""
    valid_updates = updates.where(is_valid_update())
    return valid_updates.select(
        *columns, "is_deleted", _precedence(True, "changed_at", "update_id")
    )


def merge_records(table: KeyedTable, records: DataFrame, version: int) -> None:
    """Upsert the base records that supersede the stored state, committing them as ``version``."""
    base_records = _drop_superseded_changes(
        records_to_changes(records), table.live_rows(records)
    )
    # Repartition because a commit sorts each partition, and most base records are still in their input splits.
    table.upsert(
        _with_revenue(
            repartition_by_row_count(base_records, table.key, records.count())
        ),
        version,
    )


def merge_updates(table: KeyedTable, updates: DataFrame, version: int) -> None:
    """Upsert the valid updates that supersede the stored state, committing them as ``version``."""
    existing_updates = table.live_rows(updates).where("precedence.is_update")
    # Updates without a transaction id are invalid and would be mistaken for a single hot key.
    changes = updates_to_changes(
        repartition_for_grouping(updates.where("transaction_id <> ''"), table.key)
    )
    table.upsert(
        _with_revenue(
            _drop_superseded_changes(_select_latest_changes(changes), existing_updates)
        ),
        version,
    )


def _drop_superseded_changes(
    changes: DataFrame, existing_changes: DataFrame
) -> DataFrame:
    """Drop changes whose transaction has a row of equal or higher precedence in ``existing_changes``."""
    stored_df = existing_changes.selectExpr(
        "transaction_id AS stored_id", "precedence AS stored"
    )
    return changes.join(
        stored_df,
        expr("transaction_id = stored_id AND stored >= precedence"),
        "left_anti",
    )


def _with_revenue(changes: DataFrame) -> DataFrame:
    # Adding zero normalizes a discount of -0.0 to 0.0.
    return changes.withColumns(
        {"revenue": revenue(), "discount": col("discount") + 0.0}
    )


def commit_versions(
    table: KeyedTable,
    records: DataFrame,
    updates: DataFrame,
    cutoffs: Sequence[datetime.date],
) -> None:
    """Commit the state before each ascending cutoff as versions 1, 2, ..., then the final state.

    All versions are computed in one pass, and each stores only rows that may differ from the previous version.
    Existing versions are left unchanged.
    """
    last_version = len(cutoffs) + 1
    if table.latest_version >= last_version:
        return

    def first_visible_version(timestamp_col: str) -> Column:
        return expr(
            " + ".join(
                [
                    "1",
                    *(
                        f"int({timestamp_col} >= TIMESTAMP_NTZ '{cutoff}')"
                        for cutoff in cutoffs
                    ),
                ]
            )
        )

    latest_updates = materialize(
        _latest_updates_by_version(
            updates_to_changes(updates).withColumn(
                "version", first_visible_version("precedence.at")
            )
        )
    )
    base_records = _base_records_before_updates(
        records.withColumn("version", first_visible_version("received_at")),
        latest_updates,
        last_version,
    )
    table.upsert_versions(
        _with_revenue(base_records.unionByName(latest_updates)), last_version
    )


def _latest_updates_by_version(updates: DataFrame) -> DataFrame:
    """Return the latest update per transaction and ``version``, unless an earlier version supersedes it."""
    running_max = F.max("precedence").over(
        Window.partitionBy("transaction_id").orderBy("version")
    )
    return (
        _select_latest_changes(updates, ["version"])
        .withColumn("best", running_max)
        .where("precedence = best")
        .drop("best")
    )


def _base_records_before_updates(
    records: DataFrame, updates: DataFrame, last_version: int
) -> DataFrame:
    """Return each transaction's base record for the versions before its first update.

    A record with a unique transaction id is stored once. Records that share one are deduplicated again in
    every version that includes them, because a later duplicate can change an order's record id, the tiebreaker.
    """
    update_bounds = updates.groupBy("transaction_id").agg(
        (F.min("version") - 1).alias("last_unedited")
    )
    flagged_df = (
        join_lookup(
            flag_duplicate_ids(records), update_bounds, ["transaction_id"], "left"
        )
        .fillna(last_version, ["last_unedited"])
        .where("version <= last_unedited")
        .withColumn(
            "version",
            expr("explode(sequence(version, IF(shares_id, last_unedited, version)))"),
        )
    )
    return _select_base_records(flagged_df, ORDER_COLUMNS, ["version"])


def statuses_by_version(table: KeyedTable) -> DataFrame:
    """Aggregate order count and revenue by status for each table version."""
    range_totals = (
        table.history()
        .where("NOT is_deleted")
        .groupBy("from_version", "until_version", "order_status")
        .agg(count("*").alias("orders"), total("revenue").alias("revenue"))
    )
    return (
        range_totals.withColumn(
            "version", explode(lit(table.versions).cast("array<bigint>"))
        )
        .where("version >= from_version AND version < until_version")
        .groupBy("version", "order_status")
        .agg(
            F.sum("orders").alias("transaction_count"),
            total("revenue").alias("total_revenue"),
        )
    )


def build_status_history(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each transaction's SCD Type 2 status history from its base record and updates; status is null while deleted."""
    columns = ["transaction_id", "order_status"]
    changes = records_to_changes(records, columns).unionByName(
        updates_to_changes(updates, columns).distinct()
    )
    status_events = changes.selectExpr(
        "transaction_id",
        "IF(is_deleted, NULL, order_status) AS order_status",
        "precedence.*",
    )
    history = build_validity_periods(
        status_events, "transaction_id", "order_status", "at", ["is_update", "at", "id"]
    )
    return history.drop("previous_value").withColumnRenamed(
        "observations", "version_count"
    )
