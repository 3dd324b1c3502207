"""Data quality audits of raw lines. Each takes a table of archived lines with line ids and file names."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    find_in_set,
    inline,
    least,
    lit,
    min_by,
    split,
    struct,
    substring_index,
    when,
)

from orderloom.functions.money import revenue, ratio_or_zero, total
from orderloom.functions.text import strip
from orderloom.operators.cleaning import select_with_revenue, filter_valid_orders
from orderloom.operators.joins import flag_possible_duplicates
from orderloom.operators.parsing import parse_lines
from orderloom.operators.reuse import add_pushdown_barrier
from orderloom.operators.validation import FIELD_COUNT_REASON, line_rejection_reasons
from orderloom.reporting.executive import split_for_exact_sum, with_reported_amount
from orderloom.schema import CLEAN_COLUMNS, HEADER, ORDER_COLUMNS
from orderloom.sources.tables import store_table

logger = logging.getLogger(__name__)

QUARANTINE_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, line string, reasons string"
)

_REASONS = (FIELD_COUNT_REASON, *CLEAN_COLUMNS)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines and add ``reasons``: the validation rules a line fails, or null if it is valid."""
    return add_pushdown_barrier(
        parse_lines(lines).withColumn("reasons", line_rejection_reasons()), "reasons"
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with their source location and all rejection reasons."""
    return (
        validate_lines(lines)
        .where("reasons IS NOT NULL")
        .select("line_id", "file_name", "line_no", "line", "reasons")
    )


def quarantine(lines: DataFrame, folder: str) -> DataFrame:
    """Write the result of `get_rejected_lines` under ``folder`` and log the count per rejection reason."""
    quarantined = store_table(get_rejected_lines(lines), folder, "quarantine")
    counts = (
        quarantined.select(explode(split("reasons", ",")).alias("reason"))
        .groupBy("reason")
        .count()
    )
    for reason, count in sorted(counts.collect()):
        logger.info("Lines rejected for %s: %d", reason, count)
    return quarantined


def recover_quoted_lines(lines: DataFrame) -> DataFrame:
    """Recover valid orders from rejected lines using quote-aware parsing. The result is not deduplicated."""
    rejected = get_rejected_lines(lines.where(col("line").contains('"'))).select(
        "line_id", "line"
    )
    return select_with_revenue(
        filter_valid_orders(parse_lines(rejected, quoted=True)),
        ["line_id", *CLEAN_COLUMNS],
    )


def duplicate_groups(lines: DataFrame) -> DataFrame:
    """Return each group of duplicate valid lines and the excess revenue it would add without deduplication.

    Duplicates share their first field, which is cheap to extract. Only lines whose first field may
    occur more than once are parsed and compared in full.
    """
    flagged = flag_possible_duplicates(
        lines, strip(substring_index("line", ",", 1)), "is_suspect"
    )
    candidates = filter_valid_orders(parse_lines(flagged.where("is_suspect")))
    groups = candidates.groupBy(*ORDER_COLUMNS).agg(
        F.min("line_id").alias("first_line_id"),
        F.count("*").alias("copies"),
        count_distinct("line").alias("spellings"),
        count_distinct("file_name").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return groups.where("copies > 1").select(
        "first_line_id",
        "transaction_id",
        "copies",
        "spellings",
        "files",
        "first_landed_at",
        "last_landed_at",
        ((col("copies") - 1) * revenue()).alias("excess_revenue"),
    )


def check_file_quality(lines: DataFrame, max_reject_percent: int = 10) -> DataFrame:
    """Check each file's rejection rate against the threshold and report its most frequent rejection reason.

    An order is attributed to the first file that delivered it; later duplicates count as ``repeated``.
    """
    is_rejected = col("reasons").isNotNull()
    line_groups = (
        validate_lines(lines)
        .groupBy(*ORDER_COLUMNS, "reasons", when(is_rejected, col("file_name")))
        .agg(
            min_by("file_name", struct("landed_at", "line_id")).alias("file_name"),
            F.count("*").alias("copies"),
        )
    )
    reason_sort_keys = (
        struct(
            (
                -F.sum(
                    when(
                        find_in_set(lit(reason), "reasons") > 0, col("copies")
                    ).otherwise(0)
                )
            ).alias("rarity"),
            lit(reason).alias("reason"),
        )
        for reason in _REASONS
    )
    file_stats = line_groups.groupBy("file_name").agg(
        F.sum(when(is_rejected, col("copies"))).alias("rejected"),
        count_if(~is_rejected).alias("accepted"),
        least(*reason_sort_keys).reason.alias("top_reason"),
    )
    line_counts = lines.groupBy("file_name").agg(
        count_if(col("line") != HEADER).alias("data_lines")
    )
    data_lines = col("data_lines")
    rejected = col("rejected")
    return (
        line_counts.join(file_stats, "file_name", "left")
        .fillna(0, ["rejected", "accepted"])
        .select(
            "file_name",
            "data_lines",
            "rejected",
            (data_lines - rejected - col("accepted")).alias("repeated"),
            "accepted",
            ratio_or_zero(rejected, data_lines).alias("reject_share"),
            when(rejected > 0, col("top_reason")).alias("top_reason"),
            (rejected * 100 <= data_lines * max_reject_percent).alias("passed"),
        )
    )


def reconcile_revenue(lines: DataFrame) -> DataFrame:
    """Break down the executive report's revenue by each line's cleaning outcome.

    A rejected line counts under its first rejection reason. Among duplicate valid lines, the first is
    labelled ``kept`` and the others ``repeat``.
    """
    exact, overflow = split_for_exact_sum(col("amount"))
    is_valid = col("reasons").isNull()
    classified = validate_lines(
        with_reported_amount(lines.select("line_id", "line"))
    ).select(
        *(when(is_valid, col(name)).alias(name) for name in ORDER_COLUMNS),
        coalesce(substring_index("reasons", ",", 1), lit("repeat")).alias("verdict"),
        when(is_valid, revenue()).alias("revenue"),
        when(is_valid, col("line_id")).alias("valid_line_id"),
        "amount",
    )
    groups = classified.groupBy(*ORDER_COLUMNS, "verdict", "revenue").agg(
        F.count("*").alias("lines"),
        F.count("amount").alias("reported"),
        F.sum(exact).alias("exact"),
        F.sum(overflow).alias("rest"),
        min_by("amount", "valid_line_id").alias("kept_amount"),
    )
    kept_exact, kept_overflow = split_for_exact_sum(col("kept_amount"))
    kept_metrics = {
        "lines": col("revenue").isNotNull().cast("bigint"),
        "reported": col("kept_amount").isNotNull().cast("bigint"),
        "exact": kept_exact,
        "rest": kept_overflow,
        "revenue": col("revenue"),
    }
    outcome_rows = array(
        struct(
            lit("kept").alias("verdict"),
            *(value.alias(name) for name, value in kept_metrics.items()),
        ),
        struct(
            "verdict",
            *((col(name) - value).alias(name) for name, value in kept_metrics.items()),
        ),
    )
    return (
        groups.select(inline(outcome_rows))
        .where("lines > 0")
        .groupBy("verdict")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("reported").alias("reported_lines"),
            (F.sum("exact").cast("double") + F.sum("rest")).alias("reported_revenue"),
            total("revenue").alias("clean_revenue"),
        )
    )
