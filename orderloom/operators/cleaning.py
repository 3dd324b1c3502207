"""Order cleaning: validate, deduplicate and add revenue.

Two orders are duplicates if they match on all 14 order columns. Grouping by these columns is the only large
shuffle in most jobs. Map-side partial aggregation keeps a heavily duplicated order from becoming a hot key.
"""

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from orderloom.functions.dates import order_day
from orderloom.functions.money import revenue
from orderloom.operators.joins import flag_possible_duplicates
from orderloom.operators.parsing import parse_lines
from orderloom.operators.reuse import add_pushdown_barrier
from orderloom.operators.skew import repartition_for_grouping
from orderloom.operators.validation import is_valid
from orderloom.schema import CLEAN_COLUMNS, ORDER_COLUMNS, TEXT_COLUMNS
from orderloom.sources.tables import store_table

logger = logging.getLogger(__name__)

RECORD_COLUMNS = ("record_id", *CLEAN_COLUMNS, "received_at")


class StageCounts(NamedTuple):
    """How many rows each cleaning stage kept and dropped."""

    raw_rows: int
    malformed_rows: int
    invalid_rows: int
    valid_rows: int
    duplicate_rows: int
    final_rows: int


class Cleaned(NamedTuple):
    """The stored result of cleaning raw lines."""

    orders: DataFrame
    counts: StageCounts


def fingerprint() -> Column:
    """Return the SHA-256 of a valid order's 14 values, to detect duplicates without storing full rows.

    Text columns come last, preceded by their lengths, so distinct orders never serialize to the same string.
    Adding zero normalizes a discount of -0.0 to 0.0.
    """
    numeric_exprs = ("quantity", "unit_price", "discount + 0", "coalesce(rating, 0)")
    prefix_exprs = (
        f"string({expr})"
        for expr in (
            *numeric_exprs,
            *(f"octet_length({name})" for name in TEXT_COLUMNS),
        )
    )
    return F.expr(
        f"unhex(sha2(concat_ws(',', {', '.join([*prefix_exprs, *TEXT_COLUMNS])}), 256)) AS fingerprint"
    )


def select_with_revenue(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, computing ``revenue`` if it is among them."""
    return orders.select(
        *(revenue().alias(name) if name == "revenue" else name for name in columns)
    )


def filter_valid_orders(
    records: DataFrame, required: Collection[str] = TEXT_COLUMNS
) -> DataFrame:
    """Return valid rows without deduplicating, for results that are unaffected by duplicates."""
    return records.where(is_valid(required))


def clean_orders(
    records: DataFrame,
    columns: Sequence[str] = RECORD_COLUMNS,
    required: Collection[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Return one row per distinct valid order, with the given ``columns``.

    Besides order columns and ``revenue``, these may include any other column of ``records``, such as
    ``record_id`` or ``received_at``; each takes its minimum value across the order's duplicates.
    """
    valid_df = filter_valid_orders(records, required)
    min_aggs = [
        F.min(name).alias(name) for name in columns if name not in CLEAN_COLUMNS
    ]
    deduplicated_df = (
        valid_df.groupBy(*ORDER_COLUMNS).agg(*min_aggs)
        if min_aggs
        else valid_df.select(*ORDER_COLUMNS).distinct()
    )
    return select_with_revenue(deduplicated_df, columns)


def clean_records(
    records: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Apply `clean_orders` to a stored table with bounded partition sizes. Scans the transaction ids twice."""
    # Rows without an id are invalid, and would look like a single hot key.
    return clean_orders(
        repartition_for_grouping(
            records.where("transaction_id <> ''"), ["transaction_id"]
        ),
        columns,
    )


def flag_duplicate_ids(records: DataFrame) -> DataFrame:
    """Add ``shares_id``, which is false only if no other row, valid or not, has the same transaction id.

    Duplicate ids are rare and finding them scans only one column, so jobs that compare the versions of a
    transaction can skip the unflagged rows.
    """
    return flag_possible_duplicates(records, col("transaction_id"), "shares_id")


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a valid ``date``, replacing that column with the parsed ``order_day``."""
    dated_df = add_pushdown_barrier(
        orders.withColumn("order_day", order_day()).drop("date"), "order_day"
    )
    return dated_df.where("order_day IS NOT NULL")


def clean_and_count(
    parsed_df: DataFrame,
    required: Collection[str] = TEXT_COLUMNS,
    extras: Sequence[Column] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Validate, deduplicate and count rows in one pass.

    Returns one row per distinct valid order with the verdict ``valid``, one row for all ``malformed``
    lines and one for all other ``invalid`` rows. ``copies`` counts the input rows in each group, and
    ``extras`` are additional aggregates over them. ``by`` adds further grouping columns.
    """
    has_field_count = "field_count" in parsed_df.columns
    is_malformed = (
        col("field_count") != len(ORDER_COLUMNS) if has_field_count else lit(False)
    )
    verdict = (
        when(is_valid(required), "valid")
        .when(is_malformed, "malformed")
        .otherwise("invalid")
    )
    masked_df = parsed_df.withColumn("verdict", verdict).withColumns(
        {name: F.expr(f"IF(verdict = 'valid', {name}, NULL)") for name in ORDER_COLUMNS}
    )
    return masked_df.groupBy(*ORDER_COLUMNS, "verdict", *by).agg(
        count("*").alias("copies"), *extras
    )


def stage_count_aggregates() -> list[Column]:
    """Return aggregates that compute the `StageCounts` fields from the output of `clean_and_count`."""
    count_exprs = {
        "raw_rows": "copies",
        "malformed_rows": "IF(verdict = 'malformed', copies, 0)",
        "invalid_rows": "IF(verdict = 'invalid', copies, 0)",
        "valid_rows": "IF(verdict = 'valid', copies, 0)",
        "duplicate_rows": "IF(verdict = 'valid', copies - 1, 0)",
        "final_rows": "IF(verdict = 'valid', 1, 0)",
    }
    return [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in count_exprs.items()
    ]


def clean_lines(
    lines: DataFrame,
    folder: str,
    *,
    columns: Sequence[str] = CLEAN_COLUMNS,
    required: Collection[str] = TEXT_COLUMNS,
    extras: Sequence[Column] = (),
    quoted: bool = False,
) -> Cleaned:
    """Clean raw lines in one pass into the table ``<folder>/clean_orders``, and log each stage's row counts.

    ``columns`` selects the output columns and may include the aggregates in ``extras``. With ``quoted``,
    quoted fields may contain commas.
    """
    observation = Observation()
    counted_df = clean_and_count(
        parse_lines(lines, quoted=quoted), required, extras
    ).observe(observation, *stage_count_aggregates())
    orders = store_table(
        select_with_revenue(counted_df.where("verdict = 'valid'"), columns),
        folder,
        "clean_orders",
    )
    counts = StageCounts(**observation.get)
    logger.info(
        "Cleaned %d raw rows: %d valid, %d dropped, %d duplicates, %d final",
        counts.raw_rows,
        counts.valid_rows,
        counts.raw_rows - counts.valid_rows,
        counts.duplicate_rows,
        counts.final_rows,
    )
    return Cleaned(orders, counts)
