"""A quick executive report in Markdown, computed directly from raw lines.

The lines are not validated or deduplicated, so the total differs from the cleaned total by design.
`orderloom.quality.lines.reconcile_revenue` explains the difference.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, get, lit, row_number, when

from orderloom.functions.numbers import to_number
from orderloom.functions.text import split_quoted, strip, unquote
from orderloom.operators.parsing import parse_discount
from orderloom.operators.reuse import add_pushdown_barrier
from orderloom.schema import ORDER_COLUMNS
from orderloom.sources import filesystem
from orderloom.sources.tables import create_local_dataframe

REPORT_FILE = "analysis_report.md"

# The report's title and section headings.
TITLE = "E-Commerce Sales Analysis Report"
HEADINGS = {
    "summary": "1. Executive Summary",
    "categories": "2. Top Performing Categories",
    "states": "3. Top Performing States",
}

_ENTRY_SCHEMA = (
    "section string, position bigint, label string, value double, bullet string"
)


def with_reported_amount(
    lines: DataFrame, label_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Add each line's unrounded ``amount`` and the untrimmed fields named in ``label_columns``.

    Parsing is quote-aware; missing fields become empty strings and extra fields are ignored. The amount
    is null, and the report skips the line, if it has malformed quotes, no date, or an unparseable
    quantity, unit price or discount.
    """
    fields = {
        name: coalesce(unquote(get("_fields", ORDER_COLUMNS.index(name))), lit(""))
        for name in ("date", "quantity", "unit_price", "discount", *label_columns)
    }
    parsed = lines.withColumn("_fields", split_quoted(col("line"))).withColumns(fields)
    stripped = parsed.withColumns(
        {name: strip(col(name)) for name in ("quantity", "unit_price", "discount")}
    )
    quantity = to_number(when(col("date") != "", col("quantity")))
    amount = (
        quantity * to_number(col("unit_price")) * (1 - parse_discount(col("discount")))
    )
    return add_pushdown_barrier(
        stripped.select(*lines.columns, *label_columns, amount.alias("amount")),
        "amount",
    )


def split_for_exact_sum(amount: Column) -> tuple[Column, Column]:
    """Split a double into a decimal and an overflow part, which is 0 if the amount fits in the decimal.

    Floating-point sums depend on row order, whereas decimal sums are deterministic.
    """
    fits_decimal = F.abs(amount) < 1e17
    return (
        when(fits_decimal, amount).otherwise(0).cast("decimal(27,10)"),
        when(~fits_decimal, amount).otherwise(0),
    )


def compute_executive_totals(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Compute the ``lines`` and ``amount`` totals in one pass, overall and for the top categories and states."""
    exact, overflow = split_for_exact_sum(col("amount"))
    stack_expr = "stack(3, 'summary', '', 'categories', category, 'states', state) AS (section, label)"
    totals = (
        with_reported_amount(lines.select("line"), ("category", "state"))
        .where("amount IS NOT NULL")
        .groupBy("category", "state")
        .agg(
            F.count("*").alias("lines"),
            F.sum(exact).alias("exact"),
            F.sum(overflow).alias("rest"),
        )
        .selectExpr(stack_expr, "lines", "exact", "rest")
        .groupBy("section", "label")
        .agg(
            F.sum("lines").alias("lines"),
            (F.sum("exact").cast("double") + F.sum("rest")).alias("amount"),
        )
    )
    position = row_number().over(
        Window.partitionBy("section").orderBy(desc("amount"), "label")
    )
    return totals.withColumn("position", position).where(col("position") <= top_n)


def write_executive_report(
    lines: DataFrame, folder: str, run_date: datetime.date | None = None
) -> DataFrame:
    """Write the Markdown report, overwriting any existing file, and return one row per bullet (at most 12)."""
    totals = sorted(
        compute_executive_totals(lines).collect(),
        key=lambda row: (row.section, row.position),
    )
    count, amount = next(
        ((row.lines, row.amount) for row in totals if row.section == "summary"),
        (0, 0.0),
    )
    entries = [
        (
            "summary",
            1,
            "Total Valid Transactions",
            float(count),
            f"- **Total Valid Transactions:** {count:,}",
        ),
        ("summary", 2, "Total Revenue", amount, f"- **Total Revenue:** ${amount:,.2f}"),
        *(
            (
                row.section,
                row.position,
                row.label,
                row.amount,
                f"- **{row.label}**: ${row.amount:,.2f}",
            )
            for row in totals
            if row.section != "summary"
        ),
    ]
    blocks = [f"# {TITLE}", f"**Generated on:** {run_date or datetime.date.today()}"]
    for name, heading in HEADINGS.items():
        blocks.append(
            "\n".join(
                [
                    f"## {heading}",
                    *(bullet for section, *_, bullet in entries if section == name),
                ]
            )
        )
    filesystem.write_text(
        lines.sparkSession, f"{folder}/{REPORT_FILE}", "\n\n".join(blocks) + "\n"
    )
    return create_local_dataframe(lines.sparkSession, _ENTRY_SCHEMA, entries)
