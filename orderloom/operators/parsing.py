"""Parse raw CSV lines into typed order columns. Malformed input never raises an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform, when

from orderloom.functions.numbers import to_integer, to_number
from orderloom.functions.text import split_plain, split_quoted, strip, unquote
from orderloom.operators.reuse import add_pushdown_barrier
from orderloom.schema import HEADER, ORDER_COLUMNS


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop every line that exactly matches the header, wherever it appears in its file."""
    return lines.where(col("line") != HEADER)


def parse_lines(lines: DataFrame, *, quoted: bool = False) -> DataFrame:
    """Drop header lines, then add ``field_count`` and the 14 order columns.

    Fields are stripped of whitespace. An unparseable number becomes null and an empty discount becomes 0.
    Unless the line has exactly 14 fields, all order columns are null.

    By default every comma is a delimiter and quotes are literal characters. With ``quoted``, quoted
    fields may contain commas, and a line with malformed quoting has no fields.
    """
    line = col("line")
    fields = (
        transform(split_quoted(line), lambda field: strip(unquote(field)))
        if quoted
        else split_plain(line)
    )
    split_df = (
        drop_headers(lines)
        .withColumn("_fields", fields)
        .selectExpr(
            *lines.columns,
            "CAST(coalesce(array_size(_fields), 0) AS bigint) AS field_count",
            f"IF(array_size(_fields) = {len(ORDER_COLUMNS)}, _fields, NULL) AS _fields",
        )
    )
    field_exprs = (
        f"trim(get(_fields, {index})) AS {name}"
        for index, name in enumerate(ORDER_COLUMNS)
    )
    typed_df = split_df.selectExpr(
        *lines.columns, "field_count", *field_exprs
    ).withColumns(
        {
            "quantity": to_integer(col("quantity")),
            "unit_price": to_number(col("unit_price")),
            "discount": parse_discount(col("discount")),
            "rating": to_number(col("rating")),
        }
    )
    return add_pushdown_barrier(typed_df, "field_count", *ORDER_COLUMNS)


def parse_discount(text: Column) -> Column:
    """Parse a discount field as a number, treating an empty string as 0."""
    return to_number(when(text == "", "0").otherwise(text))
