"""Read and write CSV with a header and standard quoting, for reports and generated orders.

Writers take a parent folder and a name, and overwrite only that subfolder.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources import filesystem

# By default, Spark escapes quotes with a backslash and trims values on write. Labels must round-trip
# unchanged, and other tools expect doubled quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame, folder: str, name: str, split_by: str | None = None
) -> None:
    """Write UTF-8 CSV to ``<folder>/<name>``. Nulls and empty strings both become empty fields."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, emptyValue="", partitionOverwriteMode="static"
    )
    if split_by:
        writer = writer.partitionBy(split_by)
    writer.csv(f"{folder}/{name}")
    filesystem.mark_complete(df.sparkSession, f"{folder}/{name}")


def read_csv(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read the output of `write_csv`, failing if a header or row doesn't match ``schema``."""
    # If unset, charToEscapeQuoteEscaping is U+0000, which the reader then drops from fields containing a quote.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, charToEscapeQuoteEscaping='"'
    )
    return reader.csv(
        f"{folder}/{name}", multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
