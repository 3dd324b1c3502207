"""Read and write order files as text lines, and read catalogue responses as whole files.

Raw exports are too dirty for a CSV parser, which would skip blank lines and merge the lines after an
unmatched quote into one record. They are read as text so that every line is accounted for.
"""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from orderloom.functions.numbers import format_decimal, format_double
from orderloom.operators.joins import join_lookup
from orderloom.operators.ordering import index_in_partition, with_global_position
from orderloom.schema import CLEAN_COLUMNS, HEADER
from orderloom.sources import filesystem
from orderloom.sources.csv_files import write_csv
from orderloom.sources.tables import create_local_dataframe

CLEANED_HEADER = ",".join(CLEAN_COLUMNS)
CLEANED_FOLDER = "cleaned_data"
MISSING_RATING = "None"

_MODIFICATION_TIME_SQL = "CAST(_metadata.file_modification_time AS timestamp_ntz)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files at ``path`` into a ``line`` column, including headers."""
    return spark.read.text(path, recursiveFileLookup=True).select(
        col("value").alias("line")
    )


def has_files(spark: SparkSession, path: str) -> bool:
    """Return True if `read_lines` finds any files at ``path``."""
    return filesystem.exists(spark, path) and bool(read_lines(spark, path).inputFiles())


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read saved catalogue responses, one page per JSON file, using the modification time as ``fetched_at``."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).selectExpr(
        "xxhash64(_metadata.file_path) AS page_id",
        f"{_MODIFICATION_TIME_SQL} AS fetched_at",
        "200 AS http_status",
        "value AS body",
    )


def archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of raw files into a table of archived lines, numbered in arrival order.

    For nested files, ``file_name`` includes the subfolder relative to ``path``.
    """
    depth = urlsplit(filesystem.full_uri(spark, path)).path.rstrip("/").count("/")
    subfolder_expr = f"regexp_extract(_metadata.file_path, '^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/(.*/)', 1)"
    lines_df = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        f"{subfolder_expr} || _metadata.file_name AS file_name",
        f"{_MODIFICATION_TIME_SQL} AS landed_at",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS row_id",
        "value AS line",
    )
    numbered_df = with_global_position(
        lines_df, ["landed_at", "file_name", "block", "row_id"]
    )
    file_offsets_df = numbered_df.groupBy("file_name").agg(
        F.min("position").alias("file_start")
    )
    return join_lookup(numbered_df, file_offsets_df, ["file_name"]).selectExpr(
        "position AS line_id",
        "file_name",
        "position - file_start + 1 AS line_no",
        "landed_at",
        "line",
    )


def restore_files(archive_df: DataFrame, folder: str, name: str) -> str:
    """Write archived lines back to raw CSV files and return the output path.

    Each file starts with the header, because readers strip a byte order mark from the first line.
    """
    path = f"{folder}/{name}"
    archive_df.select(_prepend_header(col("line"), HEADER)).write.option(
        "maxRecordsPerFile", 0
    ).text(path)
    return path


def write_cleaned_csv(
    orders: DataFrame, folder: str, name: str = CLEANED_FOLDER, quoted: bool = False
) -> None:
    """Write clean orders to ``<folder>/<name>`` as 15-column CSV, with ``None`` for a missing rating.

    Each task writes one file with a header. Empty input produces a header-only file. Fields are unquoted
    unless the orders were read as ``quoted`` CSV and may therefore contain commas.

    Existing cleaned data is overwritten. Any other content is left untouched and raises ``FileExistsError``.
    """
    _require_cleaned_or_absent(orders.sparkSession, f"{folder}/{name}")
    formatted_df = orders.withColumns(
        {
            "quantity": col("quantity").cast("string"),
            "unit_price": format_double(col("unit_price")),
            "discount": format_double(col("discount")),
            "rating": coalesce(format_double(col("rating")), lit(MISSING_RATING)),
            "revenue": format_decimal(col("revenue")),
        }
    )
    if quoted:
        write_csv(formatted_df.select(*CLEAN_COLUMNS), folder, name)
        return
    lines_df = formatted_df.select(
        _prepend_header(concat_ws(",", *CLEAN_COLUMNS), CLEANED_HEADER)
    )

    def overwrite_output(df: DataFrame) -> None:
        df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
            f"{folder}/{name}"
        )

    observation = Observation()
    overwrite_output(lines_df.observe(observation, count(lit(1)).alias("rows")))
    if observation.get["rows"] == 0:
        overwrite_output(
            create_local_dataframe(
                orders.sparkSession, "line string", [[CLEANED_HEADER]]
            )
        )


def read_cleaned_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines written by `write_cleaned_csv`, excluding headers."""
    return read_lines(spark, f"{folder}/{CLEANED_FOLDER}").where(
        col("line") != CLEANED_HEADER
    )


def _require_cleaned_or_absent(spark: SparkSession, path: str) -> None:
    names = filesystem.list_names(spark, path)
    has_unexpected_files = any(
        not name.startswith(("part-", "_SUCCESS", "_temporary")) for name in names
    )
    if (
        has_unexpected_files
        or names
        and any(row.line != CLEANED_HEADER for row in read_lines(spark, path).take(1))
    ):
        raise FileExistsError(f"{path} holds something other than cleaned data.")


def _prepend_header(line: Column, header: str) -> Column:
    """Prepend ``header`` to the first ``line`` of each partition."""
    is_first = index_in_partition(monotonically_increasing_id()) == 0
    return concat_ws("\n", when(is_first, header), line)
