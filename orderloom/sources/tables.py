"""Parquet input tables. Explicit schemas avoid reading file footers for schema inference."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.schema import ORDER_SCHEMA

_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, landed_at timestamp_ntz, line string"

TABLE_SCHEMAS = {
    "order_records": f"record_id bigint, {ORDER_SCHEMA}, received_at timestamp_ntz",
    "order_updates": f"update_id bigint, changed_at timestamp_ntz, is_deleted boolean, {ORDER_SCHEMA}",
    "export_lines": _LINE_SCHEMA,
    "catalog_lines": _LINE_SCHEMA,
    "catalog_pages": "page_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "product_list": "product_id string, product_name string, category string, list_price double",
    "city_list": "city string, state string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def store_table(
    df: DataFrame, folder: str, name: str, split_by: str | None = None
) -> DataFrame:
    """Write ``df`` to ``<folder>/<name>`` as Parquet and return a DataFrame that reads it back."""
    path = f"{folder}/{name}"
    df.write.parquet(path, mode="overwrite", partitionBy=split_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame from local rows.

    Rows passed through Arrow are embedded in the query plan, so reading them launches no tasks.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
