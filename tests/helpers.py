"""Helpers for building test tables and comparing results."""

import contextlib
import datetime
import functools
import itertools
import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import sql
from orderloom.schema import ORDER_COLUMNS
from orderloom.sources.tables import TABLE_SCHEMAS
from orderloom.sources.versioned import VersionedTable

START = datetime.datetime(2024, 3, 15, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# A synthetic order that passes every validation rule.
_VALID_ORDER = {
    "transaction_id": "TXN1",
    "date": "2024-03-15",
    "customer_id": "CUST1",
    "product_id": "PROD1",
    "product_name": "Copper Kettle",
    "category": "Kitchen",
    "quantity": 2,
    "unit_price": 40.0,
    "discount": 0.25,
    "payment_method": "Voucher",
    "city": "Eastwick",
    "state": "Northshire",
    "order_status": "Delivered",
    "rating": 4.0,
}


def order(**changes) -> dict:
    return {**_VALID_ORDER, **changes}


def line(**changes) -> str:
    values = order(**changes)
    return ",".join(
        "" if values[name] is None else str(values[name]) for name in ORDER_COLUMNS
    )


def timestamp_at(minutes: float) -> datetime.datetime:
    return START + datetime.timedelta(minutes=minutes)


def record(record_id: int, **changes) -> dict:
    return (
        order(
            record_id=record_id,
            transaction_id=f"TXN{record_id}",
            received_at=timestamp_at(record_id),
        )
        | changes
    )


def make_update(update_id: int, **changes) -> dict:
    return (
        order(update_id=update_id, changed_at=timestamp_at(update_id), is_deleted=False)
        | changes
    )


def make_archive_rows(
    lines: Iterable[str], file_name: str = "a.csv", landed_at=START, first_id: int = 1
) -> list[dict]:
    file_metadata = {"file_name": file_name, "landed_at": landed_at}
    return [
        file_metadata | {"line_id": first_id + i, "line_no": i + 1, "line": text}
        for i, text in enumerate(lines)
    ]


def all_strings(alphabet: str, max_length: int) -> list[str]:
    """Return all strings over ``alphabet`` of up to ``max_length`` characters, starting with the empty string."""
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = (field.split() for field in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all seven input tables as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_part_files(folder: Path) -> list[str]:
    """Return the contents of the part files in ``folder``, sorted by file name."""
    return [path.read_bytes().decode() for path in sorted(folder.glob("part-*"))]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def run_named_query(name: str, data_dir: str) -> pa.Table:
    """Run the SQL query ``name`` in DuckDB and return its result."""
    return run_sql(sql.build_query(name), data_dir)


@functools.cache
def stated_orders(data_dir: str) -> pd.DataFrame:
    """Return clean orders from the reference SQL. ``age`` is the number of days before the latest valid ``order_day``."""
    columns = "* EXCLUDE (revenue), revenue::DOUBLE AS revenue, max(order_day) OVER () - order_day AS age"
    return run_sql(
        f"SELECT {columns} FROM ({sql.build_query('orders_with_day')})", data_dir
    ).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert _normalize_type(actual_field.type) == _normalize_type(
            expected_field.type
        ), (actual_field, expected_field)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _is_close(
                    actual_value, expected_value
                ), f"{name} is {actual_value!r} in {expected.slice(index, 1).to_pylist()}"


def _normalize_type(dtype: pa.DataType):
    return [dtype.value_type] if pa.types.is_list(dtype) else dtype


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort rows by non-floating-point columns first, comparing string lists by their joined values."""
    columns = (
        (
            pc.binary_join(column, "\n")
            if _normalize_type(column.type) == [pa.string()]
            else column
        )
        for column in table.columns
        if _normalize_type(column.type) != [pa.float64()]
    )
    sort_columns = sorted(columns, key=lambda column: pa.types.is_floating(column.type))
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(sort_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(one, other) -> bool:
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-9)
    return one == other


def assert_binomial_count(count: int, trials: int, probability: float) -> None:
    """Assert that ``count`` is within six standard deviations of the binomial mean."""
    tolerance = 6 * math.sqrt(trials * probability * (1 - probability))
    assert (
        abs(count - trials * probability) <= tolerance
    ), f"{count} instead of about {trials * probability:.0f}"


def assert_frequencies(counts: Counter, probabilities: Mapping) -> None:
    """Assert that exactly the keys of ``probabilities`` occur, each at roughly its expected frequency."""
    assert set(counts) == set(probabilities)
    for value, probability in probabilities.items():
        assert_binomial_count(counts[value], counts.total(), probability)


def uniform_distribution(values: Collection) -> dict:
    return dict.fromkeys(values, 1 / len(values))


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextlib.contextmanager
def stopping_at_commit(
    table: str, version: int, written: bool = False
) -> Iterator[None]:
    """Inject a failure just before ``table`` commits ``version``, or just after if ``written`` is true."""
    original_commit = VersionedTable._commit

    def failing_commit(self, commit_version, kind, write_fn):
        should_fail = self.path.endswith(f"/{table}") and commit_version == version
        if written or not should_fail:
            original_commit(self, commit_version, kind, write_fn)
        if should_fail:
            raise Stopped

    with mock.patch.object(VersionedTable, "_commit", failing_commit):
        yield
