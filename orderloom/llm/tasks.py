"""Helpers for selecting documents and processing them in Python tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.ragged import lengths_to_offsets, run_start_mask
from orderloom.operators.joins import join_lookup
from orderloom.workspace import ship_package

# Intermediate arrays are tens of times larger than the input text, and are fastest when they fit in the CPU cache.
CHUNK_BYTES = 2**20

Batches = Iterable[pa.RecordBatch]


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cleaning the text with `sanitize_text`."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text())


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and drop rows with a null ``doc_id``, for results that reference documents by id."""
    return select_texts(docs).where(col("doc_id").isNotNull())


def filter_by_ids(docs: DataFrame, ids: DataFrame, listed: bool) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``ids`` if ``listed``, otherwise drop them. All columns are preserved."""
    wrapped = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    join_type = "left_semi" if listed else "left_anti"
    return join_lookup(wrapped, ids.select("doc_id"), ["doc_id"], join_type).select(
        "row.*"
    )


def map_tasks(
    rows: DataFrame, task: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``task`` to each partition's Arrow batches. It must yield dicts of columns matching ``schema``."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in task(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_freed_memory()

    return rows.mapInArrow(process_partition, schema)


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk from `iter_chunks`. It must return a dict of columns matching ``schema``."""
    return map_tasks(
        rows, lambda batches: map(func, iter_chunks(batches, chunk_size)), schema
    )


def map_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Group by ``group_cols`` and apply ``func`` to each group. The caller must ensure that every group is small."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        columns = func(pa.concat_batches(group.to_batches()))
        _release_freed_memory()
        return pa.Table.from_pydict(columns, arrow_schema)

    return rows.groupBy(*group_cols).applyInArrow(process_group, schema)


def _release_freed_memory() -> None:
    """Release Arrow's pooled buffers, which would otherwise add to the memory use of later tasks in this worker."""
    pa.default_memory_pool().release_unused()


def iter_chunks(
    batches: Batches, chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of at most ``chunk_size`` bytes or list items, plus one row."""
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_sizes += column.value_lengths().fill_null(0).to_numpy()
        starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(row_sizes)[:-1] // chunk_size)
        )
        for start, length in zip(
            starts, np.diff(starts, append=batch.num_rows), strict=True
        ):
            yield batch.slice(start, length)


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a UTF-8 ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
