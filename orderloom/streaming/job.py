"""Base class and helpers for streaming jobs: exactly-once commits and deduplication without a watermark."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.functions.money import revenue
from orderloom.operators.cleaning import fingerprint, filter_valid_orders
from orderloom.sources.versioned import AppendTable, KeyedTable
from orderloom.workspace import scratch_folder


class StreamJob(ABC):
    """A streaming job that commits each micro-batch as a numbered version of ``self.table``.

    On restart, Spark replays any in-flight batch with the same ID and rows. Versions that are
    already committed are skipped, so each batch is applied exactly once. The checkpoint and the
    tables are both stored in ``folder``; starting with the same folder resumes the job.
    """

    table: AppendTable | KeyedTable
    first_version = 1

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `commit`."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch of `changes` as ``version`` of the table.

        Evaluating the batch updates the state store, so it must be consumed exactly once and in full.
        Use `staged` to get a copy without that restriction.
        """

    def result(self) -> DataFrame:
        """Return the job's output as of its latest commit."""
        return self.table.read()

    def start(
        self, *streams: DataFrame, available_now: bool = False
    ) -> list[StreamingQuery]:
        """Start the job. With ``available_now``, it stops after processing all available input."""
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )
        return [self._launch(writer, "checkpoint", available_now)]

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` as temporary Parquet files for the duration of the ``with`` block.

        Files provide size statistics, so Spark can join a small batch to a large table without shuffling the table.
        """
        with scratch_folder(self.spark, "batch") as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            yield self.spark.read.schema(df.schema).parquet(f"{staging_dir}/rows")

    def _launch(
        self, writer: DataStreamWriter, checkpoint_name: str, available_now: bool
    ) -> StreamingQuery:
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.option(
            "checkpointLocation", f"{self.folder}/{checkpoint_name}"
        ).start()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + self.first_version
        if version in self.table.versions:
            discard(batch_df)
        else:
            self.commit(batch_df, version)


def discard(batch_df: DataFrame) -> None:
    """Write an already committed batch to the noop sink, since state is only updated when a batch is consumed."""
    batch_df.write.format("noop").mode("append").save()


def deduplicate_stream(stream: DataFrame, timestamp_col: str) -> DataFrame:
    """Emit each row once, in its first batch. Duplicates may differ in ``timestamp_col``; the earliest is kept.

    ``dropDuplicates`` would keep an arbitrary duplicate and shuffle all of them to one task. An aggregation
    keeps the earliest and combines duplicates before the shuffle. A scalar subquery runs once per batch to
    generate a random token, so a row is new if and only if it has been seen with a single token.
    """
    batch_token_sql = "SELECT xxhash64(reflect('java.util.UUID', 'randomUUID')) FROM range(0, 1, 1, 1)"
    tagged = stream.selectExpr("*", f"({batch_token_sql}) AS _batch")
    is_new = F.min("_batch") == F.max("_batch")
    deduplicated = tagged.groupBy(*stream.drop(timestamp_col).columns).agg(
        F.min(timestamp_col).alias(timestamp_col), is_new.alias("_is_new")
    )
    return deduplicated.where("_is_new").drop("_is_new")


def fingerprint_valid_orders(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` of each valid order, plus a ``fingerprint`` of all its values for use as the state key."""
    return (
        filter_valid_orders(stream)
        .withColumn("revenue", revenue())
        .select(fingerprint(), *columns)
    )


def clean_order_stream(
    stream: DataFrame, columns: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Emit ``columns`` and ``timestamp_col`` of each valid order on first arrival (streaming `clean_orders`)."""
    return deduplicate_stream(
        fingerprint_valid_orders(stream, [*columns, timestamp_col]), timestamp_col
    ).drop("fingerprint")
