"""Backfill a streaming job from stored tables."""

import math
from collections.abc import Iterator, Sequence
from itertools import count, takewhile, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from orderloom.operators import skew
from orderloom.session import STATE_STORE_SETTINGS
from orderloom.sources import filesystem
from orderloom.streaming.job import StreamJob
from orderloom.workspace import materialize

_ROWS_PER_STATE_PARTITION = 1_000_000


def replay(
    job: StreamJob, feeds: Sequence[tuple[DataFrame, str]], deliveries: int = 3
) -> DataFrame:
    """Run ``job`` over historical data and return its result.

    Each feed is a DataFrame and its ordering column. It is split into ``deliveries`` batches of similar
    size, which are moved one at a time into the job's landing directory. Each batch consists of many files
    and becomes one micro-batch. Batches are stored in the job folder, so a second call with the same
    folder resumes where the first one stopped and then processes any rows added since.
    """
    spark = job.spark
    streaming_session = _build_streaming_session(
        spark, sum(df.count() for df, _ in feeds), deliveries
    )
    feed_dirs = [f"{job.folder}/feed-{i}" for i in range(len(feeds))]
    streams = []
    for feed_dir, (df, order_col) in zip(feed_dirs, feeds):
        filesystem.make_folder(spark, f"{feed_dir}/landed")
        _enqueue_new_rows(df, order_col, deliveries, feed_dir)
        streams.append(
            streaming_session.readStream.schema(df.schema).parquet(
                f"{feed_dir}/landed", recursiveFileLookup=True
            )
        )

    queries = job.start(*streams)
    try:
        # An interrupted run may have left an unprocessed batch in the landing directory, so process that first.
        for moves in [
            (),
            *zip_longest(
                *(_iter_pending_batches(spark, feed_dir) for feed_dir in feed_dirs)
            ),
        ]:
            for source_path, target_path in filter(None, moves):
                filesystem.rename(spark, source_path, target_path)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return job.result()


def _list_queue_folders(spark: SparkSession, feed_dir: str) -> list[str]:
    """List the fully written queue directories, one per call that enqueued rows, oldest first."""
    return list(
        takewhile(
            lambda queue_dir: filesystem.is_complete(spark, queue_dir),
            (f"{feed_dir}/queue-{n}" for n in count()),
        )
    )


def _iter_pending_batches(
    spark: SparkSession, feed_dir: str
) -> Iterator[tuple[str, str]]:
    """Yield the source and target paths of each pending batch, in order."""
    for queue_index, queue_dir in enumerate(_list_queue_folders(spark, feed_dir)):
        partition_names = (
            name
            for name in filesystem.list_names(spark, queue_dir)
            if name.startswith("delivery=")
        )
        for batch_index in sorted(
            int(name.removeprefix("delivery=")) for name in partition_names
        ):
            yield f"{queue_dir}/delivery={batch_index}", f"{feed_dir}/landed/{queue_index}-{batch_index}"


def _enqueue_new_rows(
    df: DataFrame, order_col: str, deliveries: int, feed_dir: str
) -> None:
    spark = df.sparkSession
    existing_queues = _list_queue_folders(spark, feed_dir)
    if existing_queues:
        already_enqueued = spark.read.schema(df.schema).parquet(
            *existing_queues, f"{feed_dir}/landed", recursiveFileLookup=True
        )
        df = materialize(df.exceptAll(already_enqueued))
    queue_dir = f"{feed_dir}/queue-{len(existing_queues)}"
    _write_batches(_assign_batches(df, order_col, deliveries), queue_dir)
    filesystem.mark_complete(spark, queue_dir)


def _write_batches(df: DataFrame, queue_dir: str) -> None:
    """Write each batch to ``queue_dir``, overwriting any partial output from an interrupted run.

    Batches are written separately because a single partitioned write would sort each input split in memory.
    """
    empty_writer = df.limit(0).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    empty_writer.parquet(queue_dir, "overwrite", partitionBy="delivery")
    for (batch_index,) in df.select("delivery").distinct().collect():
        writer = df.where(col("delivery") == batch_index).drop("delivery").write
        writer.option("maxRecordsPerFile", skew.ROWS_PER_TASK).parquet(
            f"{queue_dir}/delivery={batch_index}", "overwrite"
        )


def _assign_batches(df: DataFrame, order_col: str, deliveries: int) -> DataFrame:
    """Add a zero-based ``delivery`` batch index from the quantiles of ``order_col``. Equal values share a batch."""
    probabilities = [i / deliveries for i in range(deliveries)]
    boundaries = (
        df.agg(
            percentile_approx(order_col, probabilities, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    data_type = df.schema[order_col].dataType
    above_boundary_flags = (
        (col(order_col) > lit(boundary).cast(data_type)).cast("int")
        for boundary in boundaries[1:]
    )
    return df.withColumn("delivery", sum(above_boundary_flags, lit(0)))


def _build_streaming_session(
    spark: SparkSession, row_count: int, deliveries: int
) -> SparkSession:
    """Create a session with the caller's configuration, defaulting to the disk-based state store.

    Spark never coalesces a stream's partitions and opens a state store for each, so small backfills use fewer.
    It aggregates each input split in memory, so the number of splits scales with the rows per batch.
    """
    parallelism = spark.sparkContext.defaultParallelism
    num_splits = max(
        parallelism, math.ceil(row_count / max(deliveries, 1) / skew.ROWS_PER_TASK)
    )
    conf = {
        **STATE_STORE_SETTINGS,
        "spark.sql.files.minPartitionNum": str(num_splits),
        **spark.conf.getAll,
    }
    target_partitions = max(parallelism, row_count // _ROWS_PER_STATE_PARTITION)
    conf["spark.sql.shuffle.partitions"] = str(
        min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in conf.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session
