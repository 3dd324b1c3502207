"""Shared storage for intermediate results and for outputs without a dedicated location.

All data is written under ``spark.checkpoint.dir``, which is accessible to all executors, so an
executor failure never loses data that a downstream step depends on.
"""

import atexit
import io
import shutil
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderloom.sources import filesystem

_CONTEXTS_WITH_PACKAGE = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _local_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    folder = tempfile.mkdtemp(prefix="orderloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder in shared storage."""
    return filesystem.temporary_folder(spark, shared_folder(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that multiple steps can read it without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_aggregates(df: DataFrame, *aggregates: Column) -> tuple:
    """Checkpoint ``df`` and return it followed by the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    named_aggregates = {
        f"figure_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    checkpointed_df = materialize(
        df.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in named_aggregates.items()),
        )
    )
    metrics = observation.get
    return checkpointed_df, *(metrics[name] for name in named_aggregates)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so that tasks can import it without installation.

    A package loaded from an archive is skipped, since it was already distributed via ``--py-files``.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if sc in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    zip_path = f"{new_folder(spark, package_dir.name)}.zip"
    filesystem.write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(filesystem.full_uri(spark, zip_path))
    _CONTEXTS_WITH_PACKAGE.add(sc)
