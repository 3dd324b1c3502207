"""Use checksums to detect changes to the input that an output folder was built from."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from orderloom.sources import filesystem

_CHECKSUM_MARKER_PREFIX = "_input-"


class ChangedInputError(ValueError):
    """Raised when a resume-only job receives input that differs from its original run."""


def record_or_verify_input(
    folder: str, *input_dfs: DataFrame, settings: str = ""
) -> None:
    """Record the input checksum in ``folder``, or raise if a different checksum is already recorded."""
    spark = input_dfs[0].sparkSession
    marker = (
        _CHECKSUM_MARKER_PREFIX
        + hashlib.sha256(
            repr([settings, *map(_checksum, input_dfs)]).encode()
        ).hexdigest()
    )
    if any(
        name.startswith(_CHECKSUM_MARKER_PREFIX) and name != marker
        for name in filesystem.list_names(spark, folder)
    ):
        raise ChangedInputError(
            f"{folder} was built from other rows or settings. Use a new folder."
        )
    filesystem.write_text(spark, f"{folder}/{marker}", "")


def _checksum(rows: DataFrame) -> tuple:
    """Compute an order-independent checksum. Spark's hash skips nulls, so null flags are hashed too."""
    row_hash = xxhash64(*rows.columns, *(isnull(name) for name in rows.columns))
    return tuple(rows.agg(count("*"), F.sum(row_hash.cast("decimal(19,0)"))).first())
