"""Inject missing values, invalid values and duplicates at exact rates."""

import math
from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, when

from orderloom.functions.draws import DeterministicRandom
from orderloom.operators.joins import Lookup
from orderloom.operators.ordering import with_global_position
from orderloom.workspace import materialize_with_aggregates

# The columns that can be set to null, and the out-of-range values that can be injected.
MISSABLE_COLUMNS = ("rating", "payment_method", "city", "state", "discount")
INVALID_VALUES = {
    "rating": (0.0, 6.5, -1.0),
    "quantity": (-1, 0),
    "discount": (-0.1, 1.5),
}
_SPOILABLE_COLUMNS = ("unit_price", *INVALID_VALUES)
_MARGIN = 10


@dataclass(frozen=True)
class CorruptionRates:
    """The number of defects of each type to inject, as a fraction of the row count."""

    missing: float = 0.02
    invalid: float = 0.015
    duplicate: float = 0.01

    def __post_init__(self):
        if not all(0 <= rate <= 1 for rate in astuple(self)):
            raise ValueError(f"Dirt rates must be from 0 to 1: {self}")


def corrupt_orders(
    orders: DataFrame,
    key: str,
    rates: CorruptionRates = CorruptionRates(),
    seed: int = 0,
) -> DataFrame:
    """Corrupt orders and add duplicates flagged with ``is_copy``. ``key`` must be a unique column.

    The orders are ranked randomly, and the defects from `plan_corruption` are applied to the top-ranked
    rows. This is equivalent to corrupting random rows, but only a sample has to be sorted.
    """
    materialized, count = materialize_with_aggregates(orders, F.count(lit(1)))
    corruption_plan = plan_corruption(
        orders.sparkSession, count, rates, seed
    ).withColumnRenamed("position", "_hit")
    plan_lookup = Lookup.of(
        with_global_position(corruption_plan, ["_hit"]).drop("_hit")
    )

    # Oversample by ten standard deviations so that the first sample is almost always large enough.
    sample_fraction = (
        plan_lookup.row_count + _MARGIN * (math.sqrt(plan_lookup.row_count) + 10)
    ) / max(count, 1)
    random_value = DeterministicRandom(seed, key).fraction("queue")
    while (
        materialized.where(random_value < sample_fraction).count()
        < plan_lookup.row_count
    ):
        sample_fraction *= 2
    sampled = with_global_position(
        materialized.where(random_value < sample_fraction), [random_value, key]
    )
    corrupted = apply_corruption(
        add_duplicates(plan_lookup.join_to(sampled, ["position"], "left")), seed
    )
    unsampled = materialized.where(random_value >= sample_fraction).withColumn(
        "is_copy", lit(False)
    )
    return unsampled.unionByName(
        corrupted.selectExpr(*orders.columns, "copy_no > 0 AS is_copy")
    )


def plan_corruption(
    spark: SparkSession, count: int, rates: CorruptionRates, seed: int
) -> DataFrame:
    """Sample the positions to corrupt from 1 to ``count``, uniformly and with replacement.

    Returns one row per sampled ``position``, with bitmasks of the columns to set to null (``_missing``)
    or to an invalid value (``_invalid``), and the number of duplicates to add (``_copies``).
    """
    rng = DeterministicRandom(seed, "id")

    def sample_defects(defect_type: str, rate: float, value: Column) -> DataFrame:
        position = rng.between(f"{defect_type} row", 1, max(count, 1)).alias("position")
        return spark.range(math.floor(Fraction(str(rate)) * count)).select(
            position, value.alias(defect_type)
        )

    def choose_column_bit(defect_type: str, columns: tuple[str, ...]) -> Column:
        return rng.choice(
            f"{defect_type} column",
            [1 << bit_index for bit_index in range(len(columns))],
        )

    missing = sample_defects(
        "missing", rates.missing, choose_column_bit("missing", MISSABLE_COLUMNS)
    )
    invalid = sample_defects(
        "invalid", rates.invalid, choose_column_bit("invalid", _SPOILABLE_COLUMNS)
    )
    duplicates = sample_defects("copy", rates.duplicate, lit(True))
    return (
        missing.unionByName(invalid, allowMissingColumns=True)
        .unionByName(duplicates, allowMissingColumns=True)
        .groupBy("position")
        .agg(bit_or("missing"), bit_or("invalid"), F.count("copy"))
        .toDF("position", "_missing", "_invalid", "_copies")
    )


def add_duplicates(rows: DataFrame) -> DataFrame:
    """Add the planned duplicates to rows joined to `plan_corruption` output. ``copy_no`` is 0 for the original."""
    return rows.withColumn(
        "copy_no", expr("explode(sequence(0, coalesce(_copies, 0)))")
    )


def apply_corruption(orders: DataFrame, seed: int) -> DataFrame:
    """Inject nulls, then invalid values, into orders joined to `plan_corruption` output."""
    rng = DeterministicRandom(seed, "position")
    invalid_exprs = {"unit_price": -F.abs("unit_price")} | {
        name: rng.choice(f"invalid {name}", values)
        for name, values in INVALID_VALUES.items()
    }
    for bitmask_col, replacements in (
        ("_missing", dict.fromkeys(MISSABLE_COLUMNS)),
        ("_invalid", invalid_exprs),
    ):
        orders = orders.withColumns(
            {
                name: when(
                    expr(f"getbit({bitmask_col}, {bit_index}) = 1"), value
                ).otherwise(col(name))
                for bit_index, (name, value) in enumerate(replacements.items())
            }
        )
    return orders
