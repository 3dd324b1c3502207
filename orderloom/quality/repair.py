"""Repair order records before cleaning, using the product and city reference tables."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    min_by,
    regexp_replace,
    struct,
    substring,
    when,
)

from orderloom.functions.dates import order_day
from orderloom.operators.cleaning import select_with_revenue, filter_valid_orders
from orderloom.operators.joins import join_lookup
from orderloom.operators.validation import is_invalid, order_rejection_reasons
from orderloom.schema import CLEAN_COLUMNS, ORDER_COLUMNS
from orderloom.sources.tables import store_table
from orderloom.workspace import run_concurrently, scratch_folder

_REPAIRABLE_COLUMNS = ("date", "product_name", "category", "discount", "city", "state")


def repair_orders(
    records: DataFrame, products: DataFrame, cities: DataFrame, folder: str
) -> DataFrame:
    """Repair and clean ``records``, and write the order, audit and quarantine tables under ``folder``.

    For each order, ``mended_columns`` lists the columns repaired in its first record, and ``recovered``
    is true if none of its records was valid before the repair.
    """
    with scratch_folder(records.sparkSession, "repair") as scratch:
        repaired = store_table(
            apply_repairs(records, products, cities), scratch, "mended"
        )
        orders = (
            filter_valid_orders(repaired)
            .groupBy(*ORDER_COLUMNS)
            .agg(
                F.min("record_id").alias("record_id"),
                min_by(array_join("changes.column", ","), "record_id").alias(
                    "mended_columns"
                ),
                bool_and("was_invalid").alias("recovered"),
            )
        )
        with_revenue = select_with_revenue(
            orders, ["record_id", *CLEAN_COLUMNS, "mended_columns", "recovered"]
        )
        still_invalid = repaired.where(is_invalid()).select(
            *records.columns, order_rejection_reasons().alias("reasons")
        )
        stored_orders, _, _ = run_concurrently(
            records.sparkSession,
            lambda: store_table(with_revenue, folder, "repaired_orders"),
            lambda: store_table(
                repaired.select("record_id", inline("changes")), folder, "repair_audit"
            ),
            lambda: store_table(still_invalid, folder, "repair_quarantine"),
        )
    return stored_orders


def apply_repairs(
    records: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the repaired records with added ``changes`` and ``was_invalid`` columns. Repairs are idempotent.

    Known products take their name and category from the reference table, and locations with an
    unambiguous match take its city and state. Valid dates written with slashes or a time component are
    normalised to ``yyyy-MM-dd``, and a missing discount defaults to 0.
    """
    product_lookup = products.selectExpr(
        "product_id", "product_name AS new_product_name", "category AS new_category"
    )
    # Use a null-safe join key so that a record without a state can still be matched by city.
    keyed = records.withColumn("state_key", expr("coalesce('=' || state, '')"))
    joined = join_lookup(keyed, product_lookup, ["product_id"], "left")
    joined = join_lookup(joined, _places(keyed, cities), ["city", "state_key"], "left")

    hyphenated_date = regexp_replace(
        "date", r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3"
    )
    iso_date = when(
        substring("date", 11, 1) == "T", substring("date", 1, 10)
    ).otherwise(hyphenated_date)
    with_new_values = joined.withColumns(
        {
            "new_date": when(order_day(iso_date).isNotNull(), iso_date),
            "new_discount": coalesce("discount", lit(0.0)),
        }
    )
    change_exprs = (
        f"""IF(new_{name} IS NULL OR new_{name} <=> {name}, NULL,
               struct('{name}' AS column, string({name}) AS old_value, string(new_{name}) AS new_value))"""
        for name in _REPAIRABLE_COLUMNS
    )
    return with_new_values.select(
        *(
            (
                coalesce(f"new_{name}", name).alias(name)
                if name in _REPAIRABLE_COLUMNS
                else name
            )
            for name in records.columns
        ),
        expr(f"array_compact(array({', '.join(change_exprs)})) AS changes"),
        is_invalid().alias("was_invalid"),
    )


def _places(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Map each city and state to its reference location if unambiguous, preferring a match in the same state."""

    # Spark has no built-in Unicode normalisation. The Python UDF runs only on distinct locations.
    @arrow_udf("string")
    def normalize_names(names: pa.Array) -> pa.Array:
        normalized = [
            name and unicodedata.normalize("NFC", name.lower())
            for name in names.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    locations = (
        records.select("city", "state", "state_key")
        .distinct()
        .withColumn("folded", normalize_names("city"))
    )
    city_lookup = cities.distinct().select(
        normalize_names("city").alias("folded"), struct("city", "state").alias("place")
    )
    state_match = when(col("place.state") == col("state"), col("place"))
    unique_match = when(count(state_match) == 1, F.max(state_match)).when(
        count("*") == 1, F.max("place")
    )
    resolved = (
        join_lookup(locations, city_lookup, ["folded"])
        .groupBy("city", "state_key")
        .agg(unique_match.alias("place"))
    )
    return resolved.selectExpr(
        "city", "state_key", "place.city AS new_city", "place.state AS new_state"
    )
