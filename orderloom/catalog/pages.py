"""Parse and flatten raw catalogue responses. Failed fetches and malformed bodies never fail the job."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    get,
    lit,
    posexplode_outer,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

from orderloom.functions.numbers import to_number
from orderloom.functions.text import strip
from orderloom.operators.reuse import add_pushdown_barrier
from orderloom.sources.tables import store_table
from orderloom.workspace import materialize_with_aggregates, new_folder

logger = logging.getLogger(__name__)

UNREADABLE_PAGES_TABLE = "unreadable_pages"
MALFORMED_BODY_CAUSE = "broken body"

# Read fields as variants to preserve their JSON types, so an invalid value does not affect other fields.
_FIELDS = ("id", "title", "category", "price", "rating")
_PRODUCT_SCHEMA = f"struct<{', '.join(f'{name}: variant' for name in _FIELDS)}>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_catalog_entries(pages: DataFrame) -> DataFrame:
    """Return one row per element of each readable page's ``products`` array; invalid values become null.

    A page is readable if its HTTP status is below 400 and its body is exactly one JSON object.
    """
    return add_pushdown_barrier(_drop_placeholder_rows(_explode_pages(pages)), *_FIELDS)


def read_and_log_entries(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Parse entries like `parse_catalog_entries` and log a warning if any pages are unreadable.

    Each body is parsed once. The IDs and failure causes of unreadable pages are written to the
    ``unreadable_pages`` table in ``folder``, or in shared storage if no folder is given.
    """
    bad_page_id = when(col("cause").isNotNull(), col("page_id"))
    flattened, bad_count, first_bad_id = materialize_with_aggregates(
        _explode_pages(pages), count(bad_page_id), F.min(bad_page_id)
    )
    if bad_count or folder:
        folder = folder or new_folder(pages.sparkSession, "catalog")
        store_table(
            flattened.where("cause IS NOT NULL").select(
                "page_id", "fetched_at", "cause"
            ),
            folder,
            UNREADABLE_PAGES_TABLE,
        )
    if bad_count:
        message = "Skipped %d unreadable catalogue pages; the first is page %d, and all are listed in %s/%s"
        logger.warning(message, bad_count, first_bad_id, folder, UNREADABLE_PAGES_TABLE)
    return _drop_placeholder_rows(flattened)


def _drop_placeholder_rows(flattened: DataFrame) -> DataFrame:
    return flattened.where("position IS NOT NULL").drop("cause")


def _explode_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into entries. A page with no entries yields one placeholder row with a null position."""
    # The second, slower schema is a fallback for arrays with non-object elements. The third is only
    # needed when the products field is not an array.
    products = coalesce(
        _parse_page_body(f"array<{_PRODUCT_SCHEMA}>").products,
        _parse_page_body("array<variant>").products.try_cast(
            f"array<{_PRODUCT_SCHEMA}>"
        ),
        when(_parse_page_body("string").isNotNull(), array()),
    )
    parsed = pages.withColumn("products", when(col("http_status") < 400, products))
    cause = f"""CASE WHEN http_status IS NULL THEN 'no response' WHEN http_status >= 400 THEN 'status ' || http_status
                     WHEN products IS NULL THEN '{MALFORMED_BODY_CAUSE}' END"""
    exploded = parsed.select(
        "page_id",
        "fetched_at",
        expr(cause).alias("cause"),
        posexplode_outer("products").alias("index", "product"),
    )
    product = col("product")
    return exploded.select(
        "page_id",
        (col("index") + 1).cast("bigint").alias("position"),
        "fetched_at",
        _cast_if_type(product.id, "BIGINT").alias("id"),
        _cast_if_type(product.title, "STRING").alias("title"),
        _cast_if_type(product.category, "STRING").alias("category"),
        _variant_to_number(product.price).alias("price"),
        _variant_to_number(product.rating).alias("rating"),
        "cause",
    )


def _parse_page_body(products_type: str) -> Column:
    """Parse the body into a struct, or return null unless it is exactly one complete JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped in an
    array with a sentinel that it cannot forge (its own hash), which must parse as the second and last element.
    """
    sentinel = xxhash64("body")
    wrapped = concat(
        lit("["), "body", lit(',{"marker":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped,
        f"array<struct<products: {products_type}, marker: bigint>>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return when(
            (array_size(pair) == 2) & (get(pair, 1).marker == sentinel), get(pair, 0)
        )

    # transform() binds the parsed value to a lambda variable; repeating the expression would parse it again.
    return get(transform(array(parsed), unwrap_if_valid), 0)


def _cast_if_type(value: Column, data_type: str) -> Column:
    return when(schema_of_variant(value) == data_type, value.cast(data_type))


def _variant_to_number(value: Column) -> Column:
    """Parse a JSON number or numeric string. No other JSON type casts to a numeric string."""
    return to_number(strip(value.try_cast("string")))
