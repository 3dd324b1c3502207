"""Short, deterministic product codes derived only from the product name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    lit,
    substring,
    translate,
    upper,
)

from orderloom.functions.draws import DeterministicRandom

_PRODUCT_NAME_DRAWS = DeterministicRandom(seed=0, key="product_name")


def hash_id() -> Column:
    """Return ``PROD`` followed by a five-digit hash of the product name."""
    return concat(
        lit("PROD"),
        _PRODUCT_NAME_DRAWS.between("hash_id", 10_000, 99_999).cast("string"),
    )


def generate_product_codes(orders: DataFrame) -> DataFrame:
    """Generate a slug ID and a hash ID for each product name, and count the names sharing each hash ID."""
    slug = substring(translate(upper("product_name"), " ", "_"), 1, 8)
    suffix = _PRODUCT_NAME_DRAWS.between("slug_id", 1_000, 9_999).cast("string")
    codes = (
        orders.select("product_name")
        .distinct()
        .withColumns(
            {
                "slug": slug,
                "slug_id": concat_ws("_", lit("PROD"), slug, suffix),
                "hash_id": hash_id(),
            }
        )
    )
    return codes.withColumn(
        "names_sharing", count("*").over(Window.partitionBy("hash_id"))
    )
