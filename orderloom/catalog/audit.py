"""Audit of monthly catalogue crawls: fetch statistics and product changes between consecutive crawls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lead,
    struct,
    when,
)

from orderloom.catalog.pages import (
    MALFORMED_BODY_CAUSE,
    UNREADABLE_PAGES_TABLE,
    read_and_log_entries,
)
from orderloom.functions.dates import month_label, month_number
from orderloom.operators.joins import Lookup
from orderloom.sources.tables import store_table

_CHANGE_TYPES = ("new", "relisted", "dropped")


def audit_crawls(pages: DataFrame, folder: str) -> DataFrame:
    """Return one row of counts per crawl, and write unreadable pages and product changes under ``folder``."""
    month = month_number("fetched_at").alias("month")
    entries = read_and_log_entries(pages, folder).select(month, "id")
    unreadable_pages = pages.sparkSession.read.parquet(
        f"{folder}/{UNREADABLE_PAGES_TABLE}"
    )
    crawl_window = Window.orderBy("month")
    adjacent_crawls = {
        "before": lag("month").over(crawl_window),
        "after": lead("month").over(crawl_window),
    }
    crawls = Lookup.of(
        pages.groupBy(month).agg(count("*").alias("pages")).withColumns(adjacent_crawls)
    )
    changes = store_table(
        _detect_listing_changes(crawls.join_to(entries.dropna().distinct(), ["month"])),
        folder,
        "product_changes",
    )

    error_counts = unreadable_pages.groupBy(month).agg(
        count_if(col("cause") != MALFORMED_BODY_CAUSE).alias("failed_pages"),
        count_if(col("cause") == MALFORMED_BODY_CAUSE).alias("broken_pages"),
    )
    entry_counts = entries.groupBy("month").agg(
        count("*").alias("entries"), count_distinct("id").alias("products")
    )
    change_counts = changes.groupBy("crawl_month").agg(
        *(
            count_if(col("change") == change).alias(f"{change}_products")
            for change in _CHANGE_TYPES
        )
    )
    page_counts = crawls.table.select(
        "month", _crawl_month_label("month"), "pages"
    ).join(error_counts, "month", "left")
    return (
        page_counts.join(entry_counts, "month", "left")
        .join(change_counts, "crawl_month", "left")
        .drop("month")
        .fillna(0)
    )


def _detect_listing_changes(listings: DataFrame) -> DataFrame:
    """Detect new, relisted and dropped products. Window partitions are small: at most one row per ID and crawl."""
    product_window = Window.partitionBy("id").orderBy("month")
    last_seen = lag("month").over(product_window)
    next_seen = lead("month").over(product_window)
    added = when(last_seen.isNull(), "new").when(last_seen != col("before"), "relisted")
    dropped = when(~next_seen.eqNullSafe(col("after")), "dropped")
    change_specs = (("month", added), ("after", dropped))
    changes = array(
        *(
            struct(_crawl_month_label(month), change.alias("change"))
            for month, change in change_specs
        )
    )
    return (
        listings.select("id", changes.alias("both"))
        .select(inline("both"), "id")
        .where("change IS NOT NULL")
    )


def _crawl_month_label(month_column: str) -> Column:
    return month_label(col(month_column)).alias("crawl_month")
