"""Main batch job: process raw order files into cleaned data, ten reports and chart data."""

import logging
import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.config import RunConfig
from orderloom.operators.cleaning import StageCounts, clean_lines
from orderloom.reporting.combined import read_feeds
from orderloom.reporting.feeds import write_chart_data
from orderloom.reporting.reports import (
    MONETARY_METRICS,
    SUMMARY,
    SUMMARY_LABELS,
    all_reports,
    write_reports,
)
from orderloom.sources import filesystem
from orderloom.sources.raw_files import has_files, write_cleaned_csv
from orderloom.sources.tables import read_table, create_local_dataframe
from orderloom.synthetic.orders import (
    CATALOG_FOLDER,
    SHOP_FOLDER,
    write_catalog_orders,
    write_shop_orders,
)
from orderloom.workspace import run_concurrently, scratch_folder

logger = logging.getLogger(__name__)


def run_sales(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Run the sales pipeline and return one row with raw and valid line counts and the summary metrics.

    Outputs are overwritten, so the job is safe to rerun after an interruption. Generated catalogue orders
    are a separate output; only those in ``config.catalog_dir`` are included in the metrics.
    """
    start_time = time.monotonic()
    steps = partial(_ingest_catalog, spark, config), partial(
        _clean_and_report, spark, config
    )
    # Run sequentially when catalog_dir is set, since it may point to the first step's output.
    _, counts = (
        [step() for step in steps]
        if config.catalog_dir
        else run_concurrently(spark, *steps)
    )
    summary = dict(SUMMARY.read(spark, config.output_dir).collect())
    metrics = {
        "raw_rows": counts.raw_rows,
        "valid_rows": counts.valid_rows,
        **{name: summary[label] for name, label in SUMMARY_LABELS.items()},
    }
    logger.info(
        "Sales run finished in %.1f s; outputs are in %s",
        time.monotonic() - start_time,
        config.output_dir,
    )
    schema = ", ".join(
        f"{name} {'double' if name in MONETARY_METRICS else 'bigint'}"
        for name in metrics
    )
    row = [
        float(value) if name in MONETARY_METRICS else int(value)
        for name, value in metrics.items()
    ]
    return create_local_dataframe(spark, schema, [row])


def _ingest_catalog(spark: SparkSession, config: RunConfig) -> None:
    if filesystem.is_complete(spark, f"{config.output_dir}/{CATALOG_FOLDER}"):
        logger.info("Catalogue orders are already there")
        return
    try:
        pages_df, cities_df = (
            read_table(spark, config.tables_dir, name)
            for name in ("catalog_pages", "city_list")
        )
        write_catalog_orders(
            pages_df,
            cities_df,
            config.output_dir,
            config.catalog_orders,
            config.generation.seed,
        )
    except Exception:
        logger.warning("Catalogue ingestion failed; going on without it", exc_info=True)


def _clean_and_report(spark: SparkSession, config: RunConfig) -> StageCounts:
    lines_df = read_feeds(spark, _resolve_raw_folder(spark, config), config.catalog_dir)
    reports = all_reports(config.top_products, config.top_customers)
    with scratch_folder(spark, "cleaning") as scratch_dir:
        orders, counts = clean_lines(lines_df, scratch_dir, quoted=config.honour_quotes)
        run_concurrently(
            spark,
            partial(write_reports, orders, config.output_dir, reports),
            partial(
                write_cleaned_csv,
                orders,
                config.output_dir,
                config.cleaned_name,
                config.honour_quotes,
            ),
        )
    write_chart_data(spark, config.output_dir)
    return counts


def _resolve_raw_folder(spark: SparkSession, config: RunConfig) -> str:
    """Return the raw input folder, falling back to a separate folder of synthetic orders if it has no files."""
    if has_files(spark, config.raw_dir):
        return config.raw_dir
    generated_dir = f"{config.output_dir}/{SHOP_FOLDER}"
    logger.warning(
        "No raw files in %s; using generated orders in %s",
        config.raw_dir,
        generated_dir,
    )
    if not filesystem.is_complete(spark, generated_dir):
        products_df, cities_df = (
            read_table(spark, config.tables_dir, name)
            for name in ("product_list", "city_list")
        )
        write_shop_orders(products_df, cities_df, config.output_dir, config.generation)
    return generated_dir
