"""Command-line interface. Each subcommand is a function whose parameters define its CLI arguments."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.config import RunConfig
from orderloom.operators.parsing import parse_lines
from orderloom.plans.registry import get_all_plans
from orderloom.reporting.executive import write_executive_report
from orderloom.reporting.feeds import (
    MissingReportError,
    build_dashboard_data,
    write_chart_data,
)
from orderloom.reporting.overview import build_overview_from_lines
from orderloom.sales_run import run_sales
from orderloom.schema import ORDER_COLUMNS
from orderloom.session import build_session, local_settings
from orderloom.sources.pinned import ChangedInputError
from orderloom.sources.raw_files import archive_lines, read_lines, read_pages
from orderloom.sources.tables import read_table, table_path
from orderloom.synthetic.orders import write_catalog_orders

Command = Callable[..., DataFrame]


def run(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Clean a folder of raw CSV files and write the cleaned data, ten reports and chart data."""
    return run_sales(spark, config)


def charts(spark: SparkSession, report_dir: str) -> DataFrame:
    """Refresh the chart data from the reports that a run has written."""
    return write_chart_data(spark, report_dir)


def dashboard(spark: SparkSession, report_dir: str) -> DataFrame:
    """Load the dashboard metrics from the reports that a run has written."""
    return build_dashboard_data(spark, report_dir)


def executive(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Write a Markdown executive summary for a folder of raw CSV files."""
    return write_executive_report(read_lines(spark, raw_dir), output_dir)


def overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile a folder of raw CSV files."""
    return build_overview_from_lines(read_lines(spark, raw_dir))


def ingest(
    spark: SparkSession,
    json_dir: str,
    tables_dir: str,
    output_dir: str,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate a raw order CSV from a folder of saved catalogue responses."""
    cities = read_table(spark, tables_dir, "city_list")
    return write_catalog_orders(
        read_pages(spark, json_dir), cities, output_dir, rows, seed
    )


def archive(spark: SparkSession, raw_dir: str, tables_dir: str) -> DataFrame:
    """Load a folder of raw CSV files into new export_lines and order_records tables."""
    archive_lines(spark, raw_dir).write.parquet(table_path(tables_dir, "export_lines"))
    parsed = parse_lines(read_table(spark, tables_dir, "export_lines"))
    records = parsed.selectExpr(
        "line_id AS record_id", *ORDER_COLUMNS, "landed_at AS received_at"
    )
    records.write.parquet(table_path(tables_dir, "order_records"))
    return read_table(spark, tables_dir, "order_records")


def build_parser(
    program: str, description: str, commands: Sequence[Command]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each function in ``commands``."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=100,
        help="rows to print if it isn't saved",
    )
    parser.add_argument(
        "--local",
        metavar="CORES",
        type=int,
        help="run on this machine, with settings to suit",
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        doc = inspect.getdoc(command).replace("`", "")
        _add_arguments(
            subparsers.add_parser(
                command.__name__, help=doc.splitlines()[0], description=doc
            ),
            command,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Command) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        converter = _load_config if param_type is RunConfig else param_type
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=converter)
        else:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _load_config(path: str) -> RunConfig:
    try:
        return RunConfig.load(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def main(argv: Sequence[str] | None = None) -> None:
    """Run a built-in command or a registered plan."""
    commands = (
        run,
        charts,
        dashboard,
        executive,
        overview,
        ingest,
        archive,
        *get_all_plans().values(),
    )
    execute(
        build_parser(
            "orderloom", "Clean, report on and analyse retail orders.", commands
        ),
        argv,
    )


def execute(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, run the selected command, and print or save its result."""
    arguments = vars(parser.parse_args(argv))
    command, save_path, num_rows, cores, log_level = map(
        arguments.pop, ("command", "save", "show", "local", "log_level")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(log_level)

    spark_conf = arguments["config"].spark if "config" in arguments else {}
    spark = build_session((local_settings(cores) if cores else {}) | spark_conf)
    try:
        result = command(spark, **arguments)
    except (MissingReportError, ChangedInputError) as error:
        raise SystemExit(str(error)) from error
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=60)
