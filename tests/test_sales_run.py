"""Test the main job, its configuration and the CLI using temporary raw files."""

import csv
import datetime
import gzip
import json
from pathlib import Path

import pytest

from orderloom.cli import main
from orderloom.config import RunConfig
from orderloom.plans.quality import clean_order_records
from orderloom.reporting.reports import TOP_PRODUCTS, all_reports
from orderloom.sales_run import run_sales
from orderloom.schema import CLEAN_SCHEMA, HEADER
from orderloom.sources.raw_files import archive_lines, has_files, write_cleaned_csv
from orderloom.sources.tables import read_table, create_local_dataframe
from orderloom.synthetic.orders import ShopSettings
from tests.helpers import line, read_part_files, collect_sorted


@pytest.fixture
def raw_dir(tmp_path):
    """Create a directory with two raw files: one with a UTF-8 BOM and CRLF line endings, and one gzipped."""
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "a.csv").write_bytes(
        "\r\n".join([HEADER, line(), line(quantity=0), "", ""]).encode("utf-8-sig")
    )
    (folder / "b.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, line(), line(customer_id="CUST2")]).encode())
    )
    return str(folder)


def read_output_lines(folder: Path) -> dict[str, list[str]]:
    outputs = {path.parent for path in folder.rglob("part-*")}
    return {
        str(output.relative_to(folder)): sorted(
            "".join(read_part_files(output)).splitlines()
        )
        for output in outputs
    }


def test_rerun_is_idempotent_and_overwrites_partial_output(
    spark, raw_dir, small_dir, tmp_path, log
):
    output_dir = tmp_path / "output"
    config = RunConfig(raw_dir, small_dir, str(output_dir), catalog_orders=30)
    assert collect_sorted(run_sales(spark, config)) == [(5, 3, 2, 120.0, 4, 60.0, 1, 2)]
    first_run_output = read_output_lines(output_dir)
    assert {report.name for report in all_reports()} | {
        "cleaned_data",
        "catalog_orders",
    } < set(first_run_output)

    (output_dir / "monthly_revenue" / "_SUCCESS").unlink()
    (output_dir / "monthly_revenue" / "part-99999.csv").write_text(
        "left over from a stopped run"
    )
    assert collect_sorted(run_sales(spark, config)) == [(5, 3, 2, 120.0, 4, 60.0, 1, 2)]
    assert read_output_lines(output_dir) == first_run_output
    assert log.text.count("products in the catalogue") == 1


def test_run_continues_after_catalog_ingestion_failure(spark, raw_dir, tmp_path, log):
    summary = run_sales(
        spark, RunConfig(raw_dir, f"{tmp_path}/no-tables", f"{tmp_path}/output")
    ).first()
    assert summary.total_transactions == 2
    assert "Catalogue ingestion failed" in log.text


def test_generates_synthetic_orders_when_raw_files_are_missing(
    spark, small_dir, tmp_path
):
    config = RunConfig(
        f"{tmp_path}/raw",
        small_dir,
        f"{tmp_path}/output",
        generation=ShopSettings(rows=500),
    )
    summary = run_sales(spark, config).first()
    assert summary.raw_rows == 505 and 450 < summary.total_transactions < 500
    assert not (tmp_path / "raw").exists()


def test_example_config_loads():
    config = RunConfig.load(Path(__file__).parents[1] / "config" / "sales_run.toml")
    assert config.generation == ShopSettings()
    assert config.generation.last_day == datetime.date(2024, 12, 31)


@pytest.mark.parametrize(
    "extra", ["colour = 1", "[generation.dirt]\nmissing = 2", "[generation]\nrows = -1"]
)
def test_config_rejects_unknown_keys_and_invalid_values(tmp_path, extra):
    path = tmp_path / "run.toml"
    path.write_text(f'raw_dir = "a"\ntables_dir = "b"\noutput_dir = "c"\n{extra}')
    with pytest.raises(ValueError):
        RunConfig.load(path)


def test_cli_runs_plan_with_options(spark, small_dir, tmp_path):
    main(
        [
            "--save",
            f"{tmp_path}/result",
            "top_products",
            small_dir,
            "--n",
            "3",
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/result").select("rank")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert len(read_part_files(tmp_path / "top_products")) == 1


def test_cli_builds_executive_report_from_raw_files(spark, raw_dir, tmp_path, capsys):
    main(["executive", raw_dir, str(tmp_path)])
    assert "**Total Revenue:** $180.00" in capsys.readouterr().out


def test_cli_ingests_saved_api_responses(spark, small_dir, tmp_path):
    (tmp_path / "pages").mkdir()
    products = [
        {
            "id": 3,
            "title": "Mug, large",
            "category": "tea-time",
            "price": 9.995,
            "rating": 4.5,
        }
    ]
    (tmp_path / "pages" / "first.json").write_text(
        json.dumps({"products": products}, indent=2)
    )
    main(
        [
            "--save",
            f"{tmp_path}/result",
            "ingest",
            f"{tmp_path}/pages",
            small_dir,
            str(tmp_path),
            "--rows",
            "7",
        ]
    )
    orders = spark.read.parquet(f"{tmp_path}/result").selectExpr(
        "product_id", "product_name", "abs(unit_price)"
    )
    assert collect_sorted(orders) == [("P0003", "Mug large", 10.0)] * 7


def test_cli_archives_raw_files_for_downstream_jobs(
    spark, raw_dir, tmp_path, configure, many_partitions
):
    raw_lines = [HEADER, *(line(quantity=quantity) for quantity in range(300))]
    Path(raw_dir, "c.csv").write_text("\n".join(raw_lines))
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    main(["archive", raw_dir, f"{tmp_path}/tables"])

    lines_df = read_table(spark, f"{tmp_path}/tables", "export_lines")
    assert collect_sorted(
        lines_df.where("file_name = 'c.csv'").select("line_no", "line")
    ) == list(enumerate(raw_lines, 1))
    assert collect_sorted(lines_df.select("line_id")) == [
        (line_id,) for line_id in range(1, 309)
    ]
    assert clean_order_records(spark, f"{tmp_path}/tables").count() == 300


def test_cli_reports_missing_inputs(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="No summary report"):
        main(["dashboard", str(tmp_path)])
    with pytest.raises(SystemExit):
        main(["run", f"{tmp_path}/absent.toml"])
    assert "absent.toml" in capsys.readouterr().err


def test_reads_raw_files_recursively(spark, tmp_path):
    raw_path = tmp_path / "raw files"
    for subdir in ("2024-03", "2024-04/late", "_hidden"):
        (raw_path / subdir).mkdir(parents=True)
    (raw_path / "_hidden" / "a.csv").write_text(line(quantity=9))
    assert not has_files(spark, str(raw_path))
    for quantity, subdir in enumerate(("2024-03", "2024-04/late", "."), 1):
        (raw_path / subdir / "a.csv").write_text(f"{HEADER}\n{line(quantity=quantity)}")
    config = RunConfig(str(raw_path), f"{tmp_path}/no-tables", f"{tmp_path}/output")
    assert collect_sorted(run_sales(spark, config)) == [(3, 3, 3, 180.0, 6, 60.0, 1, 1)]
    last_lines = (
        archive_lines(spark, str(raw_path)).where("line_no = 2").select("file_name")
    )
    assert collect_sorted(last_lines) == [
        ("2024-03/a.csv",),
        ("2024-04/late/a.csv",),
        ("a.csv",),
    ]


def test_honour_quotes_catalog_dir_and_cleaned_name_are_independent(spark, tmp_path):
    feeds = {
        "raw": [line(), line(product_name='"Pot, 9"" wide"')],
        "partner": [line(), line(rating=1)],
    }
    for feed, lines in feeds.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "a.csv").write_text("\n".join(lines))

    def run_and_count_orders(**settings):
        config = RunConfig(
            f"{tmp_path}/raw", f"{tmp_path}/no-tables", f"{tmp_path}/output", **settings
        )
        return run_sales(spark, config).first().total_transactions

    assert run_and_count_orders(catalog_dir=f"{tmp_path}/missing") == 1
    assert run_and_count_orders(catalog_dir=f"{tmp_path}/partner") == 2
    assert run_and_count_orders(honour_quotes=True, cleaned_name="orders.csv") == 2
    files = read_part_files(tmp_path / "output" / "orders.csv")
    cleaned_rows = [row for text in files for row in csv.DictReader(text.splitlines())]
    report_rows = TOP_PRODUCTS.read(spark, f"{tmp_path}/output").collect()
    for rows in (cleaned_rows, report_rows):
        assert sorted(row["product_name"] for row in rows) == [
            "Copper Kettle",
            'Pot, 9" wide',
        ]


@pytest.mark.parametrize("name", ["", ".", "../raw", "_hidden", "top_products", "raw"])
def test_config_rejects_invalid_or_conflicting_cleaned_name(name):
    with pytest.raises(ValueError, match="cleaned"):
        RunConfig("data/raw", "data/tables", "data", cleaned_name=name)


def test_config_rejects_output_dir_inside_raw_dir():
    with pytest.raises(ValueError, match="raw_dir"):
        RunConfig("data", "tables", "data/output")


@pytest.mark.parametrize("file", ["notes", "notes/todo.txt", "notes/part-00000.csv"])
def test_cleaned_csv_does_not_overwrite_unrelated_files(spark, tmp_path, file):
    (tmp_path / file).parent.mkdir(exist_ok=True)
    (tmp_path / file).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_cleaned_csv(
            create_local_dataframe(spark, CLEAN_SCHEMA), str(tmp_path), "notes"
        )
    assert (tmp_path / file).read_text() == "keep me"
