"""Settings of the full sales run, read from a TOML file; see ``config/sales_run.toml``."""

import re
import tomllib
from dataclasses import dataclass, field
from pathlib import Path

from orderloom.reporting.feeds import CHART_FOLDER
from orderloom.reporting.reports import all_reports
from orderloom.sources.raw_files import CLEANED_FOLDER
from orderloom.synthetic.dirt import CorruptionRates
from orderloom.synthetic.orders import CATALOG_FOLDER, SHOP_FOLDER, ShopSettings


@dataclass(frozen=True)
class RunConfig:
    """Input and output paths for a run, plus the settings used to generate data when there is no input.

    ``raw_dir`` contains the raw order CSV files, and ``catalog_dir`` is an optional second directory with the
    partner's orders. With ``honour_quotes``, quoted fields may contain commas. ``cleaned_name`` is the
    subdirectory of ``output_dir`` that the cleaned data is written to. ``tables_dir`` contains the catalogue
    pages and the product and city lists, which only the generators need.
    """

    raw_dir: str
    tables_dir: str
    output_dir: str
    catalog_dir: str | None = None
    honour_quotes: bool = False
    cleaned_name: str = CLEANED_FOLDER
    top_products: int = 10
    top_customers: int = 10
    catalog_orders: int | None = None
    generation: ShopSettings = ShopSettings()
    spark: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        reserved_names = {
            SHOP_FOLDER,
            CATALOG_FOLDER,
            CHART_FOLDER,
            *(report.name for report in all_reports()),
        }
        if (
            not re.fullmatch(r"[^\W_][\w.-]*", self.cleaned_name)
            or self.cleaned_name in reserved_names
        ):
            raise ValueError(
                f"cleaned_name must be a plain name that no other output has, not {self.cleaned_name!r}."
            )
        cleaned_dir = Path(self.output_dir, self.cleaned_name).resolve()
        input_dirs = filter(None, (self.raw_dir, self.tables_dir, self.catalog_dir))
        if any(
            Path(input_dir).resolve().is_relative_to(cleaned_dir)
            for input_dir in input_dirs
        ):
            raise ValueError(
                f"The cleaned data would replace the input in {self.cleaned_name!r}."
            )
        if Path(self.output_dir).resolve().is_relative_to(Path(self.raw_dir).resolve()):
            raise ValueError(
                "output_dir lies in raw_dir, so the outputs would be read as raw files."
            )

    @classmethod
    def load(cls, path: str | Path) -> "RunConfig":
        """Load a configuration file. Raise ``ValueError`` for a missing or unknown setting."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        generation = settings.pop("generation", {})
        try:
            corruption_rates = CorruptionRates(**generation.pop("dirt", {}))
            return cls(
                **settings, generation=ShopSettings(**generation, dirt=corruption_rates)
            )
        except TypeError as error:
            raise ValueError(f"{path}: {error}") from error
