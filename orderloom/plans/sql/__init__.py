"""DuckDB reference queries for the plans, written for readability rather than performance.

Each file is named after its plan and reads the input tables as views. An optional first line,
``-- uses: a, b``, declares dependencies on other files, including the shared CTEs in ``parts/``. The
directive ``-- of rows AS table: a`` expands to the full query ``a``, with ``rows`` substituted for ``table``.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"
_APPLY_DIRECTIVE_PATTERN = re.compile(
    r"-- of (?P<rows>\w+) AS (?P<table>\w+): (?P<name>\w+)"
)


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def build_query(name: str, **table_overrides: str) -> str:
    """Build a self-contained query with all dependencies included as common table expressions."""
    ctes = {
        table: f"SELECT * FROM {source}\n" for table, source in table_overrides.items()
    }

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = next(_FOLDER.rglob(f"{cte_name}.sql")).read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes[cte_name] = _APPLY_DIRECTIVE_PATTERN.sub(
            lambda match: build_query(match["name"], **{match["table"]: match["rows"]}),
            sql,
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH RECURSIVE\n{cte_definitions}\nSELECT * FROM {name}"
