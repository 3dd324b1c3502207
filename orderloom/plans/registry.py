"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.plans import (
    analytics,
    catalog,
    models,
    quality,
    reports,
    runs,
    streams,
    synthetic,
    warehouse,
)

_MODULES = (
    runs,
    reports,
    quality,
    catalog,
    synthetic,
    warehouse,
    analytics,
    models,
    streams,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
