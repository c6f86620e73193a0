"""Registry of built-in jobs and reports, discovered from each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.analytics import queries as analytics
from strata.bronze import queries as bronze
from strata.errors import MissingInput
from strata.gold import queries as gold
from strata.models import queries as models
from strata.privacy import queries as privacy
from strata.quality import queries as quality
from strata.silver import queries as silver
from strata.upkeep import queries as upkeep

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (bronze, silver, gold, quality, privacy, analytics, models, upkeep)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}


def find_report(name: str) -> Report:
    if name not in REPORTS:
        raise MissingInput(
            f"there is no report {name}; choose from {', '.join(REPORTS)}"
        )
    return REPORTS[name]
