"""Discover the query entry points that take ``(spark, data_dir)`` and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from snapharbor import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def all_queries() -> dict[str, Query]:
    """Return the public functions in ``queries`` modules whose required parameters are ``spark`` and ``data_dir``."""
    module_names = (
        module.name
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module_name in module_names
        if module_name.endswith(".queries")
        for name, function in inspect.getmembers(
            import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name
        and not name.startswith("_")
        and _required_parameters(function) == ["spark", "data_dir"]
    }


def parse_options(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into the query's optional arguments. Dates and timestamps use ISO 8601."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    parsers = {
        param.name: _PARSERS[param.annotation]
        for param in optional_params
        if param.annotation in _PARSERS
    }
    options = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parsers:
            raise ValueError(
                f"{query.__name__} has no option {name!r}; it takes {', '.join(parsers) or 'none'}"
            )
        options[name] = parsers[name](raw_value)
    return options


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters
    return [
        name
        for name, parameter in parameters.items()
        if parameter.default is inspect.Parameter.empty
    ]
