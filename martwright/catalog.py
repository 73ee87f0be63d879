"""Discovery and argument parsing for reports that run on a directory of raw tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from martwright import plans

ReportFunction = Callable[..., DataFrame]

_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    timedelta: lambda minutes: timedelta(minutes=float(minutes)),
    bool: lambda value: {"true": True, "false": False}[value.lower()],
}


def reports() -> dict[str, ReportFunction]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    plan_packages = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__, "martwright.plans.")
        if info.ispkg
    ]
    modules = [
        importlib.import_module(f"{package}.queries")
        for package in (*plan_packages, "martwright.jobs")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parameters(report: ReportFunction) -> dict[str, Callable[[str], object]]:
    """Map a report's optional parameters to their string parsers, skipping unsupported types."""
    type_hints = typing.get_type_hints(report)
    declared = inspect.signature(report).parameters.values()
    optional = (
        parameter.name
        for parameter in declared
        if parameter.default is not parameter.empty
    )
    return {
        name: _ARGUMENT_PARSERS[type_hints[name]]
        for name in optional
        if type_hints[name] in _ARGUMENT_PARSERS
    }


def parse_report_arguments(
    report: ReportFunction, assignments: Iterable[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into a report's keyword arguments. Durations are in minutes."""
    parsers, arguments = parameters(report), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{report.__name__} has no parameter {name!r}; it takes: {', '.join(parsers) or 'none'}"
            )
        try:
            arguments[name] = parsers[name](raw_value)
        except (KeyError, ValueError):
            raise ValueError(f"{raw_value!r} is not a valid {name}") from None
    return arguments
