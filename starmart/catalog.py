"""Job discovery and job option parsing."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from starmart import plans, streaming

type Job = Callable[..., DataFrame]

# Maps each supported option type to its string parser.
OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    Fraction: Fraction,
    date: date.fromisoformat,
}


class JobOptionError(ValueError):
    """Raised when a job is given an unknown option or a value of the wrong type."""


def discover_jobs() -> dict[str, Job]:
    """Find the public functions that require only a session and a path and return a DataFrame."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def get_job_options(job: Job) -> dict[str, type]:
    """Return the name and type of each optional job parameter that can be parsed from a string."""
    hints = {
        p.name: p.annotation
        for p in list(inspect.signature(job).parameters.values())[2:]
    }
    return {
        name: t
        for name, hint in hints.items()
        for t in OPTION_PARSERS
        if hint in (t, t | None)
    }


def parse_job_options(job: Job, raw_options: Iterable[str]) -> dict[str, object]:
    """Parse strings such as ``size=20`` into keyword arguments for ``job``."""
    option_types, kwargs = get_job_options(job), {}
    for raw_option in raw_options:
        name, _, raw_value = raw_option.partition("=")
        try:
            kwargs[name] = OPTION_PARSERS[option_types[name]](raw_value)
        except (KeyError, ValueError) as error:
            usage = ", ".join(
                f"{name}=<{type_.__name__}>" for name, type_ in option_types.items()
            )
            raise JobOptionError(
                f"{job.__name__} takes {usage or 'no options'}"
            ) from error
    return kwargs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_types = [
        p.annotation for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_types == [SparkSession, str]
        and signature.return_annotation is DataFrame
    )
