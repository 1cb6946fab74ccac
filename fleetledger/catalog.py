"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from fleetledger import models, plans, streaming

Job = Callable[..., DataFrame]


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


@cache
def all_jobs() -> dict[str, Job]:
    """Return the job packages' public functions whose required parameters are ``spark`` and ``sources``, by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and _required_parameters(function) == [
                    "spark",
                    "sources",
                ]:
                    jobs[name] = function
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first paragraph of the job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())
