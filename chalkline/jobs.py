"""Registry of the jobs exposed through the CLI.

A job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads inputs from ``data_dir``.
Its remaining parameters become CLI options, and its docstring becomes the help text.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("chalkline.plans", "chalkline.streaming")
_JOB_REGISTRY: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register ``function`` as a CLI subcommand of the same name."""
    if (
        _JOB_REGISTRY.setdefault(function.__name__, function).__module__
        != function.__module__
    ):
        raise ValueError(f"two jobs are named {function.__name__}")
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))
