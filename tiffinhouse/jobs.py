"""Discover the jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

type Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = (
    "sources",
    "staging",
    "plans",
    "quality",
    "analytics",
    "models",
    "streaming",
)


def _is_job(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        parameter.name
        for parameter in signature.parameters.values()
        if parameter.default is parameter.empty
    ]
    return (
        not name.startswith("_")
        and required == ["spark", "folder"]
        and signature.return_annotation is DataFrame
    )


def find_jobs() -> dict[str, Job]:
    """Return all public warehouse functions that take `(spark, folder)` and return a DataFrame, keyed by name."""
    packages = (
        importlib.import_module(f"tiffinhouse.{name}") for name in _JOB_PACKAGES
    )
    modules = (
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(name, function)
    }
