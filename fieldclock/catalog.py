"""Discover the library's jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from fieldclock import plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in ``plans`` and ``streaming`` that takes a session and returns a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and _is_job(member)
                ):
                    jobs[name] = member
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and "spark" in signature.parameters
        and signature.return_annotation is DataFrame
    )
