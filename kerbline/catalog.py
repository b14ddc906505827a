"""Discovery of jobs and analyses by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_JOB_PACKAGES = (
    "analytics",
    "models",
    "operators",
    "plans",
    "quality",
    "sources",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every ``run_NAME(spark, data_dir)`` service request job, keyed by NAME."""
    jobs = {}
    for package in (
        importlib.import_module(f"kerbline.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name.removeprefix("run_"): job
                for name, job in functions
                if name.startswith("run_")
            }
    return dict(sorted(jobs.items()))


def discover_request_analyses() -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the jobs' underlying transformations whose only required parameter is ``requests``, keyed by name."""
    analyses = {
        name: getattr(inspect.getmodule(job), name, None)
        for name, job in discover_jobs().items()
    }
    return {
        name: analysis
        for name, analysis in analyses.items()
        if analysis and _get_required_params(analysis) == ["requests"]
    }


def _get_required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
