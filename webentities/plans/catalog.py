"""Registry of the jobs that run on a data folder, for lookup by name from CLIs and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from webentities.plans import (
    affinity,
    archives,
    counts,
    history,
    pages,
    ratings,
    records,
    saved_model,
    tagging,
    training,
)

_MODULES = (
    archives,
    records,
    pages,
    tagging,
    training,
    counts,
    history,
    ratings,
    affinity,
    saved_model,
)


def table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions with the signature ``job(spark, data_dir, ...) -> DataFrame``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
