"""Registry of built-in jobs.

A job is a function that takes ``(spark, data_dir)``, reads its tables from ``data_dir`` and returns
a DataFrame. If its result can be expressed as a single query, ``sql/<job>.sql`` next to its module
contains that query in DuckDB's dialect. This is the job's specification, written for clarity rather
than scale, and the tests validate the job against it. Where Spark needs different syntax,
``sql/<job>.spark.sql`` may provide the baseline query that one would write without this library.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("warehouse", "gateway", "logs", "streaming", "models")

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register ``function`` as a job under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def get_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(_JOBS.items()))


def get_spec_sql(function: Job, suffix: str = "sql") -> str | None:
    """Return a job's SQL specification, or None if it has none."""
    package = function.__module__.rpartition(".")[0]
    if not package:
        return None
    path = resources.files(package) / "sql" / f"{function.__name__}.{suffix}"
    return path.read_text(encoding="utf-8") if path.is_file() else None
