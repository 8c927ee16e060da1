"""Job registry and the reference SQL that defines each job's output.

A job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write tables
also take ``warehouse_dir``; if it is omitted, they use a new shared directory.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_PACKAGE_DIR = Path(__file__).parent
_JOB_PACKAGES = ("analytics", "layers", "models", "plans", "sources", "streaming")
_USES_PREFIX = "-- uses:"
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a job that can be run by name from the command line."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the packaged SQL definitions, keyed by file stem."""
    package_dirs = [_PACKAGE_DIR, *(_PACKAGE_DIR / name for name in _JOB_PACKAGES)]
    return {
        path.stem: path
        for directory in package_dirs
        for path in directory.glob("sql/*.sql")
    }


def sql_definition(name: str) -> str:
    """Return a self-contained DuckDB query that computes ``name`` from the input tables.

    Dependencies declared in a line like ``-- uses: first, second as alias`` are inlined as CTEs.
    """
    statement = sql_files()[name].read_text(encoding="utf-8")
    dependencies = [
        entry.split()
        for line in statement.splitlines()
        if line.startswith(_USES_PREFIX)
        for entry in line.removeprefix(_USES_PREFIX).split(",")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{sql_definition(tokens[0])})" for tokens in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
