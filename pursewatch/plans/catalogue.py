"""Registry of jobs by name, and their reference SQL where available."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from pursewatch.plans import (
    classification,
    detection,
    estimates,
    full_run,
    loading,
    maintenance,
    modelling,
    procurement,
    reporting,
    streams,
    validation,
)

_JOB_MODULES = (
    full_run,
    loading,
    maintenance,
    validation,
    classification,
    detection,
    reporting,
    procurement,
    estimates,
    modelling,
    streams,
)
_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql_definitions() -> dict[str, str]:
    """Load the DuckDB reference queries that tests compare job results against, keyed by job name.

    The queries read the same tables as the jobs and favour clarity over scalability. A directive
    such as ``-- uses: classified`` includes a file from ``sql/shared`` as a CTE.
    """
    files = sorted(
        (file for file in _SQL_DIR.iterdir() if file.is_file()),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): _prepend_shared_ctes(file.read_text("utf-8"))
        for file in files
    }


def _prepend_shared_ctes(query: str) -> str:
    ctes: dict[str, str] = {}
    _collect_dependencies(query, ctes)
    if not ctes:
        return query
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"


def _collect_dependencies(query: str, ctes: dict[str, str]) -> None:
    """Recursively add the shared CTEs used by ``query`` to ``ctes``, in dependency order."""
    for name in (
        name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
    ):
        cte_sql = (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8")
        _collect_dependencies(cte_sql, ctes)
        ctes.setdefault(name, cte_sql)
