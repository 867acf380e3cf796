"""Job registry, and reference SQL for the jobs with exact results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallyworks.plans import (
    audits,
    cleaning,
    deliveries,
    features,
    ingest,
    models,
    names,
    reports,
    streams,
    upkeep,
)

JOB_MODULES = (
    cleaning,
    deliveries,
    ingest,
    upkeep,
    reports,
    audits,
    names,
    features,
    models,
    streams,
)

_SQL_FOLDER = resources.files(__package__) / "sql"


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the job ``name`` has a SQL file for :func:`expected_sql` to load."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Return DuckDB SQL over the input tables that produces the same rows as the job ``name``.

    In the files under ``sql/``, ``${other}`` expands recursively to the query in ``other.sql``.
    """
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
