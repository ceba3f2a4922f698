"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory holds one Parquet table per name in ``schemas.INPUT_TABLES``. Queries that run a job or a service
write to a new workspace in the shared directory. Most queries have a companion ``.sql`` file with an unoptimized
reference implementation in DuckDB SQL; the tests compare the two results.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import new_workspace_path
from tillwatch.sources.layout import Layout

AREAS = (
    "features",
    "scoring",
    "thresholds",
    "drift",
    "training",
    "alerts",
    "history",
    "monitoring",
    "live",
)


def create_temp_layout(spark: SparkSession, purpose: str) -> Layout:
    """Create a storage layout with output paths unique to this run."""
    return Layout(new_workspace_path(spark, purpose))


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(query_name: str) -> str:
    """Load a query's DuckDB reference SQL, expanding ``-- include:`` directives with the shared SQL fragments."""
    candidate_paths = (files(__name__) / area / f"{query_name}.sql" for area in AREAS)
    (sql_path,) = (path for path in candidate_paths if path.is_file())
    return re.sub(
        r"-- include: (\w+)",
        lambda match: (files(__name__) / "shared_sql" / f"{match[1]}.sql")
        .read_text(encoding="utf-8")
        .strip(),
        sql_path.read_text(encoding="utf-8"),
    )
