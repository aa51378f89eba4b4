"""Catalog of built-in queries and the reference SQL that defines their expected results.

A query is any public function with the signature ``(spark, data_dir)``. If it can be expressed
in SQL, its reference SQL is in a file named after the function, next to its module. Reference
SQL targets DuckDB and favors clarity over scalability; tests use it to validate the Spark plans.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import tickfold

Query = Callable[[SparkSession, str], DataFrame]


def get_queries() -> dict[str, Query]:
    """Discover all market-data queries and return them keyed by name."""
    queries = {}
    for subpackage in ("jobs", "models", "plans", "streaming"):
        package = importlib.import_module(f"{tickfold.__name__}.{subpackage}")
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if _is_query(member) and member.__module__ == module.name:
                    queries[name] = member
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    )


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or None if it has none.

    The SQL reads from views named after the dataset's tables.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.is_file():
        return None
    definitions = (resources.files(tickfold) / "definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{definitions}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
