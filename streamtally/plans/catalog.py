"""Discovery of named queries and their SQL definitions."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from streamtally import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module, keyed by name."""
    subpackages = (
        package.name
        for package in pkgutil.iter_modules(plans.__path__)
        if package.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, if any. It expects views named after the tables."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return (
        with_shared_relations(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_relations(statement: str) -> str:
    """Wrap a DuckDB statement so that it can reference the relations in `shared_relations.sql`."""
    shared_sql = (resources.files(plans) / "shared_relations.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{statement})"
