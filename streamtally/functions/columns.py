"""General helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr, from_json, lit
from pyspark.sql.types import ArrayType, DataType

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def as_condition(condition: Column | str) -> Column:
    """Convert a SQL expression to a Column, returning an existing Column unchanged."""
    return expr(condition) if isinstance(condition, str) else condition


def evaluate_once(value: ColumnLike) -> Column:
    """Wrap an expensive expression for `withColumn` so that it is evaluated once per row.

    The optimizer inlines a regular column's expression into the filters and lambdas that use it.
    Exploding a single-element array prevents this, because generator output cannot be inlined.
    """
    return explode(array(value))


def constant_array(json_elements: Iterable[str], element_type: DataType) -> Column:
    """Build an array literal from JSON strings; Spark parses it once, during query planning."""
    return from_json(lit(f"[{','.join(json_elements)}]"), ArrayType(element_type))
