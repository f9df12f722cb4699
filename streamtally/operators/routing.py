"""Rule-based routing of rows to named routes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from streamtally.functions.columns import as_condition

ROUTE = "route"


@dataclass(frozen=True, eq=False)
class Router:
    """Assigns each row the route of the first matching rule.

    Attributes:
        rules: Ordered (route, condition) pairs. A condition is a Column or a SQL expression, and
            a null result counts as no match.
        default: The route for rows that match no rule.
    """

    rules: Sequence[tuple[str, Column | str]]
    default: str

    @property
    def routes(self) -> list[str]:
        """All distinct route names, including the default."""
        return list(dict.fromkeys([*(route for route, _ in self.rules), self.default]))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `route` column to a batch or streaming DataFrame."""
        route_expr = lit(self.default)
        for name, condition in reversed(self.rules):
            route_expr = when(as_condition(condition), name).otherwise(route_expr)
        return df.withColumn(ROUTE, route_expr)

    def branch(self, df: DataFrame, *routes: str) -> DataFrame:
        """Return the rows assigned to any of the given routes, including the `route` column."""
        if unknown_routes := set(routes) - set(self.routes):
            raise ValueError(f"unknown routes: {sorted(unknown_routes)}")
        return self.assign(df).filter(col(ROUTE).isin(*routes))
