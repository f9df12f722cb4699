"""Append-only tables with atomic, exactly-once batch writes."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from streamtally.operators.routing import ROUTE
from streamtally.sinks.folders import ManagedDirectory, exists, list_visible_names


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one `batch=<id>` partition per batch, readable by any Spark job."""

    spark: SparkSession
    path: str
    schema: StructType | str
    file_format: str = "parquet"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, keeping only the table's columns. Idempotent per `batch_id`."""
        if is_known_empty(df):
            return
        output_df = df.select(*_column_names(self.schema))
        with ManagedDirectory(self.spark, self.path) as staging_dir:
            output_df.write.mode("append").format(self.file_format).save(
                staging_dir.path
            )
            staging_dir.publish(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all published batches."""
        paths = [self.path] if exists(self.spark, self.path) else []
        return self.spark.read.load(paths, self.file_format, self.schema).drop("batch")


@dataclass(frozen=True)
class RoutedTables:
    """One `AppendTable` per route under a common directory, all written in one pass.

    `schema` excludes the `route` column.
    """

    spark: SparkSession
    path: str
    routes: Sequence[str]
    schema: StructType | str

    def __post_init__(self) -> None:
        for route in self.routes:
            if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", route):
                raise ValueError(f"the route {route!r} cannot name a folder")

    def append(self, routed_df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping routes that have already published this `batch_id`."""
        output_df = routed_df.select(*_column_names(self.schema), ROUTE)
        with ManagedDirectory(self.spark, self.path) as staging_dir:
            output_df.write.mode("append").partitionBy(ROUTE).parquet(staging_dir.path)
            for dir_name in list_visible_names(self.spark, staging_dir.path):
                route = dir_name.removeprefix(f"{ROUTE}=")
                staging_dir.publish_child(
                    dir_name, f"{self.path}/{route}/batch={batch_id}"
                )

    def table(self, route: str) -> AppendTable:
        """Return the output table for a route."""
        return AppendTable(self.spark, f"{self.path}/{route}", self.schema)

    def read(self) -> DataFrame:
        """Read the union of all route tables, adding a `route` column."""
        dfs = (
            self.table(route).read().withColumn(ROUTE, lit(route))
            for route in self.routes
        )
        return reduce(DataFrame.unionByName, dfs)


def is_known_empty(df: DataFrame) -> bool:
    """Return whether the analyzed plan alone proves `df` is empty, e.g. after `limit(0)`."""
    max_rows = df._jdf.queryExecution().analyzed().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0


def _column_names(schema: StructType | str) -> list[str]:
    return (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
