"""A versioned Parquet table that supports partition overwrites and upserts during reads."""

import json
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from streamtally.operators.routing import ROUTE
from streamtally.sinks.folders import (
    ManagedDirectory,
    list_visible_names,
    list_partition_numbers,
    make_directory,
    read_text,
    get_directory_size,
)

# Number of versions for which a superseded partition is retained, so in-flight reads can finish.
GRACE_VERSIONS = 8
# Maximum number of upsert layers that a reader has to merge.
MAX_LAYERS = 8

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A table stored as `version=<n>/part=<p>`, where reads use each partition's latest version.

    Each write atomically commits one version containing only the partitions that it overwrites. A
    writer deletes only the superseded partitions that it wrote itself; `superseded` lists the
    others that are safe to expire.

    In a table maintained by `upsert`, the partitions are merge-on-read layers, and a key's current
    row comes from the highest layer that contains the key.

    Attributes:
        spark: The session used to read the table.
        path: The table's root directory.
        schema: The table schema. Optional for readers once a version exists.
        partition: A non-null, low-cardinality integer expression, such as a row's day. If omitted,
            the table has a single partition.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition: Column | None = None
    _own_versions: dict[int, ManagedDirectory] = field(
        default_factory=dict, init=False, repr=False
    )

    def next_version(self) -> int:
        """Return the latest published version plus one, or 0 if there is none."""
        return (
            max(list_partition_numbers(self.spark, self.path, "version"), default=-1)
            + 1
        )

    def stored_partitions(self) -> set[int]:
        """Return every partition written so far, based on directory names."""
        return {partition for partition, _ in self._history()}

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of `rows`."""
        if self.partition is None:
            return {0}
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        latest_versions, schema, keys = dict(self._history()), self.schema, []
        if latest_versions:
            latest_path = f"{self.path}/version={max(latest_versions.values())}"
            layout = json.loads(read_text(self.spark, f"{latest_path}/{_LAYOUT_FILE}"))
            schema, keys = (
                schema or StructType.fromJson(layout["schema"]),
                layout["keys"],
            )
        paths = [
            self._folder(version, partition)
            for partition, version in sorted(latest_versions.items())
            if partitions is None or partition in partitions
        ]
        if keys:
            return _merge_layers([self._load([path], schema) for path in paths], keys)
        return self._load(paths, schema)

    def replace(
        self, rows: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `rows`."""
        with self.new_version(rows.schema, partitions) as staging_path:
            if self.partition is None:
                rows.write.parquet(f"{staging_path}/part=0")
            else:
                # Rebalance to avoid small files and to split large partitions across tasks.
                rebalanced = rows.withColumn("part", self.partition).hint(
                    "rebalance", "part"
                )
                rebalanced.write.mode("append").partitionBy("part").parquet(
                    staging_path
                )

    def upsert(self, rows: DataFrame, keys: Sequence[str], version: int) -> None:
        """Upsert `rows` by `keys`. Does nothing if the table has already reached `version`.

        The rows are normally written as a new layer without reading existing data. At `MAX_LAYERS`,
        they are compacted with the existing layers, starting from the lowest one that is no larger
        than all layers above it combined. A large table is therefore rewritten only once the
        accumulated changes match its size.
        """
        if version < self.next_version():
            return
        layer_versions = sorted(dict(self._history()).items())
        paths = [
            self._folder(layer_version, layer)
            for layer, layer_version in layer_versions
        ]
        sizes = [
            size for path in paths if (size := get_directory_size(self.spark, path))
        ]
        target_layer = len(sizes)
        if target_layer == MAX_LAYERS:
            candidates = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            target_layer = next(candidates, MAX_LAYERS - 1)
        layers_to_compact = range(target_layer, len(sizes))
        layer_dfs = [self._load([paths[i]], rows.schema) for i in layers_to_compact]
        with self.new_version(rows.schema, layers_to_compact, keys, version) as path:
            _merge_layers([*layer_dfs, rows], keys).write.parquet(
                f"{path}/part={target_layer}"
            )

    @contextmanager
    def new_version(
        self,
        schema: StructType,
        partitions: Iterable[int] | None = None,
        keys: Sequence[str] = (),
        version: int | None = None,
    ) -> Iterator[str]:
        """Yield a staging path for `part=<p>` directories and commit it as a new version on exit.

        The version overwrites the partitions written to it and those in `partitions` (default: all).
        """
        version = self.next_version() if version is None else version
        with ManagedDirectory(self.spark, self.path) as staging_dir:
            yield staging_dir.path
            for partition in (
                self.stored_partitions() if partitions is None else partitions
            ):
                make_directory(self.spark, f"{staging_dir.path}/part={partition}")
            staging_dir.write_text(
                _LAYOUT_FILE, json.dumps({"schema": schema.jsonValue(), "keys": keys})
            )
            if not staging_dir.publish(f"{self.path}/version={version}"):
                raise RuntimeError(f"another writer has changed {self.path}")
        self._own_versions[version] = staging_dir
        self._expire_own(replaced_by=version - GRACE_VERSIONS)

    def superseded(self) -> list[str]:
        """Return the paths of superseded partitions, which no new reader will open."""
        stale_entries = self._replaced(self.next_version())
        return [
            self._folder(version, partition) for partition, version in stale_entries
        ]

    def _load(self, paths: list[str], schema: StructType | str | None) -> DataFrame:
        # Recursive lookup disables partition discovery, so `version` and `part` are not columns.
        return self.spark.read.load(paths, "parquet", schema, recursiveFileLookup=True)

    def _expire_own(self, replaced_by: int) -> None:
        for partition, version in self._replaced(replaced_by):
            if version_dir := self._own_versions.get(version):
                version_dir.remove_child(f"part={partition}")
                if not list_visible_names(self.spark, version_dir.path):
                    self._own_versions.pop(version).remove()

    def _replaced(self, as_of: int) -> list[tuple[int, int]]:
        history = [entry for entry in self._history() if entry[1] <= as_of]
        latest_versions = dict(history)
        return [
            (part, version)
            for part, version in history
            if version < latest_versions[part]
        ]

    def _history(self) -> list[tuple[int, int]]:
        """Return all stored (partition, version) pairs, oldest version first."""
        return [
            (partition, version)
            for version in list_partition_numbers(self.spark, self.path, "version")
            for partition in list_partition_numbers(
                self.spark, f"{self.path}/version={version}", "part"
            )
        ]

    def _folder(self, version: int, partition: int) -> str:
        return f"{self.path}/version={version}/part={partition}"


def publish_table(rows: DataFrame, path: str) -> VersionedTable:
    """Publish `rows` as the table at `path`, overwriting the output of any earlier run."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table


def publish_routes(
    routed_df: DataFrame, output: str, schemas: Mapping[str, StructType]
) -> dict[str, VersionedTable]:
    """Publish one table per `route` under `output` in a single pass, overwriting earlier runs."""
    spark = routed_df.sparkSession
    tables = {
        name: VersionedTable(spark, f"{output}/{name}", schema)
        for name, schema in schemas.items()
    }
    with ManagedDirectory(spark, output) as staging_dir:
        routed_df.write.mode("append").partitionBy(ROUTE).parquet(staging_dir.path)
        for route, table in tables.items():
            make_directory(spark, f"{staging_dir.path}/{ROUTE}={route}")
            with table.new_version(table.schema) as version_path:
                staging_dir.publish_child(f"{ROUTE}={route}", f"{version_path}/part=0")
    return tables


def _merge_layers(layers: list[DataFrame], keys: Sequence[str]) -> DataFrame:
    if len(layers) == 1:
        return layers[0]
    indexed_dfs = (layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layers))
    columns = layers[0].columns
    latest_values = (
        max_by(name, "_layer").alias(name) for name in columns if name not in keys
    )
    return (
        reduce(DataFrame.unionByName, indexed_dfs)
        .groupBy(*keys)
        .agg(*latest_values)
        .select(*columns)
    )
