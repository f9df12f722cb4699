"""Cumulative per-key totals for a stream, stored in Spark's state store.

A processing step needs each key's totals from before the current batch, which aggregating the input
directly cannot provide. The input therefore only looks up keys, by sending no-op updates to an
update-mode aggregation. The step writes its deltas to a directory that the same query reads, so
they reach the aggregation in the next batch. The cost of a batch depends on the keys in it and in
the previous batch, not on the total state size.

State store overhead is mostly per entry. High-cardinality totals, with nearly one key per row, are
therefore stored in pages: one entry holds many keys from the same period, and a batch overwrites
the pages it looked up.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from streamtally.operators.measures import (
    Measures,
    accumulate,
    aggregate,
    greatest,
    merge,
)
from streamtally.sinks.folders import ManagedDirectory, exists, make_directory
from streamtally.streaming.runs import StreamRun

# Changing the page count breaks compatibility with existing checkpoints.
PAGES_PER_PERIOD = 1024

_FOUND = "_found"
_IS_FOUND = "_is_found"
_KEY = "_key"
_NAME = "_name"
_PERIOD = "_period"
_PAGE = "_page"
_ASKED_AT = "_asked_at"
_SEED_ID = -1
_ARROW_BATCHES_PER_CHUNK = 100
# A Parquet scan decodes thousands of rows at once regardless of size, but at most one row group.
_ROW_GROUP_BYTES = 8 << 20


@dataclass(frozen=True, eq=False)
class TotalsSpec:
    """Specification of one set of totals. Measure names must be unique across a job's specs.

    Attributes:
        name: Identifies the spec within a job.
        rows: A stream derived from the job's input that contains the measured columns. Each batch
            receives the totals for the keys in its portion of this stream.
        keys, measures: The grouping keys and the aggregates to maintain.
        seed: Static rows that initialize the totals, as if they preceded the stream. Read once.
        period: A numeric time bucket, derived from the keys, in which a key is mostly accessed.
            If set, totals are stored in pages, and a batch may only update keys it looked up.
    """

    name: str
    rows: DataFrame
    keys: Sequence[str]
    measures: Measures
    seed: DataFrame | None = None
    period: Column | None = None


class TotalsStore:
    """Manages lookups and updates of a job's totals within its streaming query."""

    def __init__(self, run: StreamRun, specs: Sequence[TotalsSpec]):
        self._run, self.declared = run, specs
        self._has_pages = any(spec.period is not None for spec in specs)

    def attach(self, stream: DataFrame) -> DataFrame:
        """Union the stream with the stored totals that each batch looks up."""
        entries_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            (
                df.withColumn(_NAME, lit(spec.name))
                for spec in self.declared
                for df in (self._additions(spec), self._lookups(spec))
            ),
        )
        measures = {
            name: measure
            for spec in self.declared
            for name, measure in _stored(spec).items()
        }
        # A single fixed-type key keeps the state schema stable when a source has no new rows.
        key_type = entries_df.drop(*measures).schema.toNullable()
        keyed_df = entries_df.withColumn(_KEY, struct(*key_type.names).cast(key_type))
        state_df = merge(keyed_df, [_KEY], measures).dropna(
            "all", subset=list(measures)
        )
        if self._has_pages:
            # Skip pages that were overwritten but not looked up. If the clock moves backwards, the
            # only effect is that extra pages pass the filter.
            is_requested = col(_ASKED_AT) >= current_timestamp()
            state_df = state_df.filter(col(_KEY)[_PAGE].isNull() | is_requested)
        packed_df = state_df.select(
            struct("*").alias(_FOUND), lit(True).alias(_IS_FOUND)
        )
        return stream.unionByName(packed_df, allowMissingColumns=True)

    def split(
        self, batch_df: DataFrame
    ) -> tuple[DataFrame, dict[TotalsSpec, DataFrame]]:
        """Split a micro-batch of the `attach` stream into input rows and totals per spec."""
        state_df = batch_df.filter(_IS_FOUND).select(
            f"{_FOUND}.*", f"{_FOUND}.{_KEY}.*"
        )
        return batch_df.filter(col(_IS_FOUND).isNull()).drop(_FOUND, _IS_FOUND), {
            spec: _from_state_entries(spec, state_df.filter(col(_NAME) == spec.name))
            for spec in self.declared
        }

    def add(
        self,
        spec: TotalsSpec,
        df: DataFrame,
        batch_id: int,
        previous_df: DataFrame | None = None,
    ) -> ManagedDirectory | None:
        """Write a batch's state updates to a new directory for the next batch to read.

        Return the directory, or None if an earlier attempt already committed it.
        """
        writer = _to_state_entries(spec, df, batch_id, previous_df).write.mode("append")
        with ManagedDirectory(self._run.spark, self._folder(spec)) as staging_dir:
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                staging_dir.path
            )
            return (
                staging_dir
                if staging_dir.publish(f"{self._folder(spec)}/batch={batch_id}")
                else None
            )

    def _lookups(self, spec: TotalsSpec) -> DataFrame:
        if spec.period is None:
            keys_df = spec.rows.select(*spec.keys)
            return (
                _deduplicate_within_partitions(keys_df) if self._has_pages else keys_df
            )
        page_keys_df = _deduplicate_within_partitions(
            spec.rows.select(*_page_key(spec))
        )
        return page_keys_df.withColumn(_ASKED_AT, current_timestamp())

    def _additions(self, spec: TotalsSpec) -> DataFrame:
        spark, path = self._run.spark, self._folder(spec)
        make_directory(spark, path)
        if spec.seed is not None and not exists(spark, f"{path}/batch={_SEED_ID}"):
            self.add(spec, spec.seed, _SEED_ID)
        schema = _to_state_entries(spec, spec.rows, _SEED_ID).schema
        return (
            spark.readStream.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def _folder(self, spec: TotalsSpec) -> str:
        return f"{self._run.checkpoint}/additions/{spec.name}"


def _page_key(spec: TotalsSpec) -> list[Column]:
    page = pmod(xxhash64(*spec.keys), PAGES_PER_PERIOD)
    return [spec.period.alias(_PERIOD), page.alias(_PAGE)]


def _content(spec: TotalsSpec) -> str:
    return f"_{spec.name}_content"


def _stored(spec: TotalsSpec) -> Measures:
    """Return the state store's measures: the spec's own, or the latest page version if paged."""
    if spec.period is None:
        return spec.measures
    return {name: greatest(name) for name in (_content(spec), _ASKED_AT)}


def _to_state_entries(
    spec: TotalsSpec, df: DataFrame, batch_id: int, previous_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate rows into per-key deltas, or into new page versions merged with `previous_df`."""
    if spec.period is None:
        return aggregate(df, spec.keys, spec.measures)
    page_content = struct(
        lit(batch_id).cast("bigint").alias("version"),
        collect_list("_total").alias("totals"),
    )
    return (
        accumulate(previous_df, df, spec.keys, spec.measures)
        .select(*_page_key(spec), struct(*spec.keys, *spec.measures).alias("_total"))
        # Repartition first: a map-side collect_list would sort the rows without shrinking them.
        .repartition(_PERIOD, _PAGE)
        .groupBy(_PERIOD, _PAGE)
        .agg(page_content.alias(_content(spec)))
    )


def _from_state_entries(spec: TotalsSpec, entries_df: DataFrame) -> DataFrame:
    if spec.period is None:
        return entries_df.select(*spec.keys, *spec.measures)
    return entries_df.select(inline(col(_content(spec))["totals"]))


def _deduplicate_within_partitions(keys_df: DataFrame) -> DataFrame:
    """Deduplicate rows within each partition on a best-effort basis, keeping at least one of each.

    This shrinks the input of the paged aggregation, which Spark sorts in full. A streaming
    `distinct` is unsuitable because it would also drop keys seen in earlier batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _ARROW_BATCHES_PER_CHUNK):
            table = pa.Table.from_batches(chunk)
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    return keys_df.mapInArrow(deduplicate_batches, keys_df.schema.toNullable())
