"""Write a corpus as entropy-coded token ids and read it back in parallel.

A token directory contains:

- `format.json`: the format version, EOS token id, token count, and the frequency table shared by
  all blocks.
- `blocks/shard=<number>/`: Parquet files with one row per block. Each row has the fields of
  `kernels.rans.Block`, its `start` offset in the global token stream, and the `doc_ids` and
  `lengths` of its documents. Documents never span blocks.

Shards and blocks are ordered by `doc_id`. The texts are shuffled into that order once and tokenized
once. The token ids are staged in the workspace while the global frequency table is computed.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, inline, xxhash64

from streamtally.llm.common.sharing import share
from streamtally.llm.common.tokenizing import broadcast_tokenizer
from streamtally.llm.common.workspace import Workspace
from streamtally.llm.kernels.arrays import lengths_to_offsets
from streamtally.llm.kernels.rans import Block, FrequencyTable
from streamtally.llm.kernels.texts import to_binary_array, iter_chunks
from streamtally.sinks.folders import ManagedDirectory, exists, read_text

FORMAT_VERSION = 1

_HEADER_FILE = "format.json"
_CONTENTS_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>"
_UNCOMPRESSED_SCHEMA = (
    f"shard bigint, offset bigint, n_symbols bigint, {_CONTENTS_SCHEMA}, ids binary, "
    "counts array<struct<id: bigint, count: bigint>>"
)
_BLOCK_SCHEMA = (
    f"start bigint, {_CONTENTS_SCHEMA}, "
    "n_symbols bigint, lanes bigint, checkpoints binary, words binary, checksum bigint"
)
# Parquet's defaults are meant for small rows: they would buffer a hundred blocks at a time.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(1 << 25),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = 1 << 22,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids in ascending `doc_id` order.

    The directory is published atomically and must not already exist. A null or empty text yields
    only `end_id`, and a text longer than a block gets its own block. Every row is written: rows
    with the same id are adjacent in a deterministic order, and null ids sort last. Other columns
    are ignored, and empty input produces a valid directory with no blocks.

    Args:
        docs: DataFrame with `doc_id` and `text`.
        path: Output directory, on a file system accessible to all executors.
        tokenizer_path: Path to a local JSON file for the `tokenizers` library.
        end_id: EOS token id appended to each document.
        block_bytes: Approximate number of text bytes per block.
    """
    spark, path = docs.sparkSession, path.rstrip("/")
    if exists(spark, path):
        raise FileExistsError(path)
    tokenize = partial(
        _tokenize, broadcast_tokenizer(spark, tokenizer_path), end_id, block_bytes
    )
    sort_keys = [asc_nulls_last("doc_id"), col("tie_break")]
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
        .withColumn("tie_break", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    parent_dir = path.rpartition("/")[0] or "."
    with Workspace(spark, "tokens") as workspace, ManagedDirectory(
        spark, parent_dir
    ) as staging_dir:
        uncompressed_blocks = workspace.table(
            sorted_docs.mapInArrow(tokenize, _UNCOMPRESSED_SCHEMA),
            _LARGE_ROW_PARQUET_OPTIONS,
        )
        table = _build_frequency_table(uncompressed_blocks)
        # Safe to collect: one row per shuffle partition.
        shard_sizes = dict(
            sorted(
                uncompressed_blocks.groupBy("shard").agg(F.sum("n_symbols")).collect()
            )
        )
        shard_offsets = dict(
            zip(shard_sizes, accumulate(shard_sizes.values(), initial=0), strict=False)
        )
        encode = partial(_encode_blocks, share(spark, (table, shard_offsets)))
        blocks = uncompressed_blocks.drop("counts").mapInArrow(
            encode, f"shard string, {_BLOCK_SCHEMA}"
        )
        blocks.write.options(**_LARGE_ROW_PARQUET_OPTIONS).partitionBy("shard").parquet(
            f"{staging_dir.path}/blocks"
        )
        header = {
            "version": FORMAT_VERSION,
            "end_id": end_id,
            "n_tokens": sum(shard_sizes.values()),
            "frequencies": table.frequencies.tolist(),
        }
        staging_dir.write_text(_HEADER_FILE, json.dumps(header))
        if not staging_dir.publish(path):
            raise FileExistsError(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token directory. A corrupt block fails its task with `CorruptBlockError`.

    Returns:
        One row per document with `doc_id`, its `start` offset in the global token stream,
        `n_tokens` including the EOS token, and `ids` as little-endian unsigned 32-bit integers.
    """
    table, blocks = _open(spark, path)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return blocks.mapInArrow(partial(_decode_documents, table), schema)


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token `ids` at offsets [start, end), as one row per block with its `start` offset.

    Blocks outside the range are skipped, and the rest are decoded from the nearest checkpoints.
    """
    table, blocks = _open(spark, path)
    overlaps_range = (col("start") < end) & (col("start") + col("n_symbols") > start)
    decode = partial(_decode_range, table, start, end)
    return blocks.filter(overlaps_range).mapInArrow(decode, "start bigint, ids binary")


def _tokenize(
    tokenizer: Broadcast,
    end_id: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for docs in iter_chunks(batches, limit=block_bytes):
        encoder = tokenizer.value
        token_ids, doc_offsets = encoder.encode(docs["text"])
        id_dtype = np.min_scalar_type(max(encoder.id_limit, end_id)).newbyteorder("<")
        token_ids = np.insert(token_ids.astype(id_dtype), doc_offsets[1:], end_id)
        counts = np.bincount(token_ids)
        distinct_ids = np.flatnonzero(counts)
        token_counts = pa.StructArray.from_arrays(
            [distinct_ids, counts[distinct_ids]], ["id", "count"]
        )
        yield pa.record_batch(
            {
                "shard": [TaskContext.get().partitionId()],
                "offset": [offset],
                "n_symbols": [len(token_ids)],
                "doc_ids": _to_single_list_array(docs["doc_id"]),
                "lengths": _to_single_list_array(np.diff(doc_offsets) + 1),
                "ids": [token_ids.tobytes()],
                "counts": _to_single_list_array(token_counts),
            }
        )
        offset += len(token_ids)


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_frequency_table(uncompressed_blocks: DataFrame) -> FrequencyTable:
    # Safe to collect: at most one row per token id in the vocabulary.
    totals = (
        uncompressed_blocks.select(inline("counts"))
        .groupBy("id")
        .agg(F.sum("count"))
        .toArrow()
    )
    token_ids, counts = (column.to_numpy() for column in totals.columns)
    return FrequencyTable.of_counts(np.bincount(token_ids, counts))


def _encode_blocks(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    table, shard_offsets = shared.value
    for row in _iter_single_row_batches(batches):
        shard, offset, n_tokens, token_bytes = _get_row_values(
            row, "shard", "offset", "n_symbols", "ids"
        )
        block = table.encode(
            np.frombuffer(token_bytes, f"<u{len(token_bytes) // n_tokens}")
        )
        yield pa.record_batch(
            {
                "shard": [f"{shard:06d}"],
                "start": [shard_offsets[shard] + offset],
                "doc_ids": row["doc_ids"],
                "lengths": row["lengths"],
                **{name: [value] for name, value in block._asdict().items()},
            }
        )


def _open(spark: SparkSession, path: str) -> tuple[Broadcast, DataFrame]:
    header = json.loads(read_text(spark, f"{path}/{_HEADER_FILE}"))
    if header["version"] != FORMAT_VERSION:
        raise ValueError(f"{path} has the unknown format version {header['version']}")
    table = share(spark, FrequencyTable(header["frequencies"]))
    reader = spark.read.schema(_BLOCK_SCHEMA).option("recursiveFileLookup", True)
    return table, reader.parquet(f"{path}/blocks")


def _decode_documents(
    table: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_row_batches(batches):
        token_ids = table.value.decode(Block(*_get_row_values(row, *Block._fields)))
        lengths = row["lengths"].flatten().to_numpy()
        yield pa.record_batch(
            {
                "doc_id": row["doc_ids"].flatten(),
                "start": row["start"].to_numpy() + lengths_to_offsets(lengths)[:-1],
                "n_tokens": lengths,
                "ids": to_binary_array(token_ids, lengths),
            }
        )


def _decode_range(
    table: Broadcast, start: int, end: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_row_batches(batches):
        block_start, *block_fields = _get_row_values(row, "start", *Block._fields)
        token_ids = table.value.decode(
            Block(*block_fields), max(start - block_start, 0), end - block_start
        )
        yield pa.record_batch(
            {"start": [max(start, block_start)], "ids": [token_ids.tobytes()]}
        )


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _get_row_values(row: pa.RecordBatch, *column_names: str) -> list:
    return [row[name][0].as_py() for name in column_names]
