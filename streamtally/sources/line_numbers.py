"""Assign sequence numbers to text file lines: oldest file first, then by position in the file.

Each file split is read sequentially by a single task, so Spark's per-task row IDs are consecutive
within a split. Only the splits themselves need to be ordered.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, monotonically_increasing_id
from pyspark.sql.types import LongType

from streamtally.functions.columns import constant_array
from streamtally.operators.measures import count
from streamtally.operators.running import running
from streamtally.operators.search import with_bisect_index
from streamtally.sinks.scratch import materialize

# Metadata columns that identify a line's file split. Sorting by them gives arrival order.
FILE_SPLIT_COLUMNS = ("file_modification_time", "file_path", "file_block_start")

# Maximum number of file splits whose offsets are looked up in a constant array.
MAX_PARTS = 100_000


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each `line` from Spark's text reader with its `file_name` and `FILE_SPLIT_COLUMNS`."""
    metadata_cols = (f"_metadata.{name}" for name in ("file_name", *FILE_SPLIT_COLUMNS))
    return text_df.select(*metadata_cols, col("value").alias("line"))


def number_batch_lines(lines: DataFrame, seq_offset: int) -> DataFrame:
    """Return `seq`, `file_name` and `line` for a micro-batch, numbering from `seq_offset + 1`.

    A micro-batch's splits are stable across reads. With up to `MAX_PARTS` splits, per-split line
    counts are collected first to avoid shuffling the lines; otherwise, an ordered scan is used.
    """
    lines = _with_row_id(lines)
    splits = (
        lines.groupBy(*FILE_SPLIT_COLUMNS)
        .agg(F.min("_row_id").alias("first_id"), F.count("*").alias("line_count"))
        .orderBy(*FILE_SPLIT_COLUMNS)
        .select("first_id", "line_count")
        .take(MAX_PARTS + 1)
    )
    numbered = (
        _number_by_splits(lines, splits)
        if len(splits) <= MAX_PARTS
        else _number_by_scan(lines)
    )
    return numbered.select((col("seq") + seq_offset).alias("seq"), "file_name", "line")


def number_stored_lines(lines: DataFrame) -> DataFrame:
    """Return `seq`, `file_name` and `line` for a batch read of stored files."""
    # Materialize the row IDs first, because another scan might split the files differently.
    return _number_by_scan(materialize(_with_row_id(lines))).select(
        "seq", "file_name", "line"
    )


def _with_row_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_row_id", monotonically_increasing_id())


def _number_by_scan(lines: DataFrame) -> DataFrame:
    return running(lines, [], [*FILE_SPLIT_COLUMNS, "_row_id"], {"seq": count()})


def _number_by_splits(lines: DataFrame, splits: list[Row]) -> DataFrame:
    first_seqs = accumulate((split.line_count for split in splits), initial=1)
    split_starts = sorted(
        zip((split.first_id for split in splits), first_seqs, strict=False)
    )
    first_ids = [str(first_id) for first_id, _ in split_starts]
    offsets = constant_array(
        (str(seq - first_id) for first_id, seq in split_starts), LongType()
    )
    row_id = col("_row_id")
    indexed = with_bisect_index(
        lines, "_part", first_ids, LongType(), lambda first_id: first_id <= row_id
    )
    return indexed.withColumn("seq", row_id + get(offsets, col("_part") - 1))
