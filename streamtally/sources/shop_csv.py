"""Shop events as headerless CSV lines: `user,item,category,behavior,epoch seconds`.

The format is strict. Fields are neither trimmed nor unquoted, and a number is ASCII digits after
an optional minus. Spark's CSV reader is more permissive and skips blank lines, so the files are
read as text and parsed against the schema here.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, size, split, struct, when

from streamtally.functions.columns import evaluate_once
from streamtally.sources.files import read_table, create_stream_reader
from streamtally.sources.line_numbers import FILE_SPLIT_COLUMNS, with_file_metadata
from streamtally.sources.shop import EVENT_FIELDS

# Schema of recorded lines. `seq` is a line's position; a redelivered file repeats the same values.
RECORDED_SCHEMA = "seq bigint, file_name string, line string"

REASON = "reason"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_EPOCH_SECONDS_PATTERN = r"\A-?[0-9]{1,10}\z"

# Maps each numeric field to its validation pattern, data type and rejection reason.
_NUMBER_FIELDS = {
    "user_id": (_INTEGER_PATTERN, "bigint", "bad_user"),
    "item_id": (_INTEGER_PATTERN, "bigint", "bad_item"),
    "category_id": (_INTEGER_PATTERN, "int", "bad_category"),
    "event_sec": (_EPOCH_SECONDS_PATTERN, "bigint", "bad_time"),
}


def read_recorded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw `behavior_csv_lines` table, including duplicates."""
    return read_table(spark, data_dir, "behavior_csv_lines", RECORDED_SCHEMA)


def read_csv_files(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read each `line` in a directory with file metadata. Accepts any line ending by default."""
    return with_file_metadata(spark.read.text(path, lineSep=line_end))


def stream_csv_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving in a directory, with file metadata."""
    return with_file_metadata(create_stream_reader(spark, files_per_batch).text(path))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the five event fields and `reason`, which is null for a valid line.

    An invalid line gets null fields and the first matching rejection reason: `blank`,
    `field_count`, `bad_user`, `bad_item`, `bad_category` or `bad_time`.
    """
    fields = col("_fields")
    event_struct = struct(
        (size(fields) == len(EVENT_FIELDS)).alias("is_complete"),
        *(
            _parse_field(name, get(fields, index)).alias(name)
            for index, name in enumerate(EVENT_FIELDS)
        ),
    )
    event = col("_event")
    reason = reduce(
        lambda acc, name: acc.when(event[name].isNull(), _NUMBER_FIELDS[name][2]),
        _NUMBER_FIELDS,
        when(col("line") == "", "blank").when(~event["is_complete"], "field_count"),
    )
    return (
        lines_df.withColumn("_fields", split("line", ",", len(EVENT_FIELDS) + 1))
        .withColumn("_event", evaluate_once(event_struct))
        .withColumn(REASON, reason)
        .withColumns(
            {name: when(col(REASON).isNull(), event[name]) for name in EVENT_FIELDS}
        )
        .drop("_fields", "_event")
    )


def filter_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return the event fields of the valid lines from `parse_lines`."""
    return parsed_df.filter(col(REASON).isNull()).select(*EVENT_FIELDS)


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines from `parse_lines`, unchanged, with their `reason`."""
    return parsed_df.filter(col(REASON).isNotNull()).drop(
        *EVENT_FIELDS, *FILE_SPLIT_COLUMNS
    )


def _parse_field(name: str, raw_value: Column) -> Column:
    if name not in _NUMBER_FIELDS:
        return raw_value
    pattern, data_type, _ = _NUMBER_FIELDS[name]
    return when(raw_value.rlike(pattern), raw_value.try_cast(data_type))
