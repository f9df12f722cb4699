"""Reader for published word histograms in JSON Lines format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    from_json,
    inline,
    map_from_entries,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

HISTOGRAM_SCHEMA = "conn_id bigint, window_end bigint, count map<string, bigint>"

_COUNTS_FIELD_PATTERN = r'"count":\{([^}]*)\}'
_FAILFAST_OPTIONS = {"mode": "FAILFAST"}


def read_histogram_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of histogram records with `HISTOGRAM_SCHEMA`, failing on malformed ones."""
    records = spark.read.json(
        path, f"{HISTOGRAM_SCHEMA}, refused string", columnNameOfCorruptRecord="refused"
    )
    parsed = struct("conn_id", "window_end", "count")
    corrupt_record = col("refused")
    record = when(corrupt_record.isNull(), parsed).otherwise(
        _parse_with_long_words(corrupt_record)
    )
    return records.select(inline(array(record)))


def _parse_with_long_words(record: Column) -> Column:
    """Parse the words as JSON values, because Spark rejects keys over 50,000 characters."""
    counts = regexp_extract(record, _COUNTS_FIELD_PATTERN, 1)
    entries_json = regexp_replace(counts, r'("\w+"):(\d+)', '{"word":$1,"n":$2}')
    entries = from_json(
        format_string("[%s]", entries_json),
        "array<struct<word: string, n: bigint>>",
        _FAILFAST_OPTIONS,
    )
    without_counts = regexp_replace(record, _COUNTS_FIELD_PATTERN, '"count":{}')
    other_fields = from_json(without_counts, HISTOGRAM_SCHEMA, _FAILFAST_OPTIONS)
    return other_fields.withField("count", map_from_entries(entries))
