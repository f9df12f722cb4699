"""Console sink for human-readable output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from streamtally.sinks.scratch import create_scratch_directory


def print_table(df: DataFrame, limit: int | None = 20) -> None:
    """Print up to `limit` rows without truncation, followed by the number of omitted rows.

    A DataFrame with a single string column is printed as plain text. If `limit` is None, all rows
    are fetched one partition at a time, and any other DataFrame is printed as JSON lines.
    """
    is_text = [data_type for _, data_type in df.dtypes] == ["string"]
    if limit is None:
        lines = df if is_text else df.select(to_json(struct("*")))
        for (line,) in lines.toLocalIterator():
            print(line)
        return
    if is_text:
        for (text,) in df.take(limit):
            print(text)
    else:
        df.limit(limit).show(limit, truncate=False)
    if (omitted_count := df.count() - limit) > 0:
        print(f"... and {omitted_count} more")


def print_stream(
    df: DataFrame, limit: int | None = 20, mode: str = "append"
) -> StreamingQuery:
    """Start a query that prints each micro-batch with `print_table`. The caller must stop it."""

    def print_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Stateful operators must process the whole batch, even if only a few rows are printed.
        if batch_df.persist().count():
            print_table(batch_df, limit)
        batch_df.unpersist()

    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(print_batch)
        .option(
            "checkpointLocation",
            create_scratch_directory(df.sparkSession, "console").path,
        )
        .start()
    )
