import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col, lit, repeat, when

from streamtally.llm.common.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    def get_text_lengths(batches):
        for batch in batches:
            lengths = pc.binary_length(batch["text"]).to_pylist()
            yield pa.record_batch({"lengths": [lengths]})

    session = spark.newSession()
    limit_arrow_batch_size(session)
    length = when(col("id") == 200, 2 * BATCH_BYTES).otherwise(100_000)
    texts_df = session.range(201, numPartitions=1).select(
        repeat(lit("a"), length).alias("text")
    )
    batches = [
        row.lengths
        for row in texts_df.mapInArrow(
            get_text_lengths, "lengths array<bigint>"
        ).collect()
    ]
    assert sum(batches, []) == [100_000] * 200 + [2 * BATCH_BYTES]
    assert all(sum(lengths[:-1]) <= BATCH_BYTES for lengths in batches)


def test_preserves_existing_session_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1000")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1000"
