import pytest
from pyspark.sql.functions import array_repeat, ceil, col, explode

from streamtally.operators.sketches import CountMin


@pytest.fixture(scope="module")
def words(spark):
    repeated_words = array_repeat(
        col("id").cast("string"), ceil(999 / (col("id") + 1)).cast("int")
    )
    return spark.range(5000).select(explode(repeated_words).alias("word"))


def test_estimates_stay_within_error_bound_despite_collisions(words):
    count_min = CountMin.with_error(0.005, confidence=0.99)
    sketch_df = count_min.summarize(words, "word")
    exact_counts = dict(words.groupBy("word").count().collect())
    estimates = dict(count_min.estimate(sketch_df, words, "word").collect())
    errors = [estimates[word] - n for word, n in exact_counts.items()]

    assert sketch_df.count() <= count_min.width * count_min.depth < len(exact_counts)
    assert count_min.total(sketch_df) == sum(exact_counts.values())
    assert min(errors) >= 0
    assert sum(e > 0.005 * sum(exact_counts.values()) for e in errors) <= 0.01 * len(
        exact_counts
    )


def test_empty_sketch_estimates_zero(words):
    count_min = CountMin(width=10, depth=2)
    sketch_df = count_min.summarize(words.limit(0), "word")
    assert count_min.total(sketch_df) == 0
    assert {
        row.estimate for row in count_min.estimate(sketch_df, words, "word").collect()
    } == {0}
