"""Synthetic text generators and helpers for testing the training-data operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import create_df


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstué"
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id bigint, text string").repartition(
        3
    )


def index_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int | None, Row]:
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
