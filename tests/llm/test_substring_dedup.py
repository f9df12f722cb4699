import random
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from streamtally.llm.substring_dedup import remove_repeated_strings
from tests.llm.support import index_by_id, documents, random_text
from tests.support import bag, create_df


def reference_substring_removal(texts: list[str | None], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = groupby(range(len(data)), removed_mask.__getitem__)
        removed_runs = (list(run) for is_removed, run in runs if is_removed)
        spans = tuple((run[0], run[-1] + 1) for run in removed_runs)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        results.append((doc_id, len(data), sum(removed_mask), spans, kept_bytes))
    return results


def test_removes_duplicate_substrings_within_and_across_documents(spark):
    passage = random_text(60, 0)
    boundary_text = "0123456789" + random_text(40, 9).replace("é", "e")
    texts = [
        None,
        "",
        random_text(200, 1) + passage,
        passage + random_text(50, 2) + passage,
        random_text(200, 1) + passage,
        "a" * 99,
        "a" * 3000,
        "ab" * 2000 + "€" * 500,
        boundary_text[:50],
        boundary_text[50:100],
        boundary_text[:100],
        boundary_text[:99] + "!",
        boundary_text[:100] + "?",
        random_text(40_000, 3) + random_text(500, 3),
    ]
    assert bag(remove_repeated_strings(documents(spark, texts))) == bag(
        reference_substring_removal(texts, 100)
    )


def test_frequent_passage_split_across_blocks_matches_reference(spark):
    texts = [
        random_text(6, seed) + random_text(30, -1) + random_text(6, seed + 500)
        for seed in range(300)
    ]
    actual = remove_repeated_strings(documents(spark, texts), block_bytes=1000)
    assert bag(actual) == bag(reference_substring_removal(texts, 100))


@pytest.mark.parametrize("length", [1, 11])
def test_small_alphabet_texts_match_reference(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(90))) for _ in range(60)]
    actual = remove_repeated_strings(documents(spark, texts), length, block_bytes=300)
    assert bag(actual) == bag(reference_substring_removal(texts, length))


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    text = random_text(50, 1)
    rows = [(1, text), (1, text), (1, "a"), (None, text), (2, text)]
    docs = create_df(spark, rows, "doc_id bigint, text string")
    actual = index_by_id(
        remove_repeated_strings(docs.withColumns({"ranges": lit(1), "kept": lit(2)}))
    )
    assert {doc_id: row.kept.decode() for doc_id, row in actual.items()} == {
        1: text,
        None: text,
        2: "",
    }


def test_empty_input(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []
